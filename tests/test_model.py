"""Model training, scoring, registry round trips and run metrics (small models)."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from wearwatch.operators.requests import PreparedHistory
from wearwatch.plans import training
from wearwatch.sources.registry import RunMetrics
from wearwatch.streaming.requests import read_replies

TREES = 5


def test_run_metrics_are_append_only(spark, scratch):
    metrics = RunMetrics(spark, scratch)
    metrics.record("run1", {"n_estimators": 200}, {"recall_at_10pct": 0.5})
    metrics.record("run2", {"n_estimators": 10}, {"recall_at_10pct": 0.7})
    rows = {(r.run_id, r.name): r.value for r in metrics.table().collect()}
    assert rows[("run1", "recall_at_10pct")] == 0.5 and rows[("run2", "n_estimators")] == 10


def test_training_job_registers_and_records(spark, small_dir, scratch):
    out = training.train_holdout_model(spark, small_dir, scratch, n_estimators=TREES).first()
    assert out.model_version == 1 and 0.0 <= out.recall_at_10pct <= 1.0
    holdout = training.lab.holdout_set(*training._tables(spark, small_dir))
    assert out.holdout_rows == holdout.count()
    assert out.test_anomaly_count == holdout.agg(F.sum("label")).first()[0]
    recorded = {r.name: (r.kind, r.value) for r in RunMetrics(spark, scratch).table().collect()}
    assert recorded["n_estimators"] == ("param", TREES)
    assert recorded["test_anomaly_count"] == ("metric", out.test_anomaly_count)


def test_every_position_is_held_out_once(spark, small_dir):
    rows = training.cross_validate_bearings(spark, small_dir, TREES).collect()
    assert [r.held_out_position for r in rows] == [1, 2, 3, 4]
    assert {r.training_rows + r.holdout_rows for r in rows} == {sum(r.holdout_rows for r in rows)}
    holdout = training.lab.anomaly_count(training.lab.holdout_set(*training._tables(spark, small_dir))).first()
    assert (rows[3].holdout_rows, rows[3].test_anomaly_count) == tuple(holdout)
    assert all(0.0 <= r.recall_at_10pct <= 1.0 for r in rows)
