"""Offline feature tables: materialization by day and incremental refresh."""

import datetime as dt
from pathlib import Path

import pytest

from tests.support import compare_frames, compare_with_sql
from wearwatch.operators.features import causal_features
from wearwatch.plans import features as plans
from wearwatch.sources.tables import Tables


def test_materialized_rows_match_oracle(spark, small_dir, scratch):
    stored = plans.materialize_closed_features(spark, small_dir, f"{scratch}/closed")
    assert compare_with_sql(stored, plans.MATERIALIZE_CLOSED_FEATURES_SQL, small_dir) == []


def test_feature_transformer_saves_and_loads(spark, small_dir, scratch):
    from wearwatch.operators.transformer import VibrationFeatures
    readings = Tables(spark, small_dir).readings()
    t = VibrationFeatures(mode="closed", durationSeconds=1800)
    t.write().save(f"{scratch}/t")
    loaded = VibrationFeatures.load(f"{scratch}/t")
    assert loaded.getOrDefault(loaded.durationSeconds) == 1800
    a = t.transform(readings).toPandas()
    b = loaded.transform(readings).toPandas()
    assert compare_frames(b, a) == []
    default = VibrationFeatures().transform(readings).toPandas()
    assert compare_frames(default, causal_features(readings).toPandas()) == []
