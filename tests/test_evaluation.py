"""Evaluation jobs with stand-in scores against their DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from tests.support import compare_with_sql
from wearwatch.plans import evaluation, features

FEATURE_JOBS = ["rolling_mean_causal", "rolling_std_causal", "baseline_deviation_causal",
                "rolling_mean_closed", "rolling_std_closed", "baseline_deviation_closed",
                "order_readings", "life_stage", "entity_split", "attach_labels", "holdout_set",
                "label_match_audit", "dataset_profile", "model_inputs", "feature_drift"]
EVALUATION_JOBS = ["holdout_recall_standin", "recall_at_k", "recall_per_device", "recall_by_sensor_channel",
                   "recall_by_life_stage", "recall_by_life_stage_per_device", "life_stage_sizes",
                   "top_fraction", "score_histogram", "anomaly_count", "promotion_gate_standin",
                   "evaluation_report_standin", "verdict_quality_by_version"]


@pytest.mark.parametrize("name", FEATURE_JOBS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_feature_jobs_match_oracle(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    sql = getattr(features, name.upper() + "_SQL")
    assert compare_with_sql(getattr(features, name)(spark, data_dir), sql, data_dir) == []


@pytest.mark.parametrize("name", EVALUATION_JOBS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_evaluation_jobs_match_oracle(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    sql = getattr(evaluation, name.upper() + "_SQL")
    assert compare_with_sql(getattr(evaluation, name)(spark, data_dir), sql, data_dir) == []


def test_select_versions_match_oracle(spark, small_dir):
    assert compare_with_sql(evaluation.versions(spark, small_dir), evaluation.SELECT_VERSIONS_SQL,
                            small_dir) == []


def test_entity_split_never_puts_a_device_in_both(spark, odd_dir):
    split = features.entity_split(spark, odd_dir)
    both = split.groupBy("device_id").agg(F.countDistinct("split").alias("n")).where("n > 1")
    assert both.count() == 0


def test_approximate_cutoff_is_close_to_the_exact_rank(spark, small_dir):
    approx = evaluation.approx_recall_at_k(spark, small_dir).first()
    exact = evaluation.recall_at_k(spark, small_dir).first()
    scored = evaluation.standin_holdout(spark, small_dir)
    above = scored.where(F.col("score") > approx.cutoff).count()
    tied = scored.where(F.col("score") == approx.cutoff).count()
    band = 0.001 * approx.rows + 1
    assert above - band <= exact.k <= above + tied + band
    assert approx.rows == exact.rows and approx.anomalies == exact.anomalies
    rows = evaluation.approx_top_fraction(spark, small_dir)
    assert rows.count() == approx.flagged


def test_evaluation_report_standin_has_four_rows_per_model(spark, small_dir):
    report = evaluation.evaluation_report_standin(spark, small_dir).collect()
    by_model = {}
    for r in report:
        by_model.setdefault(r.model_name, []).append(r)
    for rows in by_model.values():
        assert sorted(r.stage for r in rows) == ["early", "late", "mid", "overall"]
        overall = [r for r in rows if r.stage == "overall"][0]
        assert overall.floor_passed == (overall.recall_at_10pct >= 0.9)
        assert sum(r.rows for r in rows if r.stage != "overall") == overall.rows


@pytest.mark.parametrize("name", ["label_match_audit", "dataset_profile"])
def test_readings_and_labels_are_grouped_without_a_join(spark, small_dir, capsys, name):
    getattr(features, name)(spark, small_dir).explain()
    assert "Join" not in capsys.readouterr().out
