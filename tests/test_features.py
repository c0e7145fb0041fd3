"""Feature windows: hand-worked frames, oracle agreement and invariance properties."""

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import compare_frames, compare_with_sql
from wearwatch.operators.features import causal_features, closed_features
from wearwatch.plans import features as plans
from wearwatch.sources.tables import Tables

T0 = dt.datetime(2031, 1, 2, 0, 0, 0)
SCHEMA = "reading_id long, timestamp timestamp, device_id string, sensor_type string, value double"

# One device: (reading_id, seconds after T0, value). Two readings share t=0 and t=3600.
FRAME_ROWS = [(1, 0, 1.0), (2, 0, 2.0), (3, 1800, 3.0), (4, 3600, 5.0), (5, 3600, 7.0),
              (6, 10800, 9.0)]
# Expected (mean, std, baseline distance) per reading id, to four places.
CAUSAL = {1: (1, 0, 0), 2: (1.5, 0.7071, 0.5), 3: (2, 1, 1), 4: (4, 1.4142, 2.25),
          5: (5, 2, 3.4), 6: (9, 0, 4.5)}
CLOSED = {1: (1.5, 0.7071, -0.5), 2: (1.5, 0.7071, 0.5), 3: (2, 1, 1), 4: (3.6, 2.4083, 1.4),
          5: (3.6, 2.4083, 3.4), 6: (9, None, 4.5)}


def frame_readings(spark, rows=FRAME_ROWS, device="D"):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=s), device, "vibration", v) for i, s, v in rows], SCHEMA)


def shifted(seconds):
    """The same series at another place in the hour."""
    return [(i, s + seconds, v) for i, s, v in FRAME_ROWS]


def _rounded(row):
    return tuple(None if x is None else round(x, 4) for x in
                 (row.rolling_mean_1h, row.rolling_std_1h, row.deviation_from_baseline))


@pytest.mark.parametrize("shift", [0, 1, 1799, -5400])
def test_causal_frames_by_hand(spark, shift):
    got = {r.reading_id: _rounded(r) for r in
           causal_features(frame_readings(spark, shifted(shift))).collect()}
    assert got == {k: tuple(float(x) for x in v) for k, v in CAUSAL.items()}


@pytest.mark.parametrize("shift", [0, 1, 1799, -5400])
def test_closed_frames_by_hand(spark, shift):
    got = {r.reading_id: _rounded(r) for r in
           closed_features(frame_readings(spark, shifted(shift))).collect()}
    want = {k: tuple(None if x is None else float(x) for x in v) for k, v in CLOSED.items()}
    assert got == want


def test_missing_values_are_skipped(spark):
    rows = [(1, 0, 1.0), (2, 60, None), (3, 120, float("nan")), (4, 180, 3.0)]
    got = {r.reading_id: r for r in causal_features(frame_readings(spark, rows)).collect()}
    assert got[2].rms_value is None and got[2].deviation_from_baseline is None
    assert got[3].rms_value is None
    assert got[3].rolling_mean_1h == pytest.approx(1.0)
    assert got[4].rolling_mean_1h == pytest.approx(2.0)
    assert got[4].deviation_from_baseline == pytest.approx(1.0)


def test_readings_without_time_get_no_row(spark):
    df = frame_readings(spark).unionByName(spark.createDataFrame(
        [(99, None, "D", "vibration", 1.0)], SCHEMA))
    ids = {r.reading_id for r in causal_features(df).collect()}
    assert 99 not in ids and len(ids) == len(FRAME_ROWS)


@pytest.mark.parametrize("name", ["causal_features", "closed_features"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_features_match_oracle(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    sql = {"causal_features": plans.CAUSAL_FEATURES_SQL,
           "closed_features": plans.CLOSED_FEATURES_SQL}[name]
    assert compare_with_sql(getattr(plans, name)(spark, data_dir), sql, data_dir) == []


@pytest.mark.parametrize("build", [causal_features, closed_features])
def test_features_do_not_depend_on_the_place_in_the_hour(spark, odd_dir, build):
    readings = Tables(spark, odd_dir).readings()
    moved = readings.withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 1234 SECONDS"))
    got = build(moved).withColumn("timestamp", F.col("timestamp") - F.expr("INTERVAL 1234 SECONDS"))
    assert compare_frames(got.toPandas(), build(readings).toPandas()) == []


def test_results_ignore_partitioning(spark, small_dir):
    readings = Tables(spark, small_dir).readings()
    a = causal_features(readings).toPandas()
    b = causal_features(readings.repartition(7, "reading_id")).toPandas()
    assert compare_frames(b, a) == []


def test_later_readings_never_change_earlier_causal_features(spark, small_dir):
    readings = Tables(spark, small_dir).readings()
    cut = readings.agg(F.percentile_approx("timestamp", 0.6)).first()[0]
    early = causal_features(readings.where(F.col("timestamp") <= cut)).toPandas()
    full = causal_features(readings).where(F.col("timestamp") <= cut).toPandas()
    assert compare_frames(full, early) == []


def test_files_added_from_outside_the_session_are_seen(spark, small_dir, scratch):
    path = f"{scratch}/readings.parquet"
    readings = Tables(spark, small_dir).readings()
    early, late = (readings.where(F.col("reading_id") % 3 == 0), readings.where(F.col("reading_id") % 3 > 0))
    early.write.parquet(path)
    first = causal_features(spark.read.parquet(path))
    assert first.count() == early.where("timestamp is not null and device_id is not null").count()
    pq.write_table(late.toArrow(), f"{path}/added.parquet")
    got = causal_features(spark.read.parquet(path)).toPandas()
    assert compare_frames(got, causal_features(readings).toPandas()) == []
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize("build, closed", [(causal_features, False), (closed_features, True)])
def test_a_dense_hour_may_be_cut_into_any_number_of_blocks(spark, build, closed):
    # One device with 40,000 readings within two hours, some of them missing, and a silent stretch.
    t = np.arange(40_000) * 180_000 + np.where(np.arange(40_000) > 30_000, 1_500_000_000, 0)
    value = np.where(np.arange(40_000) % 7 == 0, np.nan, 1e6 + np.sin(np.arange(40_000)))
    rows = spark.createDataFrame(pd.DataFrame({"reading_id": range(40_000), "t": t, "value": value})).select(
        "reading_id", F.lit("A").alias("device_id"), F.timestamp_micros("t").alias("timestamp"), "value")
    results = [build(rows, blocks=n).orderBy("reading_id").toPandas() for n in (1, 4, 60)]
    seconds = t // 1_000_000
    for i in range(0, 40_000, 997):
        seen = (seconds >= seconds[i] - 3600) & (seconds <= seconds[i]) if closed else (t > t[i] - 3_600_000_000) & (t <= t[i])
        known = value[seen & ~np.isnan(value)]
        for got in results:
            mean, spread = got["rolling_mean_1h"][i], got["rolling_std_1h"][i]
            assert mean == pytest.approx(known.mean(), rel=1e-12) if len(known) else np.isnan(mean)
            if len(known) > 1:
                assert spread == pytest.approx(known.std(ddof=1), rel=1e-6)
