"""Feature, ordering, split and label jobs over a folder of tables.

Each job takes (spark, data_dir). SQL constants state the same results for DuckDB over
views named after the tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.operators import features as feat
from wearwatch.operators import labels as lab
from wearwatch.operators.metrics import life_stages
from wearwatch.operators.ordering import exact_positions
from wearwatch.session import require_checkpoint_dir, scratch_path
from wearwatch.sources import feature_store as fs
from wearwatch.sources.tables import Tables


def causal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training and scoring feature set, one row per reading with a timestamp."""
    return feat.causal_features(Tables(spark, data_dir).readings())


def closed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared feature set on closed whole-second frames, not stored."""
    return feat.closed_features(Tables(spark, data_dir).readings())


def _one(df: DataFrame, column: str) -> DataFrame:
    return df.select("reading_id", "device_id", "timestamp", column)


def rolling_mean_causal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over the trailing causal hour of each reading."""
    return _one(causal_features(spark, data_dir), "rolling_mean_1h")


def rolling_std_causal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation over the trailing causal hour, 0 when undefined."""
    return _one(causal_features(spark, data_dir), "rolling_std_1h")


def baseline_deviation_causal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value minus the running mean up to and including the reading."""
    return _one(causal_features(spark, data_dir), "deviation_from_baseline")


def rolling_mean_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over the closed hour ending at the reading's whole second."""
    return _one(closed_features(spark, data_dir), "rolling_mean_1h")


def rolling_std_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation over the closed hour; NULL below two values."""
    return _one(closed_features(spark, data_dir), "rolling_std_1h")


def baseline_deviation_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value minus the mean of all values up to and including its whole second."""
    return _one(closed_features(spark, data_dir), "deviation_from_baseline")


def _timed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).readings().where(F.col("timestamp").isNotNull())


def order_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's 1-based position in its bearing's series (time, then reading_id)."""
    rows = _timed_readings(spark, data_dir).select("reading_id", "device_id", "timestamp")
    pos = exact_positions(rows, [F.col("timestamp").asc(), F.col("reading_id").asc()],
                          ["device_id"], "position")
    return pos.select("reading_id", "device_id", "timestamp", "position")


def life_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early, mid and late thirds of each bearing's readings in time order."""
    rows = _timed_readings(spark, data_dir).select("reading_id", "device_id", "timestamp")
    staged = life_stages(rows, [F.col("timestamp").asc(), F.col("reading_id").asc()],
                         ["device_id"])
    return staged.select("reading_id", "device_id",
                         (F.col("position") - 1).alias("position"), "stage")


def entity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test by whole bearing; readings of unknown bearings are left out."""
    t = Tables(spark, data_dir)
    return lab.entity_split(t.readings(), t.devices())


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Causal features with each reading's label; unlabelled readings count as normal."""
    t = Tables(spark, data_dir)
    return lab.labelled_features(t.readings(), t.labels())


def holdout_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled causal features of the held-out (position 4) bearings."""
    t = Tables(spark, data_dir)
    return lab.holdout_set(t.readings(), t.labels(), t.devices())


def label_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of unlabelled, multiply labelled and conflicting readings, unmatched labels."""
    t = Tables(spark, data_dir)
    return lab.label_match_audit(t.readings(), t.labels())


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bearing: readings, time span, missing values and labelled anomalies."""
    t = Tables(spark, data_dir)
    return lab.dataset_profile(t.readings(), t.labels())


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four features in fixed order per labelled reading, nulls kept."""
    rows = attach_labels(spark, data_dir)
    return rows.select("reading_id", F.array(*[F.col(c) for c in feat.FEATURE_COLUMNS])
                       .alias("features"), "label")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each held-out bearing's daily feature means move from the training bearings.

    Infinite and NaN features stay out of all means; ``not_finite`` counts them per day.
    Per held-out device, UTC day and feature: readings that day, the day's mean, the mean
    and sample standard deviation of that feature over all training-bearing readings, and
    shift = (day mean - training mean) / training deviation (NULL when the deviation is 0
    or undefined). Features are computed once for both sets of devices, each over its
    whole history; the training side reduces to one row per feature.
    """
    t = Tables(spark, data_dir)
    devices = t.devices()
    mine = lab.restrict_to_positions(t.readings(), devices,
                                     lab.TRAIN_POSITIONS + lab.HOLDOUT_POSITIONS)
    require_checkpoint_dir(spark)
    feats = feat.causal_features(mine).checkpoint()
    long = feats.unpivot(["device_id", "timestamp"], feat.FEATURE_COLUMNS, "feature", "raw")
    finite = ~F.isnan("raw") & (F.abs("raw") < float("inf"))
    long = long.withColumn("x", F.when(finite, F.col("raw")))
    train = (lab.restrict_to_positions(long, devices, lab.TRAIN_POSITIONS)
             .groupBy("feature").agg(F.avg("x").alias("train_mean"),
                                     F.stddev_samp("x").alias("train_std")))
    held = (lab.restrict_to_positions(long, devices, lab.HOLDOUT_POSITIONS)
            .withColumn("day", fs.utc_day(F.col("timestamp")))
            .groupBy("device_id", "day", "feature")
            .agg(F.count(F.lit(1)).alias("readings"),
                 (F.count("raw") - F.count("x")).alias("not_finite"), F.avg("x").alias("day_mean")))
    # One row per feature: broadcasting it is safe by construction.
    out = held.join(F.broadcast(train), "feature")
    shift = F.when(F.col("train_std") > 0,
                   (F.col("day_mean") - F.col("train_mean")) / F.col("train_std"))
    return out.select("device_id", "day", "feature", "readings", "not_finite", "day_mean",
                      "train_mean", "train_std", shift.alias("shift"))


# DuckDB statements of the same results, over views named after the tables.

READINGS_CTE = """
r AS (
  SELECT reading_id, device_id, "timestamp",
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         epoch_us("timestamp") AS ts_us
  FROM readings
  WHERE "timestamp" IS NOT NULL AND device_id IS NOT NULL
)"""

CAUSAL_FEATURES_CTE = READINGS_CTE + """,
causal_frame AS (
  SELECT a.reading_id, avg(b.value) AS m, stddev_samp(b.value) AS s
  FROM r a JOIN r b
    ON a.device_id = b.device_id
   AND b.ts_us > a.ts_us - 3600000000
   AND (b.ts_us < a.ts_us OR (b.ts_us = a.ts_us AND b.reading_id <= a.reading_id))
  GROUP BY a.reading_id
),
causal_base AS (
  SELECT reading_id,
         value - avg(value) OVER (PARTITION BY device_id ORDER BY ts_us, reading_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d
  FROM r
),
causal AS (
  SELECT r.reading_id, r.device_id, r."timestamp", r.value AS rms_value,
         f.m AS rolling_mean_1h,
         CASE WHEN f.s IS NULL OR isnan(f.s) THEN 0.0 ELSE f.s END AS rolling_std_1h,
         b.d AS deviation_from_baseline
  FROM r JOIN causal_frame f USING (reading_id) JOIN causal_base b USING (reading_id)
)"""

CAUSAL_FEATURES_SQL = "WITH " + CAUSAL_FEATURES_CTE + "\nSELECT * FROM causal"

CLOSED_FEATURES_SQL = "WITH " + READINGS_CTE + """,
s AS (SELECT *, floor(ts_us / 1000000)::BIGINT AS sec FROM r),
closed_frame AS (
  SELECT a.reading_id, avg(b.value) AS m, stddev_samp(b.value) AS sd
  FROM s a JOIN s b
    ON a.device_id = b.device_id AND b.sec BETWEEN a.sec - 3600 AND a.sec
  GROUP BY a.reading_id
),
closed_base AS (
  SELECT reading_id,
         value - avg(value) OVER (PARTITION BY device_id ORDER BY sec
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d
  FROM s
)
SELECT s.reading_id, s.device_id, s."timestamp", s.value AS rms_value,
       f.m AS rolling_mean_1h, f.sd AS rolling_std_1h, b.d AS deviation_from_baseline
FROM s JOIN closed_frame f USING (reading_id) JOIN closed_base b USING (reading_id)
"""


def _column_sql(source_sql: str, column: str) -> str:
    return (f"SELECT reading_id, device_id, \"timestamp\", {column} FROM ({source_sql})")


ROLLING_MEAN_CAUSAL_SQL = _column_sql(CAUSAL_FEATURES_SQL, "rolling_mean_1h")
ROLLING_STD_CAUSAL_SQL = _column_sql(CAUSAL_FEATURES_SQL, "rolling_std_1h")
BASELINE_DEVIATION_CAUSAL_SQL = _column_sql(CAUSAL_FEATURES_SQL, "deviation_from_baseline")
ROLLING_MEAN_CLOSED_SQL = _column_sql(CLOSED_FEATURES_SQL, "rolling_mean_1h")
ROLLING_STD_CLOSED_SQL = _column_sql(CLOSED_FEATURES_SQL, "rolling_std_1h")
BASELINE_DEVIATION_CLOSED_SQL = _column_sql(CLOSED_FEATURES_SQL, "deviation_from_baseline")

ORDER_READINGS_SQL = """
SELECT reading_id, device_id, "timestamp",
       row_number() OVER (PARTITION BY device_id ORDER BY "timestamp", reading_id) AS position
FROM readings WHERE "timestamp" IS NOT NULL
"""

LIFE_STAGE_SQL = """
WITH p AS (
  SELECT reading_id, device_id,
         row_number() OVER (PARTITION BY device_id ORDER BY "timestamp", reading_id) - 1 AS i,
         count(*) OVER (PARTITION BY device_id) AS n
  FROM readings WHERE "timestamp" IS NOT NULL
)
SELECT reading_id, device_id, i AS position,
       CASE WHEN 3 * i <= n - 1 THEN 'early' WHEN 3 * i <= 2 * (n - 1) THEN 'mid' ELSE 'late' END
         AS stage
FROM p
"""

ENTITY_SPLIT_SQL = """
SELECT r.reading_id, r.device_id,
       CASE WHEN d.position = 4 THEN 'test' ELSE 'train' END AS split
FROM readings r JOIN devices d ON r.device_id = d.device_id
WHERE d.position IN (1, 2, 3, 4)
"""

LABELLED_CTE = CAUSAL_FEATURES_CTE + """,
labelled AS (
  SELECT c.reading_id, c.device_id, c."timestamp", c.rms_value, c.rolling_mean_1h,
         c.rolling_std_1h, c.deviation_from_baseline, coalesce(l.is_anomaly, 0)::INTEGER AS label
  FROM causal c LEFT JOIN anomaly_labels l
    ON c."timestamp" = l."timestamp" AND c.device_id = l.device_id
)"""

ATTACH_LABELS_SQL = "WITH " + LABELLED_CTE + "\nSELECT * FROM labelled"

HOLDOUT_CTE = LABELLED_CTE + """,
holdout AS (
  SELECT * FROM labelled
  WHERE device_id IN (SELECT device_id FROM devices WHERE position = 4)
)"""

HOLDOUT_SET_SQL = "WITH " + HOLDOUT_CTE + "\nSELECT * FROM holdout"

MODEL_INPUTS_SQL = "WITH " + LABELLED_CTE + """
SELECT reading_id,
       [rms_value, rolling_mean_1h, rolling_std_1h, deviation_from_baseline] AS features, label
FROM labelled
"""

LABEL_MATCH_AUDIT_SQL = """
WITH rk AS (SELECT "timestamp", device_id, count(*) AS r_n FROM readings
            WHERE "timestamp" IS NOT NULL AND device_id IS NOT NULL GROUP BY ALL),
     lk AS (SELECT "timestamp", device_id, count(*) AS l_n,
                   max(CASE WHEN is_anomaly = 0 THEN 1 ELSE 0 END) AS has0,
                   max(CASE WHEN is_anomaly = 1 THEN 1 ELSE 0 END) AS has1
            FROM anomaly_labels WHERE "timestamp" IS NOT NULL AND device_id IS NOT NULL
            GROUP BY ALL),
     m AS (SELECT rk.r_n, lk.l_n, lk.has0, lk.has1 FROM rk JOIN lk USING ("timestamp", device_id))
SELECT (SELECT count(*) FROM readings) AS readings_total,
       (SELECT count(*) FROM readings) - (SELECT coalesce(sum(r_n), 0) FROM m) AS unlabelled,
       (SELECT coalesce(sum(r_n), 0) FROM m WHERE l_n >= 2) AS multi_labelled,
       (SELECT coalesce(sum(r_n), 0) FROM m WHERE has0 = 1 AND has1 = 1) AS conflicting,
       (SELECT count(*) FROM anomaly_labels) AS labels_total,
       (SELECT count(*) FROM anomaly_labels) - (SELECT coalesce(sum(l_n), 0) FROM m)
         AS unmatched_labels,
       (SELECT count(*) FROM anomaly_labels WHERE is_anomaly IS NULL) AS null_labels
"""

DATASET_PROFILE_SQL = """
WITH lab AS (
  SELECT r.device_id, coalesce(l.is_anomaly, 0) AS label
  FROM readings r JOIN anomaly_labels l
    ON r."timestamp" = l."timestamp" AND r.device_id = l.device_id
)
SELECT r.device_id, count(*) AS readings, min(r."timestamp") AS first_ts,
       max(r."timestamp") AS last_ts,
       count(*) FILTER (WHERE r.value IS NULL OR isnan(r.value)) AS missing_values,
       coalesce((SELECT sum(label) FROM lab WHERE lab.device_id = r.device_id), 0) AS anomalies
FROM readings r GROUP BY r.device_id
"""


def materialize_closed_features(spark: SparkSession, data_dir: str, output_path: str | None = None,
                                days=None) -> DataFrame:
    """Store the closed feature set partitioned by day and return the stored rows."""
    path = output_path or scratch_path(spark, "closed-features")
    fs.materialize_closed_features(Tables(spark, data_dir).readings(), path, days)
    return fs.read_closed_store(spark, path)


MATERIALIZE_CLOSED_FEATURES_SQL = (
    "SELECT reading_id, device_id, \"timestamp\", CAST(\"timestamp\" AT TIME ZONE 'UTC' AS DATE) "
    "AS day, rms_value, rolling_mean_1h, rolling_std_1h, deviation_from_baseline FROM ("
    + CLOSED_FEATURES_SQL + ")")

FEATURE_DRIFT_SQL = "WITH " + CAUSAL_FEATURES_CTE + """,
pos AS (SELECT device_id, position FROM devices),
long AS (
  SELECT c.device_id, c."timestamp", p.position, u.feature, u.raw,
         CASE WHEN isfinite(u.raw) THEN u.raw END AS x
  FROM causal c JOIN pos p USING (device_id),
       LATERAL (VALUES ('rms_value', c.rms_value), ('rolling_mean_1h', c.rolling_mean_1h),
                       ('rolling_std_1h', c.rolling_std_1h),
                       ('deviation_from_baseline', c.deviation_from_baseline)) u(feature, raw)),
train AS (
  SELECT feature, avg(x) AS train_mean, stddev_samp(x) AS train_std
  FROM long WHERE position IN (1, 2, 3) GROUP BY feature),
held AS (
  SELECT device_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, feature,
         count(*) AS readings, count(raw) - count(x) AS not_finite, avg(x) AS day_mean
  FROM long WHERE position = 4 GROUP BY ALL)
SELECT held.device_id, held.day, held.feature, held.readings, held.not_finite, held.day_mean, train.train_mean,
       train.train_std,
       CASE WHEN train.train_std > 0 THEN (held.day_mean - train.train_mean) / train.train_std
       END AS shift
FROM held JOIN train USING (feature)
"""
