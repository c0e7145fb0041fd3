"""Scans, data contracts and validated publishing over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.operators import contracts as c
from wearwatch.session import scratch_path
from wearwatch.sources import datasets
from wearwatch.sources.tables import (LABELS_SCHEMA, READINGS_OPTIONAL, READINGS_SCHEMA,
                                      Tables, bind_columns, read_raw, table_path)


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_raw(spark, table_path(spark, data_dir, name))


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings by column name with an explicit schema; NaN values become NULL."""
    return Tables(spark, data_dir).readings()


def scan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly labels by column name with an explicit schema."""
    return Tables(spark, data_dir).labels()


def contract_reading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """missing (ascending) and passed for the four required reading columns."""
    return c.column_check(spark, _raw(spark, data_dir, "readings"), c.READING_COLUMNS)


def contract_label_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """missing (ascending) and passed for the three required label columns."""
    return c.column_check(spark, _raw(spark, data_dir, "anomaly_labels"), c.LABEL_COLUMNS)


def contract_row_count(spark: SparkSession, data_dir: str, lo: int = c.ROW_BAND[0],
                       hi: int = c.ROW_BAND[1]) -> DataFrame:
    """rows and whether they lie in [lo, hi]."""
    return c.row_count_check(_raw(spark, data_dir, "readings"), lo, hi)


def contract_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """bad (NULL, NaN or negative values) and passed."""
    return c.values_check(Tables(spark, data_dir).readings())


def contract_anomaly_rate(spark: SparkSession, data_dir: str, lo: float = c.RATE_BAND[0],
                          hi: float = c.RATE_BAND[1]) -> DataFrame:
    """rate of anomalous labels and whether it lies in [lo, hi]."""
    return c.anomaly_rate_check(Tables(spark, data_dir).labels(), lo, hi)


def contract_orphan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """orphans (labels whose timestamp no reading has) and passed."""
    t = Tables(spark, data_dir)
    return c.orphan_labels_check(t.labels(), t.readings())


def _typed_inputs(spark: SparkSession, data_dir: str):
    """Both tables bound by name once their columns are known to exist."""
    raw_r = _raw(spark, data_dir, "readings")
    raw_l = _raw(spark, data_dir, "anomaly_labels")
    readings = raw_r
    labels = raw_l
    if not c.missing_columns(raw_r, c.READING_COLUMNS):
        present = {k: v for k, v in READINGS_SCHEMA.items() if k in raw_r.columns}
        readings = bind_columns(raw_r, present, "readings", READINGS_OPTIONAL)
    if not c.missing_columns(raw_l, c.LABEL_COLUMNS):
        labels = bind_columns(raw_l, LABELS_SCHEMA, "anomaly_labels")
    return readings, labels


def contract_report(spark: SparkSession, data_dir: str, row_band=c.ROW_BAND,
                    rate_band=c.RATE_BAND) -> DataFrame:
    """The six rules in order until the first breach: observed value and outcome each."""
    readings, labels = _typed_inputs(spark, data_dir)
    return c.contract_report(spark, c.evaluate_contracts(readings, labels, row_band, rate_band))


def publish_validated_dataset(spark: SparkSession, data_dir: str, target_root: str | None = None,
                              row_band=c.ROW_BAND, rate_band=c.RATE_BAND,
                              name: str = datasets.DATASET_NAME) -> DataFrame:
    """Validate both tables and, only if all six rules pass, publish them as a new version.

    The rules are measured on the rows as written, which become visible only if they pass. Returns
    rule_no, observed, passed and dataset_version (NULL on every row when any rule failed, in which
    case nothing stays written).
    """
    readings, labels = _typed_inputs(spark, data_dir)
    outcomes: list[c.RuleOutcome] = []
    version = None

    def passes(tables: dict[str, DataFrame]) -> bool:
        outcomes[:] = c.evaluate_contracts(tables["readings"], tables["anomaly_labels"], row_band, rate_band)
        return c.all_passed(outcomes)

    tables = {"readings": readings, "anomaly_labels": labels}
    if c.missing_columns(readings, c.READING_COLUMNS) or c.missing_columns(labels, c.LABEL_COLUMNS):
        # A breach without looking at any row, so there is nothing to write.
        passes(tables)
    else:
        root = target_root or scratch_path(spark, "datasets")
        version = datasets.publish_version(spark, root, name, tables, passes)
    rows = [(o.rule_no, o.observed, o.passed, version) for o in outcomes]
    return spark.createDataFrame(
        rows, "rule_no int, observed double, passed boolean, dataset_version int")


def arrival_delay_profile(spark: SparkSession, data_dir: str, late_after_s: int = 3600
                          ) -> DataFrame:
    """Per device: how late readings arrive after their measurement time.

    readings (with a timestamp), late_readings (arrived more than ``late_after_s`` seconds
    after being taken), max_delay_s and mean_delay_s. Late arrivals decide how far back
    an incremental feature refresh must reach.
    """
    r = Tables(spark, data_dir).readings(keep_ingested_at=True) \
        .where(F.col("timestamp").isNotNull())
    delay = (F.unix_micros("ingested_at") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return r.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(delay > late_after_s, 1)).alias("late_readings"),
        F.max(delay).alias("max_delay_s"), F.avg(delay).alias("mean_delay_s"))


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: readings, distinct readings and re-deliveries.

    A re-delivery repeats the timestamp, channel and value of an earlier reading of the
    same device under a new reading_id; each group of copies is counted once in
    distinct_readings and the extra copies in redeliveries. Counted with one aggregate per
    key, combined on the map side.
    """
    r = Tables(spark, data_dir).readings()
    keys = r.groupBy("device_id", "timestamp", "sensor_type", "value") \
        .agg(F.count(F.lit(1)).alias("_copies"))
    return keys.groupBy("device_id").agg(
        F.sum("_copies").alias("readings"), F.count(F.lit(1)).alias("distinct_readings"),
        F.sum(F.col("_copies") - 1).alias("redeliveries"))


# DuckDB statements of the same results, over views named after the tables.

ARRIVAL_DELAY_PROFILE_SQL = """
WITH d AS (
  SELECT device_id, (epoch_us(ingested_at) - epoch_us("timestamp")) / 1000000.0 AS delay
  FROM readings WHERE "timestamp" IS NOT NULL)
SELECT device_id, count(*) AS readings, count(*) FILTER (WHERE delay > 3600) AS late_readings,
       max(delay) AS max_delay_s, avg(delay) AS mean_delay_s
FROM d GROUP BY device_id
"""

REDELIVERY_AUDIT_SQL = """
WITH k AS (
  SELECT device_id, "timestamp", sensor_type,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, count(*) AS copies
  FROM readings GROUP BY ALL)
SELECT device_id, sum(copies) AS readings, count(*) AS distinct_readings,
       sum(copies - 1) AS redeliveries
FROM k GROUP BY device_id
"""

CONTRACT_ROW_COUNT_SQL = """
SELECT count(*) AS rows, count(*) BETWEEN 8000 AND 9500 AS passed FROM readings
"""

CONTRACT_VALUES_SQL = """
SELECT count(*) FILTER (WHERE value IS NULL OR isnan(value) OR value < 0) AS bad,
       count(*) FILTER (WHERE value IS NULL OR isnan(value) OR value < 0) = 0 AS passed
FROM readings
"""

CONTRACT_ANOMALY_RATE_SQL = """
SELECT avg(is_anomaly::DOUBLE) AS rate,
       coalesce(avg(is_anomaly::DOUBLE) BETWEEN 0.004 AND 0.02, false) AS passed
FROM anomaly_labels
"""

CONTRACT_ORPHAN_LABELS_SQL = """
SELECT count(*) AS orphans, count(*) = 0 AS passed
FROM anomaly_labels l
WHERE l."timestamp" IS NULL
   OR NOT EXISTS (SELECT 1 FROM readings r WHERE r."timestamp" = l."timestamp")
"""

SCAN_READINGS_SQL = """
SELECT reading_id, "timestamp", device_id, sensor_type,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM readings
"""

SCAN_LABELS_SQL = """SELECT "timestamp", device_id, is_anomaly FROM anomaly_labels"""
