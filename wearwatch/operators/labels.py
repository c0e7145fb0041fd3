"""Labels, entity splits and the holdout set.

Labels are joined on equal (timestamp, device_id); a reading without a label counts as
normal, a reading labelled twice appears twice, and labels that match no reading are
dropped. Splits are by whole bearing: position-4 bearings are held out for evaluation and
positions 1-3 train, so no bearing contributes to both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wearwatch.operators.features import FEATURE_COLUMNS, causal_features

HOLDOUT_POSITIONS = (4,)
TRAIN_POSITIONS = (1, 2, 3)


def _catalog(devices: DataFrame) -> DataFrame:
    """Device catalog keyed by device_id."""
    return devices.select("device_id", "position").where(F.col("device_id").isNotNull())


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join labels on (timestamp, device_id); ``label`` = is_anomaly, else 0."""
    lab = labels.select("timestamp", "device_id", F.col("is_anomaly"))
    joined = features.join(lab, ["timestamp", "device_id"], "left")
    return joined.withColumn("label", F.coalesce(F.col("is_anomaly"), F.lit(0)).cast("int")) \
        .drop("is_anomaly")


def labelled_features(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Causal features with labels attached, in the documented column order."""
    feats = causal_features(readings)
    return attach_labels(feats, labels).select(
        "reading_id", "device_id", "timestamp", *FEATURE_COLUMNS, "label")


def entity_split(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """reading_id, device_id, split ('train' or 'test') for readings of catalogued devices."""
    cat = _catalog(devices)
    split = (F.when(F.col("position").isin(*HOLDOUT_POSITIONS), F.lit("test"))
             .when(F.col("position").isin(*TRAIN_POSITIONS), F.lit("train")))
    return (readings.select("reading_id", "device_id")
            .join(cat, "device_id", "inner")
            .select("reading_id", "device_id", split.alias("split"))
            .where(F.col("split").isNotNull()))


def restrict_to_positions(df: DataFrame, devices: DataFrame, positions) -> DataFrame:
    """Rows of ``df`` whose device sits at one of ``positions`` in the catalog."""
    cat = _catalog(devices).where(F.col("position").isin(*positions)).select("device_id")
    return df.join(cat, "device_id", "left_semi").select(*df.columns)


def holdout_set(readings: DataFrame, labels: DataFrame, devices: DataFrame) -> DataFrame:
    """Labelled causal features of the held-out bearings.

    Every feature window is partitioned by device, so a device's features depend only on
    its own readings. The readings are therefore restricted to held-out devices first and
    each of them still contributes its whole history: the features equal those computed
    over all readings, at a fraction of the work.
    """
    return devices_set(readings, labels, devices, HOLDOUT_POSITIONS)


def training_set(readings: DataFrame, labels: DataFrame, devices: DataFrame) -> DataFrame:
    """Labelled causal features of the training bearings (see :func:`holdout_set`)."""
    return devices_set(readings, labels, devices, TRAIN_POSITIONS)


def devices_set(readings: DataFrame, labels: DataFrame, devices: DataFrame, positions) -> DataFrame:
    """Labelled causal features of the devices mounted at ``positions``."""
    mine = restrict_to_positions(readings, devices, positions)
    return labelled_features(mine, labels)


def anomaly_count(holdout: DataFrame) -> DataFrame:
    """rows and test_anomaly_count (label sum) of a holdout; one row."""
    return holdout.agg(F.count(F.lit(1)).alias("rows"),
                       F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("test_anomaly_count"))


def _side_by_side(readings: DataFrame, labels: DataFrame) -> GroupedData:
    """Readings and labels as rows of one table, grouped by (timestamp, device_id).

    ``reading`` is 1 for a reading and 0 for a label. Grouping both at once needs one hash table
    for each task, where a join of two aggregates would hold and sort each of them.
    """
    missing = (F.col("value").isNull() | F.isnan("value")).cast("int")
    rows = readings.select("timestamp", "device_id", F.lit(1).alias("reading"), missing.alias("missing"),
                           F.lit(None).cast("int").alias("is_anomaly"))
    return rows.union(labels.select("timestamp", "device_id", F.lit(0), F.lit(0), F.col("is_anomaly").cast("int"))) \
        .groupBy("timestamp", "device_id")


def _whole_key() -> Column:
    """Whether a key can match at all: SQL never matches keys with a NULL part."""
    return F.col("timestamp").isNotNull() & F.col("device_id").isNotNull()


def label_match_audit(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """How readings and labels match on exact (timestamp, device_id); one row.

    Both sides are counted by key, so rows never multiply even when keys repeat on both.
    Keys with a NULL part never match (SQL equality) but still count towards the totals.
    """
    label = F.col("reading") == 0
    keys = _side_by_side(readings, labels).agg(
        F.sum("reading").alias("r_n"), F.count(F.when(label, 1)).alias("l_n"),
        F.count(F.when(label & F.col("is_anomaly").isNull(), 1)).alias("l_null"),
        F.max(F.when(F.col("is_anomaly") == 0, 1).otherwise(0)).alias("has0"),
        F.max(F.when(F.col("is_anomaly") == 1, 1).otherwise(0)).alias("has1"))
    both = _whole_key() & (F.col("r_n") > 0) & (F.col("l_n") > 0)

    def total(col) -> Column:
        return F.coalesce(F.sum(col), F.lit(0)).cast("long")

    return keys.agg(
        total(F.col("r_n")).alias("readings_total"),
        total(F.when(~both, F.col("r_n"))).alias("unlabelled"),
        total(F.when(both & (F.col("l_n") >= 2), F.col("r_n"))).alias("multi_labelled"),
        total(F.when(both & (F.col("has0") == 1) & (F.col("has1") == 1), F.col("r_n")))
        .alias("conflicting"),
        total(F.col("l_n")).alias("labels_total"),
        total(F.when(~both, F.col("l_n"))).alias("unmatched_labels"),
        total(F.col("l_null")).alias("null_labels"))


def dataset_profile(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Per device: readings, time span, missing values and labelled anomalies.

    Anomalies are those of the label-joined rows: a key's label sum counts for each of its readings.
    """
    keys = _side_by_side(readings, labels).agg(
        F.sum("reading").alias("_rn"), F.sum("missing").alias("_missing"), F.sum("is_anomaly").alias("_lsum"))
    time = F.when(F.col("_rn") > 0, F.col("timestamp"))
    return keys.groupBy("device_id").agg(
        F.sum("_rn").alias("readings"), F.min(time).alias("first_ts"), F.max(time).alias("last_ts"),
        F.sum("_missing").alias("missing_values"),
        F.coalesce(F.sum(F.when(_whole_key(), F.col("_rn") * F.col("_lsum"))), F.lit(0)).alias("anomalies")) \
        .where("readings > 0")
