"""Point-in-time vibration features per bearing.

Two definitions exist and both are built here:

causal (used to train and score)
    The frame of a reading at time t holds its device's readings with time in (t - 1h, t]
    that come at or before it in (timestamp, reading_id) order, so a reading exactly one
    hour old is excluded and later readings at the same time are not seen. The standard
    deviation is 0 when fewer than two values remain or it is not a number. The baseline
    distance is the value minus the running mean up to and including the reading.

closed (the declared feature set that is stored offline)
    Times are cut to whole epoch seconds s; the frame holds readings with
    s - 3600 <= s' <= s, later readings within the same second included. The standard
    deviation is NULL below two values. The baseline is the mean of every value with
    s' <= s.

Missing values (NULL or NaN) are skipped by every aggregate; all sensor types of a device
are pooled and device ids are compared as exact text.

Scale: frames come from :mod:`wearwatch.operators.frames`. One shuffle by device and block serves
all windows, and the work grows with the number of readings. A very dense hour of one device is
spread over its blocks. The running baseline of a block starts from the totals of those before,
which a small aggregate holds.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.operators.frames import (BLOCK, Moments, before_blocks, into_blocks, moments_over,
                                        with_older_part)
from wearwatch.sources.tables import nan_to_null

FEATURE_COLUMNS = ["rms_value", "rolling_mean_1h", "rolling_std_1h", "deviation_from_baseline"]
KEY_COLUMNS = ["reading_id", "device_id", "timestamp"]

SECOND_US = 1_000_000
ONE_HOUR_S = 3600
#: Blocks that a frame is cut into, if its length allows. More of them spread a dense hour over more
#: tasks, and cost some time where readings are minutes apart.
BLOCKS_PER_FRAME = 4


def _timed_rows(readings: DataFrame, time: Column) -> DataFrame:
    """Readings with a timestamp and a device; others belong to no series and get no features."""
    return (readings.where(F.col("timestamp").isNotNull() & F.col("device_id").isNotNull())
            .select(*KEY_COLUMNS, nan_to_null(F.col("value").cast("double")).alias("value"),
                    time.alias("_t")))


def _framed(rows: DataFrame, frame: int, upto: Window, closed: bool, blocks: int,
            restart: int | None = None) -> DataFrame:
    """Rows with all parts of their frames and the running total and count of their device."""
    block = frame // gcd(frame, blocks)
    parts = with_older_part(into_blocks(rows, frame, block), frame, closed)
    running = parts.select("*", *moments_over(F.col("value"), upto, "newer"),
                           F.sum("value").over(upto).alias("_sum"))
    return (running.join(before_blocks(rows, frame, block, restart), BLOCK)
            .withColumn("running_sum", F.col("_sum_before") + F.coalesce("_sum", F.lit(0.0)))
            .withColumn("running_count", F.col("_count_before") + F.col("newer_n")))


def _whole_frame() -> Moments:
    return Moments.unpacked(F.col("_between")).merge(Moments.named("older")).merge(Moments.named("newer"))


def baseline_distance(value: Column, total: Column, count: Column) -> Column:
    """Distance of a value from the mean of ``count`` values that add up to ``total``."""
    return value - total / F.nullif(count, F.lit(0))


def causal_frames(readings: DataFrame, duration_s: int = ONE_HOUR_S,
                  restart_s: int | None = None, blocks: int = BLOCKS_PER_FRAME) -> DataFrame:
    """Causal features with the running sum and count in place of the baseline distance.

    Columns: reading_id, device_id, timestamp, rms_value, rolling_mean_1h, rolling_std_1h,
    running_sum, running_count. With ``restart_s`` the running columns begin anew at each
    multiple of it (days, for the feature store).
    """
    upto = Window.partitionBy(*BLOCK).orderBy("_t", "reading_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    data = _framed(_timed_rows(readings, F.unix_micros("timestamp")), duration_s * SECOND_US, upto,
                   closed=False, blocks=blocks, restart=restart_s * SECOND_US if restart_s else None)
    frame = _whole_frame()
    return data.select(
        *KEY_COLUMNS, F.col("value").alias("rms_value"), frame.average().alias("rolling_mean_1h"),
        F.coalesce(F.nanvl(frame.deviation(), F.lit(0.0)), F.lit(0.0)).alias("rolling_std_1h"),
        "running_sum", "running_count")


def causal_features(readings: DataFrame, duration_s: int = ONE_HOUR_S,
                    blocks: int = BLOCKS_PER_FRAME) -> DataFrame:
    """The training and scoring feature set: one row per reading with a timestamp.

    Columns: reading_id, device_id, timestamp, rms_value, rolling_mean_1h, rolling_std_1h,
    deviation_from_baseline. See the module notes for the frame definition.
    """
    distance = baseline_distance(F.col("rms_value"), F.col("running_sum"), F.col("running_count"))
    return causal_frames(readings, duration_s, blocks=blocks).select(
        *KEY_COLUMNS, *FEATURE_COLUMNS[:3], distance.alias("deviation_from_baseline"))


def closed_features(readings: DataFrame, duration_s: int = ONE_HOUR_S,
                    blocks: int = BLOCKS_PER_FRAME) -> DataFrame:
    """The declared feature set on closed whole-second frames; same columns as causal."""
    upto = Window.partitionBy(*BLOCK).orderBy("_t") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    data = _framed(_timed_rows(readings, F.unix_seconds("timestamp")), duration_s, upto, closed=True, blocks=blocks)
    frame = _whole_frame()
    return data.select(
        *KEY_COLUMNS, F.col("value").alias("rms_value"), frame.average().alias("rolling_mean_1h"),
        frame.deviation().alias("rolling_std_1h"),
        baseline_distance(F.col("value"), F.col("running_sum"), F.col("running_count"))
        .alias("deviation_from_baseline"))


def vibration_features(readings: DataFrame, mode: str = "causal", duration_s: int = ONE_HOUR_S
                       ) -> DataFrame:
    """Dispatch to the causal or closed definition."""
    if mode == "causal":
        return causal_features(readings, duration_s)
    if mode == "closed":
        return closed_features(readings, duration_s)
    raise ValueError(f"unknown feature mode: {mode}")
