"""Scoring requests: decoding, validation, history features and replies.

Features of a request (device d, time t, value v) are computed against the stored history
of d as if the request were appended alone: requests never see each other. With H the
frame length:

* W = history values with time in (t - H, t], plus v; rolling_mean_1h = mean(W);
  rolling_std_1h = sample standard deviation of W, 0 when W is v alone;
* B = history values with time <= t, plus v; deviation_from_baseline = v - mean(B);
* rms_value = v. History at exactly t counts, later history never does; a device without
  history gives (v, v, 0, 0).

Readings are stored in blocks of one frame length with the totals of each block. A batch of
requests takes the blocks it needs once, whatever the number of requests in them: requests are
sorted in among the readings, and running aggregates give each its frame (see
:mod:`wearwatch.operators.frames`). Work grows with the readings of the blocks plus the
requests, never with their product, and history stored by day is pruned by the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.functions import requests as rq
from wearwatch.functions.scores import risk_score, verdict
from wearwatch.operators.features import ONE_HOUR_S, SECOND_US, baseline_distance
from wearwatch.operators.frames import BLOCK, Moments, block_start, moments_over, with_older_part


DAY_US = 86_400 * SECOND_US
REQUEST_FIELDS = ["device_id", "timestamp_text", "ts", "value"]


def decode_requests(requests: DataFrame) -> DataFrame:
    """Which required keys each payload has, and their raw JSON text."""
    m = rq.payload_map(F.col("payload"))
    return requests.select(
        "request_id",
        m.isNotNull().alias("valid_json"),
        *[rq.has_key(m, k).alias(f"has_{k}") for k in rq.REQUIRED_FIELDS],
        rq.raw_field(m, "device_id").alias("device_raw"),
        rq.raw_field(m, "timestamp").alias("timestamp_raw"),
        rq.raw_field(m, "value").alias("value_raw"))


def _checked(requests: DataFrame) -> DataFrame:
    """request_id, error and the decoded fields, which mean something only without an error."""
    m = rq.payload_map(F.col("payload"))
    zone = requests.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    decoded = requests.select(
        "request_id", m.alias("_m"),
        rq.raw_field(m, "device_id").alias("device_id"),
        rq.raw_field(m, "timestamp").alias("timestamp_text"),
        rq.raw_field(m, "value").alias("_value_text"))
    parsed = decoded.select(
        "request_id", "_m", "device_id", "timestamp_text",
        rq.parsed_timestamp(F.col("timestamp_text"), zone).alias("ts"),
        rq.parsed_value(F.col("_value_text")).alias("value"))
    error = rq.request_error(F.col("_m"), F.col("value"), F.col("ts"), F.col("device_id"))
    return parsed.select("request_id", error.alias("error"), *REQUEST_FIELDS)


def validate_requests(requests: DataFrame) -> DataFrame:
    """request_id, error and, for valid requests, device_id, timestamp_text, ts, value."""
    return _checked(requests).select(
        "request_id", "error",
        *[F.when(F.col("error").isNull(), F.col(c)).alias(c) for c in REQUEST_FIELDS])


def valid_requests(requests: DataFrame) -> DataFrame:
    """Only the requests that pass validation.

    Fields come straight from the payload: filters that Spark derives from joins on them then
    need not repeat the whole validation.
    """
    return _checked(requests).where(F.col("error").isNull()).drop("error")


def request_error_counts(requests: DataFrame) -> DataFrame:
    """Requests per error text; NULL error counts the valid ones."""
    return validate_requests(requests).groupBy("error").agg(F.count(F.lit(1)).alias("requests"))


def append_requests(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """History readings plus valid requests as vibration readings, requests tagged."""
    hist = readings.select(
        "reading_id", F.lit(None).cast("bigint").alias("request_id"), "device_id",
        "timestamp", "sensor_type", "value", F.lit(False).alias("is_request"))
    reqs = valid_requests(requests).select(
        F.lit(None).cast("bigint").alias("reading_id"), "request_id", "device_id",
        F.col("ts").alias("timestamp"), F.lit("vibration").alias("sensor_type"), "value",
        F.lit(True).alias("is_request"))
    return hist.unionByName(reqs)


class PreparedHistory:
    """History readings in blocks of one frame length, with the totals of each block.

    :meth:`write` stores both, the readings partitioned by UTC day, and :meth:`read` opens them
    so that each batch of requests reads only the days it needs.
    """

    def __init__(self, rows: DataFrame, totals: DataFrame, duration_s: int = ONE_HOUR_S):
        self.rows, self.totals = rows, totals
        self.frame_us = duration_s * SECOND_US

    @classmethod
    def of(cls, readings: DataFrame, duration_s: int = ONE_HOUR_S) -> "PreparedHistory":
        """Readings that have a time, a device and a value."""
        value = F.col("value").cast("double")
        time = F.unix_micros("timestamp")
        rows = (readings
                .where(F.col("timestamp").isNotNull() & F.col("device_id").isNotNull()
                       & value.isNotNull() & ~F.isnan(value))
                .select("device_id", time.alias("_t"), value.alias("value"),
                        block_start(time, duration_s * SECOND_US).alias("_home"))
                .withColumn("_day", _day(F.col("_home"))))
        totals = rows.groupBy("device_id", F.col("_home").alias("_block")).agg(
            F.sum("value").alias("_sum"), F.count("value").alias("_count"))
        return cls(rows, totals, duration_s)

    def write(self, path: str) -> None:
        """Store the rows partitioned by the UTC day in which their block begins, and the totals."""
        self.rows.write.mode("errorifexists").partitionBy("_day").parquet(f"{path}/rows")
        self.totals.write.mode("errorifexists").parquet(f"{path}/totals")

    @classmethod
    def read(cls, spark, path: str, duration_s: int = ONE_HOUR_S) -> "PreparedHistory":
        """Open a history stored with the same frame length."""
        return cls(spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/totals"),
                   duration_s)


def _day(block: Column) -> Column:
    return F.floor(block / F.lit(DAY_US)).cast("int")


def _totals_before(totals: DataFrame, blocks: DataFrame) -> DataFrame:
    """Sum and count of history before each of ``blocks`` (device_id, _block).

    The blocks asked for are sorted in before the history block of the same time, so a running
    sum gives their totals. The window holds a row per device and block, not one per reading.
    """
    asked = blocks.select(*BLOCK, F.lit(0.0).alias("_sum"), F.lit(0).cast("long").alias("_count"),
                          F.lit(True).alias("_asked"))
    upto = Window.partitionBy("device_id").orderBy("_block", F.desc("_asked")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (totals.withColumn("_asked", F.lit(False)).unionByName(asked)
            .select(*BLOCK, "_asked", F.sum("_sum").over(upto).alias("_sum_before"),
                    F.sum("_count").over(upto).alias("_count_before"))
            .where("_asked").drop("_asked"))


def request_features(valid: DataFrame, history: DataFrame | PreparedHistory,
                     duration_s: int = ONE_HOUR_S) -> DataFrame:
    """request_id, device_id and the four features of each valid request.

    ``valid`` has request_id, device_id, ts and value (see :func:`valid_requests`);
    ``history`` is a readings DataFrame or a :class:`PreparedHistory`.
    """
    prepared = (history if isinstance(history, PreparedHistory)
                else PreparedHistory.of(history, duration_s))
    frame = prepared.frame_us
    requests = (valid.select("request_id", "device_id", F.col("value").alias("rms_value"),
                             F.unix_micros("ts").alias("_t"))
                .withColumn("_block", block_start(F.col("_t"), frame))
                .withColumns({"_older": F.lit(False), "_request": F.lit(True)}))
    blocks = requests.select(*BLOCK).distinct()
    needed = (blocks.withColumn("_older", F.explode(F.array(F.lit(False), F.lit(True))))
              .withColumn("_home", F.when(F.col("_older"), F.col("_block") - frame)
                          .otherwise(F.col("_block")))
              .withColumn("_day", _day(F.col("_home"))))
    readings = (prepared.rows.join(needed, ["device_id", "_home", "_day"])
                .select(*BLOCK, "_t", "_older", "value", F.lit(False).alias("_request")))
    upto = Window.partitionBy(*BLOCK).orderBy("_t", "_request") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = with_older_part(readings.unionByName(requests, allowMissingColumns=True), frame)
    framed = (parts.select("*", *moments_over(F.col("value"), upto, "newer"),
                           F.sum("value").over(upto).alias("_sum"))
              .where("_request").join(_totals_before(prepared.totals, blocks), BLOCK))
    value = F.col("rms_value")
    own = Moments(F.lit(1), value, F.lit(0.0))
    seen = Moments.named("older").merge(Moments.named("newer")).merge(own)
    total = F.col("_sum_before") + F.coalesce("_sum", F.lit(0.0)) + value
    return framed.select(
        "request_id", "device_id", "rms_value", seen.average().alias("rolling_mean_1h"),
        F.coalesce(seen.deviation(), F.lit(0.0)).alias("rolling_std_1h"),
        baseline_distance(value, total, F.col("_count_before") + F.col("newer_n") + 1)
        .alias("deviation_from_baseline"))


def replies(validated: DataFrame, risks: DataFrame, model_version: str | None) -> DataFrame:
    """One reply per request: echo, rounded risk and verdict, or the error alone.

    ``validated`` is :func:`validate_requests` output; ``risks`` has request_id and risk.
    """
    joined = validated.join(risks, "request_id", "left")
    ok = F.col("error").isNull()
    version = model_version if model_version is not None else "unknown"
    return joined.select(
        "request_id",
        F.when(ok, F.col("device_id")).alias("device_id"),
        F.when(ok, F.col("timestamp_text")).alias("timestamp"),
        F.when(ok, risk_score(F.col("risk"))).alias("risk_score"),
        F.when(ok, verdict(F.col("risk"))).alias("verdict"),
        F.when(ok, F.lit(version)).alias("model_version"),
        "error")
