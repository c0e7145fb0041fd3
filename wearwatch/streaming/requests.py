"""Score requests continuously as they arrive.

Requests are read with Structured Streaming from a folder of Parquet files. Each
micro-batch is scored by a batch function (stand-in or model) against a fixed history and
a pinned model, both prepared once per run, and written to its own ``batch_id=N`` folder
with overwrite, so a micro-batch that is re-run after a failure replaces its own output
instead of adding to it. The checkpoint records which files were consumed; a restarted
query resumes after the last committed batch. Requests are independent of each other, so
no state or watermark is needed and batch boundaries do not change any reply.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wearwatch.sources.tables import REQUESTS_SCHEMA

REPLY_COLUMNS = ["request_id", "device_id", "timestamp", "risk_score", "verdict",
                 "model_version", "error"]


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1
                   ) -> DataFrame:
    """Requests as a stream of Parquet files under ``source``."""
    schema = ", ".join(f"{c} {t}" for c, t in REQUESTS_SCHEMA.items())
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source))


def start_reply_stream(requests: DataFrame, score: Callable[[DataFrame], DataFrame],
                       output: str, checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start writing ``score(batch)`` for every micro-batch under ``output``.

    ``score`` maps a batch of requests to replies (see :data:`REPLY_COLUMNS`).
    """
    out = output.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        score(batch).select(*REPLY_COLUMNS).write.mode("overwrite") \
            .parquet(f"{out}/batch_id={batch_id}")

    writer = (requests.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_replies(spark: SparkSession, output: str) -> DataFrame:
    """All replies written so far, one row per request."""
    return spark.read.parquet(output).select(*REPLY_COLUMNS)
