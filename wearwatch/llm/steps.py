"""Building blocks that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.session import require_checkpoint_dir, scratch_path


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each action in this block as soon as the action ends.

    Otherwise they stay until the driver collects garbage. Where rows are saved step by step, the files of all
    steps add up, though none is read again.
    """
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Spark removes the files when the DataFrame is no longer used, if
    `spark.cleaner.referenceTracking.cleanCheckpoints` is on.
    """
    require_checkpoint_dir(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The same rows as a table below the shared checkpoint folder.

    Spark knows its true size, so it can send a small one to all tasks instead of shuffling what it is joined to.
    """
    path = scratch_path(df.sparkSession, "rows")
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_files(docs: DataFrame) -> DataFrame:
    """Each row as `row`, with the `file` that holds it and its number `at` in there.

    Ordered by both, files that Spark wrote have the order of the table that it wrote.
    """
    try:
        return docs.select(F.struct("*").alias("row"), F.col("_metadata.file_path").alias("file"),
                           F.col("_metadata.row_index").alias("at"))
    except AnalysisException:
        return in_files(stored(docs))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work that needs much memory for each row."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of a graph given by its edges, two columns of one orderable type.

    Returns (id, root) for every node but the roots, where root is the smallest id of the
    component. Alternates large-star and small-star steps, so a node with very many
    neighbours costs a splittable join rather than one long task.
    """
    a, b = edges.columns
    edges = saved(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .where("a > b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b > m").select(F.col("b").alias("a"), "m")
                 .union(least))
        edges = saved(small.toDF("a", "b").distinct())


#: Lots that rows are counted in when ranked, and rows in a lot at most.
LOTS, LOT_ROWS = 1024, 500_000


def ranked(rows: DataFrame, counts: dict) -> DataFrame:
    """Add `rank`, counting the rows of each `key` from 0 without gaps, ordered by `order`.

    `order` is a 64-bit hash; rows that share it must be alike. `counts` holds the rows of
    each key. A key may hold a large share of all rows: they are dealt into lots of about
    equal size, which are counted apart, and each lot starts where the one before it ends.
    What is broadcast has a row for each lot.
    """
    size = max(1, min(sum(counts.values()) // LOTS, LOT_ROWS))
    of, order = rows.schema["key"].dataType.simpleString(), F.col("order")
    lots = rows.sparkSession.createDataFrame([(k, n // size + 1) for k, n in counts.items()], f"of {of}, lots long")
    dealt = (rows.join(F.broadcast(lots), F.col("key").eqNullSafe(F.col("of")))
             .withColumn("lot", F.pmod(F.shiftright(order, 7), "lots")).drop("of", "lots"))
    starts = (dealt.groupBy(F.col("key").alias("of"), F.col("lot").alias("nth")).agg(F.count("*").alias("size"))
              .withColumn("start", F.expr("sum(size) over (partition by of order by nth) - size")).drop("size"))
    return (dealt.withColumn("rank", F.expr("row_number() over (partition by key, lot order by order)"))
            .join(F.broadcast(starts), F.col("key").eqNullSafe(F.col("of")) & (F.col("lot") == F.col("nth")))
            .withColumn("rank", F.col("rank") + F.col("start") - 1).drop("lot", "of", "nth", "start"))
