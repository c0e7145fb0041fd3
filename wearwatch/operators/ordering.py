"""Exact positions under a total order, without gathering rows into one task.

``row_number()`` over an unpartitioned window, or over a window partitioned by a hot key,
runs in a single task. Ranking the riskiest tenth of a very large holdout, or numbering
the readings of a bearing that holds a large share of all rows, needs the same exact
answer at scale. The approach here:

1. Sort by (group, order keys). Spark range-partitions the sort on sampled boundaries of
   the whole key, so a hot group or a tied score spreads over many partitions as long as
   the tie-break columns vary.
2. Tag every row with its partition and its offset inside the partition, and write the
   tagged rows once as a table in the shared checkpoint folder, so that the tags are fixed
   even if a task is retried elsewhere and the sort is not computed twice.
3. Count rows per partition (a table with one row per partition, so it is small by
   construction and safe to broadcast) and turn the counts into running offsets.
4. Global position = partition offset + offset inside the partition + 1. If there are groups, the
   first global position of each (one row per group) turns this into a position inside the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.session import scratch_path

_ROW_BITS = 33  # monotonically_increasing_id keeps the row offset in its low 33 bits


def exact_positions(df: DataFrame, order: list[Column], group_cols: list[str] | None = None,
                    position_col: str = "position", group_size_col: str | None = None
                    ) -> DataFrame:
    """Add a 1-based ``position_col`` to every row under ``order``, inside ``group_cols``.

    ``order`` must make the order total for rows that differ (include tie-break columns);
    rows equal on every order key and group column get consecutive positions in an
    arbitrary order, which only matters if they differ elsewhere. When ``group_size_col``
    is given the group's row count is added as well. Writes under the checkpoint folder.
    """
    spark = df.sparkSession
    groups = list(group_cols or [])
    sort_keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    tagged = (df.orderBy(*sort_keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)))
    path = scratch_path(spark, "positions")
    tagged.write.parquet(path)
    tagged = spark.read.parquet(path)

    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a window without partitioning is fine on a table this small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_cnt").over(Window.partitionBy()).alias("_size"))
    ranked = (tagged.join(F.broadcast(offsets), "_part")
              .withColumn("_global", F.col("_offset") + F.col("_row") + 1)
              .drop("_part", "_row", "_offset"))
    if not groups:
        ranked = ranked.withColumnRenamed("_global", position_col)
        return ranked.withColumnRenamed("_size", group_size_col) if group_size_col else ranked.drop("_size")
    ranked = ranked.drop("_size")
    starts = ranked.groupBy(*groups).agg(F.min("_global").alias("_first"),
                                         F.count(F.lit(1)).alias("_size"))
    cond = [ranked[g].eqNullSafe(starts[g]) for g in groups]
    joined = ranked.join(starts, cond, "inner")
    for g in groups:
        joined = joined.drop(starts[g])
    joined = joined.withColumn(position_col, F.col("_global") - F.col("_first") + 1)
    if group_size_col:
        joined = joined.withColumnRenamed("_size", group_size_col)
    else:
        joined = joined.drop("_size")
    return joined.drop("_global", "_first")
