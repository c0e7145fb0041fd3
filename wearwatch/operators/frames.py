"""Sliding time frames in linear time.

Time is cut into blocks that divide the frame length H. A frame that ends at time t has three
parts: the block that holds t, up to t; the block that holds t - H, from there on; and the whole
blocks between them. The first two are running aggregates, over one block in time order and over
the other in reverse order. The third is merged from one aggregate for each block. So each row
goes into its own block and, as an older row, into the one H later, and no row looks at the whole
frame of another.

Rows need ``device_id``, ``_t`` (whole time units) and ``value`` (NULL when missing). Windows over
rows partition by device and block: a device that holds a third of all rows still puts only its
busiest block into one task, however dense its readings are.

Parts are merged by count, mean and sum of squared deviations, never by subtracting running
sums, so large values far from a frame cost it no precision.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

BLOCK = ["device_id", "_block"]
PACKED_LIST = "array<struct<n: bigint, mean: double, squares: double>>"


def block_start(time: Column, block: int) -> Column:
    """Start of the block of length ``block`` that holds ``time``."""
    return time - F.pmod(time, F.lit(block).cast("long"))


def into_blocks(rows: DataFrame, frame: int, block: int) -> DataFrame:
    """Each row in its own block and, marked ``_older``, in the one that begins a frame later."""
    own = block_start(F.col("_t"), block)
    return (rows.withColumn("_older", F.explode(F.array(F.lit(False), F.lit(True))))
            .withColumn("_block", F.when(F.col("_older"), own + frame).otherwise(own)))


@dataclass(frozen=True)
class Moments:
    """Count, mean and sum of squared deviations of a set of values; all 0 when it is empty."""

    n: Column
    mean: Column
    squares: Column

    @classmethod
    def named(cls, name: str) -> "Moments":
        """From the columns that :func:`moments_over` made."""
        n = F.col(f"{name}_n")
        return cls(n, F.coalesce(F.col(f"{name}_mean"), F.lit(0.0)),
                   F.coalesce(F.col(f"{name}_var"), F.lit(0.0)) * n)

    @classmethod
    def unpacked(cls, packed: Column) -> "Moments":
        """From a struct that :meth:`packed` made."""
        return cls(packed["n"], packed["mean"], packed["squares"])

    def packed(self) -> Column:
        return F.struct(self.n.alias("n"), self.mean.alias("mean"), self.squares.alias("squares"))

    def merge(self, other: "Moments") -> "Moments":
        """Of the union of two disjoint sets."""
        n = self.n + other.n
        some = F.nullif(n, F.lit(0))
        mean = F.coalesce((self.mean * self.n + other.mean * other.n) / some, F.lit(0.0))
        between = F.pow(self.mean - other.mean, 2) * self.n * other.n / some
        return Moments(n, mean, self.squares + other.squares + F.coalesce(between, F.lit(0.0)))

    def average(self) -> Column:
        """The mean; NULL for no values."""
        return F.when(self.n > 0, self.mean)

    def deviation(self) -> Column:
        """Sample standard deviation; NULL below two values, NaN with an infinite one."""
        return F.when(self.n > 1, F.sqrt(self.squares / F.nullif(self.n - 1, F.lit(0))))


def moments_over(value: Column, window: WindowSpec, name: str) -> list[Column]:
    return [F.count(value).over(window).alias(f"{name}_n"),
            F.avg(value).over(window).alias(f"{name}_mean"),
            F.var_pop(value).over(window).alias(f"{name}_var")]


def with_older_part(blocks: DataFrame, frame: int, closed: bool = False) -> DataFrame:
    """Add the moments ``older_*`` of each row's frame within its oldest block; drop older rows.

    A value exactly one frame old counts only if the frame is ``closed``.
    """
    place = F.when(F.col("_older"), F.col("_t")).otherwise(F.col("_t") - frame)
    first_at_ties = F.col("_older") if closed else ~F.col("_older")
    newest_first = Window.partitionBy(*BLOCK).orderBy(place.desc(), first_at_ties.desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.when(F.col("_older"), F.col("value"))
    return blocks.select("*", *moments_over(value, newest_first, "older")).where(~F.col("_older"))


def before_blocks(rows: DataFrame, frame: int, block: int, restart: int | None = None) -> DataFrame:
    """Per device and block: what its rows need to know of earlier blocks.

    Sum and count of the device's values in all of them, and in ``_between`` the moments of the
    whole blocks that lie within the frame of every row of the block. With ``restart``, a
    multiple of ``block``, sum and count begin anew at each multiple of it.
    """
    value = F.col("value")
    own = Moments(F.count(value), F.coalesce(F.avg(value), F.lit(0.0)),
                  F.coalesce(F.var_pop(value) * F.count(value), F.lit(0.0)))
    per_block = (rows.groupBy("device_id", block_start(F.col("_t"), block).alias("_block"))
                 .agg(F.sum(value).alias("_sum"), F.count(value).alias("_count"), own.packed().alias("_own")))
    span = [block_start(F.col("_block"), restart)] if restart else []
    before = Window.partitionBy("device_id", *span).orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    between = Window.partitionBy("device_id").orderBy("_block").rangeBetween(block - frame, -block)
    blocks = F.collect_list("_own").over(between) if frame > block else F.array().cast(PACKED_LIST)
    merged = F.aggregate(blocks, Moments(F.lit(0).cast("long"), F.lit(0.0), F.lit(0.0)).packed(),
                         lambda a, b: Moments.unpacked(a).merge(Moments.unpacked(b)).packed())
    return per_block.select(
        *BLOCK, F.coalesce(F.sum("_sum").over(before), F.lit(0.0)).alias("_sum_before"),
        F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_count_before"), merged.alias("_between"))
