"""Interleaving sources so that every prefix of the corpus keeps the target weights.

Each source is cut into blocks, and each block gets one slot. If rows could be mixed like
fluids, every source would flow in proportion to its weight until it runs out, and the others
would go on in the same proportion. As in Pfair scheduling, a block may start in the slot in
which its part of that flow starts and must end by the slot in which it ends; of the blocks
that may start, the one with the earliest deadline goes first. At every slot each source then
is less than one block away from its target.
"""

from __future__ import annotations

import heapq
from array import array
from bisect import bisect_right
from itertools import accumulate
from math import ceil, floor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm.steps import ranked

#: Rows in a block, and blocks whose slots are looked up together.
BLOCK_ROWS, RUN = 16, 1024
#: Times this close to a whole slot count as whole, as sums of fractions are not exact.
_CLOSE = 1e-6


def flow(blocks: list[int], weights: list[float]):
    """The function that tells how many blocks have flowed in all when each source was due
    `time` times its weight, or all that it has."""
    ends = sorted((n / w, w) for n, w in zip(blocks, weights))
    times = [0.0, *(t for t, _ in ends)]
    rates = [*accumulate(w for _, w in reversed(ends))][::-1] + [0.0]
    sums = [*accumulate(((b - a) * r for a, b, r in zip(times, times[1:], rates)), initial=0.0)]

    def total(time: float) -> float:
        n = bisect_right(times, time) - 1
        return sums[n] + (time - times[n]) * rates[n]
    return total


def schedule(blocks: list[int], weights: list[float] | None = None) -> list[array]:
    """For each source the slots, in 0 to sum(blocks) - 1, that its blocks get.

    Weights are in proportion to the blocks by default. A source of weight 0 comes last.
    """
    weights = weights or blocks
    least = 1e-9 * max(weights, default=0)
    weights = [max(w, least) for w in weights]
    total, starts = flow(blocks, weights), [0.0] * len(blocks)
    slots, waiting, ready = [array("q") for _ in blocks], [], []

    def wait(n: int) -> None:
        if len(slots[n]) < blocks[n]:
            end = total((len(slots[n]) + 1) / weights[n])
            heapq.heappush(waiting, (floor(starts[n] + _CLOSE), ceil(end - _CLOSE), n))
            starts[n] = end

    for n in range(len(blocks)):
        wait(n)
    for slot in range(sum(blocks)):
        while waiting and (waiting[0][0] <= slot or not ready):
            _, deadline, n = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, n))
        _, n = heapq.heappop(ready)
        slots[n].append(slot)
        wait(n)
    return slots


def mix(docs: DataFrame, order: Column, weights: dict | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All rows and columns of `docs` with their block, its slot, and the place in mixed order.

    Args:
        docs: rows with source, among any columns. Rows without source form a source of their own.
        order: 64-bit hash by which a source's rows are taken; rows that share it must be alike.
        weights: target weight by source, any positive scale. By default a source's weight is
            the square root of its rows, which lifts small sources.
        block_rows: rows in a block; a source's last block may hold fewer.

    Returns:
        The columns of `docs`, with mix_block (within the source), mix_slot and mix_place, all
        bigint from 0; existing columns of those names are replaced. Order by mix_place to read the mixture; it skips numbers only after
        a source's last block.
    """
    counts = {r["source"]: r["count"] for r in docs.groupBy("source").count().collect()}
    sources = sorted(counts, key=lambda k: (k is not None, k))
    slots = schedule([-(-counts[k] // block_rows) for k in sources],
                     [counts[k] ** 0.5 if weights is None else weights[k] for k in sources])
    plan = docs.sparkSession.createDataFrame(
        [(k, n // RUN, own[n:n + RUN].tolist()) for k, own in zip(sources, slots) for n in range(0, len(own), RUN)],
        "source string, run long, slots array<long>")
    docs = docs.drop("mix_block", "mix_slot", "mix_place")
    block = F.floor(F.col("rank") / block_rows)
    slot = F.get("slots", (F.col("block") % RUN).cast("int"))
    return (ranked(docs.select(F.struct("*").alias("row"), F.col("source").alias("key"),
                               order.alias("order")), counts)
            .withColumn("block", block)
            .join(F.broadcast(plan), F.col("key").eqNullSafe(F.col("source"))
                  & (F.floor(F.col("block") / RUN) == F.col("run")))
            .select("row.*", F.col("block").alias("mix_block"), slot.alias("mix_slot"),
                    (slot * block_rows + F.col("rank") % block_rows).alias("mix_place")))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in a mixture of all sources."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("order"))
    return mix(rows, F.col("order")).drop("order")
