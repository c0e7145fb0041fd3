"""Hard negatives for contrastive training, scored exactly by the method of Four Russians.

A hard negative looks like an anchor's positive but carries another label. Scores are inner
products of integer vectors. The components of an anchor are taken in groups of eight, and the
sums of all 256 subsets of each group are worked out once. A candidate's components are kept as
bit planes: one byte holds one bit of eight components, and that byte is the index of the subset
sum that this bit adds. So a score is a sum of looked-up numbers, shifted by the place of the bit.

Anchors are taken in blocks of a fixed size, and every task scores the candidates it holds against
the whole block. Candidates are never copied or shuffled; a task passes on only the few best
matches of each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm.steps import in_slices, saved
from wearwatch.session import scratch_path

#: Components are floor(SCALE * x).
SCALE = 256
#: Bytes of anchors that are sent to all tasks at once.
BLOCK_BYTES = 16 << 20
#: Anchors and candidates that are scored together, so that sums stay in the processor's cache.
ANCHOR_TILE, CANDIDATE_TILE = 256, 1024
_PACKED = "vec_id long, label long, asks boolean, dims int, planes binary"
_FOUND = "anchor long, nth int, vec_id long, score long"
_NOTHING = np.iinfo(np.int64).min


def bit_planes(numbers: np.ndarray, bits: int) -> np.ndarray:
    """(row, bit, group): bytes that hold one bit of eight components; the last bit is the sign."""
    planes = (numbers[:, None, :] >> np.arange(bits)[:, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integers that `bit_planes` packed, with zeros up to a multiple of eight components."""
    bits = np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64)
    worth = np.left_shift(1, np.arange(planes.shape[1]), dtype=np.int64)
    worth[-1] *= -1
    return np.einsum("rbc,b->rc", bits, worth)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(group, subset, anchor): the sum of each subset of eight components."""
    parts = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(parts), 256, len(anchors)), anchors.dtype)
    for n in range(8):
        sums[:, 1 << n:2 << n] = sums[:, :1 << n] + parts[:, n:n + 1]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(candidate, anchor): exact inner products, as long as they fit the type of `sums`."""
    total = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    looked_up = np.empty_like(total)
    for bit in reversed(range(planes.shape[1])):
        total <<= 1
        for group, subsets in enumerate(sums):
            np.take(subsets, planes[:, bit, group], axis=0, out=looked_up, mode="clip")
            if bit == planes.shape[1] - 1:
                total -= looked_up
            else:
                total += looked_up
    return total


@dataclass
class Anchors:
    """A block of anchors, and for each the ranges of scores that are searched."""

    at: np.ndarray
    vec_id: np.ndarray
    label: np.ndarray
    dims: np.ndarray
    numbers: np.ndarray
    low: np.ndarray
    high: np.ndarray


def best_matches(anchors: Anchors, bits: int, same_label: bool, count: int
                 ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that finds the `count` highest scores of each anchor in each of its ranges.

    Only candidates of the same vector length take part, with the same label or with another.
    """
    most = int(np.abs(anchors.numbers).sum(axis=1).max(initial=0)) << bits
    numbers = anchors.numbers.astype(np.int32 if most < 1 << 31 else np.int64)
    ranges = anchors.low.shape[1]

    def improve(tile: slice, nth: int, found: np.ndarray, open_: np.ndarray, at: np.ndarray, ids: np.ndarray,
                best: np.ndarray, best_id: np.ndarray) -> None:
        """Take better candidates of one tile into the best scores of range `nth`."""
        least, last = best[tile, nth, -1], best_id[tile, nth, -1]
        span = np.iinfo(found.dtype)
        low, high = (np.clip(x, span.min, span.max).astype(found.dtype)
                     for x in (np.maximum(least, anchors.low[tile, nth]), anchors.high[tile, nth]))
        c, a = np.nonzero(open_ & (found >= low) & (found <= high))
        score = found[c, a].astype(np.int64)
        keep = ((score > least[a]) | (ids[c] < last[a])) & (at[c] != anchors.at[tile][a])
        c, a, score = c[keep], a[keep], score[keep]
        if not len(c):
            return
        rows = np.unique(a)
        a = np.concatenate([a, np.repeat(rows, count)])
        score = np.concatenate([score, best[tile, nth][rows].ravel()])
        own = np.concatenate([ids[c], best_id[tile, nth][rows].ravel()])
        order = np.lexsort((own, ~score, a))
        a, score, own = a[order], score[order], own[order]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        top = place < count
        best[tile, nth][a[top], place[top]] = score[top]
        best_id[tile, nth][a[top], place[top]] = own[top]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = (len(anchors.at), ranges, count)
        best, best_id = np.full(shape, _NOTHING), np.full(shape, np.iinfo(np.int64).max)
        tiles = [slice(n, n + ANCHOR_TILE) for n in range(0, len(anchors.at), ANCHOR_TILE)]
        for batch in in_slices(batches, CANDIDATE_TILE * 8):
            at, ids, label, dims = (batch[c].to_numpy() for c in ("at", "vec_id", "label", "dims"))
            planes = np.frombuffer(b"".join(batch["planes"].to_pylist()), np.uint8).reshape(len(batch), bits, -1)
            for tile in tiles:
                sums = subset_sums(numbers[tile])
                for n in range(0, len(batch), CANDIDATE_TILE):
                    part = slice(n, n + CANDIDATE_TILE)
                    open_ = (label[part, None] == anchors.label[tile]) == same_label
                    open_ &= dims[part, None] == anchors.dims[tile]
                    found = scores(sums, planes[part])
                    for nth in range(ranges):
                        improve(tile, nth, found, open_, at[part], ids[part], best, best_id)
        anchor, nth, _ = some = np.nonzero(best != _NOTHING)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(nth.astype(np.int32)), pa.array(best_id[some]), pa.array(best[some])],
            ["anchor", "nth", "vec_id", "score"])
    return search


def _packed(vectors: DataFrame, is_anchor: Column) -> tuple[DataFrame, int, int, int]:
    """Usable vectors as bit planes, with the number of bits, of bytes per plane, and of anchors."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(finite)
              .select("vec_id", F.col("label").cast("long").alias("label"),
                      F.coalesce(is_anchor, F.lit(False)).alias("asks"), "embedding"))
    widest = F.max(F.array_max(F.transform("embedding", F.abs)).cast("double"))
    found = usable.agg(F.max(F.size("embedding")).alias("dims"), widest.alias("most"), F.count_if("asks").alias("asks")).first()
    most = (found["most"] or 0.0) * SCALE + 1
    if most >= 1 << 62:
        raise ValueError(f"components up to {found['most']} are too large for exact integer scores")
    bits, width = int(most).bit_length() + 1, -(-(found["dims"] or 1) // 8)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, CANDIDATE_TILE):
            lists = batch["embedding"]
            dims = np.diff(lists.offsets.to_numpy())
            numbers = np.zeros((len(batch), width * 8), np.int64)
            numbers[np.arange(width * 8) < dims[:, None]] = np.floor(lists.flatten().to_numpy().astype(np.float64) * SCALE)
            planes = [row.tobytes() for row in bit_planes(numbers, bits)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["asks"], pa.array(dims.astype(np.int32)), pa.array(planes, pa.binary())],
                ["vec_id", "label", "asks", "dims", "planes"])

    packed = saved(usable.mapInArrow(pack, _PACKED)).withColumn("at", F.monotonically_increasing_id())
    return packed, bits, width, found["asks"]


def _highest(found: DataFrame, count: int) -> DataFrame:
    """The best of what all tasks found, ranked from 1."""
    order = "row_number() over (partition by anchor, nth order by score desc, vec_id)"
    return found.withColumn("rank", F.expr(order)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
         least: int = 50, most: int = 95) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Args:
        vectors: rows with vec_id (bigint), label (integer) and embedding (array of float or double).
        is_anchor: which rows are anchors.
        positives: an anchor's best other rows of the same label that are used.
        negatives: rows of another label for each positive, best first.
        least, most: their scores in percent of the positive's.

    Returns:
        anchor_id, positive_id, rank from 1, negative_id, positive_score and negative_score; ties go
        to the smaller vec_id. A row takes no part if its id, label or vector is null, the vector is
        empty, or a component is null, NaN or infinite. Vectors of other lengths are not compared. Of
        rows that repeat an id each is a candidate of its own, and an anchor only leaves out itself.
        An anchor without positives, or a positive without negatives in range, has no rows.

    Raises:
        ValueError: a component is too large for 64-bit integers.
    """
    spark = vectors.sparkSession
    packed, bits, width, asking = _packed(vectors, is_anchor)
    blocks = asking * width * 8 * 8 // BLOCK_BYTES + 1
    path = scratch_path(spark, "hard-negatives")
    for block in range(blocks):
        own = packed.where("asks").where(F.pmod(F.xxhash64("at"), F.lit(blocks)) == block).toArrow()
        planes = np.frombuffer(b"".join(own["planes"].to_pylist()), np.uint8).reshape(len(own), bits, width)
        limits = np.iinfo(np.int64)
        anchors = Anchors(*(own[c].to_numpy() for c in ("at", "vec_id", "label", "dims")), from_planes(planes),
                          np.full((len(own), 1), limits.min), np.full((len(own), 1), limits.max))
        found = _highest(packed.mapInArrow(best_matches(anchors, bits, True, positives), _FOUND), positives).toArrow()
        at, nth = found["anchor"].to_numpy(), found["rank"].to_numpy() - 1
        score = np.full((len(own), positives), -1)
        score[at, nth] = found["score"].to_numpy()
        # Below zero no score lies in the range; low above high leaves it empty.
        anchors.low = np.where(score >= 0, -(-score * least // 100), 1)
        anchors.high = np.where(score >= 0, score * most // 100, 0)
        pairs = spark.createDataFrame(pa.table({
            "anchor": found["anchor"], "nth": pa.array(nth.astype(np.int32)), "anchor_id": pa.array(anchors.vec_id[at]),
            "positive_id": found["vec_id"], "positive_score": found["score"]}))
        (_highest(packed.mapInArrow(best_matches(anchors, bits, False, negatives), _FOUND), negatives)
         .withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
         .join(F.broadcast(pairs), ["anchor", "nth"])
         .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
         .write.mode("append").parquet(path))
    return spark.read.parquet(path)
