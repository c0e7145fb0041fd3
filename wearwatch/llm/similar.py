"""Exact Jaccard join of word-shingle sets with a token-group matrix.

Documents that link are found in four steps:

1. Each distinct shingle set gives keys of which any two sets that link share one
   (`shingles.part_keys`). Sets that share keys, directly or through others, form a family.
2. Each family is cut into cells of bounded size; a large one into blocks and their pairs.
3. In a cell, similar sets are put into groups. The matrix records which shingles occur in
   each group. A set's overlap with a group's union bounds its overlap with every member, so
   only groups that reach the threshold are opened, and their members compared exactly.
4. The links of all cells are joined into components.

A pair that is already connected within its cell is not compared again, so a group of
thousands of near copies yields a tree of links, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wearwatch.llm.shingles import part_keys, shingle_set
from wearwatch.llm.steps import connected, in_slices, saved

#: Shingles (and a fixed share for each document) that one cell holds at least before a
#: family is cut, and at most in a block of a very large family.
CELL_SHINGLES, BLOCK_SHINGLES = 100_000, 2_000_000
GROUP = 64
_SKETCH_BITS, _ROW_BITS = 1024, 22


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the parity of its shingles by hash slot; sets differ in at least as many
    shingles as their sketches do in bits."""
    out = np.empty((len(sets), _SKETCH_BITS // 64), np.uint64)
    for first in range(0, len(sets), 1024):
        part = sets[first:first + 1024]
        slot = np.concatenate([(s >> np.uint64(23)) % np.uint64(_SKETCH_BITS) for s in part]).astype(np.int64)
        slot += np.repeat(np.arange(len(part)) * _SKETCH_BITS, [len(s) for s in part])
        odd = np.bincount(slot, minlength=len(part) * _SKETCH_BITS) % 2 == 1
        out[first:first + 1024] = np.packbits(odd.reshape(len(part), -1), axis=1).view(np.uint64)
    return out


def link(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of positions that join the linking sets of a cell into trees.

    Two sets link when 100 * intersection >= percent * union. With `side`, only sets of
    different sides are compared. Sets must be sorted, distinct and not empty.
    """
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    # Rows of the matrix are hash slots. Shingles that share one only raise the bound.
    token = np.concatenate([s >> np.uint64(64 - _ROW_BITS) for s in sets], dtype=np.int32, casting="unsafe")
    sketch = _sketches(sets)
    label = np.arange(len(sets))
    side = None if side is None else side[order]
    found = []
    for first in range(0, len(sets), GROUP):
        last = min(len(sets), first + GROUP)
        column = np.zeros(1 << _ROW_BITS, bool)
        column[token[starts[first]:starts[last]]] = True
        overlap = np.add.reduceat(column[token[starts[first]:]], starts[first:-1] - starts[first], dtype=np.int64)
        opened = first + np.flatnonzero(100 * overlap >= percent * sizes[first:])
        for x in opened:
            y = np.arange(first, min(x, last))
            least, most = np.minimum(sizes[y], sizes[x]), np.maximum(sizes[y], sizes[x])
            differ = np.bitwise_count(sketch[y] ^ sketch[x]).sum(axis=1, dtype=np.int64)
            may = (100 * least >= percent * most) & (percent * differ <= (100 - percent) * least)
            if side is not None:
                may &= side[y] != side[x]
            y = y[may]
            while len(y := y[label[y] != label[x]]):
                both = len(np.intersect1d(sets[x], sets[y[0]], assume_unique=True))
                if 100 * both >= percent * (sizes[x] + sizes[y[0]] - both):
                    found.append((order[x], order[y[0]]))
                    label[label == label[x]] = label[y[0]]
                else:
                    y = y[1:]
    return found


def _describe(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in in_slices(batches):
            node, size, keys = [], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                shingles = shingle_set(text.as_py(), words)
                digest = xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
                new = digest is not None and digest not in seen
                seen.add(digest)
                node.append(digest)
                size.append(len(shingles))
                keys.append(part_keys(shingles, percent).view(np.int64) if new else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(node, pa.binary()),
                 pa.array(size, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "row", "node", "n_shingles", "keys"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [shingle_set(x.as_py(), words) for x in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("family"), pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["family", "node", "size", "shingles"])
    return run


def _links(percent: int):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        pairs = []
        for _, rows in cell.drop_duplicates(["family", "node"]).groupby("family", sort=False):
            node = rows["node"].tolist()
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
            sides = rows["side"].to_numpy()
            apart = rows["apart"].iloc[0]
            pairs += [(node[a], node[b]) for a, b in link(sets, percent, sides if apart else None)]
        return pd.DataFrame(pairs, columns=["a", "b"])
    return run


def similar_components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size of each document's shingle set, and the component of linking documents it is in.

    Args:
        docs: rows with `doc_id` (bigint) and `text`; other columns are not used.
        words: words in a shingle. A shorter text is one shingle as a whole.
        percent: documents link when 100 * intersection >= percent * union of their sets.

    Returns:
        doc_id, n_shingles, component_id (smallest doc_id that links reach), row (a hash of doc_id
        and text) and stays (whether the row is the first of its component). One row for each
        input row, repeated rows included. A document without words links with nothing and is
        its own component. Rows without doc_id take part like others; a component in which
        no row has a doc_id gets null.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    texts = docs.select("doc_id", row, "text")
    described = saved(texts.mapInArrow(
        _describe(words, percent), "doc_id long, row long, node binary, n_shingles long, keys array<long>"))
    distinct = (described.where("keys is not null").groupBy("node")
                .agg(F.min_by(F.struct("row", "keys"), "row").alias("one")).select("one.*"))
    near = (distinct.select("row", F.explode("keys").alias("key"))
            .withColumn("first", F.expr("min(row) over (partition by key)"))
            .where("row > first").select("row", "first").distinct())
    family = connected(near)
    family = family.union(family.select("root", "root").distinct()).toDF("row", "family")

    sets = saved(texts.join(family, "row").select("family", "text")
                 .mapInArrow(_sets(words), "family long, node binary, size long, shingles binary"))
    weight = F.sum(F.col("size") + 50)
    total = sets.agg(weight).first()[0] or 0
    packs = total // CELL_SHINGLES + 1
    blocks = F.greatest(F.least(F.ceil(F.col("weight") / CELL_SHINGLES), F.lit(8)),
                        F.ceil(F.col("weight") / BLOCK_SHINGLES)).cast("int")
    sizes = sets.groupBy("family").agg(weight.alias("weight")).select("family", blocks.alias("blocks"))
    dealt = (sets.join(sizes, "family")
             .withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}))
    cell = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(packs))).otherwise(
        F.xxhash64("family", "low", "high"))
    links = (dealt.select(cell.alias("cell"), F.xxhash64("family", "low", "high").alias("family"), "node",
                          "shingles", "side", (F.col("low") < F.col("high")).alias("apart"))
             .groupBy("cell").applyInPandas(_links(percent), "a binary, b binary"))
    root = connected(links)

    member = (described.select("doc_id", "row", "n_shingles", "node").join(
        root.toDF("node", "root"), "node", "left").withColumn("root", F.coalesce("root", "node")))
    least = (member.where("root is not null").groupBy("root")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least")))
    alone = F.col("root").isNull()
    return member.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        "row", (alone | (F.col("row") == F.col("least.row"))).alias("stays"))


def without_near_duplicates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of `docs`, with one document left of each component of linking ones.

    The smallest doc_id stays. Of rows that repeat doc_id and text one stays, also where the
    text is null or has no words.
    """
    stays = similar_components(docs, words, percent).where("stays").select("row").distinct()
    return (docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row")).join(stays, "row")
            .withColumn("nth", F.expr("row_number() over (partition by row order by row)"))
            .where("nth = 1").select("doc.*"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of `documents` whose three-word shingle sets are at least 90% alike."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return similar_components(docs, words=3, percent=90).select("doc_id", "n_shingles", "component_id")
