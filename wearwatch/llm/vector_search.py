"""Exact nearest vectors by inner product, pruned with segment statistics.

Cut two vectors into segments. Within one of length n, the inner product is at most
n * (mean * mean + deviation * deviation), and exactly n * mean * mean plus the product of the
centred parts. Summed over all segments that bounds the score, the tighter the finer the cut.
Candidates are tested coarse to fine against the lowest score still wanted; only those that
pass every level are multiplied out.

Queries and candidates are dealt into blocks, and each pair of blocks is one group of work, so
memory is bounded at any size. Components are integers: floor(1024 * x).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Vectors in a block of queries and of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192
#: Segment lengths from coarse to fine.
SEGMENTS = (32, 8, 2)
SCALE = 1024
_STEP, _PAIRS = 1024, 50_000


def statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of all segments, scaled so that two rows' product is the bound."""
    starts = np.arange(0, vectors.shape[1], length)
    sizes = np.diff(np.append(starts, vectors.shape[1]))
    values = vectors.astype(float)
    mean = np.add.reduceat(values, starts, axis=1) / sizes
    spread = np.add.reduceat((values - np.repeat(mean, sizes, axis=1)) ** 2, starts, axis=1)
    return np.hstack([mean * np.sqrt(sizes), np.sqrt(spread)])


def _products(queries: np.ndarray, vectors: np.ndarray, q: np.ndarray, v: np.ndarray) -> np.ndarray:
    parts = [np.einsum("ij,ij->i", queries[q[i:i + _PAIRS]], vectors[v[i:i + _PAIRS]])
             for i in range(0, len(q), _PAIRS)]
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query row, id, score) of each query's k highest scores, ties to smaller ids."""
    empty = np.empty(0, np.int64)
    top_q, top_id, top_score = empty, empty, empty
    least = np.full(len(queries), -np.inf)
    levels = [n for n in SEGMENTS if n < queries.shape[1]]
    bounds = [statistics(queries, n) for n in levels]
    for first in range(0, len(vectors), _STEP):
        part, own = vectors[first:first + _STEP], ids[first:first + _STEP]
        open_ = np.ones((len(queries), len(part)), bool)
        if first:
            for length, bound in zip(levels, bounds):
                some = np.flatnonzero(open_.any(axis=0))
                most = bound @ statistics(part[some], length).T
                open_[:, some] &= most * (1 + 1e-9) + 1 >= least[:, None]
        q, v = np.nonzero(open_)
        score = _products(queries, part, q, v)
        keep = score >= least[q]
        q = np.concatenate([top_q, q[keep]])
        own = np.concatenate([top_id, own[v[keep]]])
        score = np.concatenate([top_score, score[keep]])
        order = np.lexsort((own, -score, q))
        q, own, score = q[order], own[order], score[order]
        nth = np.arange(len(q)) - np.searchsorted(q, q)
        top_q, top_id, top_score = (x[nth < k] for x in (q, own, score))
        full = nth == k - 1
        least[q[full]] = score[full]
    return top_q, top_id, top_score


def _integers(rows: pd.Series) -> np.ndarray:
    values = np.stack([np.asarray(x, np.float64) for x in rows])
    return np.floor(values * SCALE).astype(np.int64)


def _each(count: int) -> Column:
    """A row for each number from 0."""
    return F.explode(F.expr(f"sequence(0L, {count - 1}L)"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """Each query's k highest integer inner products with all other rows.

    Args:
        vectors: rows with vec_id (bigint) and embedding (array of float or double).
        is_query: which rows are queries.
        k: results for each query; all others, if there are fewer.

    Returns:
        query_id, rank from 1, vec_id, score, ties by smaller vec_id. A row takes no part if
        its id or vector is null, or a component is null, NaN or infinite; vectors of other
        lengths are not compared. Of rows that repeat an id each is a query and a candidate of
        its own, and only excludes itself.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (vectors.where("vec_id is not null and embedding is not null").where(finite & (F.size("embedding") > 0))
              .select("vec_id", "embedding", F.size("embedding").alias("dims"), is_query.alias("asks")))
    sizes = usable.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    query_blocks = sizes["queries"] // QUERY_BLOCK + 1
    blocks = sizes["rows"] // CANDIDATE_BLOCK + 1
    mixed = F.xxhash64("vec_id", "embedding")
    queries = (usable.where("asks")
               .withColumn("copy", F.expr("row_number() over (partition by vec_id order by xxhash64(embedding))"))
               .select("vec_id", "copy", "embedding", "dims", F.pmod(mixed, F.lit(query_blocks)).alias("asked"),
                       _each(blocks).alias("block")))
    candidates = usable.select(
        "vec_id", "embedding", "dims", F.pmod(mixed, F.lit(blocks)).alias("block"),
        _each(query_blocks).alias("asked"))

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "copy", "vec_id", "score", "own"]
        if asking.empty or held.empty:
            return pd.DataFrame({n: np.empty(0, bool if n == "own" else np.int64) for n in names})
        numbers = _integers(asking["embedding"])
        # One more than wanted: the query's own row may be among them.
        q, vec_id, score = best(numbers, _integers(held["embedding"]), held["vec_id"].to_numpy(), k + 1)
        query_id, itself = asking["vec_id"].to_numpy()[q], (numbers ** 2).sum(axis=1)[q]
        return pd.DataFrame(dict(zip(names, (query_id, asking["copy"].to_numpy()[q], vec_id, score,
                                             (vec_id == query_id) & (score == itself)))))

    cell = ["asked", "block", "dims"]
    found = (queries.groupBy(cell).cogroup(candidates.groupBy(cell))
             .applyInPandas(search, "query_id long, copy long, vec_id long, score long, own boolean"))
    order = "order by score desc, vec_id"
    return (found.withColumn("nth", F.expr(f"row_number() over (partition by query_id, copy, own {order})"))
            .where("not own or nth > 1")
            .withColumn("rank", F.expr(f"row_number() over (partition by query_id, copy {order})"))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_k(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
