"""Labelled documents and logistic regression for the corpus classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm.steps import stored


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from 0; null for a missing id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """All columns of every labelled document with its `label`, to learn from.

    An id, a whole number, that is labelled more than once counts with its largest label; missing labels are left out.
    Each 64 neighbouring ids with the same label are the bits of one number. So the labels of many millions of documents
    are small enough to be sent to all tasks, and `docs` is seldom shuffled.
    """
    def block(ids: Column) -> Column:
        return F.shiftright(ids.cast("long"), 6)

    def bit(ids: Column) -> Column:
        return ids.cast("long").bitwiseAND(F.lit(63)).cast("int")

    ids = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
           .groupBy("doc_id").agg(F.max(label).cast("double").alias("label")))
    blocks = stored(ids.groupBy(block(F.col("doc_id")).alias("_block"), "label")
                    .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("doc_id")))).alias("_ids")))
    same = F.call_function("getbit", F.col("_ids"), bit(F.col("doc_id"))) == 1
    return docs.join(blocks, (block(F.col("doc_id")) == F.col("_block")) & same).drop("_block", "_ids")


def _loss_sums(x: np.ndarray, y: np.ndarray, weight: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the logistic loss, summed over rows."""
    p = logistic(x @ beta)
    return x.T @ (weight * (p - y)), (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x


def _newton(sums: Callable, width: int, ridge: float, steps: int) -> np.ndarray:
    beta = np.zeros(width)
    for _ in range(steps):
        slope, curve = sums(beta)
        step = np.linalg.solve(curve + ridge * np.eye(width), slope + ridge * beta)
        beta -= step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None,
                 ridge: float = 0.01, steps: int = 30) -> np.ndarray:
    """Newton's method for logistic regression without an intercept."""
    weight = np.ones(len(y)) if weight is None else weight
    return _newton(lambda beta: _loss_sums(x, y, weight, beta), x.shape[1], ridge, steps)


def fit_logistic_rows(rows: DataFrame, width: int, ridge: float = 0.01, steps: int = 30) -> np.ndarray:
    """The same for the columns `label` and `features`, an array of `width` numbers.

    Each step reads all rows where they are; tasks return only their sums.
    """
    def sums(beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width + 1, width))
            for batch in batches:
                x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                y = batch.column("label").to_numpy(zero_copy_only=False)
                slope, curve = _loss_sums(x, y, np.ones(len(y)), beta)
                total += np.vstack([slope, curve])
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])

        parts = rows.select("label", "features").mapInArrow(part, "sums array<double>").collect()
        total = np.sum([r["sums"] for r in parts], axis=0).reshape(width + 1, width)
        return total[0], total[1:]

    return _newton(sums, width, ridge, steps)


def logistic(z: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-z)) without overflow."""
    return 0.5 * (1 + np.tanh(np.asarray(z) / 2))
