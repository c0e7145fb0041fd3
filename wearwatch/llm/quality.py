"""Document quality by Bradley-Terry ranking of preference pairs."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearwatch.llm.learning import fit_logistic_rows, fold, labelled_sample, logistic
from wearwatch.llm.steps import ranked, saved

#: Preference pairs that each document of the more frequent label is in.
PAIRS = 8
_WORDS = re.compile(r"\w+")
_SYMBOLS = re.compile(r"[#$%&*<>{}=~^\\]")


def features(text: str | None) -> list[float]:
    """Shape of a text: length, letters, capitals, repetition, separators, symbols and digits."""
    text = text or ""
    words, lines = text.split(), [x for x in text.split("\n") if x]
    chars, count = max(1, len(text)), max(1, len(words))
    return [
        math.log1p(len(words)),
        sum(map(len, _WORDS.findall(text))) / chars,
        sum(map(str.isupper, words)) / count,
        len(set(words)) / count,
        len(set(lines)) / max(1, len(lines)),
        sum(a == b for a, b in zip(words, words[1:])) / count,
        text.count("|") / count,
        text.count("!") / count,
        text.count(".") / count,
        len(_SYMBOLS.findall(text)) / count,
        chars / count / 10,
        sum(map(str.isdecimal, words)) / count,
    ]


def featured(docs: DataFrame) -> DataFrame:
    """All columns of `docs`, with `features` in place of `text`."""
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(rows, pa.list_(pa.float64()))],
                                             [*others, "features"])

    return docs.mapInArrow(run, StructType([*(docs.schema[c] for c in others),
                                            *StructType.fromDDL("features array<double>").fields]))


def preferences(rows: DataFrame, counts: dict[int, int], pairs: int) -> DataFrame:
    """Feature differences of documents with label 1 to ones with label 0, as `features` with `label` 1.

    Both labels are numbered in hash order. Each document of the more frequent one meets `pairs`
    of the other, one after the other, so every document is in a pair.
    """
    many, few = sorted(counts, key=counts.get, reverse=True)
    numbered = saved(ranked(rows.withColumn("order", F.xxhash64("id", "features")), counts))
    step = counts[few] // pairs + 1
    left = numbered.where(F.col("key") == many).select(
        F.col("features").alias("a"),
        F.explode(F.array(*(F.pmod(F.col("rank") + n * step, F.lit(counts[few])) for n in range(pairs)))).alias("rank"))
    right = numbered.where(F.col("key") == few).select(F.col("features").alias("b"), "rank")
    good, bad = ("a", "b") if many else ("b", "a")
    return left.join(right, "rank").select(F.lit(1.0).alias("label"), F.zip_with(good, bad, lambda x, y: x - y).alias("features"))


class QualityModel:
    """A linear document score, and the cut below which documents count as poor."""

    def __init__(self, scale: np.ndarray, beta: np.ndarray, cut: float):
        self.scale, self.beta, self.cut = scale, beta, cut

    @classmethod
    def fit(cls, sample: DataFrame, pairs: int = PAIRS) -> QualityModel:
        """Fit on all rows of (doc_id, text, label); label 1 is preferred to label 0.

        Instead of `text` there may be its `features`, which take far less room.

        The logistic loss on the feature differences of preference pairs gives the score. The
        cut lies at the quantile of the rows' scores that matches their share of label 0.
        Without both labels every document gets the same score, 0 or 1 as the only label asks.
        """
        width = len(features(""))
        if "features" not in sample.columns:
            sample = featured(sample)
        rows = saved(sample.select((F.col("label") > 0).cast("int").alias("key"), F.xxhash64("doc_id").alias("id"), "features"))
        counts = {r["key"]: r["count"] for r in rows.groupBy("key").count().collect()}
        if len(counts) < 2:
            return cls(np.ones(width), np.zeros(width), -20.0 if 1 in counts else 20.0)
        spread = rows.select(F.posexplode("features")).groupBy("pos").agg(F.stddev_pop("col").alias("std")).collect()
        scale = np.array([r["std"] for r in sorted(spread)]) + 1e-6
        scaled = rows.withColumn("features", F.zip_with("features", F.lit(scale.tolist()), lambda x, s: x / s))
        beta = fit_logistic_rows(saved(preferences(scaled, counts, pairs)), width, ridge=1.0)
        score = F.aggregate(F.zip_with("features", F.lit(beta.tolist()), lambda x, b: x * b), F.lit(0.0), lambda a, b: a + b)
        size = sum(counts.values())
        around = [max(0.0, counts[0] - 0.5) / size, (counts[0] + 0.5) / size]
        cut = scaled.select(score.alias("score")).agg(F.percentile_approx("score", around, 100_000)).first()[0]
        return cls(scale, beta, float(np.mean(cut)))

    def score(self, docs: DataFrame, at_cut: float) -> DataFrame:
        """All columns of `docs` with `score` in 0 to 1, which is `at_cut` at the model's cut.

        Null and empty texts are scored by their features like others.
        """
        beta, shift = self.beta / self.scale, math.log(at_cut / (1 - at_cut)) - self.cut

        @F.pandas_udf("double")
        def good(texts: pd.Series) -> pd.Series:
            rows = np.array([features(t) for t in texts]).reshape(len(texts), len(beta))
            return pd.Series(logistic(rows @ beta + shift))

        return docs.withColumn("score", good("text"))


def quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled ones outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    seen = featured(docs.where(fold("doc_id", 5) != 0).select("doc_id", "text"))
    model = QualityModel.fit(labelled_sample(seen, labels.where(fold("doc_id", 5) != 0), "quality"))
    return model.score(docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "text"), 0.3).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
