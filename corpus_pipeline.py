"""From raw documents to mixed and sharded training data.

Each stage takes (spark, docs, sf_dir) and returns the documents that it keeps, all columns
included. Stages run one after the other; each reads what the one before it wrote as Parquet.

Documents need doc_id, text and source, each of which may be null, and may have any further columns.
A null or empty text is clean, repeats no other and holds no benchmark item. Of rows that repeat both
doc_id and text one stays. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm import contamination, mixing, sharding, similar
from wearwatch.llm.learning import fold, labelled_sample
from wearwatch.llm.toxicity import ToxicityModel
from wearwatch.session import scratch_path

SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not.

    The model learns from labelled documents; those of one fold in five are left unseen, so
    the stage can be audited with them.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold("doc_id", 5) != 0)
    model = ToxicityModel.fit(labelled_sample(docs.select("doc_id", "text"), labels, "toxic"))
    rows = model.score(docs.select(F.struct("*").alias("row"), "text"))
    return rows.where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents that share 80% of their five-word shingles."""
    return similar.without_near_duplicates(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return contamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in an order in which every stretch holds the sources in their target weights."""
    rows = docs.select(F.struct("*").alias("row"), "source")
    return (mixing.mix(rows, F.xxhash64("row.doc_id", "row.text")).repartitionByRange("mix_place")
            .sortWithinPartitions("mix_place").select("row.*"))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the training shard of each document and its slot there.

    Slots follow the order in which the mixed documents are stored, so every stretch of a shard
    holds the sources in about their target weights.
    """
    return sharding.shards_in_order(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mixture", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table.

    What stages write lies below the shared checkpoint folder; the last result stays there.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
