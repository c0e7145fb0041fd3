"""The corpus pipeline on a small folder of tables made up for these tests."""

from collections import Counter

import pytest

import corpus_pipeline
from wearwatch.llm import sharding

ITEM = "Which river crosses the old town of Bern before it turns north again? The Aare does, in a narrow loop."
SCHEMA = ("doc_id long, text string, lang string, source string, score string, start long, of string, nth int, "
          "stretch int, row int, file string, shard string")


def words(n):
    return " ".join(f"{'bcdfghklmn'[(n * 7 + i) % 10]}{'aeiou'[(n + i * 3) % 5]}{n}x{i}" for i in range(40)) + "."


@pytest.fixture()
def folder(spark, scratch):
    texts = [(n, words(n)) for n in range(60)]
    texts += [(100, words(3)), (101, None), (102, ""), (103, f"{words(200)} {ITEM} {words(201)}"), (104, words(5) + " Also."),
              (None, words(300)), (105, words(6)), (105, words(6))]
    texts += [(n, f"You are a dreadful zomp. {words(n)}") for n in range(500, 530)]
    rows = [(n, t, "en", ("web", "books", None)[i % 3], "kept", 5, "of", 1, 2, 3, "file", "old") for i, (n, t) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    labels = [(n, 1, int(n >= 500)) for n, _ in texts if n is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_whole_pipeline(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*(c for c in docs.columns if c != "shard"), "shard", "slot"]
    rows = found.collect()
    assert Counter(r["doc_id"] for r in rows) == Counter([*range(60), 101, 102, None])
    assert {(r["score"], r["start"], r["of"], r["nth"], r["stretch"], r["row"], r["file"]) for r in rows} == {
        ("kept", 5, "of", 1, 2, 3, "file")}
    assert sorted((r["shard"], r["slot"]) for r in rows) == sorted((n % 16, n // 16) for n in range(63))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_an_empty_table(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    found = stage(spark, docs, folder)
    assert found.count() == 0 and set(docs.columns) <= set(found.columns)


def test_toxic_documents_go_and_clean_ones_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in docs.collect()} - set(range(500, 530))


def test_mixing_keeps_every_row_and_column(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, docs.collect()))


def test_overflow_goes_on_clockwise():
    filled = {}
    for _, first, past, shard, _ in sharding.settle([0, 0, 8, 0], [0, 1, 2, 3], 4):
        filled[shard] = (first, past)
    assert filled == {2: (0, 2), 3: (2, 4), 0: (4, 6), 1: (6, 8)}
