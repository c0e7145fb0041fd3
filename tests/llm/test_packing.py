"""Packing keeps every token once, in order, with little padding."""

from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from wearwatch.llm import packing


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """A tokenizer of letters, with white space dropped."""
    letters = {chr(n): n for n in range(33, 300)}
    made = Tokenizer(models.BPE(letters | {"ab": 300}, [("a", "b")]))
    made.normalizer, made.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.WhitespaceSplit()
    path = str(tmp_path_factory.mktemp("tokenizer") / "letters.json")
    made.save(path)
    return path


def test_pieces_add_up_and_fit():
    for tokens in range(1, 700):
        cut = packing.pieces(tokens, 64, 1 / 32)
        assert sum(length for length, _ in cut) == tokens
        assert all(0 <= 64 - length * fits for length, fits in cut)


@pytest.mark.parametrize("by_word", [False, True])
def test_every_token_lies_in_one_place(spark, tokenizer, by_word):
    rng = np.random.default_rng(1)
    texts = {n: " ".join("ab c Ü"[: rng.integers(1, 7)] for _ in range(rng.integers(0, 90))) for n in range(300)}
    texts |= {300: None, 301: "", 302: " \n\t", 303: "abc " * 5000}
    docs = spark.createDataFrame([(n, t, "x") for n, t in texts.items()], "doc_id long, text string, ids string")
    rows = packing.pack(docs.repartition(5), tokenizer, end_id=2, capacity=64, slack=1 / 32, by_word=by_word).collect()
    encoder = Tokenizer.from_file(tokenizer)
    for doc_id, text in texts.items():
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        ids = np.array(encoder.encode(text or "").ids + [2], "<u4")
        assert b"".join(r["ids"] for r in own) == ids.tobytes() and {r["doc_tokens"] for r in own} == {len(ids)}
        assert [r["start"] for r in own] == [sum(r["length"] for r in own[:n]) for n in range(len(own))]
    assert all(crc32(r["ids"]) == r["checksum"] for r in rows)
    sizes = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert sizes.get(r["sequence_id"], 0) == r["offset"]
        sizes[r["sequence_id"]] = r["offset"] + r["length"]
    assert sorted(sizes) == [*range(len(sizes))] and max(sizes.values()) <= 64
    padding = sum(64 - n for n in sizes.values() if n & (n - 1))
    assert padding <= sum(sizes.values()) / 32


def test_repeated_rows_and_empty_tables(spark, tokenizer):
    docs = spark.createDataFrame([(1, "a b")] * 50, "doc_id long, text string")
    rows = packing.pack(docs, tokenizer, end_id=2, capacity=64).collect()
    assert sum(r["length"] for r in rows) == 150
    assert packing.pack(docs.limit(0), tokenizer, end_id=2).count() == 0
