"""Token sequences of equal length by harmonic packing.

A piece belongs to class k if k pieces of its length fill a sequence and k + 1 do not fit. Each
sequence of class k takes exactly k pieces of that class, so a piece's place follows from its number
within the class, and workers fill sequences without asking each other. What is left of a
document longer than a sequence, or too short for its class by more than a small slack, is cut to the
size that the next class takes whole, and its rest is classed anew. So all full sequences hold
next to no padding.

Each class leaves fewer pieces than one sequence takes. These few, whose tokens are bounded
by the number of classes, are joined and cut into full sequences, the last tokens into sequences
whose lengths are powers of two.
"""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from wearwatch.llm.steps import in_slices
from wearwatch.session import scratch_path

#: Tokens in a sequence, and the share of them that may stay empty.
CAPACITY, SLACK = 4096, 1 / 256
#: Words that a process remembers at most; then it forgets all but those of its present texts.
KNOWN_WORDS = 1_000_000
#: Rows of counts, one for each class and task, that are sent to all tasks instead of shuffled.
SENT_COUNTS = 500_000
_ID_BYTES = 4
_PIECE = "start long, length long, doc_tokens long, ids binary"
_PLACE = ", fits int, worker int, nth long"
_SEQUENCE = ", checksum long, sequence_id long, offset long"


def pieces(tokens: int, capacity: int = CAPACITY, slack: float = SLACK) -> list[tuple[int, int]]:
    """(length, class) of the pieces that a document of `tokens` tokens is cut into."""
    cut = []
    while tokens:
        fits = max(1, capacity // tokens)
        length = min(tokens, capacity)
        if capacity - fits * length > slack * capacity:
            fits += 1
            length = capacity // fits
        cut.append((length, fits))
        tokens -= length
    return cut


def joined(rows: Iterator[dict], tokens: int, capacity: int = CAPACITY) -> Iterator[dict]:
    """The given pieces one after the other, cut where a sequence is full.

    `tokens` is what they hold in all. Sequences are numbered from 0.
    """
    rest = tokens % capacity
    sizes = [capacity] * (tokens // capacity) + [1 << n for n in range(rest.bit_length() - 1, -1, -1) if rest >> n & 1]
    sequence = offset = 0
    for row in rows:
        done = 0
        while done < row["length"]:
            length = min(row["length"] - done, sizes[sequence] - offset)
            yield {**row, "start": row["start"] + done, "length": length, "sequence_id": sequence, "offset": offset,
                   "ids": _part(row["ids"], done, length)}
            done, offset = done + length, offset + length
            if offset == sizes[sequence]:
                sequence, offset = sequence + 1, 0


@lru_cache(1)
def _encoder(vocabulary: str) -> tuple[Tokenizer, dict[bytes, bytes]]:
    """A tokenizer and the words that this process has tokenized with it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(vocabulary), {}


def _data(ids: list[int]) -> bytes:
    data = array("I", ids)
    if sys.byteorder == "big":
        data.byteswap()
    return data.tobytes()


def encoded(texts: list[str], vocabulary: str, by_word: bool) -> list[bytes]:
    """The token ids of each text."""
    encoder, known = _encoder(vocabulary)
    if not by_word:
        return [_data(e.ids) for e in encoder.encode_batch_fast(texts, add_special_tokens=False)]
    words = [text.encode().split() for text in texts]
    needed = {word for text in words for word in text}
    if len(known) > KNOWN_WORDS:
        kept = {word: known[word] for word in needed & known.keys()}
        known.clear()
        known.update(kept)
    new = list(needed - known.keys())
    for word, found in zip(new, encoder.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)):
        known[word] = _data(found.ids)
    return [b"".join(map(known.__getitem__, text)) for text in words]


def _cut(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, slack: float, by_word: bool) -> DataFrame:
    """All pieces with their class, and their number within the class and the task that cut them."""
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker, numbers = TaskContext.get().partitionId(), {}
        for batch in in_slices(batches, 500):
            rows = []
            texts = encoded([text or "" for text in batch["text"].to_pylist()], vocabulary.value, by_word)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), texts):
                ids, start = ids + _data([end_id]), 0
                tokens = len(ids) // _ID_BYTES
                for length, fits in pieces(tokens, capacity, slack):
                    numbers[fits] = nth = numbers.get(fits, -1) + 1
                    rows.append((doc_id, start, length, tokens, _part(ids, start, length), fits, worker, nth))
                    start += length
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=out.names)

    out = StructType([docs.schema["doc_id"], *StructType.fromDDL(_PIECE + _PLACE).fields])
    types = to_arrow_schema(out).types
    path = scratch_path(docs.sparkSession, "pieces")
    docs.select("doc_id", "text").mapInArrow(cut, out).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _part(ids: bytes, start: int, length: int) -> bytes:
    return ids[start * _ID_BYTES:(start + length) * _ID_BYTES]


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, slack: float = SLACK,
         by_word: bool = False) -> DataFrame:
    """Documents as pieces of token sequences.

    Args:
        docs: rows with doc_id and text; other columns are ignored. A null text is empty. Repeated
            rows are packed as often as they occur.
        tokenizer: path of a `tokenizers` file that this process can read. Its contents go to all
            tasks, so they need no copy.
        end_id: the token that ends each document, also an empty one.
        capacity: tokens in a sequence.
        slack: share of a full sequence that may stay empty. Less slack cuts documents more often.
        by_word: the tokenizer drops white space and never joins tokens across it. Then words are
            tokenized once for each process instead of once for each text.

    Returns:
        doc_id; start, the document's tokens before the piece; length; doc_tokens; sequence_id
        from 0; offset, the piece's place in its sequence; ids, its tokens as little-endian
        32-bit numbers; and checksum, the CRC-32 of these, which lets them be checked wherever they
        are stored later. Texts of any length are tokenized whole. If ids are not selected, they are
        not shuffled either.
    """
    spark = docs.sparkSession
    cut = _cut(docs, tokenizer, end_id, capacity, slack, by_word)
    workers = cut.groupBy("fits", "worker").agg(F.count("*").alias("own"))
    before = workers.select("fits", "worker", F.expr("sum(own) over (partition by fits order by worker) - own").alias("before"))
    # One row for each class, of which there are fewer than tokens in a sequence.
    classes = workers.groupBy("fits").agg(F.sum("own").alias("own"), F.count("*").alias("workers")).collect()
    if sum(r["workers"] for r in classes) <= SENT_COUNTS:
        before = F.broadcast(before)
    full = {r["fits"]: r["own"] // r["fits"] for r in classes}
    first = dict(zip(full, accumulate(full.values(), initial=0)))
    plan = spark.createDataFrame([(k, first[k], full[k] * k) for k in full], "fits int, first long, packed long")
    placed = (cut.withColumn("checksum", F.crc32("ids")).join(before, ["fits", "worker"]).join(F.broadcast(plan), "fits")
              .withColumn("rank", F.col("before") + F.col("nth")))
    sequences = placed.where("rank < packed").withColumn("sequence_id", F.expr("first + rank div fits")).withColumn(
        "offset", F.expr("sum(length) over (partition by sequence_id order by rank) - length"))
    rest = placed.where("rank >= packed")
    tokens, own = rest.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0], sum(full.values())

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for row in joined(rows, tokens, capacity):
            row |= {"sequence_id": row["sequence_id"] + own, "checksum": crc32(row["ids"])}
            yield pa.RecordBatch.from_pylist([row], schema)

    out = StructType([docs.schema["doc_id"], *StructType.fromDDL(_PIECE + _SEQUENCE).fields])
    schema = to_arrow_schema(out)
    left = rest.select(*cut.columns[:5]).repartition(1).mapInArrow(join, out)
    return sequences.select(*out.names).unionByName(left)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, without the tokens themselves.

    The environment variable TOKENIZER_DIR names the folder of the tokenizer.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    packed = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, by_word=True)
    return packed.select("doc_id", "start", "length", F.col("checksum").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
