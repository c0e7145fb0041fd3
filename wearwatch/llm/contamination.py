"""Benchmark items that occur in training documents.

Items are indexed by pairs of neighbouring words, which few other texts share, with BM25
weights scaled so that an item scores 1 against its own text. Every passage of every document is a query; block-max WAND visits only the items whose
weights can reach the threshold. Items found that way are then checked: enough of both the
question and the answer must stand in the document near the passage.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words of an indexed piece of an item; passages are twice as long and overlap by half, so
#: each piece lies whole in one of them.
PIECE = 48
#: Score from which an item is retrieved, and least shares of its question and answer.
THRESHOLD, QUESTION, ANSWER = 0.5, 0.6, 0.5
#: Items in one index. More items make several indexes, each run over all documents.
INDEX_ITEMS = 20_000
_K1, _B, _POSTINGS = 1.2, 0.75, 64
_WORDS = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    """Lower-cased words; underscores count as letters."""
    return _WORDS.findall((text or "").lower())


def pairs(tokens: list[str]) -> Iterator[tuple[str, str]]:
    """The terms of the index: each word with the next one."""
    return zip(tokens, tokens[1:])


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's words, split before its last sentence; a single sentence has no answer part."""
    parts = [p for p in re.split(r"(?<=[.?!:])\s+|\n+", text) if _WORDS.search(p)]
    return words(" ".join(parts[:-1] or parts)), words(parts[-1]) if len(parts) > 1 else []


def overlap(part: list[str], place: list[str]) -> float:
    """Share of a part's word triples that occur in a place; shorter parts count whole."""
    size = min(3, len(part))
    if not size:
        return 1.0
    grams = {tuple(part[i:i + size]) for i in range(len(part) - size + 1)}
    return len(grams.intersection(zip(*(place[i:] for i in range(size))))) / len(grams)


class Index:
    """Postings of item pieces by word pair, in blocks that know their largest weight."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, *question_and_answer(t)) for i, t in items if len(words(t)) > 1]
        pieces = []
        for n, (_, question, answer) in enumerate(self.items):
            text = question + answer
            count = -(-len(text) // PIECE)
            size = -(-len(text) // count)
            pieces += [(n, Counter(pairs(text[i:i + size + 1]))) for i in range(0, len(text) - 1, size)]
        self.owner = [n for n, _ in pieces]
        seen = Counter(w for _, p in pieces for w in p)
        mean = sum(sum(p.values()) for _, p in pieces) / max(1, len(pieces))
        lists: dict[tuple[str, str], list] = {}
        for number, (_, piece) in enumerate(pieces):
            norm = _K1 * (1 - _B + _B * sum(piece.values()) / mean)
            weight = {w: math.log(1 + (len(pieces) - seen[w] + 0.5) / (seen[w] + 0.5)) * f * (_K1 + 1) / (f + norm)
                      for w, f in piece.items()}
            total = sum(weight.values())
            for w, x in weight.items():
                lists.setdefault(w, []).append((number, x / total))
        #: For each pair its largest weight, its postings, and the last piece and largest
        #: weight of each block of postings.
        self.lists = {w: (max(x for _, x in p), p,
                          [(p[min(i + _POSTINGS, len(p)) - 1][0], max(x for _, x in p[i:i + _POSTINGS]))
                           for i in range(0, len(p), _POSTINGS)]) for w, p in lists.items()}
        self.most = {w: entry[0] for w, entry in self.lists.items()}

    def search(self, query: set[tuple[str, str]], threshold: float) -> list[tuple[int, float]]:
        """All pieces that score at least `threshold`, by block-max WAND."""
        cursors = [[self.lists[w][1], self.lists[w][2], 0, self.most[w]] for w in query]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0][c[2]][0])
            bound, pivot = 0.0, None
            for n, c in enumerate(cursors):
                bound += c[3]
                if bound >= threshold:
                    pivot = n
                    break
            if pivot is None:
                break
            piece = cursors[pivot][0][cursors[pivot][2]][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0][cursors[pivot + 1][2]][0] == piece:
                pivot += 1
            # Largest weights of the blocks that would hold the piece, and where they end.
            blocks = []
            for c in cursors[:pivot + 1]:
                at = c[2] // _POSTINGS
                while at < len(c[1]) and c[1][at][0] < piece:
                    at += 1
                blocks.append(c[1][at] if at < len(c[1]) else (math.inf, 0.0))
            if sum(x for _, x in blocks) >= threshold:
                target = piece
                if cursors[0][0][cursors[0][2]][0] == piece:
                    score = sum(c[0][c[2]][1] for c in cursors[:pivot + 1])
                    if score >= threshold:
                        found.append((piece, score))
                    target = piece + 1
            else:
                target = min(end for end, _ in blocks) + 1
                if pivot + 1 < len(cursors):
                    target = min(target, cursors[pivot + 1][0][cursors[pivot + 1][2]][0])
                target = max(target, piece + 1)
            for c in cursors[:pivot + 1]:
                postings, blocks_of, at = c[0], c[1], c[2]
                while at < len(postings) and postings[at][0] < target:
                    block = at // _POSTINGS
                    at = (block + 1) * _POSTINGS if blocks_of[block][0] < target else at + 1
                c[2] = min(at, len(postings))
            cursors = [c for c in cursors if c[2] < len(c[0])]
        return found

    def matches(self, text: str | None) -> list[tuple[int, float, float, float]]:
        """(item_id, score, question share, answer share) of each item found in a text."""
        tokens = words(text)
        known = [(n // PIECE, pair) for n, pair in enumerate(pairs(tokens)) if pair in self.most]
        halves: dict[int, set] = {}
        for half, pair in known:
            halves.setdefault(half, set()).add(pair)
            halves.setdefault(half - 1, set()).add(pair)
        best: dict[int, tuple] = {}
        for half, query in halves.items():
            if sum(map(self.most.__getitem__, query)) < THRESHOLD:
                continue
            start = max(0, half * PIECE)
            for piece, score in self.search(query, THRESHOLD):
                item, question, answer = self.items[self.owner[piece]]
                length = len(question) + len(answer)
                place = tokens[max(0, start - length):start + 2 * PIECE + length]
                shares = overlap(question, place), overlap(answer, place)
                if shares[0] >= QUESTION and shares[1] >= ANSWER:
                    best[item] = max(best.get(item, (0.0,)), (score, *shares))
        return [(item, *best[item]) for item in sorted(best)]


def _item_lots(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in lots of about `INDEX_ITEMS`, each small enough to send to every task."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    lots = items.count() // INDEX_ITEMS + 1
    for lot in range(lots):
        yield sorted(tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(lots)) == lot).collect())


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, question, answer) of every benchmark item in every document.

    `docs` and `benchmark` need doc_id or item_id, and text. Items without item_id or of fewer
    than two words match nothing, null and empty documents hold nothing, and repeated rows repeat their
    results. An item longer than a piece is found by any of its pieces.
    """
    schema = "doc_id long, item_id long, score double, question double, answer double"
    result = None
    for rows in _item_lots(benchmark):

        def run(batches: Iterator[pa.RecordBatch], rows=rows) -> Iterator[pa.RecordBatch]:
            index = Index(rows)
            for batch in batches:
                found = [(d, *m) for d, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                         for m in index.matches(t)]
                columns = list(zip(*found)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if i < 2 else pa.float64()) for i, c in enumerate(columns)],
                    ["doc_id", "item_id", "score", "question", "answer"])
        hits = docs.select("doc_id", "text").mapInArrow(run, schema)
        result = hits if result is None else result.union(hits)
    return result


def _is_clean(items: list[tuple[int, str]]) -> Callable:
    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = Index(items)
        for texts in batches:
            yield pd.Series([not index.matches(t) for t in texts], dtype=bool)
    return clean


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` whose text holds no benchmark item; null texts stay."""
    for items in _item_lots(benchmark):
        docs = docs.where(_is_clean(items)("text"))
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in `documents`."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
