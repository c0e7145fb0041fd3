"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of a reference text. A document is
parsed into phrases, each the longest match that the reference offers from there on. Text
needs few long phrases with a reference in its own language and many short ones with others,
so the language with the fewest phrases for each character wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm.learning import fold

#: Documents of each language that the reference is cut from, and its length in characters.
REFERENCE_DOCS, REFERENCE_CHARS = 60, 24_000
#: Long texts are parsed in blocks of this many characters, side by side; a phrase ends with
#: its block.
BLOCK = 512
_SPACE, _OTHER, _PAD = 0, 1, 2


def suffix_automaton(codes: list[int], symbols: int) -> np.ndarray:
    """Transitions (state, symbol) -> state, or -1, of the automaton of all substrings."""
    moves, link, longest, last = [{}], [-1], [0], 0
    for c in codes:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if longest[p] + 1 != longest[q]:
                moves.append(dict(moves[q]))
                longest.append(longest[p] + 1)
                link.append(link[q])
                copy = len(moves) - 1
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    table = np.full((len(moves), symbols), -1, np.int32)
    for state, found in enumerate(moves):
        table[state, list(found)] = list(found.values())
    return table


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


class Parser:
    """Counts the phrases that texts need with each of several references."""

    def __init__(self, references: tuple[str, ...]):
        alphabet = sorted({c for text in references for c in text.lower() if c.isalpha()})[:250]
        self.code = np.where(_letters(), _OTHER, _SPACE).astype(np.uint8)
        for i, letter in enumerate(alphabet, start=3):
            for c in {letter, letter.upper()}:
                if len(c) == 1:
                    self.code[ord(c)] = i
        symbols, tables, roots, size = len(alphabet) + 3, [], [], 0
        for text in references:
            moves = suffix_automaton(self.encode(text).tolist(), symbols)
            # An entry holds the next state and, in its lowest bit, whether a new phrase
            # begins: where no match goes on, the next one starts from the root.
            fresh = moves == -1
            to = np.where(fresh, np.maximum(moves[0], 0), moves) + size
            to[:, _PAD], fresh[:, _PAD] = np.arange(len(moves)) + size, False
            tables.append(to * 2 + fresh)
            roots.append(size)
            size += len(moves)
        self.table, self.roots, self.symbols = np.concatenate(tables).ravel(), np.array(roots), symbols

    def encode(self, text: str) -> np.ndarray:
        """Letter codes of a text, with each run of other characters as one space."""
        codes = self.code[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)
        return codes[keep]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each encoded text (rows) with each reference (columns)."""
        blocks = np.array([-(-len(t) // BLOCK) for t in texts], dtype=np.int64)
        codes = np.full((int(blocks.sum()), BLOCK), _PAD, np.uint8)
        flat, at = codes.ravel(), 0
        for text, count in zip(texts, blocks):
            flat[at:at + len(text)] = text
            at += int(count) * BLOCK
        state = np.repeat(self.roots[:, None], len(codes), axis=1).astype(np.int32)
        counts = np.zeros(state.shape, np.int32)
        for column in np.ascontiguousarray(codes.T):
            step = self.table[state * self.symbols + column]
            counts += step & 1
            state = step >> 1
        owner = np.repeat(np.arange(len(texts)), blocks)
        return np.stack([np.bincount(owner, c, len(texts)) for c in counts], axis=1) + blocks[:, None]


@lru_cache(maxsize=1)
def _parser(references: tuple[str, ...]) -> Parser:
    return Parser(references)


class LanguageModel:
    """Reference texts by language."""

    def __init__(self, references: dict[str, str]):
        self.references = dict(sorted(references.items()))

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Take references from (doc_id, text, lang): a piece of each of up to
        `REFERENCE_DOCS` documents a language, in hash order. Rows without text or language
        are left out."""
        ids = (docs.where("lang is not null and doc_id is not null").select("doc_id", "lang").distinct()
               .withColumn("nth", F.expr("row_number() over (partition by lang order by xxhash64(doc_id), doc_id)"))
               .where(F.col("nth") <= REFERENCE_DOCS).select("doc_id", "lang"))
        size = REFERENCE_CHARS // REFERENCE_DOCS
        start = F.greatest(F.lit(1), (F.length("text") - size) / 2).cast("int")
        pieces = (docs.select("doc_id", "lang", "text").join(F.broadcast(ids), ["doc_id", "lang"])
                  .where("text is not null").select("lang", F.substring("text", start, F.lit(size)).alias("piece")))
        texts: dict[str, list[str]] = {}
        for row in pieces.collect():
            texts.setdefault(row["lang"], []).append(row["piece"])
        joined = {lang: " ".join(sorted(set(t))) for lang, t in texts.items()}
        return cls({lang: t for lang, t in joined.items() if any(map(str.isalpha, t))})

    def predict(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        """Columns `keep` with lang_pred and score, how much fewer phrases than the runner-up.

        A null text and one without letters is `und` with score 0; so are all texts if no
        reference was learned. Ties go to the language that sorts first.
        """
        names, references = list(self.references), tuple(self.references.values())
        schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best, score = ["und"] * len(batch), np.zeros(len(batch))
                if names:
                    parser = _parser(references)
                    texts = [parser.encode(t or "") for t in batch.column("text").to_pylist()]
                    known = [i for i, t in enumerate(texts) if t.any()]
                    counts = parser.phrases([texts[i] for i in known]) if known else np.empty((0, len(names)))
                    for i, row in zip(known, counts):
                        first = int(row.argmin())
                        second = np.delete(row, first).min(initial=np.inf)
                        best[i], score[i] = names[first], 1 - row[first] / second
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k) for k in keep), pa.array(best), pa.array(score)], schema.names)
        return docs.select(*keep, "text").mapInArrow(run, schema)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, with references from outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = fold("doc_id", 4) == 2
    model = LanguageModel.fit(docs.where(~held_out))
    return model.predict(docs.withColumn("held_out", held_out), ["doc_id", "held_out"])
