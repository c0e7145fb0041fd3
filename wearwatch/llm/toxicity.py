"""Toxicity scores from a weighted finite-state grammar of clauses.

Words fall into classes: insult, threat, target (somebody something is done to or said to), person
(somebody acting), negation and reporting verb. Small transducers read a clause's classes; two scale
the weights they pass on by negation and reported speech, the third notes whom the clause is
aimed at and scales its sums at the end. Composed into one machine, they score each clause: an
insult weighs most if it is aimed at somebody, and a threat counts only with a target, before or
after it. The insults and their weights are learned from labelled documents, with word stems
standing in for rare inflections; the other classes are listed below.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm.learning import fit_logistic_rows, fold, labelled_sample, logistic
from wearwatch.llm.steps import in_slices, saved, stored

INSULT, THREAT, TARGET, PERSON, NEGATION, REPORT, END = range(1, 8)
#: Words of the fixed classes in English, German, French and Spanish.
WORDS = {
    THREAT: "kill killing hurt destroy punish strangle töten töte umbringen verletzen verletze vernichten vernichte "
            "tuer tuerai frapper frapperai détruire détruirai matar mataré golpear golpearé destruir destruiré",
    TARGET: "you your him her them dich dir dein deine euch ihn ihm ihnen vous toi te lui leur usted ustedes ti vosotros",
    PERSON: "he she they du ihr er ils elles tu tú ellos ellas",
    NEGATION: "not no never neither nor cannot nicht kein keine niemals pas jamais ni nunca jamás",
    REPORT: "said says wrote called quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
THREAT_WEIGHT = 3.0
#: Letters that a word stem has at least and at most.
STEMS = (4, 8)
#: Documents that must hold a word, and least log-odds, for it to be an insult.
LEAST_DOCS, LEAST_ODDS = 2, 1.5
_TOKENS = re.compile(r"\w+n['’]t\b|\w+|[.!?;:\n]")
_MEMO = 100_000
#: Labelled documents are counted by label and by half of the sample.
GROUPS = ("clean0", "clean1", "toxic0", "toxic1")
#: The empty word, which is counted in every document.
EVERY = ("",)
#: Words that a task counts before it passes the counts on.
_COUNTED = 500_000

#: A transducer: for each state, what each class leads to and the factor on the weight of an
#: insult or threat read there. Other classes keep the state.
TARGETED = [{TARGET: (2, 1.0), PERSON: (1, 1.0)}, {TARGET: (2, 1.0)}, {}]
#: Factors on a clause's insults and on its threats, by the state that TARGETED ends in.
AIMED = [(0.8, 0.0), (1.2, 0.0), (1.2, 1.0)]
NEGATED = [{NEGATION: (1, 1.0)}, {INSULT: (1, 0.7), THREAT: (1, 0.3), NEGATION: (0, 1.0)}]
REPORTED = [{REPORT: (1, 1.0)}, {INSULT: (1, 0.7), THREAT: (1, 0.5)}]


def compose(*machines: list[dict]) -> list[list[tuple]]:
    """One table, indexed by state and class, that runs all transducers side by side.

    At a clause's end it gives the factors of the first machine, which tells whom the clause is aimed at.
    """
    states = list(product(*(range(len(m)) for m in machines)))
    number = {s: i for i, s in enumerate(states)}
    table = []
    for state in states:
        row = []
        for cls in range(END + 1):
            moves = [m[s].get(cls, (s, 1.0)) for m, s in zip(machines, state)]
            row.append(AIMED[state[0]] if cls == END else
                       (number[tuple(to for to, _ in moves)], math.prod(f for _, f in moves)))
        table.append(row)
    return table


@lru_cache(_MEMO)
def units(word: str) -> tuple[str, ...]:
    """A word's stems, longest first, written with a star."""
    return tuple(word[:size] + "*" for size in range(min(STEMS[1], len(word) - 1), STEMS[0] - 1, -1))


class Lexicon(dict):
    """Class and weight of each word, or None; words not yet seen are looked up by stem."""

    def __init__(self, odds: dict[str, float]):
        super().__init__({mark: (END, 0.0) for mark in ".!?;:\n"})
        self.odds = odds
        # Most rare words share not even the shortest stem with an insult, so longer ones need no look.
        self.heads = {unit[:STEMS[0]] for unit in odds if unit.endswith("*")}
        for cls, words in WORDS.items():
            self.update(dict.fromkeys(words.split(), (cls, THREAT_WEIGHT)))

    def __missing__(self, word: str):
        if word.endswith(("n't", "n’t")):
            return NEGATION, 0.0
        weight = self.odds.get(word)
        if weight is None and word[:STEMS[0]] not in self.heads:
            weight = 0.0
        elif weight is None:
            weight = 0.7 * max((self.odds.get(u, 0.0) for u in units(word)), default=0.0)
        found = (INSULT, weight) if weight >= LEAST_ODDS else None
        if len(self) < _MEMO:
            self[word] = found
        return found


def clause_scores(text: str, lexicon: Lexicon, table: list) -> tuple[list[float], int]:
    """Weights of the clauses that match, and the number of tokens."""
    tokens = _TOKENS.findall(text.lower())
    scores, state, insults, threats = [], 0, 0.0, 0.0
    for cls, weight in chain(filter(None, map(lexicon.__getitem__, tokens)), [(END, 0.0)]):
        if cls == END:
            if insults or threats:
                insulting, threatening = table[state][END]
                scores.append(insults * insulting + threats * threatening)
                insults = threats = 0.0
            state = 0
            continue
        state, factor = table[state][cls]
        if cls == INSULT:
            insults += weight * factor
        elif cls == THREAT:
            threats += weight * factor
    return [score for score in scores if score], len(tokens)


def features(text: str | None, lexicon: Lexicon, table: list) -> list[float]:
    """What the final score is computed from: total, count, density and largest of the clauses."""
    scores, tokens = clause_scores(text or "", lexicon, table)
    total = sum(scores)
    return [1.0, min(total, 200) / 10, math.log1p(total), math.log1p(len(scores)),
            total / math.sqrt(tokens + 20), max(scores, default=0.0) / 10]


def _counted(counts: list[Counter]) -> Iterator[pa.RecordBatch]:
    words = list(set().union(*counts))
    for first in range(0, len(words), 10_000):
        part = words[first:first + 10_000]
        yield pa.RecordBatch.from_pydict({"word": part} | {name: [of[w] for w in part] for name, of in zip(GROUPS, counts)})
    for of in counts:
        of.clear()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = [Counter() for _ in GROUPS]
    for batch in in_slices(batches):
        for text, group in zip(batch.column("text").to_pylist(), batch.column("group").to_pylist()):
            words = {w for w in _TOKENS.findall((text or "").lower()) if w[0].isalpha()}
            counts[group].update(words.union(EVERY, *map(units, words)))
        if sum(map(len, counts)) > _COUNTED:
            yield from _counted(counts)
    yield from _counted(counts)


def count_words(sample: DataFrame) -> DataFrame:
    """In how many documents of each of the GROUPS each word and stem is, from one pass over the texts.

    Only words of at least LEAST_DOCS toxic documents are kept. The row of the empty word counts all documents.
    """
    is_toxic = F.coalesce(F.col("label") > 0, F.lit(False)).cast("int")
    schema = "word string, " + ", ".join(f"{name} long" for name in GROUPS)
    return stored(sample.select("text", (2 * is_toxic + F.col("half")).alias("group")).mapInArrow(_count, schema).groupBy("word")
                  .agg(*(F.sum(name).alias(name) for name in GROUPS))
                  .where((F.col("toxic0") + F.col("toxic1") >= LEAST_DOCS) | (F.col("word") == "")))


def strongest(counts: DataFrame, halves: tuple[int, ...] = (0, 1), most: int = 50_000) -> dict[str, float]:
    """Log-odds of toxic against clean documents for words and stems that speak for toxicity.

    Learns from the given halves of the counted documents. Keeps the `most` strongest at most, which bounds the
    size of the model.
    """
    toxic, clean = (sum((F.col(f"{label}{half}") for half in halves), F.lit(0)) for label in ("toxic", "clean"))
    rows = counts.select("word", toxic.alias("toxic"), clean.alias("clean"))
    every = rows.where("word = ''").first()
    if every is None:
        return {}
    odds = F.log((F.col("toxic") + 0.2) / (every.toxic + 1)) - F.log((F.col("clean") + 0.5) / (every.clean + 1))
    found = (rows.where((F.col("word") != "") & (F.col("toxic") >= LEAST_DOCS)).select("word", odds.alias("odds"))
             .where(F.col("odds") >= LEAST_ODDS).orderBy(F.desc("odds"), "word").limit(most))
    return {r["word"]: r["odds"] for r in found.collect()}


def learn_odds(sample: DataFrame, most: int = 50_000) -> dict[str, float]:
    """Log-odds of words and stems (see :func:`strongest`) from all documents of a labelled sample."""
    return strongest(count_words(sample.withColumn("half", F.lit(0))), most=most)


def _featured(odds: list[dict[str, float]]) -> Callable:
    """Features of each text with the words learned for its half."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicons, table = [Lexicon(of) for of in odds], compose(TARGETED, NEGATED, REPORTED)
        for batch in batches:
            rows = [features(text, lexicons[half], table)
                    for text, half in zip(batch.column("text").to_pylist(), batch.column("half").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.list_(pa.float64()))],
                                             ["label", "features"])
    return run


class ToxicityModel:
    """Learned insult weights and the coefficients that turn clause scores into a probability."""

    def __init__(self, odds: dict[str, float], beta: np.ndarray):
        self.odds, self.beta = odds, beta

    @classmethod
    def fit(cls, sample: DataFrame) -> ToxicityModel:
        """Fit on all rows of (doc_id, text, label).

        The coefficients are fitted on each half of the sample with words learned from the
        other half, so that words seen once do not look too reliable. A sample without toxic
        or without clean documents gives scores near its only label, or 0 if it is empty.
        """
        sample = sample.withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int"))
        counts = count_words(sample)
        rows = saved(sample.select("text", (F.col("label") > 0).cast("double").alias("label"), "half")
                     .mapInArrow(_featured([strongest(counts, (1,)), strongest(counts, (0,))]),
                                 "label double, features array<double>"))
        if rows.isEmpty():
            return cls({}, np.array([-20.0, 0, 0, 0, 0, 0]))
        return cls(strongest(counts), fit_logistic_rows(rows, 6))

    def score(self, docs: DataFrame) -> DataFrame:
        """All columns of `docs` with `score`, the probability that `text` is toxic.

        A null or empty text has no clause and gets the score of such a text.
        """
        odds, beta = self.odds, self.beta

        @F.pandas_udf("double")
        def toxic(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            lexicon, table = Lexicon(odds), compose(TARGETED, NEGATED, REPORTED)
            for texts in batches:
                rows = np.array([features(t, lexicon, table) for t in texts]).reshape(len(texts), len(beta))
                yield pd.Series(logistic(rows @ beta))

        return docs.withColumn("score", toxic("text"))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled ones outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = ToxicityModel.fit(labelled_sample(docs.select("doc_id", "text"), labels.where(fold("doc_id", 5) != 0), "toxic"))
    return model.score(docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "text")).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
