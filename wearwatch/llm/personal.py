"""Personal data in texts by weak supervision.

Patterns propose spans. Labelers then vote on each: a format check, a gazetteer of known
values and the words around it. No labels are needed: expectation-maximisation finds how
reliable each labeler is from how the votes agree, and a classifier trained on the resulting
probabilities decides which spans are personal data. Spans of the four base kinds that pass
their format check are always kept; the classifier adds others.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm.learning import fit_logistic, logistic
from wearwatch.llm.steps import saved

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
BASE = KINDS[:4]
_LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Spans outside the base kinds' formats: spelled-out addresses, local phone numbers, keys.
_EXTRA = (
    ("email", re.compile(r"\b[A-Za-z0-9._-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?[\[(]dot[\])] ?[A-Za-z]{2,12}){1,3}")),
    ("phone", re.compile(r"(?<![\w+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w.-])")),
    ("secret", re.compile(r"(?<=[\"'=: ])[A-Za-z0-9_]{32,}+")),
)
#: Known values: endings of addresses (two letters stand for a country), networks of single machines
#: and offices, leading digits of card issuers, calling and area codes, and prefixes of issued keys.
GAZETTEER = {
    "email": re.compile(r"(?<![A-Za-z])(?:[a-z]{2}|com|org|net|edu|gov|mil|int|info|biz)$", re.I),
    "ip": re.compile(r"^(?:10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168)\."),
    "card": re.compile(r"^(?:2[2-7]|3[04-9]|4|5[0-8]|6)"),
    "phone": re.compile(r"^(?:\+[1-9]|\(?[2-9][0-8][0-9](?![0-9]))"),
    "secret": re.compile(r"^(?:[sprw]k_|AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat|xox)"),
}
#: Words before a span that speak for its kind, and words that speak against any.
CONTEXT = {
    "email": re.compile(r"mail|contact|write to|schreib|courriel|correo", re.I),
    "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "card": re.compile(r"card|visa|credit|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|call|tel|mobil|fax", re.I),
    "secret": re.compile(r"token|secret|password|passwort|api.?key|clave", re.I),
}
AGAINST = re.compile(r"(?<![\w.@-])(?:isbn|versions?|sha(?:-?[0-9]+)?|md5|commits?|checksums?|order no|examples?)(?![\w-]|\.\w)", re.I)
_WINDOW = 30


def _email(text: str) -> Iterator[tuple[int, int, bool]]:
    end = last = 0
    for domain in _DOMAIN.finditer(text):
        at = domain.start()
        low = max(end, last)
        start = low + len(text[low:at].rstrip(_LOCAL))
        last = at + 1
        if start < at:
            end = domain.end()
            yield start, end, True


def luhn(digits: str) -> bool:
    """Whether a digit string ends with its Luhn check digit."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def spans(text: str) -> list[tuple[int, int, int, bool]]:
    """(start, kind, end, valid) of every base pattern's leftmost matches, in that order.

    Matches do not overlap within a kind. `valid` tells whether the format check passed.
    Work is linear in the text's length.
    """
    found = [(a, 0, b, ok) for a, b, ok in _email(text)]
    for m in _IP.finditer(text):
        parts = (p.lstrip("0") for p in m[0].split("."))
        found.append((m.start(), 1, m.end(), all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts)))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _digits(m[0])
            found.append((m.start(), 2, m.end(), 12 <= len(digits) <= 19 and luhn(digits)))
    for m in _PHONE.finditer(text):
        found.append((m.start(), 3, m.end(), 9 <= len(_digits(m[0])) <= 15))
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, votes) of all spans to judge, base ones first checked for format.

    `votes` packs one digit in base 3 for each labeler: 0 abstains, 1 against, 2 for. The
    labelers are format, gazetteer, context for and context against; a fifth digit is 1 for
    a base span that passed its check and 0 otherwise. Spans that overlap such a one are left out.
    """
    found = [(a, k, b, 2 if ok else 1, ok) for a, k, b, ok in spans(text)]
    taken = [(a, b) for a, _, b, _, ok in found if ok]
    starts, ends = [a for a, _ in taken], [*accumulate((b for _, b in taken), max, initial=0)]
    for kind, pattern in _EXTRA:
        for m in pattern.finditer(text):
            if kind != "secret" or re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]):
                found.append((m.start(), KINDS.index(kind), m.end(), 2 if kind == "email" else 0, False))
    out, seen = [], set()
    for a, k, b, form, ok in found:
        if (a, k) in seen or not ok and ends[bisect_left(starts, b)] > a:
            continue
        seen.add((a, k))
        kind, before = KINDS[k], text[max(0, a - _WINDOW):a]
        known = 2 if GAZETTEER[kind].search(text[max(a, b - 12):b] if k == 0 else text[a:b][:6]) else 0
        near = 2 if CONTEXT[kind].search(before) else 0
        against = 1 if AGAINST.search(before) else 0
        out.append((a, k, b, form + 3 * known + 9 * near + 27 * against + 81 * ok))
    return sorted(out)


def _votes(packed: np.ndarray) -> np.ndarray:
    return np.stack([packed // 3 ** i % 3 for i in range(4)], axis=1)


def reliabilities(packed: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that spans with the given votes are personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth; each has its own rates of votes for and
    against in both classes. Starts from the majority of votes.
    """
    votes = _votes(packed)
    truth = np.clip(0.5 + 0.2 * ((votes == 2).sum(1) - (votes == 1).sum(1)), 0.05, 0.95)
    for _ in range(rounds):
        yes, no = counts * truth, counts * (1 - truth)
        score = np.log((yes.sum() + 1) / (no.sum() + 1)) * np.ones(len(votes))
        for labeler in range(votes.shape[1]):
            for vote in (1, 2):
                on = votes[:, labeler] == vote
                score[on] += (np.log((yes[on].sum() + 0.5) / (yes.sum() + 1.5))
                              - np.log((no[on].sum() + 0.5) / (no.sum() + 1.5)))
        truth = logistic(score)
    return truth


class SpanClassifier:
    """Decides by kind and votes whether a span is personal data."""

    def __init__(self, accepted: dict[int, set[int]]):
        self.accepted = accepted

    @classmethod
    def fit(cls, tally: list[tuple[int, int, int]]) -> SpanClassifier:
        """Fit on (kind, votes, count), at most a few hundred rows whatever the input's size."""
        accepted: dict[int, set[int]] = {}
        for kind in {k for k, _, _ in tally}:
            packed, counts = (np.array(x) for x in zip(*((v, n) for k, v, n in tally if k == kind)))
            truth = reliabilities(packed, counts)
            votes = _votes(packed)
            x = np.column_stack([np.ones(len(votes)), *((votes == v).astype(float) for v in (1, 2))])
            both = np.concatenate([x, x])
            beta = fit_logistic(both, np.repeat([1.0, 0.0], len(x)),
                                np.concatenate([counts * truth, counts * (1 - truth)]), ridge=0.1)
            # A span needs a vote for it besides a high score: silence is no evidence. Numbers
            # that fail their kind's format check, such as a card's check digit, are not of that kind.
            sure = (logistic(x @ beta) >= 0.5) & (votes == 2).any(1) & (votes[:, 0] != 1)
            accepted[kind] = set(packed[sure].tolist())
        return cls(accepted)


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.list_(pa.int64()))
    for batch in batches:
        found = [candidates(t or "") for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([[list(c) for c in f] for f in found], kind)],
                                         ["doc_id", "found"])


def _decide(model: SpanClassifier):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in batch.column("found").to_pylist():
                base = [(a, k, b) for a, k, b, v in found if v >= 81]
                kept = [(a, k, b) for a, k, b, v in found if v >= 81 or v in model.accepted.get(k, ())]
                text = [",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in s) for s in (base, kept)]
                rows.append([*(sum(k == i for _, k, _ in base) for i in range(4)),
                             hashlib.sha256(text[0].encode()).hexdigest(), text[1]])
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:4]),
                 *(pa.array(c, pa.string()) for c in columns[4:])],
                ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])
    return run


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in `text` of (doc_id, text), one row for each input row.

    Returns doc_id, the number of valid spans of each base kind, a SHA-256 of their list, and
    `spans`, the list of all spans as kind:start:end in code points, end exclusive. A null
    text counts as empty and has no spans.
    """
    found = saved(docs.select("doc_id", "text").mapInArrow(_propose, "doc_id long, found array<array<long>>"))
    tally = (found.select(F.explode("found").alias("f")).groupBy(F.col("f")[1].alias("kind"), F.col("f")[3].alias("votes"))
             .count().collect())
    model = SpanClassifier.fit([tuple(r) for r in tally])
    return found.mapInArrow(_decide(model), "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                            "base_sha256 string, spans string")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
