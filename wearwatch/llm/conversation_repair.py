"""Repair of damaged conversations with the fewest changes.

A sound conversation is an optional system turn, then user and assistant in turns, ending with
the assistant; or nothing. To repair one, its turns are aligned with target strings of that form,
one for each length that could still be cheapest, by the edit distance of Wagner and Fischer. The
cost of the best repair so far bounds the band of cells that Ukkonen's method looks at. Of equally
cheap repairs the one whose audit comes first in ASCII order is taken.

Long conversations are cut into stretches. Each is aligned once for every role that may come
next, and the cheapest chain of stretches is joined up, so the work grows with the number of turns.
The result is the same as for the whole: two equally cheap audits of the same turns never begin
alike and end apart, so the first of them stays first whatever follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Costs of the edits by the letter that stands for them in an audit, and of leaving a cut-off turn in.
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
#: Turns in a stretch.
STRETCH = 24
#: States between turns: nothing said yet, after the system, after the user, after the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_SPACE = " \t\n\v\f\r"
_NAMES = {"u": "user", "a": "assistant"}
_REPAIR = ("gaps long, blank long, duplicate long, truncated long, illegal long, "
           "cost long, audit string, repaired string")


def _least(surplus: int) -> int:
    """The least cost of having this many turns more than letters, or fewer."""
    return DELETE * surplus if surplus > 0 else -INSERT * surplus


def aligned(turns: str, target: str, most: int) -> tuple[int, str] | None:
    """The cheapest edits that turn `turns` into `target`, or None if they cost more than `most`.

    Each turn is the initial of its role, or `o` for an unknown one, as a capital if the turn is
    cut off; or `x` if it has to be deleted.
    """
    n, m = len(turns), len(target)
    none = most + 1
    ahead = [[none] * (m + 2) for _ in range(n + 2)]
    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            if _least(i - j) + _least((n - i) - (m - j)) > most:
                continue
            best = min((cost for _, cost, _, _ in _moves(turns, target, i, j, ahead)), default=none)
            ahead[i][j] = 0 if i == n and j == m else min(best, none)
    if ahead[0][0] > most:
        return None
    audit, i, j = [], 0, 0
    while i < n or j < m:
        letter, _, i, j = min(move for move in _moves(turns, target, i, j, ahead) if move[1] == ahead[i][j])
        audit.append(letter)
    return ahead[0][0], "".join(audit)


def _moves(turns: str, target: str, i: int, j: int, ahead: list[list[int]]) -> list[tuple[str, int, int, int]]:
    """Edits possible at turn `i` and letter `j`: (letter, cost to the end, next turn, next letter)."""
    moves = []
    letter = target[j:j + 1]
    if i < len(turns):
        turn = turns[i]
        moves.append(("D", DELETE + ahead[i + 1][j], i + 1, j))
        left_in = ahead[i + 1][j + 1] + CUT_OFF * turn.isupper()
        if letter and turn.lower() == letter:
            moves.append(("K", left_in, i + 1, j + 1))
        elif letter in _NAMES and turn != "x":
            moves.append(("R", REROLE + left_in, i + 1, j + 1))
    if letter in _NAMES:
        moves.append(("I", INSERT + ahead[i][j + 1], i, j + 1))
    return moves


def _target(start: int, length: int, system: bool) -> tuple[str, int]:
    """The letters that follow `start`, and the state after them."""
    said = ("s" * system + ("au" if start == USER else "ua") * (length // 2 + 1))[:length]
    return said, start if not said else {"s": SYSTEM, "u": USER, "a": ASSISTANT}[said[-1]]


@lru_cache(100_000)
def _stretch(turns: str, start: int, last: bool) -> dict[int, tuple[int, str]]:
    """The cheapest edits of a stretch after `start`, by the state they lead to."""
    found: dict[int, tuple[int, str]] = {}
    staying = sum(turn != "x" for turn in turns)
    longest = len(turns) * (DELETE + INSERT) // INSERT + 2
    for length in sorted(range(longest + 1), key=lambda n: abs(n - staying)):
        for system in (False, True) if start == START and length else (False,):
            target, end = _target(start, length, system)
            if last and end not in (START, ASSISTANT):
                continue
            most = found[end][0] if end in found else (len(turns) + 2) * (DELETE + INSERT)
            least = DELETE * (len(turns) - staying) + _least(staying - length)
            edits = aligned(turns, target, most) if least <= most else None
            if edits:
                found[end] = min(edits, found.get(end, edits))
    return found


def cheapest(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation."""
    states = {START: (0, "")}
    for first in range(0, len(turns), STRETCH):
        part, ways = turns[first:first + STRETCH], {}
        for state, (cost, audit) in states.items():
            for end, (more, edits) in _stretch(part, state, first + STRETCH >= len(turns)).items():
                way = (cost + more, audit + edits)
                ways[end] = min(way, ways.get(end, way))
        states = ways
    return min(states.values())


def _repaired(turns: list[tuple[str, str]], audit: str) -> str:
    """The turns as `role:text`, one a line, after the edits of `audit`."""
    lines, waiting, due = [], iter(turns), "u"
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(waiting)
        if letter == "D":
            continue
        lines.append(f"{role if letter == 'K' else _NAMES[due]}:{text}")
        if not (letter == "K" and role[:1] == "s"):
            due = "a" if due == "u" else "u"
    return "\n".join(lines)


def examined(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """Faults and repair of one conversation, given its turn numbers, and roles and texts in order."""
    known = {n for n in numbers if n is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    seen, code = set(), []
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for turn in turns:
        role, text = turn
        said = text.rstrip(_SPACE)
        fault = ("blank" if not said else "duplicate" if turn in seen
                 else "truncated" if said[-1] not in ".!?" else None)
        seen.add(turn)
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        if fault:
            faults[fault] += 1
            initial = initial.upper() if fault == "truncated" else "x"
        code.append(initial)
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest("".join(code))
    return gaps, *faults.values(), illegal, cost, audit, _repaired(turns, audit)


def _repair_of(lines: Iterator[tuple]) -> tuple:
    own = [(turn, (role, text)) for _, turn, role, text, said in lines if said]
    return examined([turn for turn, _ in own], [said for _, said in own])


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: what is wrong with it, and its cheapest repair.

    Args:
        turns: rows with conv_id, turn (integer), role and text. Other columns are ignored.
        conversations: conv_id of all conversations, if some may have lost all their turns.

    Turns are taken by number, null first, then by role and text; null roles and texts count as
    empty. A turn has one fault at most: it is blank, repeats an earlier one of the conversation
    in role and text, or is cut off before a full stop, exclamation or question mark. Blank and
    repeated turns have to go, which costs 2 like deleting any other; leaving in one that is cut
    off costs 5, another role 1, a new empty turn 5.

    Returns:
        conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours
        whose roles may not follow each other), cost, audit (K keep, R other role, D delete,
        I insert, in order) and repaired (`role:text`, one a line). All conversations have a row; one
        without turns has zeros and empty texts. Rows without conv_id form a conversation.

    The repaired text is one value, so a conversation has to fit into one task; tasks hold one
    conversation at a time.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *text, F.lit(True).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("said", F.lit(False)),
                                allowMissingColumns=True)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in zip(*(column.to_pylist() for column in batch.columns)))
        repairs = ((conv_id, *_repair_of(group)) for conv_id, group in groupby(lines, key=itemgetter(0)))
        while some := list(islice(repairs, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names=names)

    out = StructType([turns.schema["conv_id"], *StructType.fromDDL(_REPAIR).fields])
    names, types = out.names, to_arrow_schema(out).types
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
            .mapInArrow(work, out))
