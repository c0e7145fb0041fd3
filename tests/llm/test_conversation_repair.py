"""Conversation repair against an exhaustive search, and on conversations made up for the test."""

import random
from functools import lru_cache

import pytest

from wearwatch.llm import conversation_repair as cr

AFTER = {cr.START: (cr.USER, "u"), cr.SYSTEM: (cr.USER, "u"), cr.USER: (cr.ASSISTANT, "a"), cr.ASSISTANT: (cr.USER, "u")}


def exhaustive(turns: str) -> tuple[int, str]:
    """The least (cost, audit) over all edits, with up to three new turns in a row."""
    @lru_cache(None)
    def rest(i, state, added):
        ways = []
        if i < len(turns):
            turn, (then, due) = turns[i], AFTER[state]
            ways.append((2, "D", i + 1, state, 0))
            left_in = 5 * turn.isupper()
            if turn.lower() == "s" and state == cr.START:
                ways.append((left_in, "K", i + 1, cr.SYSTEM, 0))
            if turn != "x":
                same = turn.lower() == due
                ways.append((left_in + (not same), "K" if same else "R", i + 1, then, 0))
        if added < 3:
            ways.append((5, "I", i, AFTER[state][0], added + 1))
        found = [(0, "")] if i == len(turns) and state in (cr.START, cr.ASSISTANT) else []
        for cost, letter, *then in ways:
            more, audit = rest(*then)
            found.append((cost + more, letter + audit))
        return min(found, default=(10 ** 9, ""))
    return rest(0, cr.START, 0)


@pytest.mark.parametrize("stretch", [3, 24])
def test_repairs_are_the_cheapest_and_first_in_order(monkeypatch, stretch):
    monkeypatch.setattr(cr, "STRETCH", stretch)
    cr._stretch.cache_clear()
    random.seed(stretch)
    for n in [*range(9)] * 40:
        turns = "".join(random.choice("suaSUAxoO") for _ in range(n))
        assert cr.cheapest(turns) == exhaustive(turns), turns
    turns = "".join(random.choice("uauaxUA") for _ in range(60))
    assert cr.cheapest(turns) == exhaustive(turns)


def repaired(spark, rows, **more):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return {r["conv_id"]: r for r in cr.repair(turns, **more).collect()}


def test_faults_and_repairs(spark):
    # Made-up chat turns with faults.
    found = repaired(spark, [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Yes?"), (1, 4, "assistant", "Yes?"), (1, 5, "user", " \n"),
        (2, 0, "assistant", "Good day."), (2, 1, "assistant", "Well!"),
        (3, 0, "user", "What is"), (3, 1, "user", "What is this?"),
        (4, None, "system", "Be kind."), (4, 1, "user", "Why?"), (4, 1, "user", "Why?"),
        (2 ** 60 + 1, 0, None, None), (None, 0, "user", "Who?"), (None, 1, "assistant", "I.")])
    rows = {k: tuple(r[1:]) for k, r in found.items()}
    assert rows[1] == (2, 1, 1, 0, 1, 4, "KKDD", "user:Hello.\nassistant:Yes?")
    assert rows[2] == (0, 0, 0, 0, 1, 1, "RK", "user:Good day.\nassistant:Well!")
    assert rows[3] == (0, 0, 0, 1, 1, 4, "DD", "")
    assert rows[4] == (0, 0, 1, 0, 1, 4, "RRD", "user:Be kind.\nassistant:Why?")
    assert rows[2 ** 60 + 1] == (0, 1, 0, 0, 0, 2, "D", "")
    assert rows[None] == (0, 0, 0, 0, 0, 0, "KK", "user:Who?\nassistant:I.")


def test_conversations_without_turns(spark):
    every = spark.createDataFrame([(1,), (1,), (2,)], "conv_id long")
    found = repaired(spark, [(1, 0, "user", "Made up.")], conversations=every)
    assert tuple(found[2]) == (2, 0, 0, 0, 0, 0, 0, "", "") and found[1]["audit"] == "D"
    assert repaired(spark, []) == {}


def test_one_long_conversation(spark):
    rows = [(7, n, ("user", "assistant")[n % 2], f"Line {n}.") for n in range(3000)]
    (row,) = repaired(spark, rows).values()
    assert (row["cost"], row["audit"]) == (0, "K" * 3000)
