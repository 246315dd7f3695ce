"""Conversation repair against a search through all edits, and the odd cases.  The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from fraglens.llm import conversations
from fraglens.llm.conversations import _folded, edits_of, repair_of

COLUMNS = "conv_id long, turn long, role string, text string"


def _every(rows: str) -> tuple[int, str]:
    """The cheapest edits by trying all of them, with up to two insertions at each place."""
    best = None
    for choice in itertools.product(*[["", "u", "a", "ua", "au"] for _ in range(len(rows) + 1)]):
        for fate in itertools.product("KUAD", repeat=len(rows)):
            roles, cost, audit = "", 0, ""
            for i in range(len(rows) + 1):
                roles, cost, audit = roles + choice[i], cost + 5 * len(choice[i]), audit + "I" * len(choice[i])
                if i == len(rows):
                    break
                row = rows[i]
                if fate[i] == "D":
                    cost, audit = cost + 2, audit + "D"
                elif row == "-":
                    cost = 1 << 30
                else:
                    roles += row.lower() if fate[i] == "K" else fate[i].lower()
                    cost += (5 if row.isupper() else 0) + (fate[i] != "K")
                    audit += "K" if fate[i] == "K" else "R"
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                best = (cost, audit)
    return best


def test_repairs_are_the_cheapest_and_least():
    rows = ["".join(r) for n in range(4) for r in itertools.product("suaUo-", repeat=n)]
    for row in random.Random(3).sample(rows, 120):
        assert edits_of(row)[:2] == _every(row), row


def test_long_conversations_are_repaired_like_short_ones():
    pick = random.Random(5)
    for n in [*range(1, 12), 40, 90]:
        for _ in range(8):
            rows = "".join(pick.choice("suuaauuaaoSUAO") for _ in range(n))
            assert _folded(rows) == repair_of(rows), rows
    assert repair_of("ua" * 20_000 + "u") == (2, "K" * 40_000 + "D")


@pytest.fixture
def told(spark):
    turns = [
        (1, None, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "user", " \t\n"), (2, 5, "assistant", "So it is"), (2, 6, "assistant", "Because."),
        (3, 1, None, None), (4, 7, "tool", "Done."), (4, 9, "assistant", "Fine."), (None, 1, "user", "Lost."),
    ]
    frame = spark.createDataFrame(turns, COLUMNS).selectExpr("*", "'x' as place", "1 as steps", "'y' as fault")
    plans, repaired = conversations.repair(frame)
    return plans, repaired


def test_faults_and_repairs_of_whole_conversations(told):
    plans, repaired = told
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in plans.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 3, 6, "KDDDK"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (1, 0, 0, 0, 1, 1, "RK")}
    turns = [(r.conv_id, r.role, r.text) for r in repaired.orderBy("conv_id", "place", "part").collect()]
    assert turns == [
        (1, "system", "Be kind."), (1, "user", "Hello."), (1, "assistant", "Hi!"), (2, "user", "Why?"), (2, "assistant", "Because."),
        (4, "user", "Done."), (4, "assistant", "Fine.")]
    sums = {r.conv_id: r.sha256 for r in conversations.digest(repaired).collect()}
    assert sums[2] == hashlib.sha256(b"user:Why?\nassistant:Because.").hexdigest() and set(sums) == {1, 2, 4}


def test_inserted_turns_are_empty(spark):
    inspected = conversations.inspect(spark.createDataFrame([(1, 1, "user", "A."), (1, 2, "tool", "B.")], COLUMNS))
    plans = spark.createDataFrame([(1, ["Ka", "Ua"])], "conv_id long, steps array<string>")
    turns = conversations.repaired(inspected, plans).orderBy("place", "part").collect()
    assert [(r.role, r.text) for r in turns] == [("user", "A."), ("assistant", ""), ("user", "B."), ("assistant", "")]


def test_no_turns(spark):
    plans, repaired = conversations.repair(spark.createDataFrame([], COLUMNS))
    assert plans.collect() == [] and conversations.digest(repaired).collect() == []
