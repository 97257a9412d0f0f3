"""Conversation repairs against a search over all edit sequences. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from tidemark.llm.conversations import (
    cheapest_edits,
    edit_list,
    examined_turns,
    repair_plans,
)


def best_by_table(turns: str) -> tuple[int, str]:
    """Least (cost, letters) over all edits, filled in turn by turn."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    def with_inserts(row: dict) -> dict:
        for _ in range(3):
            for last, (cost, letters) in list(row.items()):
                for role in follow[last].replace("s", ""):
                    row[role] = min(row.get(role, (10**9, "")), (cost + 3, letters + "I"))
        return row

    row = with_inserts({"": (0, "")})
    for turn in turns:
        new: dict[str, tuple[int, str]] = {}
        for last, (cost, letters) in row.items():
            options = [(last, cost + 4, "D")]
            if turn != "-":
                extra = 3 * turn.isupper()
                options += [(r, cost + extra, "K") for r in follow[last] if r == turn.lower()]
                options += [(r, cost + extra + 3, "R") for r in follow[last] if r != "s"]
            for role, total, letter in options:
                new[role] = min(new.get(role, (10**9, "")), (total, letters + letter))
        row = with_inserts(new)
    return min(row[last] for last in ("", "a") if last in row)


def test_edits_equal_full_table():
    draw = random.Random(2)
    for size in range(12):
        for _ in range(250):
            turns = "".join(draw.choices("suaxSUAX-", weights=[1, 5, 5, 1, 1, 2, 2, 1, 2], k=size))
            assert cheapest_edits(turns) == best_by_table(turns), turns


def test_long_conversation():
    assert cheapest_edits("s" + "ua" * 3_000 + "u") == (3, "K" * 6_002 + "I")


def test_every_repair_is_sound():
    draw = random.Random(4)
    for _ in range(500):
        turns = "".join(draw.choices("suaUA-x", k=draw.randrange(0, 30)))
        edits = edit_list(turns, cheapest_edits(turns)[1])
        roles = "".join(e["role"][0] if e["role"] else turns[e["place"] - 1].lower() for e in edits if e["edit"] != "D")
        assert re.fullmatch("(s?(ua)+)?", roles)
        assert [e["place"] for e in edits if e["place"]] == list(range(1, len(turns) + 1))


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_plans(examined_turns(turns)).count() == 0
