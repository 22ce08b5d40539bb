"""The chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from cityvoice.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, part string, fault string"


def _faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def _cheapest(rows, faults):
    """(cost, audit, repaired lines), by a full table over the turns and the last role."""
    best = {"": (0, "", ())}

    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for last, (cost, audit, lines) in best.items():
            starts, state = [], (last, cost, audit, lines)
            for _ in range(3):
                starts.append(state)
                other = "assistant" if state[0] == "u" else "user"
                state = (other[0], state[1] + 3, state[2] + "I", (*state[3], f"{other}:"))
            for at, paid, letters, said in starts:
                steps = [(at, (paid + 4, letters + "D", said))]
                if fault in (None, "truncated"):
                    extra = 3 if fault else 0
                    other = "assistant" if at == "u" else "user"
                    steps.append((other[0], (paid + 3 + extra, letters + "R", (*said, f"{other}:{text}"))))
                    if role and at + role[0] in ("s", "u", "su", "ua", "au"):
                        steps.append((role[0], (paid + extra, letters + "K", (*said, f"{role}:{text}"))))
                for state, new in steps:
                    after[state] = min(after.get(state, new), new)
        best = after
    for _ in range(2):
        for last, (cost, audit, lines) in list(best.items()):
            role = "assistant" if last == "u" else "user"
            new = (cost + 3, audit + "I", (*lines, f"{role}:"))
            best[role[0]] = min(best.get(role[0], new), new)
    return min(value for last, value in best.items() if last in ("", "a"))


def _expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = _faults(rows)
    cost, audit, lines = _cheapest(rows, faults)
    turns = [t for t, _, _ in rows if t is not None]
    count = Counter(faults)
    initials = [r[:1] for _, r, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        count["blank"], count["duplicate"], count["truncated"],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def _random_turns(draw, n):
    role = lambda: draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
    text = lambda: draw.choice(["Yes.", "No!", "and so", " \n", "", None, f"Text {draw.randrange(9)}?", "ends. \t"])
    return [(draw.choice([None, *range(n)]), role(), text()) for _ in range(n)]


@pytest.fixture()
def many_parts(spark):
    """Keep small partitions apart, so that conversations span several."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def chats():
    draw = random.Random(3)
    return {i: _random_turns(draw, draw.choice([1, 2, 3, 5, 8, 12])) for i in range(300)} | {500: _random_turns(draw, 700)}


def _check(spark, chats):
    rows = [(c, *row, "x", "y") for c, turns in chats.items() for row in turns]
    table = spark.createDataFrame(rows, SCHEMA)
    repaired = conversations.repair_conversations(table)
    got = {r[0]: tuple(r)[1:] for r in conversations.summarize_repairs(repaired, table).collect()}
    assert got == {c: _expected(turns) for c, turns in chats.items()}
    return repaired


def test_repairs_equal_a_full_table_of_costs(spark, chats, many_parts):
    repaired = _check(spark, chats).orderBy("conv_id", "part", "place").collect()
    left = {c: "" for c in chats}
    for r in repaired:
        left[r["conv_id"]] += r["role"][0] if r["role"] else ""
    assert all(re.fullmatch("(s?(ua)+)?", x) for x in left.values())
    assert len({r["part"] for r in repaired if r["conv_id"] == 500}) > 1  # the long one is shared out


def test_one_conversation_over_all_tasks(spark, many_parts):
    draw = random.Random(8)
    for n in (40, 90):
        _check(spark, {7: _random_turns(draw, n)})


def test_conversations_without_rows_and_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    ids = spark.createDataFrame([(1,), (None,), (1,)], "conv_id long")
    empty = hashlib.sha256(b"").hexdigest()
    got = conversations.summarize_repairs(conversations.repair_conversations(none), ids).collect()
    assert sorted(got, key=str) == sorted([(1, *[0] * 6, "", empty), (None, *[0] * 6, "", empty)], key=str)
    unnamed = spark.createDataFrame([(None, 1, "user", "a.", "", ""), (None, 2, "user", "b", "", "")], SCHEMA)
    row = conversations.summarize_repairs(conversations.repair_conversations(unnamed), ids.where("conv_id is null")).first()
    assert (row["cost"], row["audit"]) == (6, "KR")


def test_very_long_text(spark):
    text = "word " * 400_000 + "."
    table = spark.createDataFrame([(1, 1, "user", text), (1, 2, "assistant", text)], "conv_id long, turn long, role string, text string")
    assert {(r["edit"], len(r["text"])) for r in conversations.repair_conversations(table).collect()} == {("K", len(text))}
