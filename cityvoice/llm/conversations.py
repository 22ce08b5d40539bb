"""Repair the structure of chat conversations with the fewest edits.

A sound conversation may open with a system turn and then alternates between
user and assistant, the assistant last; an empty one is sound too. Turns may be
kept, given the other role, deleted, or inserted without text, each at a price.

What has been read of a conversation leaves it in one of four states: nothing
yet, after a system turn, after a user turn, after an assistant turn. The
cheapest edits are found by divide and conquer: cost vectors over the four
states run forward from the start and backward from the end, meet in the middle,
and fix the state there; each half is then solved alone. So a conversation needs
one letter per turn and no table of all its prefixes.

The turns are sorted over all tasks, so that one conversation may span many. The
same vectors then fix the states at the borders between tasks first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from cityvoice.llm.batches import broadcast_numbers
from cityvoice.session import shared_root
from cityvoice.workers import ship_package

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3

# States: 0 nothing yet, 1 after a system turn, 2 after a user turn, 3 after an assistant turn.
AFTER = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
INSERTED = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}

NEVER = (math.inf, 9)
REPAIRED = (
    "conv_id long, part int, place long, turn long, fault string, initial string, edit string, role string, text string"
)
BATCH_ROWS, BATCH_CHARS = 10_000, 4_000_000


def _prices(initial: str, fault: str | None) -> tuple:
    """(cost, letters) of the cheapest edits that consume one turn, for each state before and after it."""
    table = [[None] * 4 for _ in range(4)]
    for before in range(4):
        state = before
        for inserts in range(3):
            extra = TRUNCATED if fault == "truncated" else 0
            options = [(DELETE, "D", state)]
            if fault in (None, "truncated"):
                options.append((REROLE + extra, "R", INSERTED[state]))
                if AFTER.get(initial, (None,) * 4)[state]:
                    options.append((extra, "K", AFTER[initial][state]))
            for cost, letter, after in options:
                edits = (inserts * INSERT + cost, "I" * inserts + letter)
                table[before][after] = min(table[before][after] or edits, edits)
            state = INSERTED[state]
    return tuple(map(tuple, table))


KINDS = [(initial, fault) for initial in ("s", "u", "a", "") for fault in (None, "truncated", "blank")]
PRICES = [_prices(*kind) for kind in KINDS]
# After the last turn only inserts are left, until the conversation is whole.
END = len(PRICES)
PRICES.append((((0, ""), None, None, None), ((2 * INSERT, "II"), None, None, None), ((INSERT, "I"), None, None, None), ((0, ""), None, None, None)))


@lru_cache(maxsize=100_000)
def _ahead(reached: tuple, kind: int) -> tuple[float, tuple]:
    """Costs after one more turn.

    ``reached`` holds for each state its cost and the rank of its audit, the
    edits' letters, among those of the other states. No audit of as many turns
    is the beginning of another, so ranks decide between longer ones too.
    Returns the least cost and the vector of what exceeds it.
    """
    best = []
    for after in range(4):
        options = [
            (reached[before][0] + step[0], reached[before][1], step[1])
            for before in range(4)
            if (step := PRICES[kind][before][after]) and reached[before] != NEVER
        ]
        best.append(min(options, default=None))
    order = sorted({b[1:] for b in best if b})
    least = min(b[0] for b in best if b)
    return least, tuple((b[0] - least, order.index(b[1:])) if b else NEVER for b in best)


@lru_cache(maxsize=100_000)
def _back(left: tuple, kind: int) -> tuple:
    """Costs from the state before one turn to the end, less the least of them."""
    costs = [min((s[0] + left[q] for q, s in enumerate(row) if s), default=math.inf) for row in PRICES[kind]]
    return tuple(c - min(costs) for c in costs)


def _only(state: int, other, here) -> tuple:
    return tuple(here if s == state else other for s in range(4))


def repair(kinds: bytes, start: int, end: int) -> list[str]:
    """The letters of the cheapest edits for each turn; of equally cheap ones the first in order of their letters."""
    if len(kinds) == 1:
        return [PRICES[kinds[0]][start][end][1]]
    half = len(kinds) // 2
    ahead, left = _only(start, NEVER, (0, 0)), _only(end, math.inf, 0)
    for kind in kinds[:half]:
        ahead = _ahead(ahead, kind)[1]
    for kind in reversed(kinds[half:]):
        left = _back(left, kind)
    crossing = min(range(4), key=lambda s: (ahead[s][0] + left[s], ahead[s][1]))
    return repair(kinds[:half], start, crossing) + repair(kinds[half:], crossing, end)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, kinds of its turns, their rows) of each conversation in a sorted partition; rows are (fault, *other columns)."""
    conversation, kinds, rows, last = None, bytearray(), [], None
    for batch in batches:
        for conv_id, turn, one, two, initial, fault, later, *others in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and conv_id != conversation:
                yield conversation, bytes(kinds), rows
                kinds, rows, last = bytearray(), [], None
            conversation = conv_id
            if fault != "blank" and (later or (turn, one, two) == last):
                fault = "duplicate"
            last = (turn, one, two)
            kinds.append(KINDS.index((initial if initial in AFTER else "", "blank" if fault == "duplicate" else fault)))
            rows.append((fault, turn, initial, *others))
    if rows:
        yield conversation, bytes(kinds), rows


def _border_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the first and the last conversation of a partition cost from each state to each other one."""
    first = last = None
    for conv_id, kinds, rows in _runs(batches):
        last = (conv_id, kinds, rows[0][-1])
        first = first or last
    for conv_id, kinds, part in {id(x): x for x in (first, last) if x}.values():
        table = []
        for start in range(4):
            total, ahead = 0, _only(start, NEVER, (0, 0))
            for kind in kinds:
                least, ahead = _ahead(ahead, kind)
                total += least
            table += [(total + cost, rank) for cost, rank in ahead]
        yield pa.RecordBatch.from_pydict(
            {"conv_id": pa.array([conv_id], pa.int64()), "part": pa.array([part], pa.int32()), "costs": [[float(c) for c, _ in table]], "ranks": [[r for _, r in table]]}
        )


def _border_states(borders: list) -> dict:
    """(start, end) of each piece of the conversations that span partitions, by part and conversation; the last piece has no end."""
    pieces: dict = {}
    for row in sorted(borders, key=lambda r: r["part"]):
        pieces.setdefault(row["conv_id"], []).append(row)
    states = {}
    for conv_id, parts in pieces.items():
        if len(parts) == 1:
            continue
        ahead = [_only(0, NEVER, (0, 0))]
        for piece in parts[:-1]:
            best = [
                min((ahead[-1][p][0] + piece["costs"][4 * p + q], ahead[-1][p][1], piece["ranks"][4 * p + q]) for p in range(4))
                for q in range(4)
            ]
            order = sorted({b[1:] for b in best})
            ahead.append(tuple((b[0], order.index(b[1:])) for b in best))
        left, crossings = [PRICES[END][s][0][0] for s in range(4)], [None]
        for piece, reached in zip(reversed(parts), reversed(ahead)):
            left = [min(piece["costs"][4 * p + q] + left[q] for q in range(4)) for p in range(4)]
            crossings.append(min(range(4), key=lambda s: (reached[s][0] + left[s], reached[s][1])))
        crossings.reverse()
        for piece, start, end in zip(parts, crossings, crossings[1:]):
            states[piece["part"], conv_id] = (start, end)
    return states


def _repaired_rows(states: dict):
    """Rows of ``REPAIRED`` for each partition, given the states at its borders."""
    schema = to_arrow_schema(_parse_datatype_string(REPAIRED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, chars = [], 0
        for conv_id, kinds, rows in _runs(batches):
            part = rows[0][-1]
            state, end = states.get((part, conv_id), (0, None))
            edits = repair(kinds, state, end) if end is not None else repair(kinds + bytes([END]), state, 0)
            place = 0
            for i, letters in enumerate(edits):
                for letter in letters:
                    fault = turn = initial = role = text = None
                    if letter != "I":
                        fault, turn, initial, role, text, _ = rows[i]
                    if letter == "K":
                        state = AFTER[initial][state]
                    elif letter == "D":
                        role = text = None
                    else:
                        state = INSERTED[state]
                        role, text = ROLES[state], text or ""
                    out.append((conv_id, part, place, turn, fault, initial, letter, role, text))
                    place, chars = place + 1, chars + len(text or "")
                    if len(out) >= BATCH_ROWS or chars >= BATCH_CHARS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                        out, chars = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return run


def _fault(text: Column) -> Column:
    """Is a text blank, or does it stop within a sentence?"""
    return F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn of the repaired conversations, and the deleted ones, in order.

    ``conversations`` needs conv_id, turn, role and text; a conversation's rows
    are ordered by turn (nulls first), then role and text. Faults are ``blank``,
    ``duplicate`` (an earlier turn of the conversation has the same role and
    text) and ``truncated`` (no ``.``, ``!`` or ``?`` at the end); the first that
    applies is given. Blank and duplicate turns are deleted; other edits are
    chosen by cost, and kept truncated turns cost extra.

    Returns conv_id, part and place (their order is that of the turns), turn,
    fault and role initial as found, edit (``K`` kept, ``R`` other role, ``I``
    inserted, ``D`` deleted), role and text after the repair (null if deleted).
    Null roles and texts read as empty ones. Rows without a conv_id form one
    conversation. An empty table gives no rows.
    """
    ship_package(conversations.sparkSession)
    shared_root(conversations.sparkSession)
    said = F.struct("role", "text")
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).select("*", F.xxhash64("conv_id", said).alias("one"), F.xxhash64(said, F.lit(1), "conv_id").alias("two"))
    repeated = rows.groupBy("one", "two").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("turn")).alias("first")).where("n > 1")
    repeated = broadcast_numbers(repeated.select("one", "two", F.col("first.turn").alias("first"), F.lit(True).alias("again")))
    order = ("conv_id", "turn", "role", "text")
    ordered = (
        rows.join(repeated, ["one", "two"], "left")
        .select(
            "conv_id", "turn", "one", "two", F.substr("role", F.lit(1), F.lit(1)).alias("initial"), _fault(F.col("text")).alias("fault"),
            (F.coalesce("again", F.lit(False)) & ~F.col("turn").eqNullSafe(F.col("first"))).alias("later"), "role", "text",
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    borders = ordered.drop("role", "text").mapInArrow(_border_costs, "conv_id long, part int, costs array<double>, ranks array<long>")
    return ordered.mapInArrow(_repaired_rows(_border_states(borders.collect())), REPAIRED)


def summarize_repairs(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: what was wrong and how it was repaired.

    gaps counts the turn numbers missing between the first and the last one,
    illegal the neighbours whose roles may not follow each other. audit has one
    letter per edit, repaired_sha256 the digest of the repaired ``role:text``
    lines. A conversation without rows in ``repaired`` has zeros and empty texts.
    """
    row = F.struct("part", "place", "turn", "fault", "initial", "edit", F.concat_ws(":", "role", "text").alias("line"))
    turns = repaired.groupBy(F.col("conv_id").alias("id")).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    found = F.filter("rows", lambda r: r["edit"] != "I")
    numbers = F.array_distinct(F.filter(F.transform("rows", lambda r: r["turn"]), lambda t: t.isNotNull()))
    pairs = F.zip_with("initials", F.slice("initials", 2, F.greatest(F.size("initials"), F.lit(1))), lambda a, b: F.concat(a, b))
    edits = F.transform("rows", lambda r: r["edit"])
    prices = {"K": 0, "R": REROLE, "I": INSERT, "D": DELETE}
    cost = F.aggregate(
        "rows",
        F.lit(0).cast("long"),
        lambda total, r: total
        + F.element_at(F.create_map(*(F.lit(x) for pair in prices.items() for x in pair)), r["edit"])
        + F.when((r["fault"] == "truncated") & (r["edit"] != "D"), TRUNCATED).otherwise(0),
    )

    def faults(name: str) -> Column:
        return F.size(F.filter("rows", lambda r: r["fault"] == name)).cast("long").alias(name)

    facts = turns.withColumn("initials", F.transform(found, lambda r: r["initial"])).select(
        "id",
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long").alias("gaps"),
        *map(faults, ("blank", "duplicate", "truncated")),
        F.size(F.filter(pairs, lambda p: p.isNotNull() & ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        cost.alias("cost"),
        F.array_join(edits, "").alias("audit"),
        F.array_join(F.transform(F.filter("rows", lambda r: r["edit"] != "D"), lambda r: r["line"]), "\n").alias("lines"),
    )
    ids = conversations.select("conv_id").distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.sha2(F.encode(F.coalesce("lines", F.lit("")), "UTF-8"), 256)
    return ids.join(facts, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest.alias("repaired_sha256")
    )
