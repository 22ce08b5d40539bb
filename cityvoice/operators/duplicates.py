"""Complaints that report the same problem: near in place and time, with a category in common.

Places are points in space, so that cells work alike at any latitude and across
the date line. Cells are so narrow and periods so short that all complaints of
one category in one cell and period report the same problem, however many they
are. What is left is to find the neighbouring cells that have one close enough
pair between them, and to join what hangs together.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityvoice.functions.parsing import parse_coords, parse_label_set, parse_wall_clock
from cityvoice.functions.sphere import AXES, on_earth, place_in_space, squared_distance, straight_line
from cityvoice.operators.components import components
from cityvoice.operators.offices import microseconds_between

DAY = 86_400_000_000

# Cells of a block side by side; pairs of neighbours are looked for within a block.
BLOCK = 16


def _reports(raw: DataFrame, reach: float, days: int) -> DataFrame:
    """ticket_id, place and time of each row that can link, once per category, with its ``cell``."""
    longitude, latitude = parse_coords("coords")
    created = microseconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), parse_wall_clock("timestamp"))
    rows = raw.select(
        "ticket_id", latitude.alias("latitude"), longitude.alias("longitude"), created.alias("time"), F.array_distinct(parse_label_set("type")).alias("categories")
    ).where(on_earth(F.col("latitude"), F.col("longitude")) & F.col("time").isNotNull())
    side = reach / math.sqrt(3) * (1 - 1e-9)
    cell = F.struct(
        "category", F.floor(F.col("time") / (days * DAY)).alias("period"), *(F.floor(F.col(a) / side).alias(f"at_{a}") for a in AXES)
    )
    return (
        rows.select("ticket_id", "time", *place_in_space(F.col("latitude"), F.col("longitude")), F.explode("categories").alias("category"))
        .select("ticket_id", "time", *AXES, cell.alias("cell"))
    )


def _neighbours(cells: DataFrame, reach: float, days: int) -> DataFrame:
    """Pairs (a, b) of cells that may have a close pair between them; ``sure`` if they do.

    A cell is looked up in the blocks that it reaches, where the others are at home.
    """
    def block(axis: str, shift: int = 0) -> Column:
        return F.floor((F.col(f"cell.at_{axis}") + shift) / BLOCK)

    reached = F.array_distinct(F.array(*(F.struct(*(block(a, s).alias(a) for a, s in zip(AXES, shifts))) for shifts in product((-2, 2), repeat=3))))
    periods = F.array(F.col("cell.period"), F.col("cell.period") + 1)
    one = cells.select(F.struct(*cells.columns).alias("a"), F.col("cell.category").alias("category"), F.explode(reached).alias("block"), periods.alias("periods"))
    one = one.select("a", "category", "block", F.explode("periods").alias("period"))
    other = cells.select(F.struct(*cells.columns).alias("b"), F.col("cell.category").alias("category"), F.struct(*(block(a).alias(a) for a in AXES)).alias("block"), F.col("cell.period").alias("period"))
    gap = far = F.lit(0.0)
    for axis in AXES:
        low_a, high_a, low_b, high_b = (F.col(f"{side}.{end}_{axis}") for side in "ab" for end in ("low", "high"))
        gap = gap + F.pow(F.greatest(low_b - high_a, low_a - high_b, F.lit(0.0)), 2)
        far = far + F.pow(F.greatest(high_b - low_a, high_a - low_b), 2)
    in_time = F.col("b.low_time") - F.col("a.high_time") <= days * DAY
    once = (F.col("a.cell.period") < F.col("b.cell.period")) | (F.col("a.cell") < F.col("b.cell"))
    return one.join(other, ["category", "block", "period"]).where(once & in_time & (gap <= reach**2)).select("a", "b", (far <= reach**2).alias("sure"))


def _close_pairs(pairs: DataFrame, reports: DataFrame, reach: float, days: int) -> DataFrame:
    """The pairs of cells with two reports that are close enough, looking at each distinct place."""
    cells = pairs.select(F.explode(F.array("a.cell", "b.cell")).alias("cell")).distinct()
    places = (
        reports.join(cells, "cell", "left_semi")
        .groupBy("cell", *AXES)
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
        .groupBy("cell")
        .agg(F.collect_list(F.struct(*AXES, "first", "last")).alias("places"))
    )

    def close(a: Column, b: Column) -> Column:
        return (squared_distance(a, b) <= reach**2) & (b["first"] - a["last"] <= days * DAY)

    of_a, of_b = (places.select(F.col("cell").alias(f"cell_{s}"), F.col("places").alias(f"places_{s}")) for s in "ab")
    return (
        pairs.join(of_a, F.col("a.cell") == F.col("cell_a"))
        .join(of_b, F.col("b.cell") == F.col("cell_b"))
        .where(F.exists("places_a", lambda a: F.exists("places_b", lambda b: close(a, b))))
        .select("a", "b")
    )


def group_duplicate_reports(raw: DataFrame, metres: float = 100.0, days: int = 14) -> DataFrame:
    """Per ticket of an export: group_id, the smallest ticket of its group, and group_size.

    Two tickets link when a row of each lies within ``metres`` and ``days`` of the
    other and shares a category; a group is all that hangs together by links.
    Rows without a readable time, a category or a place on earth link nothing.

    Only cells and the tickets that join them enter the search for groups, so a
    crowded spot costs as much as any other one.
    """
    reach = straight_line(metres)
    # written once, since reading places, times and categories costs much and three steps need them
    reports = _reports(raw, reach, days).checkpoint()
    ends = [end(c).alias(f"{name}_{c}") for c in ("time", *AXES) for name, end in (("low", F.min), ("high", F.max))]
    cells = reports.groupBy("cell").agg(F.min("ticket_id").alias("ticket"), *ends).checkpoint()

    pairs = _neighbours(cells, reach, days).checkpoint()
    linked = pairs.where("sure").select("a", "b").union(_close_pairs(pairs.where("not sure"), reports, reach, days))
    # a ticket belongs to the first ticket of each of its cells
    firsts = reports.select("ticket_id", "cell").join(cells.select("cell", "ticket"), "cell").groupBy("ticket_id").agg(F.collect_set("ticket").alias("firsts"))
    firsts = firsts.select("ticket_id", F.array_min("firsts").alias("first"), "firsts").checkpoint()
    shared = firsts.where(F.size("firsts") > 1).select(F.col("first").alias("a"), F.explode("firsts").alias("b"))
    roots = components(linked.select("a.ticket", F.col("b.ticket").alias("other")).toDF("a", "b").union(shared))

    groups = firsts.select("ticket_id", "first").join(roots.withColumnRenamed("node", "first"), "first", "left")
    groups = groups.select("ticket_id", F.coalesce("root", "first").alias("group_id")).checkpoint()
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    placed = groups.join(sizes, "group_id").select("ticket_id", "group_id", "group_size")
    return raw.select("ticket_id").distinct().join(placed, "ticket_id", "left").select(
        "ticket_id", F.coalesce("group_id", "ticket_id").alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size")
    )
