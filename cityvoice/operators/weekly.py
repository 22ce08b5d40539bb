"""How many complaints a district will receive in a week, four weeks ahead.

What is expected is the district's weekly mean over some of the latest weeks that
are known by then. How many weeks to look back is learned: few follow a trend
soon, many even out chance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cityvoice.functions.parsing import parse_wall_clock

# The latest week known four weeks ahead began so many weeks earlier.
AHEAD = 5
WINDOWS = (2, 4, 8, 13, 26, 52)


def weekly_complaints(raw: DataFrame) -> DataFrame:
    """district, week (its Monday) and complaints: distinct tickets with a row created in that week."""
    week = F.trunc(parse_wall_clock("timestamp").cast("date"), "week")
    rows = raw.select("district", week.alias("week"), "ticket_id").where("week is not null").distinct()
    return rows.groupBy("district", "week").agg(F.count(F.lit(1)).alias("complaints"))


def _number(week) -> Column:
    return F.floor(F.date_diff(week, F.lit("1970-01-05").cast("date")) / 7)


def _means(counts: DataFrame, first: Column, last: Column, windows: Sequence[int]) -> DataFrame:
    """All weeks from ``first`` to ``last`` of each district with the mean of each window before, and the newest known count.

    A window that begins before the first week of the table is cut there.
    """
    weeks = F.explode(F.sequence(first.cast("date"), last.cast("date"), F.expr("INTERVAL 7 DAYS")))
    start = F.lit(counts.agg(F.min(_number(F.col("week")))).first()[0])
    wanted = counts.select("district").distinct().select("district", weeks.alias("week"), F.lit(0).cast("long").alias("complaints"), F.lit(True).alias("wanted"))
    rows = counts.withColumn("wanted", F.lit(False)).union(wanted).groupBy("district", "week").agg(F.sum("complaints").alias("complaints"), F.max("wanted").alias("wanted"))
    by_week = Window.partitionBy("district").orderBy(_number(F.col("week")))

    def total(weeks_back: int) -> Column:
        return F.coalesce(F.sum("complaints").over(by_week.rangeBetween(-AHEAD - weeks_back + 1, -AHEAD)), F.lit(0))

    def known(weeks_back: int) -> Column:
        return F.greatest(F.least(F.lit(weeks_back), _number(F.col("week")) - AHEAD + 1 - start), F.lit(1))

    means = [(total(n) / known(n)).alias(f"mean_{n}") for n in windows]
    return rows.select("*", total(1).alias("plain_guess"), *means).where("wanted").drop("wanted")


def fit_window(counts: DataFrame, before: str, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """The model: root mean square error of each window (weeks, error) over the year that is known ``AHEAD`` weeks before a Monday."""
    last = F.date_sub(F.lit(before).cast("date"), 7 * AHEAD)
    means = _means(counts, F.date_sub(last, 7 * 51), last, windows)
    errors = [F.struct(F.lit(n).alias("weeks"), F.sqrt(F.avg(F.pow(F.col(f"mean_{n}") - F.col("complaints"), 2))).alias("error")) for n in windows]
    return means.agg(F.array(*errors).alias("errors")).select(F.inline("errors"))


def expected_complaints(counts: DataFrame, weeks_back: int, first: Column, last: Column) -> DataFrame:
    """district, week, complaints, expected and plain_guess of every district and week from ``first`` to ``last``, both Mondays."""
    return _means(counts, first, last, [weeks_back]).withColumnRenamed(f"mean_{weeks_back}", "expected")


def forecast_errors(predicted: DataFrame) -> DataFrame:
    """One row: root mean square error of what was expected, and of repeating the newest known week."""
    return predicted.agg(*(F.sqrt(F.avg(F.pow(F.col(c) - F.col("complaints"), 2))).alias(f"{c}_error") for c in ("expected", "plain_guess")))
