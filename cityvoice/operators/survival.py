"""How long complaints stay unsolved, with the unfinished ones taken into account."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cityvoice import schemas
from cityvoice.functions.parsing import parse_label_set, parse_wall_clock
from cityvoice.operators.offices import CURRENT_ROWS_SQL, HOUR, current_rows, microseconds_between
from cityvoice.session import shared_root

DAYS = (1, 3, 7, 14, 30, 90)


def ticket_spans(raw: DataFrame) -> DataFrame:
    """category, span in microseconds and finished of every ticket, once for each of its categories.

    The span of a finished ticket ends with its last activity, that of any other
    one with the last activity in the whole export. Tickets with an unreadable
    time in their span, or a negative one, are left out.
    """
    shared_root(raw.sparkSession)
    finished = F.col("state").eqNullSafe(schemas.FINISHED_STATE)
    categories = F.array_distinct(parse_label_set("type"))
    tickets = current_rows(raw).select(categories.alias("categories"), parse_wall_clock("timestamp").alias("opened"), "seen", finished.alias("finished")).checkpoint()
    last = F.lit(tickets.agg(F.max("seen").cast("string")).first()[0]).cast("timestamp_ntz")
    span = microseconds_between(F.col("opened"), F.when(F.col("finished"), F.col("seen")).otherwise(last))
    return tickets.select(F.explode("categories").alias("category"), span.alias("span"), "finished").where("span >= 0")


def open_shares(spans: DataFrame, by: str, days: Sequence[int] = DAYS) -> DataFrame:
    """Per group and number of days: at_risk and open_share, the Kaplan-Meier estimate.

    At each span at which something finished, the estimate falls by the share of
    those that took at least as long. How many these are comes from counts per
    hour first, so that even a group with most rows is put in order by many tasks.
    """
    counts = spans.groupBy(by, "span").agg(F.count(F.lit(1)).alias("n"), F.count_if("finished").alias("finished"))
    counts = counts.withColumn("hour", F.floor(F.col("span") / HOUR))
    later = Window.partitionBy(by).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = counts.groupBy(by, "hour").agg(F.sum("n").alias("in_hour")).select(by, "hour", F.coalesce(F.sum("in_hour").over(later), F.lit(0)).alias("later"))
    from_here = Window.partitionBy(by, "hour").orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = counts.join(hours, [by, "hour"]).withColumn("left", F.col("later") + F.sum("n").over(from_here))

    def of(limit: int):
        bound = limit * 24 * HOUR
        return F.struct(
            F.lit(limit).alias("days"),
            F.coalesce(F.sum(F.when(F.col("span") >= bound, F.col("n"))), F.lit(0)).alias("at_risk"),
            F.coalesce(F.product(F.when(F.col("span") <= bound, 1 - F.col("finished") / F.col("left"))), F.lit(1.0)).alias("open_share"),
        )

    return left.groupBy(by).agg(F.array(*map(of, days)).alias("rows")).select(by, F.inline("rows"))


def resolution_survival(raw: DataFrame, days: Sequence[int] = DAYS) -> DataFrame:
    """Share of each category's complaints that are still unsolved after so many days."""
    return open_shares(ticket_spans(raw), "category", days)


# Reference SQL (DuckDB dialect) over a view named ``complaint_export``.
RESOLUTION_SURVIVAL_SQL = CURRENT_ROWS_SQL + rf""",
spans AS (
  SELECT unnest(list_distinct(list_filter(list_transform(string_split(regexp_extract(type, '(?s)\{{(.*)\}}', 1), ','), lambda x: trim(x)),
                                          lambda x: x <> ''))) AS category,
         state IS NOT DISTINCT FROM '{schemas.FINISHED_STATE}' AS done,
         date_diff('microsecond', opened, CASE WHEN state = '{schemas.FINISHED_STATE}' THEN seen ELSE (SELECT max(seen) FROM latest) END) AS span
  FROM latest
),
counted AS (SELECT * FROM spans WHERE span >= 0),
steps AS (
  SELECT category, span, count(*) FILTER (done) AS finished,
         (SELECT count(*) FROM counted r WHERE r.category = c.category AND r.span >= c.span) AS at_least
  FROM counted c GROUP BY category, span
)
SELECT category, CAST(d.days AS INTEGER) AS days,
       CAST(coalesce((SELECT count(*) FROM counted r WHERE r.category = k.category AND r.span >= d.days * 86400000000), 0) AS BIGINT) AS at_risk,
       coalesce((SELECT product(1 - s.finished / s.at_least) FROM steps s
                 WHERE s.category = k.category AND s.span <= d.days * 86400000000), 1) AS open_share
FROM (SELECT DISTINCT category FROM counted) k, (SELECT unnest([{', '.join(map(str, DAYS))}]) AS days) d"""
