"""Complaints that were open at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cityvoice import schemas
from cityvoice.functions.parsing import parse_wall_clock
from cityvoice.operators.offices import CURRENT_ROWS_SQL, current_rows
from cityvoice.session import shared_root


def open_backlog_by_day(raw: DataFrame) -> DataFrame:
    """Per stated district and day: tickets opened, closed, and still open at the end of the day.

    Each ticket counts by its current row. A finished one closes on the day of
    its last activity, but not before it opens. Tickets without a readable time
    to open or, if finished, to close are left out. The days run from a
    district's first opening to the last change in any district.

    Openings and closings are added up per day first, so the running sum sees no
    more rows than there are days, whatever the size of a district.
    """
    shared_root(raw.sparkSession)
    finished = F.col("state").eqNullSafe(schemas.FINISHED_STATE)
    opens = parse_wall_clock("timestamp").cast("date")
    spans = (
        current_rows(raw)
        .select("district", opens.alias("opens"), finished.alias("finished"), F.col("seen").cast("date").alias("seen"))
        .where("opens is not null and (seen is not null or not finished)")
    )
    changes = F.array(
        F.struct(F.col("opens").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.when(F.col("finished"), F.greatest("opens", "seen")).alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    daily = (
        spans.select("district", F.inline(changes))
        .where("day is not null")
        .groupBy("district", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .checkpoint()
    )
    last = daily.agg(F.max("day")).first()[0]
    calendar = daily.groupBy("district").agg(F.min("day").alias("first")).select(
        F.col("district").alias("of"), F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("date")
    )
    filled = calendar.join(daily, F.col("of").eqNullSafe(F.col("district")) & (F.col("date") == F.col("day")), "left").select(
        F.col("of").alias("district"), F.col("date").alias("day"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("opened", "closed"))
    )
    so_far = Window.partitionBy("district").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("still_open", F.sum(F.col("opened") - F.col("closed")).over(so_far))


# Reference SQL (DuckDB dialect): counts every open interval on every day.
OPEN_BACKLOG_BY_DAY_SQL = CURRENT_ROWS_SQL + f""",
spans AS (
  SELECT district, CAST(opened AS DATE) AS opens,
         CASE WHEN state = '{schemas.FINISHED_STATE}' THEN greatest(CAST(opened AS DATE), CAST(seen AS DATE)) END AS closes
  FROM latest WHERE opened IS NOT NULL AND (seen IS NOT NULL OR state IS DISTINCT FROM '{schemas.FINISHED_STATE}')
),
days AS (
  SELECT district, CAST(unnest(generate_series(min(opens), (SELECT greatest(max(opens), max(closes)) FROM spans), INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans GROUP BY district
)
SELECT d.district, d.day, count(*) FILTER (s.opens = d.day) AS opened, count(*) FILTER (s.closes = d.day) AS closed,
       count(*) FILTER (s.opens <= d.day AND (s.closes IS NULL OR s.closes > d.day)) AS still_open
FROM days d LEFT JOIN spans s ON s.district IS NOT DISTINCT FROM d.district
GROUP BY ALL"""
