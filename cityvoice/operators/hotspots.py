"""Places where one kind of problem is reported more often than the complaints around there would explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityvoice.functions.sphere import on_earth
from cityvoice.operators.bounded import sized_broadcast
from cityvoice.operators.curation import STORE_SQL
from cityvoice.session import shared_root

# Side of a cell in millionths of a degree, and what makes a hotspot.
CELL = 5_000
LEAST_NEARBY, LEAST_SCORE = 10, 5


def _with_neighbours(counts: DataFrame, *by: str) -> DataFrame:
    """Sum of ``n`` over each cell and its eight neighbours, for every cell that one of them touches."""
    around = F.array(*(F.struct((F.col("cell_lat") + i).alias("cell_lat"), (F.col("cell_lon") + j).alias("cell_lon")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
    return counts.select(*by, "n", F.inline(around)).groupBy("cell_lat", "cell_lon", *by).agg(F.sum("n").alias("nearby"))


def complaint_hotspots(store: DataFrame) -> DataFrame:
    """Per cell and category with complaints: their number, those nearby, how many were to be expected, and a score.

    ``store`` needs latitude, longitude and categories. The expected number is
    the category's share of all complaints, applied to all complaints in the
    nine cells; the score is the distance from it in standard deviations.
    Complaints are counted per cell first; only these counts meet their neighbours.
    """
    shared_root(store.sparkSession)

    def cell(degrees: str):
        return F.floor(F.round(F.col(degrees) * 1_000_000).cast("long") / CELL)

    placed = store.where(on_earth(F.col("latitude"), F.col("longitude"))).select(
        cell("latitude").alias("cell_lat"), cell("longitude").alias("cell_lon"), F.explode(F.array_append(F.array_distinct("categories"), F.lit(None))).alias("category")
    )
    # the row without a category stands for the complaint itself
    counts = placed.groupBy("cell_lat", "cell_lon", "category").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    everything, kinds = counts.where("category is null").drop("category"), counts.where("category is not null")
    total = everything.agg(F.sum("n")).first()[0]
    shares = kinds.groupBy("category").agg((F.sum("n") / F.lit(total)).alias("share"))
    around = _with_neighbours(everything).withColumnRenamed("nearby", "all_nearby")
    expected, share = F.col("expected"), F.col("share")
    score = F.when(share < 1, (F.col("nearby") - expected) / F.sqrt(expected * (1 - share)))
    return (
        kinds.join(_with_neighbours(kinds, "category"), ["cell_lat", "cell_lon", "category"])
        .join(around, ["cell_lat", "cell_lon"])
        .join(sized_broadcast(shares), "category")
        .withColumn("expected", F.col("all_nearby") * share)
        .withColumn("score", score)
        .select(
            "cell_lat", "cell_lon", "category", F.col("n").alias("complaints"), "nearby", "expected", "score",
            ((F.col("nearby") >= LEAST_NEARBY) & F.coalesce(F.col("score") >= LEAST_SCORE, F.lit(False))).alias("hotspot"),
        )
    )


# Reference SQL (DuckDB dialect) over a view named ``complaint_export``.
COMPLAINT_HOTSPOTS_SQL = STORE_SQL + f""",
placed AS (
  SELECT CAST(floor(CAST(round(latitude * 1000000) AS BIGINT) / {CELL}.0) AS BIGINT) AS cell_lat,
         CAST(floor(CAST(round(longitude * 1000000) AS BIGINT) / {CELL}.0) AS BIGINT) AS cell_lon, list_distinct(categories) AS kinds
  FROM store WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
cells AS (SELECT cell_lat, cell_lon, category, count(*) AS complaints
          FROM (SELECT cell_lat, cell_lon, unnest(kinds) AS category FROM placed) GROUP BY ALL),
shares AS (SELECT category, sum(complaints) / (SELECT count(*) FROM placed) AS share FROM cells GROUP BY category),
counted AS (
  SELECT c.*, s.share,
         CAST((SELECT sum(o.complaints) FROM cells o WHERE o.category = c.category AND abs(o.cell_lat - c.cell_lat) <= 1
               AND abs(o.cell_lon - c.cell_lon) <= 1) AS BIGINT) AS nearby,
         (SELECT count(*) FROM placed p WHERE abs(p.cell_lat - c.cell_lat) <= 1 AND abs(p.cell_lon - c.cell_lon) <= 1) * s.share AS expected
  FROM cells c JOIN shares s ON s.category = c.category
),
scored AS (SELECT *, CASE WHEN share < 1 THEN (nearby - expected) / sqrt(expected * (1 - share)) END AS score FROM counted)
SELECT cell_lat, cell_lon, category, complaints, nearby, expected, score,
       nearby >= {LEAST_NEARBY} AND coalesce(score >= {LEAST_SCORE}, false) AS hotspot
FROM scored"""
