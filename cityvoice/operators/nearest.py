"""The nearest of some places to each point, however far apart they lie.

Points are gathered into small cells, and the search runs once for each cell. It
looks at the places within a ring around the cell, and again within a wider one
as long as too few of them are certain to be the nearest. What a cell finds holds
for all of its points: any place that could be among the nearest to one of them.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityvoice.functions.sphere import AXES, EARTH_RADIUS, along_the_sphere, place_in_space, squared_distance
from cityvoice.operators.bounded import sized_broadcast
from cityvoice.operators.curation import STORE_SQL
from cityvoice.session import shared_root

# Metres: side of a cell, and the first ring, which grows by a factor.
CELL, FIRST_RING, GROWTH = 200.0, 2_000.0, 5


def _cube(of: str, side: float, shift=(0, 0, 0)) -> Column:
    return F.struct(*((F.floor(F.col(f"{of}.{a}") / side) + s).alias(a) for a, s in zip(AXES, shift)))


def _candidates(cells: DataFrame, places: DataFrame, count: int) -> DataFrame:
    """(cell, place) for each place that may be among the ``count`` nearest to a point of the cell."""
    middle = F.struct(*(((F.col(f"cell.{a}") + 0.5) * CELL).alias(a) for a in AXES))
    left, ring, found = cells.withColumn("middle", middle), FIRST_RING, None
    radius = CELL * math.sqrt(3) / 2
    while True:
        last = ring > 2 * EARTH_RADIUS + 2 * radius
        around = F.explode(F.array(*(_cube("middle", ring, shift) for shift in product((-1, 0, 1), repeat=3))))
        away = F.sqrt(squared_distance(F.col("middle"), F.col("place")))
        near = (
            left.withColumn("cube", around)
            .join(places.withColumn("cube", _cube("place", ring)), "cube")
            .select("cell", "place", away.alias("away"))
            .where(F.col("away") <= ring)
        )
        bound = F.get(F.array_sort(F.collect_list("away")), F.lit(count - 1)) + 2 * radius
        bounds = near.groupBy("cell").agg(bound.alias("bound"))
        if last:  # every place is in the ring
            done = bounds.withColumn("bound", F.coalesce("bound", F.lit(math.inf)))
        else:
            done = bounds.where(F.col("bound") <= ring)
        chosen = near.join(done, "cell").where("away <= bound").select("cell", "place").checkpoint()
        found = chosen if found is None else found.union(chosen)
        if last:
            return found
        left = left.join(chosen.select("cell").distinct(), "cell", "left_anti").checkpoint()
        if left.isEmpty():
            return found
        ring *= GROWTH


def nearest_places(points: DataFrame, places: DataFrame, count: int = 3) -> DataFrame:
    """Each row of ``points`` with its ``count`` nearest rows of ``places``, or all if there are fewer.

    Both need latitude and longitude within their limits. Adds rank (from 1),
    place (a struct of the other table's columns) and distance_m along the
    sphere; ties go to the place that is smaller, column by column. Equal rows
    of ``places`` are one place. Without places there are no rows.
    """
    shared_root(points.sparkSession)
    facts = F.struct(*places.columns).alias("facts")
    known = places.distinct().select(facts, *place_in_space(F.col("latitude"), F.col("longitude"))).select(F.struct("facts", *AXES).alias("place")).checkpoint()
    placed = points.withColumn("_at", F.struct(*place_in_space(F.col("latitude"), F.col("longitude")))).withColumn("_cell", _cube("_at", CELL))
    cells = placed.select(F.col("_cell").alias("cell")).distinct().checkpoint()
    near = _candidates(cells, known, count).groupBy(F.col("cell").alias("_cell")).agg(F.collect_list("place").alias("_places"))

    def measured(place: Column) -> Column:
        return F.struct(along_the_sphere(F.sqrt(squared_distance(F.col("_at"), place))).alias("distance_m"), place["facts"].alias("place"))

    ranked = F.slice(F.array_sort(F.transform("_places", measured)), 1, count)
    return (
        placed.join(sized_broadcast(near), "_cell")
        .select(*points.columns, F.posexplode(ranked).alias("_rank", "_near"))
        .select(*points.columns, (F.col("_rank") + 1).alias("rank"), "_near.place", "_near.distance_m")
    )


# Reference SQL (DuckDB dialect): measures every pair.
NEAREST_TRAFFIC_LIGHTS_SQL = STORE_SQL + f""",
lights AS (SELECT DISTINCT * FROM traffic_lights WHERE abs(lat) <= 90 AND abs(long) <= 180),
pairs AS (
  SELECT s.ticket_id, l.*, 2 * {EARTH_RADIUS} * asin(least(1, sqrt(
           pow(sin(radians(l.lat - s.latitude) / 2), 2)
           + cos(radians(l.lat)) * cos(radians(s.latitude)) * pow(sin(radians(l.long - s.longitude) / 2), 2)))) AS distance_m
  FROM store s, lights l WHERE abs(s.latitude) <= 90 AND abs(s.longitude) <= 180
)
SELECT ticket_id, CAST(row_number() OVER (PARTITION BY ticket_id ORDER BY round(distance_m, 4), location_traffic_light, lat, long) AS INTEGER) AS rank,
       location_traffic_light, distance_m
FROM pairs QUALIFY rank <= 3"""
