"""Point-in-region tagging as a distributed spatial join.

Regions come from GeoJSON features (``Polygon`` or ``MultiPolygon``, lon/lat
order). A point lies in a region when it is strictly inside the outer ring of
one of the region's parts and neither inside nor on any hole of that part; a
point on an edge or vertex is in no region. When regions overlap, the one
earliest in file order wins.

Plan: every region is indexed under each grid cell its bounding box touches;
per cell, the candidates are kept as one array sorted by file position. Points
are equi-joined to that index on their cell (a broadcast hash join when the
index is proven small, a shuffle join otherwise) and the exact containment
test runs as JVM higher-order functions over the candidate rings, taking the
first candidate that passes. One row per cell means no aggregation after the
join, so the same plan runs on a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityvoice.functions.parsing import strip_admin_word

# Administrative words that prefix region names: "district" and "subdistrict".
DISTRICT_WORD = "เขต"
SUBDISTRICT_WORD = "แขวง"

# Grid cell side in degrees; about 2 km at the equator.
DEFAULT_CELL_SIZE = 0.02

# Largest index (cells, and coordinate pairs over all cells) that is broadcast.
BROADCAST_MAX_CELLS = 2_000_000
BROADCAST_MAX_VERTICES = 20_000_000

_PROPS = "struct<SNAME:string,DNAME:string>"
_POLYGON = "array<array<array<double>>>"
_MULTI = "array<array<array<array<double>>>>"


def load_regions(shapes: DataFrame) -> DataFrame:
    """Feature rows → one row per region with names, parts, counts and bounding box.

    ``shapes`` has ``feature_no`` (file position), ``properties`` and
    ``geometry`` as JSON text. Both geometry types are normalised to a list of
    parts, each a list of rings (outer ring first), each a list of
    ``[lon, lat]`` pairs.
    """
    props = F.from_json(F.col("properties"), _PROPS)
    gtype = F.get_json_object(F.col("geometry"), "$.type")
    coords = F.get_json_object(F.col("geometry"), "$.coordinates")
    parts = (
        F.when(gtype == "Polygon", F.array(F.from_json(coords, _POLYGON)))
        .when(gtype == "MultiPolygon", F.from_json(coords, _MULTI))
    )
    df = shapes.select(
        F.col("feature_no").cast("bigint").alias("feature_no"),
        strip_admin_word(props["SNAME"], SUBDISTRICT_WORD).alias("subdistrict"),
        strip_admin_word(props["DNAME"], DISTRICT_WORD).alias("district"),
        gtype.alias("geometry_type"),
        parts.alias("parts"),
    )
    points = F.flatten(F.flatten(F.col("parts")))
    return df.select(
        "feature_no",
        "subdistrict",
        "district",
        "geometry_type",
        "parts",
        F.size("parts").cast("int").alias("part_count"),
        F.aggregate("parts", F.lit(0), lambda acc, p: acc + F.size(p)).cast("int").alias("ring_count"),
        F.array_min(F.transform(points, lambda p: p[0])).alias("min_lon"),
        F.array_min(F.transform(points, lambda p: p[1])).alias("min_lat"),
        F.array_max(F.transform(points, lambda p: p[0])).alias("max_lon"),
        F.array_max(F.transform(points, lambda p: p[1])).alias("max_lat"),
        F.size(points).alias("vertex_count"),
    )


def read_region_features(spark, path: str) -> DataFrame:
    """A GeoJSON FeatureCollection file → ``(feature_no, properties, geometry)`` rows.

    ``feature_no`` is the feature's 0-based position in the file; properties
    and geometry stay JSON text, ready for ``load_regions``. Geometry is read
    as text because ``Polygon`` and ``MultiPolygon`` coordinates nest to
    different depths.
    """
    schema = "features array<struct<properties:string,geometry:string>>"
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    return doc.select(F.posexplode("features").alias("feature_no", "f")).select(
        F.col("feature_no").cast("bigint").alias("feature_no"),
        F.col("f.properties").alias("properties"),
        F.col("f.geometry").alias("geometry"),
    )


def read_regions(spark, path: str) -> DataFrame:
    """Regions of a GeoJSON boundary file, parsed as by ``load_regions``."""
    return load_regions(read_region_features(spark, path))


def region_summary(regions: DataFrame) -> DataFrame:
    """The public columns of ``load_regions``."""
    return regions.select(
        "feature_no", "subdistrict", "district", "geometry_type", "part_count", "ring_count",
        "min_lon", "min_lat", "max_lon", "max_lat",
    )


# ---------------------------------------------------------------------------
# Exact containment, as Column expressions over rings.
#
# A ring is stored as a struct of two coordinate arrays, ``xs`` (longitudes)
# and ``ys`` (latitudes), closed (last point = first point), so edge i joins
# point i to point i + 1 and every access is a primitive array read.


def closed_ring(ring: Column) -> Column:
    """``[[lon, lat], ...]`` → ``struct(xs, ys)`` with the closing point present."""
    first, last = F.get(ring, 0), F.get(ring, F.size(ring) - 1)
    closed = F.when((first[0] == last[0]) & (first[1] == last[1]), ring).otherwise(
        F.concat(ring, F.array(first))
    )
    return F.struct(
        F.transform(closed, lambda p: p[0]).alias("xs"), F.transform(closed, lambda p: p[1]).alias("ys")
    )


def _edges(ring: Column):
    """Edge indices 0 .. n-2 of a closed ring of n points."""
    return F.sequence(F.lit(0), F.greatest(F.size(ring["xs"]) - 2, F.lit(0)))


def _edge_points(ring: Column, i: Column):
    xs, ys = ring["xs"], ring["ys"]
    return F.get(xs, i), F.get(ys, i), F.get(xs, i + 1), F.get(ys, i + 1)


def on_ring(ring: Column, px: Column, py: Column) -> Column:
    """True when (px, py) lies on an edge or vertex of ``ring`` (exact arithmetic)."""

    def hit(i):
        ax, ay, bx, by = _edge_points(ring, i)
        cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        return (
            (cross == 0)
            & (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
            & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by))
        )

    return F.exists(_edges(ring), hit)


def ray_crossings(ring: Column, px: Column, py: Column) -> Column:
    """Edges of ``ring`` crossed by the ray from (px, py) towards +longitude."""

    def step(acc, i):
        ax, ay, bx, by = _edge_points(ring, i)
        straddles = (ay > py) != (by > py)
        # side of the edge the point is on, as for the on-edge test; no division
        orient = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        crosses = straddles & (orient != 0) & ((orient > 0) == (by > ay))
        return acc + F.when(crosses, 1).otherwise(0)

    return F.aggregate(_edges(ring), F.lit(0), step)


def inside_ring(ring: Column, px: Column, py: Column) -> Column:
    """Strictly inside: odd crossings (even-odd rule) and not on the ring."""
    return (ray_crossings(ring, px, py) % 2 == 1) & ~on_ring(ring, px, py)


def part_contains(part: Column, px: Column, py: Column) -> Column:
    """Inside the outer ring of ``part`` and neither inside nor on any hole."""
    holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))
    in_hole = F.exists(
        holes, lambda h: (ray_crossings(h, px, py) % 2 == 1) | on_ring(h, px, py)
    )
    return inside_ring(F.get(part, 0), px, py) & ~in_hole


def region_contains(shapes: Column, px: Column, py: Column) -> Column:
    """Any part of the region (``shapes``: parts of closed rings) contains the point."""
    return F.exists(shapes, lambda p: part_contains(p, px, py))


def in_box(r: Column, px: Column, py: Column) -> Column:
    """Strictly inside the candidate's bounding box: a cheap test that runs first."""
    return (px > r["min_lon"]) & (px < r["max_lon"]) & (py > r["min_lat"]) & (py < r["max_lat"])


# ---------------------------------------------------------------------------
# Grid index and the join.


def _cell(v: Column, cell_size: float) -> Column:
    return F.floor(v / F.lit(cell_size)).cast("long")


@dataclass
class RegionIndex:
    """Candidate regions per grid cell, with the size figures of the index."""

    cells: DataFrame
    cell_size: float
    broadcastable: bool


def _cell_span(lo: str, hi: str, cell_size: float) -> Column:
    return _cell(F.col(hi), cell_size) - _cell(F.col(lo), cell_size) + 1


def fit_cell_size(regions: DataFrame, cell_size: float, max_cells: int = BROADCAST_MAX_CELLS) -> float:
    """``cell_size``, doubled until the index has at most ``max_cells`` entries, or four a region.

    Every region needs an entry or more whatever the cell size, so a table of
    more regions than ``max_cells`` stops there and is joined by a shuffle.
    Counted on the region table before anything is exploded, so one huge or
    bogus bounding box cannot blow up the index.
    """
    while True:
        total = regions.agg(
            F.sum(_cell_span("min_lon", "max_lon", cell_size) * _cell_span("min_lat", "max_lat", cell_size)).alias("n"),
            F.count(F.lit(1)).alias("regions"),
        ).first()
        if total["n"] is None or total["n"] <= max(max_cells, 4 * total["regions"]):
            return cell_size
        cell_size *= 2


def build_region_index(regions: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> RegionIndex:
    """Index each region under every cell its bounding box touches.

    The cell size is first grown if the index would need too many entries.
    The index is then measured (cell rows and coordinate pairs stored) in one
    small aggregate; it is broadcast only when both are under their bounds.
    """
    cell_size = fit_cell_size(regions, cell_size)
    shaped = regions.withColumn("shapes", F.transform("parts", lambda part: F.transform(part, closed_ring)))
    by_cell = shaped.select(
        F.explode(F.sequence(_cell(F.col("min_lon"), cell_size), _cell(F.col("max_lon"), cell_size))).alias("cx"),
        "min_lat",
        "max_lat",
        F.struct("feature_no", "district", "subdistrict", "shapes", "min_lon", "min_lat", "max_lon", "max_lat").alias(
            "region"
        ),
        "vertex_count",
    ).select(
        "cx",
        F.explode(F.sequence(_cell(F.col("min_lat"), cell_size), _cell(F.col("max_lat"), cell_size))).alias("cy"),
        "region",
        "vertex_count",
    )
    cells = by_cell.groupBy("cx", "cy").agg(
        F.array_sort(F.collect_list("region")).alias("candidates"),
        F.sum("vertex_count").alias("vertices"),
    )
    stats = cells.agg(F.count(F.lit(1)).alias("n"), F.sum("vertices").alias("v")).first()
    n, v = (stats["n"] or 0), (stats["v"] or 0)
    small = n <= BROADCAST_MAX_CELLS and v <= BROADCAST_MAX_VERTICES
    return RegionIndex(cells.select("cx", "cy", "candidates"), cell_size, small)


def tag_regions(
    points: DataFrame,
    regions: DataFrame,
    cell_size: float = DEFAULT_CELL_SIZE,
    lon: str = "longitude",
    lat: str = "latitude",
    index: RegionIndex | None = None,
) -> DataFrame:
    """Left spatial join: every point row plus ``district`` and ``subdistrict``.

    NULLs when no region contains the point (outside, on a boundary, in a
    hole, or a NULL coordinate). Rows are neither added nor removed.
    """
    idx = index or build_region_index(regions, cell_size)
    cells = F.broadcast(idx.cells) if idx.broadcastable else idx.cells
    px, py = F.col(lon), F.col(lat)
    keyed = points.withColumn("_cx", _cell(px, idx.cell_size)).withColumn("_cy", _cell(py, idx.cell_size))
    joined = keyed.join(
        cells, (F.col("_cx") == F.col("cx")) & (F.col("_cy") == F.col("cy")), "left"
    )
    hit = F.get(
        F.filter(F.col("candidates"), lambda r: in_box(r, px, py) & region_contains(r["shapes"], px, py)), 0
    )
    return joined.withColumn("_hit", hit).select(
        *[F.col(c) for c in points.columns],
        F.col("_hit.district").alias("district"),
        F.col("_hit.subdistrict").alias("subdistrict"),
    )


def keep_located(points: DataFrame, regions: DataFrame, **kw) -> tuple[DataFrame, DataFrame]:
    """(located rows with names, unlocated rows with the input columns only)."""
    tagged = tag_regions(points, regions, **kw)
    located = tagged.filter(F.col("district").isNotNull())
    unlocated = tagged.filter(F.col("district").isNull()).select(*points.columns)
    return located, unlocated


def match_rate(tagged: DataFrame) -> DataFrame:
    """One row: rows processed, rows located, and their ratio (0.0 for no rows)."""
    counts = tagged.agg(
        F.count(F.lit(1)).alias("rows_processed"),
        F.count_if(F.col("district").isNotNull()).alias("rows_located"),
    )
    return counts.select(
        "rows_processed",
        "rows_located",
        F.coalesce(F.try_divide(F.col("rows_located").cast("double"), F.col("rows_processed")), F.lit(0.0)).alias(
            "match_rate"
        ),
    )
