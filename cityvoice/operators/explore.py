"""Dashboard queries over the complaint store: facets, filters, counts, top-k, map.

Each function returns a lazy DataFrame for every district at once; narrowing
to one district is a filter that Spark pushes into the Parquet scan. Rankings
use ``row_number`` windows partitioned by district over pre-aggregated counts,
so a window never sees more than one row per (district, category).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cityvoice.operators.bounded import BROADCAST_MAX_ROWS, number_in_order, row_count_at_most
from cityvoice.session import shared_root

# Map colours of a district's top three categories, then of every other one.
RANK_COLORS = {1: [255, 0, 0], 2: [0, 128, 0], 3: [0, 0, 255]}
OTHER_COLOR = [160, 160, 160]

# Categories the dashboard filters on by default: road and footpath.
DEFAULT_CATEGORIES = ["ถนน", "ทางเท้า"]


def list_districts(df: DataFrame, col: str = "district") -> DataFrame:
    """Distinct districts with their 1-based position in code-point order.

    Numbered in one small window when there are few districts, in parallel otherwise.
    """
    numbered = number_in_order(df.select(col).distinct(), col, "position")
    return numbered.select(col, (F.col("position") + 1).cast("int").alias("position"))


def list_subdistricts(df: DataFrame, district: str | None = None) -> DataFrame:
    """Distinct (district, subdistrict), numbered within each district.

    With ``district`` given, only that district (a filter pushed to the scan).
    """
    if district is not None:
        df = filter_area(df, district)
    distinct = df.select("district", "subdistrict").distinct()
    w = Window.partitionBy("district").orderBy("subdistrict")
    return distinct.select("district", "subdistrict", F.row_number().over(w).cast("int").alias("position"))


def list_categories(df: DataFrame, col: str = "categories") -> DataFrame:
    """Distinct array elements, numbered in code-point order."""
    distinct = df.select(F.explode(F.col(col)).alias("category")).distinct()
    numbered = number_in_order(distinct, "category", "position")
    return numbered.select("category", (F.col("position") + 1).cast("int").alias("position"))


def explode_categories(df: DataFrame, col: str = "categories", out: str = "category") -> DataFrame:
    """One row per row and array element; other columns kept. Repeats give repeats."""
    return df.select(*[c for c in df.columns if c != col], F.explode(F.col(col)).alias(out))


def filter_geolocated(df: DataFrame) -> DataFrame:
    """Rows with both coordinates."""
    return df.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def filter_area(df: DataFrame, district: str, subdistrict: str | None = None) -> DataFrame:
    """Equality on district and, when given, subdistrict."""
    cond = F.col("district") == F.lit(district)
    if subdistrict is not None:
        cond = cond & (F.col("subdistrict") == F.lit(subdistrict))
    return df.filter(cond)


def any_category(categories: Sequence[str], col: str = "categories") -> Column:
    """True when the row holds any of ``categories``; an empty selection is always true."""
    if not categories:
        return F.lit(True)
    wanted = F.array(*[F.lit(c) for c in categories])
    return F.coalesce(F.arrays_overlap(F.col(col), wanted), F.lit(False))


def filter_any_category(df: DataFrame, categories: Sequence[str], col: str = "categories") -> DataFrame:
    """Rows holding any selected category; an empty selection keeps every row."""
    return df.filter(any_category(categories, col))


def filtered_complaints(
    df: DataFrame,
    district: str,
    subdistrict: str | None = None,
    categories: Sequence[str] = (),
) -> DataFrame:
    """The dashboard's filtered view: area, then any selected category."""
    return filter_any_category(filter_area(df, district, subdistrict), list(categories))


def preview(df: DataFrame, n: int = 100, order: str = "ticket_id") -> DataFrame:
    """At most ``n`` rows, the first by ``order`` (a top-k, not a full sort)."""
    return df.orderBy(order).limit(n)


def category_counts(df: DataFrame, by: Sequence[str] = ("district",), col: str = "categories") -> DataFrame:
    """Occurrences per group and category, with their position, largest first.

    A label repeated inside one row counts each time. The count is a partial
    aggregate, so only one row per (group, category) and task is shuffled.
    """
    by = list(by)
    counts = explode_categories(df.select(*by, col), col).groupBy(*by, "category").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    w = Window.partitionBy(*by).orderBy(F.col("occurrences").desc(), F.col("category").asc())
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def top_categories(df: DataFrame, k: int = 3, by: Sequence[str] = ("district",)) -> DataFrame:
    """The ``k`` most frequent categories among geolocated rows, per group.

    Ties are broken by category in code-point order. Per group, a window over
    at most one row per category keeps the first ``k`` (Spark cuts it early
    with a window group limit); without groups, a top-``k`` selection picks
    them before anything is numbered.
    """
    by = list(by)
    rows = filter_geolocated(df)
    if by:
        ranked = category_counts(rows, by).filter(F.col("position") <= k)
        return ranked.select(*by, F.col("position").alias("rank"), "category", "occurrences")
    counts = explode_categories(rows.select("categories")).groupBy("category").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    order = [F.col("occurrences").desc(), F.col("category").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "category", "occurrences")


def count_matching(df: DataFrame, district: str, category: str) -> DataFrame:
    """One row: complaints of ``district`` whose categories contain ``category``."""
    hits = filter_area(df, district).filter(F.array_contains(F.col("categories"), F.lit(category)))
    return hits.agg(F.count(F.lit(1)).alias("complaint_count")).select(
        F.lit(district).alias("district"), F.lit(category).alias("category"), "complaint_count"
    )


def busiest_district(df: DataFrame) -> DataFrame:
    """One row: the district with the most rows (ties: smallest name)."""
    counts = df.groupBy("district").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("district").asc()).limit(1).select("district")


def map_points(df: DataFrame, k: int = 3) -> DataFrame:
    """One row per geolocated complaint and category element, coloured by rank.

    The district's top ``k`` categories get their rank colour; all other
    categories stay, in grey. The top-k table has at most ``k`` rows per
    district; it is written first and broadcast if it is small, so that the
    points stay where they are.
    """
    shared_root(df.sparkSession)
    top = top_categories(df, k).select("district", "category", "rank").checkpoint()
    if row_count_at_most(top, BROADCAST_MAX_ROWS):
        top = F.broadcast(top)
    points = explode_categories(filter_geolocated(df)).select(
        "district",
        "ticket_id",
        "latitude",
        "longitude",
        "category",
        F.col("complaint").alias("description"),
        F.col("image").alias("before_image"),
        F.col("image_after").alias("after_image"),
    )
    color = F.lit(OTHER_COLOR).cast("array<int>")
    for rank in sorted(RANK_COLORS, reverse=True):
        color = F.when(F.col("rank") == rank, F.lit(RANK_COLORS[rank]).cast("array<int>")).otherwise(color)
    return points.join(top, ["district", "category"], "left").select(
        "district",
        "ticket_id",
        "latitude",
        "longitude",
        "category",
        "description",
        "before_image",
        "after_image",
        color.alias("color"),
    )


def map_center(points: DataFrame, by: Sequence[str] = ("district",)) -> DataFrame:
    """Mean position of map points per group (weighted by label count)."""
    return points.groupBy(*by).agg(
        F.count(F.lit(1)).alias("point_count"),
        F.avg("latitude").alias("center_latitude"),
        F.avg("longitude").alias("center_longitude"),
    )


def monthly_trends(df: DataFrame) -> DataFrame:
    """Complaints per district, category and month, with those of one and of twelve months earlier.

    A label repeated inside one row counts once, and months without complaints
    count 0. The window over a district and category holds one row per month.
    """
    month = F.trunc(F.col("timestamp").cast("date"), "month").alias("month")
    rows = df.select("district", month, F.explode(F.array_distinct("categories")).alias("category"))
    counts = rows.groupBy("district", "category", "month").agg(F.count(F.lit(1)).alias("complaints"))
    by_month = Window.partitionBy("district", "category").orderBy(F.year("month") * 12 + F.month("month"))

    def earlier(months: int) -> Column:
        return F.coalesce(F.sum("complaints").over(by_month.rangeBetween(-months, -months)), F.lit(0))

    return counts.select(
        "district",
        "category",
        "month",
        "complaints",
        earlier(1).alias("previous_month"),
        earlier(12).alias("year_before"),
    )
