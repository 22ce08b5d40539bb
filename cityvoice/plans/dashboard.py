"""Dashboard jobs: each reads a folder of tables and answers one dashboard query.

Pass a saved ``store`` (see ``save_store``) and a job reads that. Without one it
derives the store's rows from the raw export (curated rows, one per ticket). Jobs with a district or
category parameter default to the district with the most stored rows, its
smallest subdistrict, and the road and footpath categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityvoice import schemas
from cityvoice.operators import explore, offices, search
from cityvoice.operators.curation import STORE_SQL, store_rows, store_view
from cityvoice.plans.curated import clean_complaints, run_store_curated
from cityvoice.plans.tables import read_export
from cityvoice.session import new_run_dir, shared_root
from cityvoice.sources.store import read_store


# Columns that queries on geolocated categories need.
PLACED = ("district", "categories", "latitude", "longitude")


def complaint_store(spark: SparkSession, source_dir: str, *columns: str, store: DataFrame | None = None) -> DataFrame:
    """Rows of ``store`` or, without one, those that it would hold for the folder's export; with ``columns``, only these."""
    if store is not None:
        return store.select(*columns) if columns else store
    raw = read_export(spark, source_dir)
    return store_view(raw, columns) if columns else store_rows(raw)


def save_store(spark: SparkSession, source_dir: str) -> str:
    """Write the complaint store of the folder's export to a new folder and return its path."""
    path = new_run_dir(spark, "complaint_store")
    run_store_curated(spark, clean_complaints(spark, source_dir), path)
    return path


def default_area(store: DataFrame) -> DataFrame:
    """One row: the busiest district (ties: smallest name) and its smallest subdistrict.

    A per-district aggregate and a top-1; it stays in the plan, so jobs that
    default to it join against this one row instead of collecting it first.
    """
    per_district = store.groupBy("district").agg(
        F.count(F.lit(1)).alias("_n"), F.min("subdistrict").alias("subdistrict")
    )
    return per_district.orderBy(F.col("_n").desc(), F.col("district").asc()).limit(1).select("district", "subdistrict")


def list_districts(spark: SparkSession, source_dir: str, store: DataFrame | None = None) -> DataFrame:
    """Sorted districts that have stored complaints."""
    return explore.list_districts(complaint_store(spark, source_dir, "district", store=store))


def list_subdistricts(spark: SparkSession, source_dir: str, store: DataFrame | None = None) -> DataFrame:
    """Sorted subdistricts of each district."""
    return explore.list_subdistricts(complaint_store(spark, source_dir, "district", "subdistrict", store=store))


def list_categories(spark: SparkSession, source_dir: str, store: DataFrame | None = None) -> DataFrame:
    """Sorted categories present in the store."""
    return explore.list_categories(complaint_store(spark, source_dir, "categories", store=store))


def category_counts_by_district(spark: SparkSession, source_dir: str, store: DataFrame | None = None) -> DataFrame:
    """Occurrences of each category per district, largest first."""
    counts = explore.category_counts(complaint_store(spark, source_dir, "district", "categories", store=store))
    return counts.select("district", "category", "occurrences", "position")


def top_categories_by_district(spark: SparkSession, source_dir: str, k: int = 3, store: DataFrame | None = None) -> DataFrame:
    """The three most frequent categories per district among geolocated complaints."""
    return explore.top_categories(complaint_store(spark, source_dir, *PLACED, store=store), k)


def top_categories_overall(spark: SparkSession, source_dir: str, k: int = 3, store: DataFrame | None = None) -> DataFrame:
    """The three most frequent categories over the whole city."""
    return explore.top_categories(complaint_store(spark, source_dir, *PLACED, store=store), k, by=())


def count_district_category(
    spark: SparkSession, source_dir: str, district: str | None = None, category: str = "ถนน", store: DataFrame | None = None
) -> DataFrame:
    """Complaints in one district that carry one category (default: road)."""
    store = complaint_store(spark, source_dir, "district", "subdistrict", "categories", store=store)
    if district is not None:
        return explore.count_matching(store, district, category)
    area = default_area(store).select("district")
    hits = store.filter(F.array_contains(F.col("categories"), F.lit(category))).groupBy("district").agg(
        F.count(F.lit(1)).alias("complaint_count")
    )
    return area.join(hits, "district", "left").select(
        "district", F.lit(category).alias("category"), F.coalesce("complaint_count", F.lit(0)).alias("complaint_count")
    )


def filtered_complaints(
    spark: SparkSession,
    source_dir: str,
    district: str | None = None,
    subdistrict: str | None = None,
    categories: Sequence[str] | None = None,
    store: DataFrame | None = None,
) -> DataFrame:
    """Complaints of one area carrying any chosen category.

    Without a district, the busiest district and its smallest subdistrict are
    joined in as a one-row table.
    """
    store = complaint_store(spark, source_dir, store=store)
    cats = explore.DEFAULT_CATEGORIES if categories is None else list(categories)
    if district is not None:
        return explore.filtered_complaints(store, district, subdistrict, cats)
    area = F.broadcast(default_area(store))
    on = (store["district"] == area["district"]) & (store["subdistrict"] == area["subdistrict"])
    return store.join(area, on, "left_semi").filter(explore.any_category(cats))


def complaint_preview(
    spark: SparkSession,
    source_dir: str,
    district: str | None = None,
    subdistrict: str | None = None,
    categories: Sequence[str] | None = None,
    n: int = 100,
    store: DataFrame | None = None,
) -> DataFrame:
    """The first 100 rows of the filtered view by ticket id."""
    return explore.preview(filtered_complaints(spark, source_dir, district, subdistrict, categories, store), n)


def map_points(spark: SparkSession, source_dir: str, store: DataFrame | None = None) -> DataFrame:
    """Map layer: one point per geolocated complaint and category, coloured by rank."""
    if store is None:  # the ranking and the points read the same rows, so they are worked out once
        shared_root(spark)
        store = complaint_store(spark, source_dir, "ticket_id", *PLACED, "complaint", "image", "image_after").checkpoint()
    return explore.map_points(store)


def map_center(spark: SparkSession, source_dir: str, store: DataFrame | None = None) -> DataFrame:
    """Where to centre each district's map."""
    store = complaint_store(spark, source_dir, *PLACED, store=store)
    return explore.map_center(explore.explode_categories(explore.filter_geolocated(store)))


def monthly_complaint_trends(spark: SparkSession, source_dir: str, store: DataFrame | None = None) -> DataFrame:
    """Monthly complaints per district and category, next to the month and the year before, from the saved store."""
    return explore.monthly_trends(read_store(spark, save_store(spark, source_dir), schemas.CURATED) if store is None else store)


def office_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workload, speed and ratings of each responsible office, over the whole export."""
    return offices.office_performance(read_export(spark, source_dir))


# Broken manhole cover in front of a school; standing flood water; street light out.
SEARCHES = ("ฝาท่อชำรุด หน้าโรงเรียน", "น้ำท่วมขัง", "ไฟทางดับ")


def search_complaints(spark: SparkSession, source_dir: str, searches: Sequence[str] = SEARCHES, store: DataFrame | None = None) -> DataFrame:
    """The ten best matching complaints of each search, from a saved index of the store."""
    index = new_run_dir(spark, "search_index")
    search.save_search_index(complaint_store(spark, source_dir, "ticket_id", "complaint", store=store), index)
    return search.search_index(spark, index, searches)


# Reference SQL (DuckDB dialect) over a view named ``complaint_export``.
_DEFAULT_AREA_SQL = r""",
busiest AS (
  SELECT district FROM store GROUP BY district ORDER BY count(*) DESC, district ASC LIMIT 1
),
area AS (
  SELECT b.district, (SELECT min(subdistrict) FROM store s WHERE s.district = b.district) AS subdistrict
  FROM busiest b
)"""

_OCCURRENCES_SQL = r""",
occ AS (
  SELECT district, category, CAST(count(*) AS BIGINT) AS occurrences
  FROM (SELECT district, unnest(categories) AS category FROM store
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
  GROUP BY district, category
),
ranked AS (
  SELECT district, CAST(row_number() OVER (PARTITION BY district ORDER BY occurrences DESC, category) AS INTEGER) AS rank,
         category, occurrences
  FROM occ
)"""

LIST_DISTRICTS_SQL = STORE_SQL + r"""
SELECT district, CAST(row_number() OVER (ORDER BY district) AS INTEGER) AS position
FROM (SELECT DISTINCT district FROM store)"""

LIST_SUBDISTRICTS_SQL = STORE_SQL + r"""
SELECT district, subdistrict,
       CAST(row_number() OVER (PARTITION BY district ORDER BY subdistrict) AS INTEGER) AS position
FROM (SELECT DISTINCT district, subdistrict FROM store)"""

LIST_CATEGORIES_SQL = STORE_SQL + r"""
SELECT category, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position
FROM (SELECT DISTINCT unnest(categories) AS category FROM store)"""

CATEGORY_COUNTS_BY_DISTRICT_SQL = STORE_SQL + r"""
SELECT district, category, occurrences,
       CAST(row_number() OVER (PARTITION BY district ORDER BY occurrences DESC, category) AS INTEGER) AS position
FROM (SELECT district, category, CAST(count(*) AS BIGINT) AS occurrences
      FROM (SELECT district, unnest(categories) AS category FROM store)
      GROUP BY district, category)"""

TOP_CATEGORIES_BY_DISTRICT_SQL = STORE_SQL + _OCCURRENCES_SQL + r"""
SELECT district, rank, category, occurrences FROM ranked WHERE rank <= 3"""

TOP_CATEGORIES_OVERALL_SQL = STORE_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, category) AS INTEGER) AS rank, category, occurrences
FROM (SELECT category, CAST(count(*) AS BIGINT) AS occurrences
      FROM (SELECT unnest(categories) AS category FROM store
            WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
      GROUP BY category)
QUALIFY rank <= 3"""

COUNT_DISTRICT_CATEGORY_SQL = STORE_SQL + _DEFAULT_AREA_SQL + r"""
SELECT a.district, 'ถนน' AS category,
       CAST((SELECT count(*) FROM store s WHERE s.district = a.district
             AND list_contains(s.categories, 'ถนน')) AS BIGINT) AS complaint_count
FROM area a"""

FILTERED_COMPLAINTS_SQL = STORE_SQL + _DEFAULT_AREA_SQL + r"""
SELECT s.* FROM store s, area a
WHERE s.district = a.district AND s.subdistrict = a.subdistrict
  AND list_has_any(s.categories, ['ถนน', 'ทางเท้า'])"""

COMPLAINT_PREVIEW_SQL = FILTERED_COMPLAINTS_SQL + "\nORDER BY s.ticket_id LIMIT 100"

MAP_POINTS_SQL = STORE_SQL + _OCCURRENCES_SQL + r""",
points AS (
  SELECT district, ticket_id, latitude, longitude, unnest(categories) AS category,
         complaint AS description, image AS before_image, image_after AS after_image
  FROM store WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT p.*, CASE r.rank WHEN 1 THEN [255, 0, 0] WHEN 2 THEN [0, 128, 0] WHEN 3 THEN [0, 0, 255]
                        ELSE [160, 160, 160] END::INTEGER[] AS color
FROM points p LEFT JOIN (SELECT * FROM ranked WHERE rank <= 3) r
  ON p.district = r.district AND p.category = r.category"""

MAP_CENTER_SQL = STORE_SQL + r"""
SELECT district, CAST(count(*) AS BIGINT) AS point_count, avg(latitude) AS center_latitude,
       avg(longitude) AS center_longitude
FROM (SELECT district, latitude, longitude, unnest(categories) AS category FROM store
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
GROUP BY district"""


MONTHLY_COMPLAINT_TRENDS_SQL = STORE_SQL + r""",
monthly AS (
  SELECT district, category, CAST(date_trunc('month', "timestamp") AS DATE) AS month,
         CAST(count(*) AS BIGINT) AS complaints
  FROM (SELECT district, "timestamp", unnest(list_distinct(categories)) AS category FROM store)
  GROUP BY ALL
)
SELECT m.district, m.category, m.month, m.complaints,
       coalesce(p.complaints, 0) AS previous_month, coalesce(y.complaints, 0) AS year_before
FROM monthly m
LEFT JOIN monthly p ON p.district = m.district AND p.category = m.category AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.district = m.district AND y.category = m.category AND y.month = m.month - INTERVAL 12 MONTH"""
