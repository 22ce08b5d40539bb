"""Reference-data jobs for the dashboard's district tab."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityvoice.operators import dimensions as dims
from cityvoice.operators import explore
from cityvoice.operators.curation import STORE_SQL
from cityvoice.plans.dashboard import PLACED, complaint_store
from cityvoice.plans.tables import read_table
from cityvoice.sources import workbooks


def district_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored complaint with its district's English name, codes and address."""
    store = complaint_store(spark, source_dir, "ticket_id", "district")
    return dims.lookup_district(store, read_table(spark, source_dir, "district_ref")).select(
        "ticket_id",
        "district",
        "district_english_name",
        "district_geocode",
        "district_postal_code",
        "district_office_address",
    )


def subdistrict_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored complaint with its subdistrict's English name, area, population, density."""
    store = complaint_store(spark, source_dir, "ticket_id", "district", "subdistrict")
    return dims.lookup_subdistrict(store, read_table(spark, source_dir, "subdistrict_ref")).select(
        "ticket_id", "district", "subdistrict", "subdistrict_english_name", "area", "population", "density"
    )


def subdistrict_ref_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The subdistrict dimension with numbers parsed."""
    return dims.typed_subdistricts(read_table(spark, source_dir, "subdistrict_ref"))


def district_landmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five landmark lists per district from the saved gazetteer."""
    return dims.landmarks(read_table(spark, source_dir, "district_sheet"))


def parse_district_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The saved gazetteer with its list columns restored to arrays."""
    return dims.parse_sheet_lists(read_table(spark, source_dir, "district_sheet"))


def traffic_lights_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic lights of each district, by the district name in the location text."""
    return dims.lights_by_district(
        read_table(spark, source_dir, "traffic_lights"), read_table(spark, source_dir, "district_ref")
    )


def pm_monthly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly average PM2.5 of each district's first station."""
    return dims.monthly_series(read_table(spark, source_dir, "pm_stations"))


def district_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per district: complaints, top category, subdistricts, lights.

    Every measure is aggregated to one row per district before the joins, so
    the joins only ever see dimension-sized inputs.
    """
    store = complaint_store(spark, source_dir, *PLACED)
    dref = read_table(spark, source_dir, "district_ref")
    complaints = store.groupBy("district").agg(F.count(F.lit(1)).alias("complaint_count"))
    top = explore.top_categories(store, 1).select("district", F.col("category").alias("top_category"))
    subs = read_table(spark, source_dir, "subdistrict_ref").groupBy("district_name").agg(
        F.count(F.lit(1)).alias("subdistrict_count")
    )
    lights = dims.lights_by_district(read_table(spark, source_dir, "traffic_lights"), dref).groupBy(
        "district_name"
    ).agg(F.count(F.lit(1)).alias("traffic_light_count"))
    by_name = F.col("district_name")
    out = (
        dref.select("district_name", "district_english_name", "district_postal_code")
        .join(complaints, by_name == F.col("district"), "left")
        .drop("district")
        .join(top, by_name == F.col("district"), "left")
        .drop("district")
        .join(subs, "district_name", "left")
        .join(lights, "district_name", "left")
    )
    return out.select(
        "district_name",
        "district_english_name",
        "district_postal_code",
        F.coalesce("complaint_count", F.lit(0)).cast("bigint").alias("complaint_count"),
        "top_category",
        F.coalesce("subdistrict_count", F.lit(0)).cast("bigint").alias("subdistrict_count"),
        F.coalesce("traffic_light_count", F.lit(0)).cast("bigint").alias("traffic_light_count"),
    )


# Reference SQL (DuckDB dialect) over views named after the tables.
def _grouped_number_sql(col: str) -> str:
    found = f"regexp_extract({col}, '(\\d[\\d,]*(\\.\\d+)?)', 1)"
    return f"CASE WHEN {found} <> '' THEN TRY_CAST(replace({found}, ',', '') AS DOUBLE) END"


def _placeholder_sql(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR regexp_replace({col}, '^\\s+|\\s+$', '', 'g') "
        f"IN ('[]', '', 'na', 'NA', '-', 'NaN') THEN 'ไม่มี' ELSE {col} END"
    )


DISTRICT_FACTS_SQL = STORE_SQL + r"""
SELECT s.ticket_id, s.district, d.district_english_name, d.district_geocode, d.district_postal_code,
       d.district_office_address
FROM store s LEFT JOIN district_ref d ON s.district = d.district_name"""

SUBDISTRICT_REF_TYPED_SQL = f"""
SELECT district_name, subdistrict_name, subdistrict_english_name,
       {_grouped_number_sql('subdistrict_area')} AS area,
       CAST({_grouped_number_sql('subdistrict_population_2566')} AS BIGINT) AS population,
       {_grouped_number_sql('subdistrict_density_2566')} AS density
FROM subdistrict_ref"""

SUBDISTRICT_FACTS_SQL = STORE_SQL + f""",
typed AS ({SUBDISTRICT_REF_TYPED_SQL})
SELECT s.ticket_id, s.district, s.subdistrict, t.subdistrict_english_name, t.area, t.population, t.density
FROM store s LEFT JOIN typed t ON s.district = t.district_name AND s.subdistrict = t.subdistrict_name"""

DISTRICT_LANDMARKS_SQL = f"""
WITH sheet AS (SELECT *, row_number() OVER () AS rn FROM district_sheet),
firsts AS (SELECT * FROM sheet QUALIFY row_number() OVER (PARTITION BY District_Thai_Name ORDER BY rn) = 1)
SELECT District_Thai_Name AS district,
       {_placeholder_sql('District_Place_of_worship')} AS place_of_worship,
       {_placeholder_sql('District_Education_location')} AS education_location,
       {_placeholder_sql('District_Cultural_heritage')} AS cultural_heritage,
       {_placeholder_sql('District_Commercial_areas')} AS commercial_areas,
       {_placeholder_sql('District_Transportation')} AS transportation
FROM firsts"""

PM_MONTHLY_SERIES_SQL = r"""
WITH st AS (SELECT *, row_number() OVER () AS rn FROM pm_stations),
firsts AS (SELECT * FROM st WHERE district_name IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY district_name ORDER BY rn) = 1)
""" + "\nUNION ALL\n".join(
    f"SELECT district_name AS district, {i + 1} AS month, '{m}' AS month_name, "
    f"{_grouped_number_sql(f'{m}_average_pm25')} AS average_pm25 FROM firsts"
    for i, m in enumerate(dims.MONTHS)
)

TRAFFIC_LIGHTS_BY_DISTRICT_SQL = r"""
SELECT d.district_name, t.location_traffic_light, t.lat AS latitude, t.long AS longitude
FROM traffic_lights t JOIN district_ref d ON contains(t.location_traffic_light, d.district_name)"""

DISTRICT_OVERVIEW_SQL = STORE_SQL + r""",
top AS (
  SELECT district, category FROM (
    SELECT district, category, count(*) AS n FROM
      (SELECT district, unnest(categories) AS category FROM store
       WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
    GROUP BY district, category)
  QUALIFY row_number() OVER (PARTITION BY district ORDER BY n DESC, category) = 1
)
SELECT d.district_name, d.district_english_name, d.district_postal_code,
       CAST((SELECT count(*) FROM store s WHERE s.district = d.district_name) AS BIGINT) AS complaint_count,
       (SELECT category FROM top WHERE top.district = d.district_name) AS top_category,
       CAST((SELECT count(*) FROM subdistrict_ref r WHERE r.district_name = d.district_name) AS BIGINT)
         AS subdistrict_count,
       CAST((SELECT count(*) FROM traffic_lights t WHERE contains(t.location_traffic_light, d.district_name))
         AS BIGINT) AS traffic_light_count
FROM district_ref d"""


def congestion_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings of every downloaded monthly congestion workbook."""
    return workbooks.congestion_readings(workbooks.read_workbooks(read_table(spark, source_dir, "workbook_files")))
