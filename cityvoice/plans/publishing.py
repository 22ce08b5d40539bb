"""Publishing jobs: snapshots, reference-table copies, CSV exports and layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityvoice import schemas
from cityvoice.operators import sampling
from cityvoice.operators.curation import store_view
from cityvoice.operators.explore import explode_categories
from cityvoice.plans import curated
from cityvoice.plans.tables import read_export, read_table
from cityvoice.session import new_run_dir
from cityvoice.sources import feed
from cityvoice.sources.files import read_written_csv, write_csv

REFERENCE_TABLES = ["district_ref", "subdistrict_ref", "pm_stations", "traffic_lights", "district_sheet"]

# Text columns of the curated table; none of them holds NULL.
CURATED_TEXT = frozenset(["ticket_id", "complaint", "image", "image_after", "district", "subdistrict"])

FEED_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)


def feed_payload_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Object check, byte size and feature count of each landed feed payload."""
    return feed.feed_stats(read_table(spark, source_dir, "feed_snapshots"))


def land_feed_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every payload as a timestamped snapshot and read back the newest."""
    root = new_run_dir(spark, "feed_snapshots")
    rows = spark.read.schema(FEED_SCHEMA).parquet(f"{source_dir.rstrip('/')}/feed_snapshots.parquet")
    feed.write_snapshot(rows, root)
    return feed.read_latest(spark, root, FEED_SCHEMA)


def publish_dataset(df: DataFrame, root: str, name: str) -> dict:
    """Write ``df`` as Parquet, then CSV from the Parquet copy; count both back."""
    spark = df.sparkSession
    obs = Observation(f"publish_{name}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{root}/parquet/{name}")
    parquet = spark.read.parquet(f"{root}/parquet/{name}")
    write_csv(parquet, f"{root}/csv/{name}")
    csv = read_written_csv(spark, f"{root}/csv/{name}")
    return {
        "dataset": name,
        "row_count": int(obs.get["rows"]),
        "column_count": len(df.columns),
        "parquet_rows": parquet.count(),
        "csv_rows": csv.count(),
    }


PUBLISH_SCHEMA = "dataset string, row_count bigint, column_count int, parquet_rows bigint, csv_rows bigint"


def publish_reference_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parquet and CSV copies of the reference tables, with row counts of each."""
    root = new_run_dir(spark, "reference_tables")
    report = [publish_dataset(read_table(spark, source_dir, t), root, t) for t in REFERENCE_TABLES]
    return spark.createDataFrame([tuple(r.values()) for r in report], PUBLISH_SCHEMA)


CSV_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType)
        for f in schemas.CURATED.fields
    ]
)


def export_curated_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The curated table written as CSV (arrays as JSON text) and read back."""
    out = new_run_dir(spark, "curated_csv")
    write_csv(curated.clean_complaints(spark, source_dir), out)
    back = read_written_csv(spark, out, CSV_EXPORT_SCHEMA)
    # curated text is never NULL, so what reads back as NULL was the text that stands for it
    text = [f.name for f in CSV_EXPORT_SCHEMA if isinstance(f.dataType, T.StringType) and f.name in CURATED_TEXT]
    return back.withColumns({c: F.coalesce(c, F.lit("\\N")) for c in text})


def write_by_district(
    df: DataFrame, path: str, max_records_per_file: int = 1_000_000, num_partitions: int | None = None
) -> None:
    """Write one folder per district, rows in each file ordered by time.

    Range partitioning on (district, timestamp) splits a busy district over
    several tasks, each writing its own time slice, instead of sending all of
    its rows to one task. Without ``num_partitions`` the range count follows
    the session's shuffle settings, and adaptive execution sizes the ranges by
    bytes.
    """
    ranged = (
        df.repartitionByRange(num_partitions, "district", "timestamp")
        if num_partitions
        else df.repartitionByRange("district", "timestamp")
    )
    (
        ranged
        .sortWithinPartitions("district", "timestamp")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("district")
        .parquet(path)
    )


def write_curated_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated rows published in a district layout and read back."""
    out = new_run_dir(spark, "curated_by_district")
    write_by_district(curated.clean_complaints(spark, source_dir), out)
    # an empty text as a folder name reads back as NULL; the column never holds NULL
    back = spark.read.schema(schemas.CURATED).parquet(out).withColumn("district", F.coalesce("district", F.lit("")))
    return back.select(*schemas.CURATED_COLUMNS)


def sample_complaints(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About one ticket in a hundred, all its export rows, the same on every run."""
    return sampling.sample_by_key(read_export(spark, source_dir), fraction, seed)


def approx_distinct_tickets_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct tickets and exact rows per stated district."""
    rows = read_export(spark, source_dir).select(F.trim("district").alias("district"), "ticket_id")
    return sampling.approx_distinct_by(rows, "district", "ticket_id").withColumnRenamed(
        "distinct_ticket_ids", "distinct_tickets"
    )


def approx_top_categories_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate top three categories per district from bounded-size sketches."""
    store = store_view(read_export(spark, source_dir), ["district", "categories"])
    return sampling.approx_top_k_by(explode_categories(store), "district", "category", 3)


# Reference SQL (DuckDB dialect).
FEED_PAYLOAD_STATS_SQL = r"""
SELECT object_key,
       coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false) AS is_object,
       CAST(octet_length(encode(payload)) AS BIGINT) AS size_bytes,
       CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                 AND json_type(payload, '$.features') = 'ARRAY'
            THEN CAST(json_array_length(payload, '$.features') AS INTEGER) END AS features_count
FROM feed_snapshots"""

LAND_FEED_SNAPSHOTS_SQL = r"""
SELECT object_key, fetched_at, payload FROM feed_snapshots
WHERE fetched_at = (SELECT max(fetched_at) FROM feed_snapshots)"""

EXPORT_CURATED_CSV_SQL = curated.curation.CURATED_SQL + r"""
SELECT ticket_id, complaint, "timestamp", image, image_after, latitude, longitude, district, subdistrict,
       to_json(categories) AS categories, to_json(categories_idx) AS categories_idx
FROM curated"""

WRITE_CURATED_BY_DISTRICT_SQL = curated.curation.CLEAN_COMPLAINTS_SQL

PUBLISH_REFERENCE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count, "
    f"CAST(count(*) AS BIGINT) AS parquet_rows, CAST(count(*) AS BIGINT) AS csv_rows FROM {t}"
    for t in REFERENCE_TABLES
)
