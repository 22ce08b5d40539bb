"""Intake jobs: locate new submissions and pass them on to classification.

A batch run drains the inbox once: the drained rows are archived, repeats of
a ticket collapse to one row, located rows are appended (each ticket once) to
the classification queue and unlocated rows go to their own table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityvoice import schemas
from cityvoice.functions.parsing import parse_coords
from cityvoice.operators import geo
from cityvoice.plans.tables import read_export, read_inbox, read_table
from cityvoice.session import new_run_dir
from cityvoice.sources.store import append_unique, path_exists, read_store


def regions_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed regions of the folder's boundary table."""
    return geo.load_regions(read_table(spark, source_dir, "region_shapes"))


def one_per_ticket(df: DataFrame) -> DataFrame:
    """Collapse redelivered copies: one row per ``ticket_id``."""
    return df.dropDuplicates(["ticket_id"])


def load_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per boundary feature with cleaned names, shape counts and box."""
    return geo.region_summary(regions_of(spark, source_dir))


def tag_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every inbox row with the district and subdistrict containing its point."""
    return geo.tag_regions(read_inbox(spark, source_dir), regions_of(spark, source_dir))


def _tagged_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    untagged = one_per_ticket(read_inbox(spark, source_dir)).select(*schemas.UNTAGGED.names)
    return geo.tag_regions(untagged, regions_of(spark, source_dir))


def unlocated_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Submissions that no boundary contains, one per ticket."""
    tagged = _tagged_tickets(spark, source_dir)
    return tagged.filter(F.col("district").isNull()).select(*schemas.UNTAGGED.names)


def geotag_match_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Submissions processed and located (one per ticket), and the share located."""
    return geo.match_rate(_tagged_tickets(spark, source_dir))


def intake_counts_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located submissions per district and subdistrict, with first and last time."""
    located = _tagged_tickets(spark, source_dir).filter(F.col("district").isNotNull())
    return located.groupBy("district", "subdistrict").agg(
        F.count(F.lit(1)).alias("new_complaints"),
        F.min("timestamp").alias("first_submitted"),
        F.max("timestamp").alias("last_submitted"),
    )


def region_label_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stated district and subdistrict of export rows against their coordinates."""
    lon, lat = parse_coords("coords")
    rows = read_export(spark, source_dir).select(
        F.trim("district").alias("stated_district"),
        F.trim("subdistrict").alias("stated_subdistrict"),
        lon.alias("longitude"),
        lat.alias("latitude"),
    ).filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    tagged = geo.tag_regions(rows, regions_of(spark, source_dir))
    located = F.col("district").isNotNull()
    district_ok = located & (F.col("district") == F.col("stated_district"))
    both_ok = district_ok & (F.col("subdistrict") == F.col("stated_subdistrict"))
    return tagged.groupBy("stated_district").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(located).alias("located"),
        F.count_if(F.coalesce(district_ok, F.lit(False))).alias("district_agrees"),
        F.count_if(F.coalesce(both_ok, F.lit(False))).alias("both_agree"),
    )


@dataclass
class TagReport:
    rows_processed: int
    rows_located: int
    rows_appended: int

    @property
    def match_rate(self) -> float:
        return self.rows_located / self.rows_processed if self.rows_processed else 0.0


def archived_like(inbox: DataFrame, archive_path: str) -> DataFrame:
    """Archived rows that arrived on the days of ``inbox``, from its first to its last.

    The scan skips the other days by the statistics of the archive's files, so
    checking a batch doesn't read the whole archive. Rows archived without a
    day are always read.
    """
    days = inbox.select(F.col("arrived_at").cast("date").alias("day"))
    first, last = days.agg(F.min("day"), F.max("day")).first()
    stored = inbox.sparkSession.read.schema(T.StructType(inbox.schema.fields + [T.StructField("arrived_day", T.DateType())]))
    taken = stored.parquet(f"{archive_path.rstrip('/')}/batch=*")
    day = F.col("arrived_day")
    return taken.where(day.isNull() | day.between(F.lit(first), F.lit(last))).drop("arrived_day")


def run_tag_batch(
    spark: SparkSession,
    inbox: DataFrame,
    regions: DataFrame,
    archive_path: str,
    queue_path: str,
    unlocated_path: str,
    batch_id: str | None = None,
) -> TagReport:
    """Archive a drained inbox batch, tag it, and route located and unlocated rows.

    The batch is archived first, in its own ``batch=`` folder, and everything
    after reads the archived copy, so the batch is fixed even if the inbox
    changes meanwhile. Inbox rows that an earlier batch archived are left out;
    only archived rows of the same days are read for that.
    Located rows are appended to the classification queue
    only for tickets it does not hold; unlocated rows likewise to their table.
    """
    batch_dir = f"{archive_path.rstrip('/')}/batch={batch_id or uuid.uuid4().hex}"
    if not path_exists(spark, f"{batch_dir}/_SUCCESS"):  # else an earlier try of this batch got this far
        if path_exists(spark, archive_path):
            taken = archived_like(inbox, archive_path)
            inbox = inbox.join(taken.select("ticket_id", "arrived_at").distinct(), ["ticket_id", "arrived_at"], "left_anti").select(*inbox.columns)
        inbox.withColumn("arrived_day", F.col("arrived_at").cast("date")).write.mode("overwrite").parquet(batch_dir)
    drained = spark.read.schema(inbox.schema).parquet(batch_dir)
    untagged = one_per_ticket(drained).select(*schemas.UNTAGGED.names)
    tagged = geo.tag_regions(untagged, regions, index=geo.build_region_index(regions))
    obs = Observation("tag_batch")
    tagged = tagged.observe(
        obs,
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("district").isNotNull()).alias("located"),
    )
    tagged_dir = f"{queue_path.rstrip('/')}_tagged/{batch_dir.rsplit('=', 1)[-1]}"
    tagged.write.mode("overwrite").parquet(tagged_dir)
    counts = obs.get
    stored = spark.read.schema(schemas.UNPREDICTED).parquet(tagged_dir)
    append_unique(stored.filter(F.col("district").isNull()).select(*schemas.UNTAGGED.names), unlocated_path)
    appended = append_unique(stored.filter(F.col("district").isNotNull()), queue_path)
    return TagReport(int(counts["processed"]), int(counts["located"]), appended)


def tag_new_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the inbox, tag it, and return the classification queue's rows."""
    out = new_run_dir(spark, "tag_new_complaints")
    run_tag_batch(
        spark,
        read_inbox(spark, source_dir),
        regions_of(spark, source_dir),
        f"{out}/archive",
        f"{out}/located",
        f"{out}/unlocated",
    )
    return read_store(spark, f"{out}/located", schemas.UNPREDICTED)


# Reference SQL (DuckDB dialect) over views named after the tables. The
# containment test is the same arithmetic as the Spark job, written with list
# lambdas: exact on-edge test, even-odd ray casting, holes excluded.
def _on_ring_sql(ring: str) -> str:
    a, b = f"{ring}[i + 1]", f"{ring}[(i + 1) % len({ring}) + 1]"
    return (
        f"list_bool_or(list_transform(range(len({ring})), lambda i: "
        f"({b}[1] - {a}[1]) * (py - {a}[2]) - ({b}[2] - {a}[2]) * (px - {a}[1]) = 0 "
        f"AND px >= least({a}[1], {b}[1]) AND px <= greatest({a}[1], {b}[1]) "
        f"AND py >= least({a}[2], {b}[2]) AND py <= greatest({a}[2], {b}[2])))"
    )


def _odd_crossings_sql(ring: str) -> str:
    a, b = f"{ring}[i + 1]", f"{ring}[(i + 1) % len({ring}) + 1]"
    orient = f"(({b}[1] - {a}[1]) * (py - {a}[2]) - ({b}[2] - {a}[2]) * (px - {a}[1]))"
    return (
        f"(list_sum(list_transform(range(len({ring})), lambda i: CASE WHEN "
        f"(({a}[2] > py) <> ({b}[2] > py)) AND {orient} <> 0 AND (({orient} > 0) = ({b}[2] > {a}[2])) "
        f"THEN 1 ELSE 0 END)) % 2 = 1)"
    )


_CONTAINS_SQL = (
    "list_bool_or(list_transform(parts, lambda part: "
    f"{_odd_crossings_sql('part[1]')} AND NOT {_on_ring_sql('part[1]')} AND NOT "
    f"coalesce(list_bool_or(list_transform(part[2:], lambda h: {_odd_crossings_sql('h')} OR {_on_ring_sql('h')})), false)))"
)

REGION_CTES = r"""
regions AS (
  SELECT feature_no,
         trim(replace(json_extract_string(properties, '$.SNAME'), 'แขวง', '')) AS subdistrict,
         trim(replace(json_extract_string(properties, '$.DNAME'), 'เขต', '')) AS district,
         json_extract_string(geometry, '$.type') AS geometry_type,
         CASE json_extract_string(geometry, '$.type')
           WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
         END AS parts
  FROM region_shapes
),
region_boxes AS (
  SELECT *, flatten(flatten(parts)) AS pts FROM regions
),
boxed AS (
  SELECT feature_no, subdistrict, district, geometry_type, parts,
         CAST(len(parts) AS INTEGER) AS part_count,
         CAST(list_sum(list_transform(parts, lambda p: len(p))) AS INTEGER) AS ring_count,
         list_min(list_transform(pts, lambda p: p[1])) AS min_lon,
         list_min(list_transform(pts, lambda p: p[2])) AS min_lat,
         list_max(list_transform(pts, lambda p: p[1])) AS max_lon,
         list_max(list_transform(pts, lambda p: p[2])) AS max_lat
  FROM region_boxes
)"""

REGIONS_SQL = "\nWITH " + REGION_CTES

LOAD_REGIONS_SQL = REGIONS_SQL + r"""
SELECT feature_no, subdistrict, district, geometry_type, part_count, ring_count,
       min_lon, min_lat, max_lon, max_lat FROM boxed"""


def tagged_ctes(points_sql: str) -> str:
    """CTEs ``pts`` (``points_sql`` with ``rid``, ``px``, ``py``) and ``tagged``.

    ``tagged`` is each point with the names of the first region containing it.
    """
    return REGION_CTES + f""",
pts AS ({points_sql}),
hits AS (
  SELECT p.rid, arg_min(struct_pack(district := r.district, subdistrict := r.subdistrict), r.feature_no) AS hit
  FROM pts p JOIN boxed r
    ON p.px > r.min_lon AND p.px < r.max_lon AND p.py > r.min_lat AND p.py < r.max_lat
  WHERE {_CONTAINS_SQL.replace('parts', 'r.parts').replace('px', 'p.px').replace('py', 'p.py')}
  GROUP BY p.rid
),
tagged AS (
  SELECT p.*, h.hit.district AS district, h.hit.subdistrict AS subdistrict
  FROM pts p LEFT JOIN hits h ON p.rid = h.rid
)"""


def _tagged_sql(points_sql: str) -> str:
    return "\nWITH " + tagged_ctes(points_sql)


_INBOX_POINTS = "SELECT *, row_number() OVER () AS rid, longitude AS px, latitude AS py FROM intake_queue"
TICKET_POINTS = (
    "SELECT *, row_number() OVER () AS rid, longitude AS px, latitude AS py FROM "
    "(SELECT DISTINCT ON (ticket_id) * EXCLUDE (arrived_at) FROM intake_queue)"
)
UNTAGGED_COLS = "ticket_id, complaint, timestamp, image, image_after, latitude, longitude"

TAG_REGIONS_SQL = _tagged_sql(_INBOX_POINTS) + f"""
SELECT {UNTAGGED_COLS}, arrived_at, district, subdistrict FROM tagged"""

TAG_NEW_COMPLAINTS_SQL = _tagged_sql(TICKET_POINTS) + f"""
SELECT {UNTAGGED_COLS}, district, subdistrict FROM tagged WHERE district IS NOT NULL"""

UNLOCATED_SUBMISSIONS_SQL = _tagged_sql(TICKET_POINTS) + f"""
SELECT {UNTAGGED_COLS} FROM tagged WHERE district IS NULL"""

GEOTAG_MATCH_RATE_SQL = _tagged_sql(TICKET_POINTS) + r"""
SELECT CAST(count(*) AS BIGINT) AS rows_processed, CAST(count(district) AS BIGINT) AS rows_located,
       coalesce(CAST(count(district) AS DOUBLE) / nullif(count(*), 0), 0.0) AS match_rate
FROM tagged"""

INTAKE_COUNTS_BY_AREA_SQL = _tagged_sql(TICKET_POINTS) + r"""
SELECT district, subdistrict, CAST(count(*) AS BIGINT) AS new_complaints,
       min(timestamp) AS first_submitted, max(timestamp) AS last_submitted
FROM tagged WHERE district IS NOT NULL GROUP BY district, subdistrict"""

REGION_LABEL_AUDIT_SQL = _tagged_sql(
    "SELECT row_number() OVER () AS rid, trim(district) AS stated_district, "
    "trim(subdistrict) AS stated_subdistrict, "
    "TRY_CAST(trim(split_part(coords, ',', 1)) AS DOUBLE) AS px, "
    "TRY_CAST(trim(split_part(coords, ',', 2)) AS DOUBLE) AS py FROM complaint_export "
    "WHERE TRY_CAST(trim(split_part(coords, ',', 1)) AS DOUBLE) IS NOT NULL "
    "AND TRY_CAST(trim(split_part(coords, ',', 2)) AS DOUBLE) IS NOT NULL"
) + r"""
SELECT stated_district, CAST(count(*) AS BIGINT) AS rows, CAST(count(district) AS BIGINT) AS located,
       CAST(count(*) FILTER (WHERE district = stated_district) AS BIGINT) AS district_agrees,
       CAST(count(*) FILTER (WHERE district = stated_district AND subdistrict = stated_subdistrict) AS BIGINT)
         AS both_agree
FROM tagged GROUP BY stated_district"""
