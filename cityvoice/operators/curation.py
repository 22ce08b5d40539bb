"""The curated complaint table and the one-row-per-ticket store view of it.

``clean_complaints`` chains: resolved rows → typed projection → rows with at
least one category → vocabulary fitted on them → encoded indices → rows with
no NULL. Everything up to the vocabulary is one narrow stage; fitting the
vocabulary is a small distinct over category names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityvoice import schemas
from cityvoice.operators.cleaning import (
    complete_rows,
    conform_schema,
    filter_resolved,
    has_categories,
    missing_columns,
    project_complaints,
)
from cityvoice.operators.vocabulary import encode_categories, fit_vocabulary


def parse_export(raw: DataFrame) -> DataFrame:
    """Every export row, typed: the projection without any filter."""
    return project_complaints(raw)


def resolved_parsed(raw: DataFrame) -> DataFrame:
    """Resolved export rows, typed, before the category filter."""
    return project_complaints(filter_resolved(raw))


def resolved_categorised(raw: DataFrame) -> DataFrame:
    """Resolved, typed export rows with at least one category."""
    return resolved_parsed(raw).filter(has_categories())


def uncategorised(raw: DataFrame) -> DataFrame:
    """Resolved, typed export rows whose categories are empty or NULL."""
    return resolved_parsed(raw).filter(~has_categories())


def export_vocabulary(raw: DataFrame) -> DataFrame:
    """Vocabulary fitted on the resolved, categorised rows of an export."""
    return fit_vocabulary(resolved_categorised(raw))


def encoded_candidates(raw: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Resolved, categorised rows with ``categories_idx``, before the NULL drop."""
    rows = resolved_categorised(raw)
    vocab = vocabulary if vocabulary is not None else fit_vocabulary(rows)
    return encode_categories(rows, vocab)


def clean_complaints(raw: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """The curated table: resolved, categorised, encoded, complete rows.

    The vocabulary is fitted before incomplete rows are dropped (pass a stored
    one to reuse it). Every column of the result is non-nullable.
    """
    return conform_schema(encoded_candidates(raw, vocabulary), schemas.CURATED)


def incomplete_complaints(raw: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Rows the curated table drops for a NULL, with the names of the NULL columns."""
    rows = encoded_candidates(raw, vocabulary)
    return rows.filter(~complete_rows(schemas.CURATED)).select(
        "ticket_id", missing_columns(schemas.CURATED).alias("null_columns")
    )


def drop_audit(raw: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """One row: rows before the NULL drop, after it, and dropped; one pass."""
    rows = encoded_candidates(raw, vocabulary)
    counts = rows.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(complete_rows(schemas.CURATED)).alias("rows_after"),
    )
    return counts.select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped")
    )


def latest_per_key(df: DataFrame, key: str = "ticket_id", order: str = "timestamp") -> DataFrame:
    """One row per ``key``: the one with the greatest ``order``.

    A ``max`` over a struct led by ``order`` (the other columns break ties
    deterministically) is a partial aggregate: each task keeps one row per key
    before the shuffle, so repeated keys never travel twice.
    """
    others = [c for c in df.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_best")
    picked = df.groupBy(key).agg(best)
    return picked.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in df.columns])


def store_rows(raw: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """What the complaint store holds for an export: curated rows, one per ticket."""
    return latest_per_key(clean_complaints(raw, vocabulary))


def complete_complaints(raw: DataFrame) -> DataFrame:
    """The rows of the curated table without category numbers, so that no vocabulary is fitted."""
    required = T.StructType([f for f in schemas.CURATED.fields if f.name != "categories_idx"])
    return resolved_categorised(raw).filter(complete_rows(required))


def store_view(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Some columns of the rows that the complaint store holds for an export.

    The rows are those of ``store_rows``, but only ``columns`` are shuffled and
    no vocabulary is fitted: category numbers are not offered. Of rows tied on
    the greatest timestamp of a ticket any one counts.
    """
    rows = complete_complaints(raw)
    wanted = ["ticket_id", "timestamp", *[c for c in columns if c not in ("ticket_id", "timestamp")]]
    return latest_per_key(rows.select(*wanted)).select(*columns)


# Reference SQL (DuckDB dialect) for the steps above, over a view named
# ``complaint_export``. Each constant is a WITH-chain that queries extend.
PARSED_EXPORT_SQL = r"""
WITH parsed AS (
  SELECT
    ticket_id,
    comment AS complaint,
    CASE WHEN regexp_full_match(regexp_replace(last_activity, '\+\d{2}$', ''),
                                '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(regexp_replace(last_activity, '\+\d{2}$', '') AS TIMESTAMP) END AS "timestamp",
    photo AS image,
    photo_after AS image_after,
    TRY_CAST(trim(split_part(coords, ',', 2)) AS DOUBLE) AS latitude,
    TRY_CAST(trim(split_part(coords, ',', 1)) AS DOUBLE) AS longitude,
    district,
    subdistrict,
    CASE WHEN type IS NOT NULL THEN
      list_filter(list_transform(string_split(regexp_extract(type, '(?s)\{(.*)\}', 1), ','),
                                 lambda x: trim(x)),
                  lambda x: x <> '') END AS categories,
    state
  FROM complaint_export
)"""

CURATED_SQL = PARSED_EXPORT_SQL + r""",
resolved AS (
  SELECT * EXCLUDE (state) FROM parsed
  WHERE state = 'เสร็จสิ้น' AND image_after IS NOT NULL
),
categorised AS (SELECT * FROM resolved WHERE len(categories) > 0),
vocabulary AS (
  SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS category_idx
  FROM (SELECT DISTINCT unnest(categories) AS category FROM categorised)
),
vocab_map AS (
  SELECT map_from_entries(list((category, category_idx))) AS m FROM vocabulary
),
encoded AS (
  SELECT c.*, list_transform(c.categories, lambda x: CAST(v.m[x] AS FLOAT)) AS categories_idx
  FROM categorised c, vocab_map v
),
curated AS (
  SELECT * FROM encoded
  WHERE ticket_id IS NOT NULL AND complaint IS NOT NULL AND "timestamp" IS NOT NULL
    AND image IS NOT NULL AND image_after IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND district IS NOT NULL AND subdistrict IS NOT NULL
)"""

STORE_SQL = CURATED_SQL + r""",
store AS (
  SELECT * FROM curated
  QUALIFY row_number() OVER (
    PARTITION BY ticket_id
    ORDER BY "timestamp" DESC, complaint DESC, image DESC, image_after DESC, latitude DESC,
             longitude DESC, district DESC, subdistrict DESC, categories DESC, categories_idx DESC) = 1
)"""

CLEAN_COMPLAINTS_SQL = CURATED_SQL + "\nSELECT * FROM curated"

FIT_VOCABULARY_SQL = CURATED_SQL + "\nSELECT category, category_idx FROM vocabulary"

DROP_AUDIT_SQL = CURATED_SQL + r"""
SELECT CAST(count(*) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM curated) AS BIGINT) AS rows_after,
       CAST(count(*) - (SELECT count(*) FROM curated) AS BIGINT) AS rows_dropped
FROM encoded"""

STORE_CURATED_COMPLAINTS_SQL = STORE_SQL + "\nSELECT * FROM store"

UNCATEGORISED_COMPLAINTS_SQL = CURATED_SQL + r"""
SELECT * FROM resolved WHERE categories IS NULL OR len(categories) = 0"""

PARSE_EXPORT_FIELDS_SQL = PARSED_EXPORT_SQL + "\nSELECT * EXCLUDE (state) FROM parsed"

INCOMPLETE_COMPLAINTS_SQL = CURATED_SQL + "\nSELECT ticket_id, list_filter([" + ", ".join(
    f"CASE WHEN \"{c}\" IS NULL THEN '{c}' END" for c in schemas.CURATED_COLUMNS
) + r"""], lambda x: x IS NOT NULL) AS null_columns
FROM encoded
WHERE NOT (ticket_id IS NOT NULL AND complaint IS NOT NULL AND "timestamp" IS NOT NULL
    AND image IS NOT NULL AND image_after IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND district IS NOT NULL AND subdistrict IS NOT NULL)"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, 'string' AS data_type, "
    f"CAST(count(*) - count(\"{c}\") AS BIGINT) AS null_count, CAST(count(\"{c}\") AS BIGINT) AS non_null_count "
    "FROM complaint_export"
    for i, c in enumerate(schemas.RAW_EXPORT_COLUMNS)
)

ENCODE_WITH_VOCABULARY_SQL = CURATED_SQL + r"""
SELECT p.* EXCLUDE (state), list_transform(p.categories, lambda x: CAST(v.m[x] AS FLOAT)) AS categories_idx
FROM parsed p, vocab_map v"""
