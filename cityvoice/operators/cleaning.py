"""From the raw export to typed, resolved, complete complaint rows.

All steps are narrow transformations (filters and one projection) that Spark
fuses into a single whole-stage-codegen stage next to the scan; the only
aggregates here are audit counts, computed in one pass each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityvoice import schemas
from cityvoice.functions.parsing import parse_coords, parse_label_set, parse_wall_clock


def filter_resolved(df: DataFrame, done: str = schemas.FINISHED_STATE) -> DataFrame:
    """Rows whose ``state`` is exactly "finished" and that have an after-photo."""
    return df.filter((F.col("state") == F.lit(done)) & F.col("photo_after").isNotNull())


def project_complaints(raw: DataFrame) -> DataFrame:
    """Typed view of raw export rows in one ``select``.

    ``comment``→``complaint``, ``photo``→``image``, ``photo_after``→``image_after``;
    ``last_activity`` becomes a wall-clock ``timestamp``; ``coords`` splits into
    longitude and latitude; ``type`` becomes the ``categories`` array. Other
    export columns are dropped.
    """
    lon, lat = parse_coords("coords")
    return raw.select(
        F.col("ticket_id"),
        F.col("comment").alias("complaint"),
        parse_wall_clock("last_activity").alias("timestamp"),
        F.col("photo").alias("image"),
        F.col("photo_after").alias("image_after"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        F.col("district"),
        F.col("subdistrict"),
        parse_label_set("type").alias("categories"),
    )


def has_categories(col: str = "categories") -> Column:
    return F.coalesce(F.size(F.col(col)) > 0, F.lit(False))


def split_categorised(df: DataFrame, col: str = "categories") -> tuple[DataFrame, DataFrame]:
    """(rows with at least one category, rows with none or NULL)."""
    keep = has_categories(col)
    return df.filter(keep), df.filter(~keep)


def null_checks(schema: T.StructType) -> list[tuple[str, Column]]:
    """``(name, is-null test)`` for each field the schema declares required."""
    return [(f.name, F.col(f.name).isNull()) for f in schema.fields if not f.nullable]


def complete_rows(schema: T.StructType) -> Column:
    """True when no required field of ``schema`` is NULL (empty text and NaN pass)."""
    cond = F.lit(True)
    for f in schema.fields:
        if not f.nullable:
            cond = cond & F.col(f.name).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, schema: T.StructType = schemas.CURATED) -> DataFrame:
    """Drop rows with a NULL in any field that ``schema`` marks non-nullable."""
    return df.filter(complete_rows(schema))


def missing_columns(schema: T.StructType = schemas.CURATED) -> Column:
    """Names of the required fields that are NULL in a row, in schema order."""
    checks = null_checks(schema)
    flagged = F.array(*[F.when(is_null, F.lit(name)) for name, is_null in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def _unreachable_default(dtype: T.DataType) -> Column:
    """A typed non-NULL literal, used only behind an ``isNotNull`` guard."""
    if isinstance(dtype, T.ArrayType):
        return F.array().cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    if isinstance(dtype, T.TimestampType):
        return F.expr("TIMESTAMP '1970-01-01 00:00:00'")
    return F.lit(0).cast(dtype)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Impose column order, types, nullability and field metadata of ``schema``.

    Rows with a NULL in a required field are filtered out (after
    ``drop_incomplete`` this filter repeats the same predicates). Each required
    column is then wrapped in a ``coalesce`` whose default can never be
    reached, which is how Catalyst learns that the column is non-nullable.
    Empty input keeps the full schema.
    """
    guarded = df.filter(complete_rows(schema))
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.coalesce(c, _unreachable_default(f.dataType))
        cols.append(c.alias(f.name, metadata=f.metadata))
    return guarded.select(*cols)


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, type, NULL count and non-NULL count, one pass.

    One global aggregate with two counters per column (partial aggregation on
    every task), then the single result row is turned into one row per column.
    """
    aggs = []
    for i, name in enumerate(df.columns):
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"n{i}"))
        aggs.append(F.count(F.col(name)).alias(f"v{i}"))
    counts = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(df.schema[name].dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").alias("null_count"),
            F.col(f"v{i}").alias("non_null_count"),
        )
        for i, name in enumerate(df.columns)
    ]
    return counts.select(F.inline(F.array(*entries)))


def describe_columns(df: DataFrame) -> DataFrame:
    """Data dictionary of ``df``: per column its position, name, type, description and attribute type.

    The last two come from the column's metadata and are NULL where it has none. No row is read.
    """
    rows = [
        (i, f.name, f.dataType.simpleString(), f.metadata.get("description"), f.metadata.get("attribute_type"))
        for i, f in enumerate(df.schema.fields, 1)
    ]
    schema = "position int, column_name string, data_type string, description string, attribute_type string"
    return df.sparkSession.createDataFrame(rows, schema)
