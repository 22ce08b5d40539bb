"""File sources and sinks: CSV, Parquet and JSON readers and writers.

Readers take explicit schemas wherever the layout is known; inference stays an
option for ad hoc files. Writers replace or append whole folders through
Spark's commit protocol, so a failed task never leaves partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityvoice import schemas
from cityvoice.sources.records import csv_records


def resolve(path: str, base_uri: str | None = None) -> str:
    """``path`` joined to ``base_uri`` unless it is already absolute or a URI."""
    if base_uri is None or "://" in path or path.startswith("/"):
        return path
    return f"{base_uri.rstrip('/')}/{path.lstrip('/')}"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    infer: bool = False,
    base_uri: str | None = None,
    **opts,
) -> DataFrame:
    """CSV scan with a header row; explicit schema, or inference when asked."""
    reader = spark.read.option("header", True).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(resolve(path, base_uri))


def read_csv_tolerant(
    spark: SparkSession, path: str, schema: T.StructType = schemas.RAW_EXPORT, **opts
) -> DataFrame:
    """CSV scan that keeps quoted line breaks and drops malformed records.

    Every column of ``schema`` is read as declared (all text for the export),
    with no inference; the header line of each file is skipped. A record whose
    field count differs from the header is dropped instead of failing the job.
    A large file is shared out between tasks, whatever its fields hold.
    """
    broken = "_broken_record"
    options = {"multiLine": True, "quote": '"', "escape": '"', "columnNameOfCorruptRecord": broken} | opts
    wanted = T.StructType([*schema.fields, T.StructField(broken, T.StringType())])
    records = csv_records(spark, path, opts.get("sep", ","))
    parsed = records.select(F.from_csv(F.regexp_replace("record", "\\r\\z", ""), wanted.toDDL(), {k: str(v) for k, v in options.items()}).alias("row"))
    return parsed.where(F.col(f"row.{broken}").isNull()).select(*(F.col("row").getField(f.name).alias(f.name) for f in schema.fields))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None, **opts) -> DataFrame:
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None, **opts) -> DataFrame:
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def arrays_as_json(df: DataFrame) -> DataFrame:
    """Array, map and struct columns rendered as JSON text; others unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


CSV_WRITE_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "quoteAll": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "nullValue": "\\N",
}

# Reading back what ``write_csv`` wrote: quoted line breaks kept, ``\N`` is NULL
# and a quoted empty field stays empty text.
CSV_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **opts) -> None:
    """CSV with a header; arrays as JSON text; quotes doubled inside fields."""
    arrays_as_json(df).write.mode(mode).options(**{**CSV_WRITE_OPTIONS, **opts}).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a folder written by ``write_csv``, with ``schema`` or all columns as text."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", False)
    return reader.csv(path)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header row, in file order (reads only the header)."""
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).columns


def csv_to_parquet(spark: SparkSession, src: str, dst: str, schema: T.StructType | None = None) -> dict:
    """Land a CSV file as Parquet and report its shape from the writing pass.

    Without ``schema`` every header column is read as text. Returns
    ``row_count``, ``column_count``, ``column_names`` (header order) and
    ``output_path``. The row count is observed while the Parquet copy is
    written, so the data is read once.
    """
    if schema is None:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in csv_header(spark, src)])
    df = read_csv_tolerant(spark, src, schema)
    obs = Observation("csv_to_parquet")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(dst)
    return {
        "row_count": int(obs.get["rows"]),
        "column_count": len(df.columns),
        "column_names": list(df.columns),
        "output_path": dst,
    }
