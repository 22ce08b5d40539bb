"""Landed feed downloads: payload checks and timestamped snapshots.

Each download is kept as its own snapshot partition keyed by fetch time;
rewriting a snapshot replaces only that partition (dynamic overwrite). The
newest snapshot is found from the partition column alone and then read with
a literal partition filter, so only its folder is scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_COL = "snapshot_ts"
STRICT_JSON = {"allowSingleQuotes": "false"}


def snapshot_key(time: Column) -> Column:
    """The wall-clock time as ``20240310T023000.000000``, whatever the session's time zone."""
    text = F.concat(time.cast("timestamp_ntz").cast("string"), F.lit("."))
    parts = F.split(F.regexp_replace(F.regexp_replace(text, "[-:]", ""), " ", "T"), r"\.")
    return F.concat(parts[0], F.lit("."), F.rpad(parts[1], 6, "0"))


def is_json_object(text: Column) -> Column:
    """Is the whole text one valid JSON object? False for NULL."""
    # the keys of a leading object are found even if more text follows; wrapped in two ways, only whole values parse
    whole = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON).isNotNull()
    alone = F.from_json(F.concat(F.lit('{"p":'), text, F.lit("}")), "map<string,string>", STRICT_JSON).isNotNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & whole & alone, F.lit(False))


def feature_texts(payload: Column) -> Column:
    """The ``features`` of a payload as JSON texts; NULL unless that member is an array."""
    return F.from_json(payload, "features array<string>", STRICT_JSON)["features"]


def feed_stats(payloads: DataFrame, key: str = "object_key", payload: str = "payload") -> DataFrame:
    """Per payload: is it a JSON object, its stored size in bytes, its feature count.

    Text that is not a JSON object (an array, another value, invalid or
    truncated text) is flagged, not failed. ``features_count`` is NULL unless
    the payload is an object whose ``features`` member is an array.
    """
    p = F.col(payload)
    is_object = is_json_object(p)
    features = feature_texts(p)
    return payloads.select(
        F.col(key),
        is_object.alias("is_object"),
        F.octet_length(p).cast("bigint").alias("size_bytes"),
        F.when(is_object & features.isNotNull(), F.size(features)).cast("int").alias("features_count"),
    )


def write_snapshot(df: DataFrame, root: str, ts_col: str = "fetched_at") -> None:
    """Write rows as snapshots partitioned by fetch time, replacing only those snapshots."""
    keyed = df.withColumn(SNAPSHOT_COL, snapshot_key(F.col(ts_col)))
    (
        keyed.repartition(SNAPSHOT_COL)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT_COL)
        .parquet(root)
    )


def read_latest(spark: SparkSession, root: str, schema: T.StructType, ts_col: str = "fetched_at") -> DataFrame:
    """Rows of the newest snapshot (greatest fetch time), partition column dropped."""
    full = T.StructType(schema.fields + [T.StructField(SNAPSHOT_COL, T.StringType())])
    table = spark.read.schema(full).parquet(root)
    newest = table.agg(F.max(SNAPSHOT_COL).alias("k")).first()["k"]
    latest = table.filter(F.col(SNAPSHOT_COL) == F.lit(newest))
    top = latest.agg(F.max(ts_col).alias("t")).first()["t"]
    return latest.filter(F.col(ts_col) == F.lit(top)).drop(SNAPSHOT_COL)
