"""The complaint store: an append-only Parquet table with one row per ticket.

Appending is idempotent. Within a batch the newest row per ticket is kept,
and tickets already in the store are removed with a ``left_anti`` join that
reads only the store's key column. Re-running a job, or re-delivering a
stream batch, therefore writes nothing new. It assumes one writer at a time.

A store that later exports correct (``append_newer``) keeps older rows of a
ticket beside newer ones; ``read_current`` returns the newest of each.

A store created with ``buckets=N`` is laid out in N folders by a hash of the
key. Checking a batch then reads only the folders of the batch's keys
(partition pruning), so the cost of an append follows the batch, not the
store; choose N when the store is created and keep it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityvoice.operators.bounded import BROADCAST_MAX_ROWS, collect_bounded, row_count_at_most
from cityvoice.operators.curation import latest_per_key


class KnownKeyError(ValueError):
    """Raised by ``append_unique(on_conflict="error")`` when a key is already stored."""


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


BUCKET_COL = "key_bucket"


def key_bucket(key, buckets: int):
    """Folder number of a key in a store of ``buckets`` folders."""
    return F.pmod(F.xxhash64(F.col(key) if isinstance(key, str) else key), F.lit(buckets)).cast("int")


def read_store(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The store's rows with ``schema``'s columns (a bucket folder column is dropped)."""
    return spark.read.schema(schema).parquet(target).select(*schema.names)


def _bucket_filter(spark: SparkSession, target: str, schema: T.StructType, keys: DataFrame, buckets: int):
    (key,) = keys.columns
    wanted = collect_bounded(keys.select(key_bucket(key, buckets).alias("b")).distinct(), buckets)
    full = T.StructType(schema.fields + [T.StructField(BUCKET_COL, T.IntegerType())])
    stored = spark.read.schema(full).parquet(target)
    return stored.filter(F.col(BUCKET_COL).isin([r["b"] for r in wanted])).select(key)


def known_keys(
    spark: SparkSession,
    target: str,
    schema: T.StructType,
    keys: DataFrame,
    key_count: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Keys of ``keys`` that ``target`` already holds.

    When the batch's keys are few enough to broadcast (``key_count``, or a
    bounded count), the store's key column is probed against them map-side (a
    broadcast semi join), so the store is scanned once and never shuffled; the
    result is at most the batch's size. Otherwise both sides are shuffled on
    the key.
    """
    (key,) = keys.columns
    if buckets:
        stored = _bucket_filter(spark, target, schema, keys, buckets)
    else:
        stored = read_store(spark, target, schema).select(key)
    small = key_count <= BROADCAST_MAX_ROWS if key_count is not None else row_count_at_most(keys, BROADCAST_MAX_ROWS)
    if small:
        return stored.join(F.broadcast(keys.distinct()), key, "left_semi").distinct()
    return stored.join(keys, key, "left_semi").distinct()


def append_newer(df: DataFrame, target: str, key: str = "ticket_id", order: str = "timestamp") -> tuple[int, int]:
    """Append rows of ``df`` that ``target`` lacks or holds with a smaller ``order``.

    Returns how many keys were added and how many got a newer row. Nothing
    stored is rewritten, so a load costs its own rows and a scan of two stored
    columns. Loading the same rows again appends nothing.
    """
    spark = df.sparkSession
    batch = latest_per_key(df, key, order)
    if path_exists(spark, target):
        stored = read_store(spark, target, df.schema).groupBy(key).agg(F.max(order).alias("_stored"))
        batch = batch.join(stored, key, "left").where(F.col("_stored").isNull() | (F.col(order) > F.col("_stored")))
    else:
        batch = batch.withColumn("_stored", F.lit(None))
    obs = Observation("append_newer")
    counted = batch.observe(obs, F.count_if(F.col("_stored").isNull()).alias("added"), F.count("_stored").alias("replaced"))
    counted.select(*df.columns).write.mode("append").parquet(target)
    return int(obs.get["added"]), int(obs.get["replaced"])


def read_current(spark: SparkSession, target: str, schema: T.StructType, key: str = "ticket_id", order: str = "timestamp") -> DataFrame:
    """The newest row of each key in a store that ``append_newer`` writes."""
    return latest_per_key(read_store(spark, target, schema), key, order)


def append_unique(
    df: DataFrame,
    target: str,
    key: str = "ticket_id",
    order: str = "timestamp",
    on_conflict: str = "skip",
    max_rows: int | None = None,
    unique: bool = False,
    buckets: int | None = None,
) -> int:
    """Append rows of ``df`` whose ``key`` is not yet in ``target``; return rows written.

    Creates ``target`` when missing. ``on_conflict="error"`` raises
    ``KnownKeyError`` instead of skipping known keys. ``max_rows``, when the
    caller knows an upper bound on the rows of ``df``, saves a counting pass;
    ``unique=True`` states that ``df`` already has one row per key and saves
    the shuffle that picks the newest row per key. ``buckets`` lays the store
    out in that many key-hash folders (see the module notes).
    """
    spark = df.sparkSession
    batch = df if unique else latest_per_key(df, key, order)
    if path_exists(spark, target):
        known = known_keys(spark, target, df.schema, batch.select(key), max_rows, buckets)
        if on_conflict == "error" and known.limit(1).count() > 0:
            raise KnownKeyError(f"{target} already holds some {key} values of this batch")
        batch = batch.join(known, key, "left_anti")
    elif on_conflict not in ("skip", "error"):
        raise ValueError(f"unknown on_conflict {on_conflict!r}")
    obs = Observation("append_unique")
    out = batch.observe(obs, F.count(F.lit(1)).alias("rows"))
    if buckets:
        out.withColumn(BUCKET_COL, key_bucket(key, buckets)).write.mode("append").partitionBy(BUCKET_COL).parquet(target)
    else:
        out.write.mode("append").parquet(target)
    return int(obs.get["rows"])
