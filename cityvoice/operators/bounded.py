"""Size checks before anything small is shipped whole.

Dimensions and vocabularies are broadcast, or inlined into a plan as
literals, only after a check that they are as small as assumed. Beyond the
bound the callers fall back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cityvoice.session import shared_root

# Rows and estimated bytes a dimension may have and still be broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

# Entries a vocabulary may have and still travel inside the plan as a literal.
INLINE_MAX_ENTRIES = 10_000


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    """True when ``df`` has at most ``bound`` rows; reads no more than needed."""
    return df.limit(bound + 1).count() <= bound


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, when it has one."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows and its estimated
    size is within ``max_bytes``; otherwise ``df`` unchanged, for a shuffle join.

    The row count is exact (a bounded ``limit`` count); the byte estimate comes
    from the optimizer's statistics and guards against wide rows.
    """
    size = estimated_bytes(df)
    if size is not None and size > max_bytes:
        return df
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def collect_bounded(df: DataFrame, bound: int = INLINE_MAX_ENTRIES):
    """The rows of ``df`` when there are at most ``bound`` of them, else None."""
    rows = df.limit(bound + 1).collect()
    return rows if len(rows) <= bound else None


def dense_index(df: DataFrame, order_col: str, name: str = "index") -> DataFrame:
    """Number rows 0, 1, ... in ascending ``order_col`` order without one big task.

    The input is checkpointed first (to the session's checkpoint folder), so
    the range partitioner's sampling pass and the numbering read it instead of
    computing it twice. The range-partitioned rows are checkpointed with their
    partition's number, so that the local numbers and the offsets (from a table
    with one row per partition) come from the same partitions. ``order_col``
    values must be distinct.
    """
    shared_root(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    tagged = fixed.repartitionByRange(order_col).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = tagged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(order_col)) - 1
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .select(*df.columns, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("bigint").alias(name))
    )


def _sort_key(v):
    if v is None:
        return (0, ())
    if isinstance(v, tuple):
        return (1, tuple(_sort_key(x) for x in v))
    return (1, v)


def number_in_order(df: DataFrame, order_col: str, name: str = "index", bound: int = INLINE_MAX_ENTRIES) -> DataFrame:
    """Number rows 0, 1, ... by ``order_col`` (NULL first); small inputs on the driver.

    Up to ``bound`` rows are collected once, sorted (strings in code-point
    order, as Spark sorts them) and numbered locally, so the input is computed
    a single time; beyond the bound, ``dense_index`` spreads the work.
    """
    rows = collect_bounded(df, bound)
    if rows is None:
        return dense_index(df, order_col, name)
    ordered = sorted(rows, key=lambda r: _sort_key(r[order_col]))
    schema = T.StructType(df.schema.fields + [T.StructField(name, T.LongType(), False)])
    return df.sparkSession.createDataFrame([tuple(r) + (i,) for i, r in enumerate(ordered)], schema)
