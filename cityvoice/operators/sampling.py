"""Repeatable samples and approximate aggregates for very large exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_SPAN = float(1 << 53)


def sample_by_key(df: DataFrame, fraction: float, seed: int, key: str = "ticket_id") -> DataFrame:
    """Rows whose key hashes (with ``seed``) below ``fraction``.

    Whether a row is kept depends only on its key and the seed, so all copies
    of a key stay together and a rerun or retried task keeps the same rows.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)).cast("double") / F.lit(_SPAN)
    return df.filter(u < F.lit(fraction))


def sample_rows(df: DataFrame, fraction: float | None = None, n: int | None = None, seed: int = 0,
                key: str | None = None) -> DataFrame:
    """A random fraction (``df.sample`` or, with ``key``, by key hash) or ``n`` rows."""
    if fraction is not None:
        return sample_by_key(df, fraction, seed, key) if key else df.sample(fraction=fraction, seed=seed)
    order = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.orderBy(order).limit(n)


def approx_distinct_by(df: DataFrame, by: str, col: str, rsd: float = 0.01) -> DataFrame:
    """Per group: HyperLogLog++ estimate of distinct ``col`` values and the exact row count."""
    return df.groupBy(by).agg(
        F.approx_count_distinct(col, rsd).cast("bigint").alias(f"distinct_{col}s"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_top_k_by(df: DataFrame, by: str, item: str, k: int = 3, tracked: int = 1024, slack: int = 10) -> DataFrame:
    """Per group: the ``k`` items with the largest frequent-items sketch estimates.

    ``approx_top_k`` keeps a mergeable sketch of at most ``tracked`` counters
    per group, built partially on every task, so memory per group is fixed
    whatever the data size; its estimates are within 3.5/``tracked`` of the
    group's total. The sketch is asked for ``k + slack`` candidates, which are
    then ranked by estimate, ties by item.
    """
    sketch = F.expr(f"approx_top_k(`{item}`, {k + slack}, {tracked})")
    cands = df.groupBy(by).agg(sketch.alias("_top")).select(by, F.inline("_top"))
    w = Window.partitionBy(by).orderBy(F.col("count").desc(), F.col("item").asc())
    ranked = cands.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(by, "rank", F.col("item").alias(item), F.col("count").alias("estimate"))
