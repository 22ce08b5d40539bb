"""A complaint store with saved category counts, both kept up to date by each load.

Every load adds one numbered folder to each of two tables: the rows that are new
or newer than what is stored, and the counts per district and category after the
load. Counts change by what the load changed, so the store isn't counted again:
a new row adds to its categories, and the row that it replaces gives its own back.

A load counts once its rows are complete. One that broke off before leaves no
trace: the next run writes the same folders anew. It assumes one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityvoice.operators.bounded import sized_broadcast
from cityvoice.operators.curation import latest_per_key
from cityvoice.session import shared_root
from cityvoice.sources.store import path_exists


def finished_loads(spark: SparkSession, root: str) -> int:
    """How many loads the store holds in full."""
    loads = 0
    while path_exists(spark, f"{root}/rows/load={loads}/_SUCCESS"):
        loads += 1
    return loads


def stored_rows(spark: SparkSession, root: str, loads: int) -> DataFrame:
    """All rows of the first ``loads`` loads, replaced ones included."""
    return spark.read.parquet(*(f"{root}/rows/load={i}" for i in range(loads)))


def read_counts(spark: SparkSession, root: str, load: int | None = None) -> DataFrame:
    """district, category and occurrences after a load, by default the last one."""
    last = finished_loads(spark, root) - 1 if load is None else load
    return spark.read.parquet(f"{root}/counts/load={last}")


def _count(rows: DataFrame, district: str, categories: str, sign: int) -> DataFrame:
    return rows.select(F.col(district).alias("district"), F.explode(categories).alias("category"), F.lit(sign).cast("long").alias("occurrences"))


def load_and_count(rows: DataFrame, root: str) -> int:
    """Bring a store and its counts up to date with ``rows``; return how many tickets changed.

    ``rows`` needs ticket_id, timestamp, district and categories. A ticket's
    stored row is replaced only by one with a greater timestamp. Loading the same
    rows again changes nothing. Categories whose count falls to 0 keep their row.
    """
    spark = rows.sparkSession
    shared_root(spark)
    load, batch = finished_loads(spark, root), latest_per_key(rows)
    if load:
        held = stored_rows(spark, root, load).select("ticket_id", "timestamp", "district", "categories")
        held = latest_per_key(held.join(sized_broadcast(rows.select("ticket_id").distinct()), "ticket_id", "left_semi"))
        batch = batch.join(held.toDF("ticket_id", "_time", "_district", "_categories"), "ticket_id", "left").where("_time is null or timestamp > _time")
    changed = batch.checkpoint()
    counts = _count(changed, "district", "categories", 1)
    if load:
        counts = counts.union(_count(changed, "_district", "_categories", -1)).union(read_counts(spark, root, load - 1))
    counts = counts.groupBy("district", "category").agg(F.sum("occurrences").alias("occurrences"))
    counts.write.mode("overwrite").parquet(f"{root}/counts/load={load}")
    changed.select(*rows.columns).write.mode("overwrite").parquet(f"{root}/rows/load={load}")
    return changed.count()
