"""Ranked text search that needs no words: complaints are indexed by runs of three characters.

Thai has no spaces between words, so the index holds every run of three
characters (a gram) of a text in bare form. A row of it lists the complaints that
hold one gram, some thousand complaints at a time. It is saved in the order of
the grams: a search reads only the parts of the files that hold its own, and a
gram that most complaints have is spread over many of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cityvoice.functions.text import bare_text
from cityvoice.operators.bounded import row_count_at_most
from cityvoice.session import shared_root
from cityvoice.workers import ship_package

GRAM = 3
# Complaints whose grams are listed together.
PART_BYTES = 8 << 20
# How soon repeats of a gram stop counting, and how much a long text is held back.
SATURATION, LENGTH = 1.2, 0.75


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every gram of each text as one number, overlapping ones included, and the places of their texts in the list."""
    bare = [bare_text(text or "") for text in texts]
    points = np.frombuffer("".join(bare).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(bare)), [len(text) for text in bare])
    whole = np.flatnonzero(owner[: -GRAM + 1] == owner[GRAM - 1 :])
    return sum(points[whole + i] << (21 * (GRAM - 1 - i)) for i in range(GRAM)), owner[whole]


ENTRIES = "gram long, first long, numbers array<long>, sizes array<long>, occurrences array<long>"


def _parts(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Equally many texts at a time, so many that a part has about ``PART_BYTES``."""
    step = max(1, batch.num_rows * PART_BYTES // max(1, batch.nbytes))
    return [batch.slice(start, step) for start in range(0, batch.num_rows, step)]


def _list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each gram of a batch: the complaints that hold it, how many grams each has, and how often this one."""
    for part in (p for batch in batches for p in _parts(batch)):
        found, owner = grams(part.column(1).to_pylist())
        if not len(found):
            continue
        sizes, numbers = np.bincount(owner), part.column(0).to_numpy()
        order = np.argsort(found, kind="stable")  # texts stay in order within a gram
        found, owner = found[order], owner[order]
        new = np.flatnonzero(np.concatenate(([True], (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))))
        times, found, owner = np.diff(new, append=len(found)), found[new], owner[new]
        starts = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
        ends = pa.array(np.append(starts, len(found)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int64())) for values in (numbers[owner], sizes[owner], times)]
        yield pa.RecordBatch.from_arrays([pa.array(found[starts]), pa.array(numbers[owner[starts]]), *lists], ["gram", "first", "numbers", "sizes", "occurrences"])


def save_search_index(complaints: DataFrame, path: str) -> None:
    """Index ticket_id and complaint of a store under ``path``: numbered texts, grams and totals."""
    spark = complaints.sparkSession
    ship_package(spark)
    shared_root(spark)
    complaints.select(F.monotonically_increasing_id().alias("number"), "ticket_id", "complaint").write.mode("overwrite").parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    entries = texts.select("number", "complaint").mapInArrow(_list_grams, ENTRIES).checkpoint()
    held = entries.agg(F.sum(F.aggregate("occurrences", F.lit(0).cast("long"), lambda a, b: a + b)).alias("held"))
    totals = texts.agg(F.count(F.lit(1)).alias("complaints")).join(held)
    totals.select("complaints", F.try_divide(F.coalesce("held", F.lit(0)), "complaints").alias("mean_size")).write.mode("overwrite").parquet(f"{path}/totals")
    entries.repartitionByRange("gram", "first").sortWithinPartitions("gram", "first").write.mode("overwrite").parquet(f"{path}/grams")


def search_index(spark: SparkSession, path: str, searches: Sequence[str], most: int = 10) -> DataFrame:
    """The ``most`` best complaints of a saved index for each search: search, rank, ticket_id, score, complaint.

    A gram counts the more, the fewer complaints have it; repeats count less and
    less, and so do grams of long complaints. Only complaints with a gram of the
    search are returned; ties go to the smaller ticket_id.
    """
    wanted = [(s, g) for s in dict.fromkeys(searches) for g in np.unique(grams([s])[0]).tolist()]
    asked = spark.createDataFrame(wanted, "search string, gram long")
    shared_root(spark)
    total = spark.read.parquet(f"{path}/totals").first()
    lists = spark.read.parquet(f"{path}/grams").where(F.col("gram").isin(sorted({g for _, g in wanted})))
    n = F.sum(F.size("numbers"))
    rarity = lists.groupBy("gram").agg(F.log(1 + (total["complaints"] - n + 0.5) / (n + 0.5)).alias("rarity"))
    held = lists.select("gram", F.inline(F.arrays_zip("numbers", "sizes", "occurrences"))).toDF("gram", "number", "size", "occurrences")
    length = 1 - LENGTH + LENGTH * F.col("size") / F.lit(total["mean_size"])
    part = F.col("rarity") * (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + SATURATION * length)
    scores = held.join(F.broadcast(asked.join(rarity, "gram")), "gram").groupBy("search", "number").agg(F.sum(part).alias("score"))
    # equal scores stay together until their tickets are known
    by_score = Window.partitionBy("search").orderBy(F.desc("score"))
    best = scores.withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= most).drop("rank").checkpoint()
    best = F.broadcast(best) if row_count_at_most(best, 1_000_000) else best
    found = spark.read.parquet(f"{path}/texts").join(best, "number")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "ticket_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("search", "rank", "ticket_id", "score", "complaint")
