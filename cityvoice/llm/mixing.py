"""Mix the sources of a corpus to target weights.

Every document gets a hash-random key. Within a source the documents stand in
the order of their keys, a prefix sum of their word counts runs along that
order, and the source's word budget cuts it at one exact point; a budget above
the source's size first takes whole epochs of it.

The prefix sum is distributed: the keys are cut into ``SLOTS`` equal ranges,
word counts are summed by source and range, and only rows of one range are ever
sorted together, so a source with most of the corpus still spreads over
``SLOTS`` groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cityvoice.llm.batches import broadcast_numbers
from cityvoice.session import shared_root

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 4096


def _key(seed: int) -> Column:
    """A random number below 2**63, fixed by the document."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 1)


def _digest(source: str) -> Column:
    """A source's name at a fixed width, null for null."""
    return F.sha2(F.col(source).cast("binary"), 256)


def word_count(text: Column) -> Column:
    """Words of a text, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Word budget of each source.

    ``sizes`` has one row (source, source_size) per source. Sources in
    code-point order, null last, weigh ``weights`` in turn and share the size
    of the whole corpus. A budget stops at ``max_epochs`` times its source;
    what is left over goes to the others by weight, until none is above.

    With sources in the order of limit over weight, those at their limit come
    first, and the rest shares what remains: the level at which that happens is
    the highest one found along that order.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limits = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * max_epochs).alias("cap"),
    ).withColumn("ratio", F.col("cap") / F.col("weight"))
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    remaining = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = F.when(F.col("ratio") > F.col("share"), F.col("share"))
    return (
        limits.withColumn("share", remaining / sharing)
        .withColumn("level", F.max(level).over(everything))
        .select(
            "source",
            "source_size",
            F.coalesce(F.least(F.col("cap"), F.col("level") * F.col("weight")), F.col("cap")).cast("double").alias("target"),
        )
    )


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """How much of each document the mix takes.

    ``documents`` needs doc_id, text and source. Returns one row per input row:
    doc_id, source, size (words), source_size, target, taken (words, repeats
    counted; the document at the cut counts in part) and copies (times the
    document occurs in a mix of whole documents: at the cut, once more if at
    least half of it fits). Null or empty texts have size 0 and are never
    taken. Rows that agree in doc_id and size are interchangeable.
    """
    shared_root(documents.sparkSession)
    rows = (
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .withColumn("key", _key(seed))
        .withColumn("slot", F.shiftright("key", 51))
        .checkpoint()
    )
    by_slot = rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    targets = source_targets(by_slot.groupBy("source").agg(F.sum("slot_size").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = by_slot.withColumn("before", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)))
    s, t = slots.alias("s"), targets.alias("t")
    slots = s.join(t, F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.source", "s.slot", "s.before", "t.source_size", "t.target"
    )
    r, s = rows.alias("r"), slots.alias("s")
    joined = r.join(s, F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.slot") == F.col("s.slot"))).select(
        "r.*", "s.before", "s.source_size", "s.target"
    )
    inside = Window.partitionBy("source", "slot").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    start = F.col("before") + F.sum("size").over(inside) - F.col("size")
    return (
        joined.withColumn("epochs", epochs)
        .withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), budget - F.col("epochs") * F.col("source_size") - start)))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken"),
            F.when(F.col("size") == 0, 0)
            .otherwise(F.col("epochs") + (F.col("part") * 2 >= F.col("size")).cast("int"))
            .cast("int")
            .alias("copies"),
        )
    )


def mixed_documents(documents: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mix itself: every column of ``documents``, each row as often as it occurs in the mix.

    A source's documents up to the key of its last taken one occur once more
    than those behind it, so one row per source decides, and the texts are not
    shuffled.
    """
    mix = mix_sources(documents, seed=seed, **options)
    taken = mix.withColumn("key", _key(seed)).where("size > 0")
    cuts = (
        taken.groupBy("source", "copies")
        .agg(F.max("key").alias("last"))
        .groupBy("source")
        .agg(F.min("copies").alias("fewest"), F.max(F.struct("copies", "last")).alias("most"))
        .select(_digest("source").alias("mix_source"), "fewest", F.col("most.copies").alias("most"), "most.last")
    )
    keyed = documents.select(
        F.struct("*").alias("row"), F.col("doc_id"), F.col("source"), word_count(F.col("text")).alias("size")
    ).withColumn("key", _key(seed))
    copies = F.when(F.col("key") <= F.col("last"), F.col("most")).otherwise(F.col("fewest"))
    return (
        keyed.where("size > 0")
        .join(broadcast_numbers(cuts), _digest("source").eqNullSafe(F.col("mix_source")))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies)))
        .select("row.*")
    )
