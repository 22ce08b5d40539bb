"""Match stated district and subdistrict names to a reference table in spite of typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityvoice.functions.text import plain_name
from cityvoice.workers import ship_package

EDITS = 2


def _shorter_by_one(names: Column) -> Column:
    """Each of some names without one of its characters, in every way."""
    def without(name: Column) -> Column:
        places = F.filter(F.sequence(F.lit(1), F.greatest(F.char_length(name), F.lit(1))), lambda i: i <= F.char_length(name))
        return F.transform(places, lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))

    return F.array_distinct(F.flatten(F.transform(names, without)))


def deletions(name: Column, edits: int = EDITS) -> Column:
    """The name and all that is left of it after up to ``edits`` deletions."""
    found = level = F.array(name)
    for _ in range(edits):
        level = _shorter_by_one(level)
        found = F.array_union(found, level)
    return found


def similar_names(stated: DataFrame, known: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs (stated, known, edits) of names that are at most ``edits`` edits apart.

    Both tables have one column ``name`` of distinct texts. Two such names always
    have something in common that is left of both after as many deletions, so an
    equi-join on what is left finds them; only what it finds is measured. Stated
    names too long for any known one are left out before.
    """
    longest = known.agg(F.max(F.char_length("name")).alias("longest"))
    short = stated.join(F.broadcast(longest), F.char_length("name") <= F.col("longest") + edits)

    def left_of(names: DataFrame, alias: str) -> DataFrame:
        rests = names.select(F.col("name").alias(alias), F.explode(deletions(F.col("name"), edits)).alias("rest"))
        return rests.select(alias, F.xxhash64("rest").alias("rest"))

    pairs = left_of(short, "stated").join(left_of(known, "known"), "rest").select("stated", "known").distinct()
    return pairs.withColumn("edits", F.levenshtein("stated", "known", edits)).where("edits >= 0")


def match_areas(stated: DataFrame, reference: DataFrame, edits: int = EDITS) -> DataFrame:
    """Reference area of each row of ``stated`` (district, subdistrict and further columns).

    A reference row (district_name, subdistrict_name) is a candidate if both of
    its names are at most ``edits`` edits from the stated ones, compared in
    Unicode form NFKC without outer white space. Adds edits, the smallest sum of
    both, candidates, how many have it, and the names of that reference row if
    there is just one. Rows with a NULL name find nothing.
    """
    ship_package(stated.sparkSession)
    areas = stated.select("district", "subdistrict").distinct().select("*", plain_name("district").alias("d"), plain_name("subdistrict").alias("s"))
    known = reference.select("district_name", "subdistrict_name").distinct().select("*", plain_name("district_name").alias("kd"), plain_name("subdistrict_name").alias("ks"))

    def names(table: DataFrame, column: str) -> DataFrame:
        return table.where(F.col(column).isNotNull()).select(F.col(column).alias("name")).distinct()

    districts = similar_names(names(areas, "d"), names(known, "kd"), edits).toDF("d", "kd", "district_edits")
    subdistricts = similar_names(names(areas, "s"), names(known, "ks"), edits).toDF("s", "ks", "subdistrict_edits")
    candidates = (
        areas.join(districts, "d").join(subdistricts, "s").join(known, ["kd", "ks"])
        .groupBy("district", "subdistrict", (F.col("district_edits") + F.col("subdistrict_edits")).alias("edits"))
        .agg(F.count(F.lit(1)).alias("candidates"), F.min(F.struct("district_name", "subdistrict_name")).alias("area"))
    )
    best = candidates.groupBy("district", "subdistrict").agg(F.min(F.struct("edits", "candidates", "area")).alias("best"))
    only = F.col("best.candidates") == 1
    return stated.join(best, ["district", "subdistrict"], "left").select(
        *stated.columns, "best.edits", F.coalesce("best.candidates", F.lit(0)).cast("long").alias("candidates"),
        *(F.when(only, F.col(f"best.area.{c}")).alias(c) for c in ("district_name", "subdistrict_name")),
    )
