"""Link documents whose word shingles are nearly the same.

A document is the set of its distinct runs of ``WIDTH`` words. Two documents
link when the Jaccard similarity of their sets reaches a threshold, and linked
documents form components.

How the links are found:

1. Documents with the same set form one class, and only classes are compared.
2. Min-hash signatures route each class to ``BANDS`` buckets. A pair at a
   similarity of 0.8 meets in none of them with a chance of 3 in 10**8; the
   other steps are exact.
3. In each bucket every class is compared with one centre. That joins the large
   groups of near copies without comparing all their pairs.
4. What remains are buckets whose classes are still in several components.
   Their classes become points: each shingle is hashed into one of
   2**``GROUP_BITS`` groups, and a coordinate counts the shingles of a group. An R-tree over the
   points finds the pairs that could still link, because the sum of the smaller
   coordinates bounds the overlap of two sets, and of a set with all sets under
   a node. These pairs are verified as long as they lie in different components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityvoice.llm.batches import broadcast_numbers, map_columns
from cityvoice.llm.shingles import mixed, sequence_prints
from cityvoice.session import shared_root
from cityvoice.workers import ship_package

WIDTH = 5
BANDS, ROWS = 24, 3
GROUP_BITS = 9
# Classes of a bucket that are searched together, about.
BLOCK = 1024
LEAF = 32

FACTORS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Distinct shingles of a text, ascending; a shorter text is one shingle, and one without words has none."""
    words = (text or "").encode().lower().split()
    return np.unique(sequence_prints(words, min(width, len(words)) or 1))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The bucket of a set in each band."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 2048):
        np.minimum(least, np.multiply.outer(FACTORS, shingles[start : start + 2048]).min(1), out=least)
    bands = least.reshape(BANDS, ROWS) * FACTORS[:ROWS]
    return mixed(np.bitwise_xor.reduce(mixed(bands), 1) + np.arange(BANDS, dtype=np.uint64))


def set_print(shingles: np.ndarray) -> int:
    """One number for the whole set."""
    return int(mixed(mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else 0


def sketch(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, class (equal for equal sets) and its buckets."""

    def function(part: pa.RecordBatch) -> list:
        sets = [shingle_set(t) for t in part.column(1).to_pylist()]
        keys = [band_keys(s).view(np.int64) if len(s) else None for s in sets]
        return [part.column(0), [len(s) for s in sets], [set_print(s) for s in sets], keys]

    return map_columns(documents.select("doc_id", "text"), function, "doc_id long, n_shingles long, class long, keys array<long>")


def class_sets(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """The shingles of some classes, given one doc_id of each."""

    def function(part: pa.RecordBatch) -> list:
        sets = [shingle_set(t) for t in part.column(1).to_pylist()]
        return [[set_print(s) for s in sets], [s.view(np.int64) for s in sets]]

    texts = documents.select("doc_id", "text").join(broadcast_numbers(classes.select("doc_id")), "doc_id", "left_semi")
    return map_columns(texts, function, "class long, shingles array<long>").dropDuplicates(["class"])


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar enough."""
    a = sets.select(F.col("class").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("class").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    similar = (100 + percent) * shared >= percent * (F.size("of_a") + F.size("of_b"))
    return pairs.join(b, "b").join(a, "a").where(similar).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node that it reaches.

    Each round hangs every node's neighbours onto the smallest of them, first
    the larger ones, then the smaller ones, until nothing moves.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        edges = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        least = edges.groupBy("high").agg(F.min("low").alias("root"))
        hung = edges.join(least, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges = hung.union(least.select("high", F.col("root").alias("low"))).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(edges.select("low", "low").distinct())


class CountTree:
    """An R-tree over count vectors that are sorted by set size and packed into leaves; nodes keep their largest coordinates and sizes."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        self.levels = [(points[self.order], sizes[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > LEAF:
            corners, low, high = self.levels[-1]
            starts = np.arange(0, len(corners), LEAF)
            self.levels.append((np.maximum.reduceat(corners, starts), np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Indices of the points whose sets may be similar enough to a set with this point and size."""
        found = np.arange(len(self.levels[-1][0]))
        for depth, (corners, low, high) in enumerate(reversed(self.levels)):
            if depth:
                found = (found[:, None] * LEAF + np.arange(LEAF)).ravel()
                found = found[found < len(corners)]
            overlap = np.minimum(corners[found], point).sum(1)
            near = (low[found] * percent <= 100 * size) & (high[found] * 100 >= percent * size)
            found = found[near & ((100 + percent) * overlap >= percent * (size + low[found]))]
        return self.order[found]


def _link_block(percent: int):
    """Links between the components of one block, no more than it takes to join them."""

    def link(rows: pa.Table) -> pa.Table:
        names, roots, queries = (rows.column(c).to_numpy().copy() for c in ("class", "root", "query"))
        sets = [np.asarray(s.values) for chunk in rows.column("shingles").chunks for s in chunk]
        points = np.array([np.bincount(s.view(np.uint64) >> np.uint64(64 - GROUP_BITS), minlength=1 << GROUP_BITS) for s in sets], np.int32)
        there = np.flatnonzero(~queries)
        tree = CountTree(points[there], points[there].sum(1))
        links = []
        for i in np.flatnonzero(queries):
            near = there[tree.search(points[i], len(sets[i]), percent)]
            for j in near[roots[near] != roots[i]]:
                if roots[i] != roots[j]:
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if (100 + percent) * shared >= percent * (len(sets[i]) + len(sets[j])):
                        links.append((names[i], names[j]))
                        roots[roots == roots[j]] = roots[i]
        return pa.table({side: pa.array([x[k] for x in links], pa.int64()) for k, side in enumerate("ab")})

    return link


def remaining_links(members: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links between classes that share a bucket but no component.

    In each bucket the classes outside of its first component are looked up
    among all its classes. A bucket over ``BLOCK`` classes is cut into blocks,
    and each block of the one side meets each of the other.
    """
    placed = members.where("size > 2").join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    split = placed.groupBy("key").agg(F.min("root").alias("first"), F.max("root").alias("last")).where("first < last")
    located = (
        placed.join(split, "key")
        .withColumn("blocks", (F.col("size") / BLOCK).cast("int") + 1)
        .withColumn("own", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .join(sets, "class")
    )
    trees = located.select("key", "own", "other", "class", "root", "shingles", F.lit(False).alias("query"))
    queries = located.where("root != first").select("key", F.col("other").alias("own"), F.col("own").alias("other"), "class", "root", "shingles", F.lit(True).alias("query"))
    return trees.union(queries).groupBy("key", "own", "other").applyInArrow(_link_block(percent), "a long, b long").distinct()


def link_documents(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent`` hundredths or more.

    ``documents`` needs doc_id and text. Returns one row per input row: doc_id,
    n_shingles (size of its set) and component_id, the smallest doc_id that it
    reaches by links, itself included. Null, empty and wordless texts have no
    shingles and link with nothing. A row without doc_id takes part in no link.
    """
    ship_package(documents.sparkSession)
    shared_root(documents.sparkSession)
    rows = sketch(documents).checkpoint()
    classes = rows.where("n_shingles > 0 and doc_id is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("keys").alias("keys"))
    buckets = classes.select("class", F.explode("keys").alias("key"))
    centres = buckets.groupBy("key").agg(F.min("class").alias("centre"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = buckets.join(centres, "key").checkpoint()
    sets = class_sets(documents, classes.join(members.select("class").distinct(), "class", "left_semi")).checkpoint()

    pairs = members.where("class != centre").select(F.col("centre").alias("a"), F.col("class").alias("b")).distinct()
    links = verified(pairs, sets, percent).checkpoint()
    roots = components(links)
    more = remaining_links(members, sets, roots, percent).checkpoint()
    if not more.isEmpty():
        roots = components(roots.toDF("a", "b").union(more))

    copies = classes.select("class", "doc_id", "copies").join(roots.withColumnRenamed("node", "class"), "class", "left")
    joined = copies.where("copies > 1 or root is not null").withColumn("root", F.coalesce("root", "class")).checkpoint()
    first = joined.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = joined.join(first, "root").select("class", "component_id")
    return (
        rows.withColumn("class", F.when(F.col("n_shingles") > 0, F.col("class")))
        .join(broadcast_numbers(found), "class", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    )


def drop_near_copies(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` with the first document (by doc_id) of each component only."""
    dropped = link_documents(documents, percent).where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(broadcast_numbers(dropped), "doc_id", "left_anti").select(*documents.columns)
