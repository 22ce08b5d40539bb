"""Hard negatives: the vectors of other labels that score close below an anchor's positives.

Every block of rows is an inverted multi-index: a codebook for each half of the
vectors, and for each pair of codes the cell of the rows that have both. A code
bounds what its half of a row can add to a score, by the product with its centre
plus the radius around it. For an anchor, a heap over the two sorted lists of
bounds hands out the cells by falling sum. The search of a block stops when every
window is certified: it is full of better rows than the next cell can hold, or
the next cell lies below it.

Blocks are saved once. The anchors come to them, in batches, for two searches:
for their positives, then for the negatives in the windows that these set.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cityvoice.llm.batches import map_columns
from cityvoice.llm.vectors import as_matrix, is_finite
from cityvoice.session import shared_root
from cityvoice.workers import ship_package

# Rows of a block and anchors of a batch, about; codes for each half.
BLOCK, BATCH, CODES = 16_384, 2_048, 8
# Anchors that are broadcast to the blocks at most; more are joined by a shuffle.
BROADCAST_ANCHORS = 100_000
INDEX = "block long, kind string, vec_ids binary, labels binary, anchors binary, vectors binary"
FOUND = "anchor_id long, name long, found_id long, score long"


def codebook(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres of ``rows`` and the nearest one of each row."""
    centres = rows[np.linspace(0, len(rows) - 1, min(CODES, len(rows))).astype(int)]
    for last in (False, False, False, False, True):
        codes = ((centres**2).sum(1) - 2 * rows @ centres.T).argmin(1)
        if not last:
            sums = np.zeros_like(centres)
            np.add.at(sums, codes, rows)
            counts = np.bincount(codes, minlength=len(centres))[:, None]
            centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres, codes


class MultiIndex:
    """Rows in cells by the codes of their halves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        half = vectors.shape[1] // 2
        self.halves = (slice(0, half), slice(half, None))
        books = [codebook(vectors[:, h]) for h in self.halves]
        self.centres = [centres for centres, _ in books]
        self.radii = []
        for (centres, codes), h in zip(books, self.halves):
            radii = np.zeros(len(centres))
            np.maximum.at(radii, codes, np.linalg.norm(vectors[:, h] - centres[codes], axis=1))
            self.radii.append(radii)
        cells = books[0][1] * len(self.centres[1]) + books[1][1]
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.ends = np.searchsorted(cells[order], np.arange(len(self.centres[0]) * len(self.centres[1]) + 1))

    def cells(self, vector: np.ndarray) -> Iterator[tuple[float, int]]:
        """(bound, cell) of every cell with rows; no row in it scores more with ``vector``, and bounds fall."""
        bounds = [c @ vector[h] + r * np.linalg.norm(vector[h]) for c, r, h in zip(self.centres, self.radii, self.halves)]
        orders = [np.argsort(-b).tolist() for b in bounds]
        one, two = (b[o].tolist() for b, o in zip(bounds, orders))
        heap = [(-one[0] - two[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = orders[0][i] * len(two) + orders[1][j]
            if self.ends[cell] < self.ends[cell + 1]:
                yield -bound, cell
            if j + 1 < len(two):
                heapq.heappush(heap, (-one[i] - two[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-one[i + 1] - two[0], i + 1, 0))

    def search(self, anchor_id: int, label: int, vector: np.ndarray, windows: list, same: bool, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (low, high) the ``most`` best-scoring rows in it, with their scores.

        They have the anchor's label (``same``) or another one; the anchor itself is left out.
        """
        best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in windows]
        waiting, run = [], 4
        for bound, cell in self.cells(vector):
            if not waiting:
                bound += 1e-6 * abs(bound) + 0.5
                if all(bound < low or (len(s) == most and bound < s[-1]) for (low, _), (_, s) in zip(windows, best)):
                    return best
            waiting.append(np.arange(self.ends[cell], self.ends[cell + 1]))
            if len(waiting) >= run:
                self._score(np.concatenate(waiting), anchor_id, label, vector, windows, same, most, best)
                waiting, run = [], run * 4
        if waiting:
            self._score(np.concatenate(waiting), anchor_id, label, vector, windows, same, most, best)
        return best

    def _score(self, rows, anchor_id, label, vector, windows, same, most, best) -> None:
        rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != anchor_id)]
        scores = self.vectors[rows] @ vector
        for i, (low, high) in enumerate(windows):
            fits = np.flatnonzero((scores >= low) & (scores <= high))
            if len(fits) > 4 * most:  # no more than the best ones and those that tie with them need sorting
                fits = fits[scores[fits] >= np.partition(scores[fits], -most)[-most]]
            ids, values = np.concatenate((best[i][0], self.ids[rows[fits]])), np.concatenate((best[i][1], scores[fits]))
            order = np.lexsort((ids, -values))[:most]
            best[i] = ids[order], values[order]


def _pack(scale: float):
    """One row for a block: its vectors as whole numbers in the smallest type that holds them."""

    def pack(rows: pa.Table) -> pa.Table:
        ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        vectors, anchors = np.floor(as_matrix(rows.column("embedding")) * scale), rows.column("anchor").to_numpy()
        if len(np.unique(ids)) < len(ids):  # of rows with one id the greatest counts
            order = np.lexsort((*vectors.T[::-1], labels, ids))
            order = order[np.append(ids[order][1:] != ids[order][:-1], True)]
            ids, labels, vectors, anchors = ids[order], labels[order], vectors[order], anchors[order]
        largest = np.abs(vectors).max(initial=0)
        kind = next(k for k, limit in (("i2", 2**15), ("i4", 2**31), ("f8", np.inf)) if largest < limit)
        parts = [ids, labels.astype(np.int64), anchors, vectors.astype(kind)]
        return pa.table({"block": rows.column("block")[:1], "kind": [kind], **{n: [p.tobytes()] for n, p in zip(("vec_ids", "labels", "anchors", "vectors"), parts)}})

    return pack


def _unpack(kind: str, ids: bytes, labels: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, numbers = np.frombuffer(ids, np.int64), np.frombuffer(vectors, kind)
    return ids, np.frombuffer(labels, np.int64), numbers.reshape(len(ids), len(numbers) // len(ids)).astype(np.float64)


def _anchors(part: pa.RecordBatch) -> list:
    """The rows of some blocks that are anchors."""
    found = []
    for _, kind, ids, labels, anchors, vectors in zip(*(c.to_pylist() for c in part.columns)):
        ids, labels, vectors = _unpack(kind, ids, labels, vectors)
        there = np.frombuffer(anchors, bool)
        found += zip(ids[there].tolist(), labels[there].tolist(), vectors[there].tolist())
    return [list(c) for c in zip(*found)] if found else [[], [], []]


def _search(same: bool, most: int):
    """The best rows of each block for each anchor and window of a batch."""

    def search(part: pa.RecordBatch) -> list:
        found = []
        for _, kind, ids, labels, _, vectors, anchors in zip(*(c.to_pylist() for c in part.columns)):
            index = MultiIndex(*_unpack(kind, ids, labels, vectors))
            width = index.vectors.shape[1]
            for a in anchors:
                vector = np.zeros(width)
                vector[: len(a["vector"])] = a["vector"][:width]
                windows = [(w["low"], w["high"]) for w in a["windows"]]
                for w, (near, scores) in zip(a["windows"], index.search(a["anchor_id"], a["label"], vector, windows, same, most)):
                    found += [(a["anchor_id"], w["name"], i, int(s)) for i, s in zip(near.tolist(), scores)]
        return [list(c) for c in zip(*found)] if found else [[]] * 4

    return search


def _best(blocks: DataFrame, anchors: DataFrame, same: bool, most: int) -> DataFrame:
    """(anchor_id, name, found_id, score, rank) over all blocks; ``anchors`` have windows with a name."""
    count = anchors.count()
    batches = -(-count // BATCH)
    batch = F.pmod(F.xxhash64("anchor_id"), F.lit(max(1, batches)))
    packed = anchors.groupBy(batch.alias("batch")).agg(F.collect_list(F.struct("anchor_id", "label", "vector", "windows")).alias("batched"))
    asked = blocks.withColumn("batch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, batches) - 1).cast("long"))))
    met = asked.join(F.broadcast(packed) if count <= BROADCAST_ANCHORS else packed, "batch").drop("batch")
    found = map_columns(met, _search(same, most), FOUND, None)
    order = Window.partitionBy("anchor_id", "name").orderBy(F.col("score").desc(), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, scale: float = 256, percent: int = 80
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels that come close to it.

    ``vectors`` needs vec_id, label (a whole number) and embedding; ``is_anchor``
    is a condition on its rows. A component x counts as floor(scale * x), and a
    score is the inner product, exact below 2**53. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. Negatives
    score at most as high as the positive and at least ``percent`` hundredths of
    it. Of tied rows the one with the smaller vec_id comes first.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; a positive without negatives has no row. Rows take no
    part without vec_id, label or embedding, or with a null or non-finite
    component. Shorter vectors count as filled up with zeros. Of rows with the
    same vec_id the greatest counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    shared_root(spark)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite("embedding"))
    rows = rows.select("vec_id", F.col("label").cast("long").alias("label"), "embedding", F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    count = F.lit(max(1, -(-rows.count() // BLOCK)))
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), count)).groupBy("block").applyInArrow(_pack(scale), INDEX).checkpoint()
    anchors = map_columns(blocks, _anchors, "anchor_id long, label long, vector array<double>", None).checkpoint()

    def window(name: Column, low: Column, high: Column) -> Column:
        return F.struct(name.cast("long").alias("name"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    anywhere = F.array(window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    near = _best(blocks, anchors.withColumn("windows", anywhere), True, positives)
    near = near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    least = F.ceil(F.col("positive_score") * percent / F.lit(100).cast("decimal(3,0)"))
    wanted = near.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_list(window(F.col("positive_id"), least, F.col("positive_score"))).alias("windows"))
    below = _best(blocks, anchors.join(wanted, "anchor_id"), False, negatives).withColumnRenamed("name", "positive_id")
    return below.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
