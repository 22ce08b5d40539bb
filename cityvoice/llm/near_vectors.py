"""Link vectors of one label whose cosine reaches a threshold, exactly.

The vectors lie on the unit sphere, where a cosine is a distance. They form cover
trees: every node has a centre, covers its vectors within a radius, and hands
them to children of half that radius. Two trees are walked together. The distance
of two centres and the radii bound the distance of all pairs below, so that most
pairs of nodes are dropped, or linked as a whole, without being opened. Where only
a few pairs are left, the vectors themselves are compared, many nodes at a time.

The upper level of the trees is shared by all tasks: vectors of a label with more
than ``BLOCK`` of them go to the nearest of some centres, one more for every
``BLOCK`` vectors. A vector visits those nodes alone whose radius lets them hold
a partner, and a node that is still too large is cut into parts by hash.

Equal vectors count as one with a weight, so their pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityvoice.llm.batches import broadcast_numbers, map_columns
from cityvoice.llm.vectors import as_matrix, is_finite, one_per_id
from cityvoice.operators.bounded import sized_broadcast
from cityvoice.operators.components import components
from cityvoice.session import shared_root

# Vectors of a tree, about; centres of the shared level at most, chosen from so many vectors.
BLOCK = 8192
CENTRES, SAMPLE = 256, 4096
STRIPE = 512
SLACK = 1e-7
# Radii above this one are told apart in single precision, which is much faster.
ROUGH = 0.05
# Two nodes with at most so many pairs between them are not opened; their vectors are compared, about so many pairs at once.
FEW, PAIRS = 256, 1 << 16


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    largest = np.abs(matrix).max(1, keepdims=True, initial=0)
    scaled = matrix / np.where(largest > 0, largest, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of unit vectors; what rounding leaves between equal ones is zero."""
    squares = 2 - 2 * (a @ b.T)
    return np.sqrt(np.where(squares < SLACK**2 * 100, 0, squares))


def likeness(a: np.ndarray, b: np.ndarray, radius: float) -> tuple[np.ndarray, float]:
    """How alike unit vectors are, and how alike those within ``radius`` of each other are at least."""
    if radius > ROUGH:
        return a.astype(np.float32) @ b.astype(np.float32).T, 1 - radius**2 / 2
    return -distances(a, b), -radius


def spread_centres(vectors: np.ndarray, most: int) -> np.ndarray:
    """Vectors in an order in which each is the farthest from those before it."""
    if not len(vectors):
        return vectors
    chosen, nearest = [0], distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < most and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


class Node:
    """Some vectors within ``radius`` of the first of them."""

    def __init__(self, members: np.ndarray, radius: float):
        self.members, self.radius, self.level = members, radius, None

    def children(self, vectors: np.ndarray, weights: np.ndarray) -> Level:
        """Nodes of half the radius; their centres lie farther apart than that, and the first is this node's own."""
        if self.level is None:
            half, owners, centres = self.radius / 2, np.full(len(self.members), -1), self.members[:1]
            for start in range(0, len(self.members), STRIPE):
                part = self.members[start : start + STRIPE]
                alike, least = likeness(vectors[part], vectors[centres], half)
                owner = alike.argmax(1)
                owner[alike[np.arange(len(part)), owner] < least] = -1
                new, added = np.flatnonzero(owner < 0), []
                alike, least = likeness(vectors[part[new]], vectors[part[new]], half)
                free = np.ones(len(new), bool)
                for i, close in enumerate(alike >= least):
                    if free[i]:
                        close[i] = True
                        owner[new[close & free]] = len(centres) + len(added)
                        free &= ~close
                        added.append(part[new[i]])
                centres = np.append(centres, np.array(added, centres.dtype))
                owners[start : start + STRIPE] = owner
            order = np.lexsort((self.members != centres[owners], owners))
            self.level = Level(self.members[order], np.bincount(owners), vectors, weights, half)
        return self.level


class Level:
    """The children of a node side by side."""

    def __init__(self, members: np.ndarray, sizes: np.ndarray, vectors: np.ndarray, weights: np.ndarray, radius: float):
        self.members, self.sizes, self.radius = members, sizes, radius
        self.starts = np.cumsum(sizes) - sizes
        self.centres = members[self.starts]
        self.weights = np.add.reduceat(weights[members], self.starts)
        self.reach = np.zeros(len(sizes))
        for i in np.flatnonzero(sizes > 1):
            self.reach[i] = distances(vectors[self.of(i)], vectors[self.centres[i : i + 1]]).max()

    def of(self, i: int) -> np.ndarray:
        return self.members[self.starts[i] : self.starts[i] + self.sizes[i]]

    def node(self, i: int) -> Node:
        return Node(self.of(i), self.reach[i])


def member_pairs(a: Level, b: Level, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a vector in a node ``i`` of one level with one in the node ``j`` beside it of the other."""
    wide = b.sizes[j]
    counts = a.sizes[i] * wide
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    row, column = np.divmod(place, np.repeat(wide, counts))
    return a.members[np.repeat(a.starts[i], counts) + row], b.members[np.repeat(b.starts[j], counts) + column]


class Links:
    """Links found among ``vectors``: how much weight each one links with, and the groups that they form."""

    def __init__(self, vectors: np.ndarray, weights: np.ndarray, similarity: float):
        self.vectors, self.weights, self.similarity = vectors, weights, similarity
        self.limit = np.sqrt(2 - 2 * similarity)
        self.found = np.zeros(len(vectors), np.int64)
        self.group = np.arange(len(vectors))
        self.joined: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def join(self, ones: np.ndarray, others: np.ndarray) -> None:
        """Vectors side by side belong to one group."""
        self.joined.append((ones, others))
        self.waiting += len(ones)
        if self.waiting > 16 * PAIRS:
            self.settle()

    def settle(self) -> None:
        """Give all vectors that hang together the smallest number among them."""
        ones, others = map(np.concatenate, zip((self.group[:0],) * 2, *self.joined))
        self.joined, self.waiting = [], 0
        while True:
            low, high = np.sort((self.group[ones], self.group[others]), axis=0)
            apart = low < high
            if not apart.any():
                return
            np.minimum.at(self.group, high[apart], low[apart])
            while (self.group != self.group[self.group]).any():
                self.group = self.group[self.group]

    def walk(self, one: Node, other: Node) -> None:
        """All links between two nodes, or within one."""
        left = [(one, other)]
        while left:
            one, other = left.pop()
            a, b = one.children(self.vectors, self.weights), other.children(self.vectors, self.weights)
            if one is other:
                whole = 2 * a.reach <= self.limit - SLACK
                for i in np.flatnonzero((a.sizes > 1) & whole):
                    members = a.of(i)
                    self.found[members] += a.weights[i] - self.weights[members]
                    self.join(members[:-1], members[1:])
                few = a.sizes**2 <= FEW
                i = np.flatnonzero((a.sizes > 1) & ~whole & few)
                self._compare(a, a, i, i, within=True)
                left += [(node, node) for node in map(a.node, np.flatnonzero(~whole & ~few))]
            for i, j in self._near(a, b, one is other):
                few = a.sizes[i] * b.sizes[j] <= FEW
                self._compare(a, b, i[few], j[few])
                left += self._link_or_open(a, b, i[~few], j[~few])
        self.settle()

    def _near(self, a: Level, b: Level, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of nodes that can hold links: single precision rules out the others, with room for its rounding."""
        rounding = self.vectors.shape[1] * 2.0**-23
        rough, widest = self.vectors[b.centres].astype(np.float32).T, b.reach.max()

        def least(reach: np.ndarray) -> np.ndarray:
            return (1 - np.minimum(self.limit + SLACK + reach, 2) ** 2 / 2 - rounding).astype(np.float32)

        for start in range(0, len(a.centres), STRIPE):
            reach = a.reach[start : start + STRIPE]
            cosines = self.vectors[a.centres[start : start + STRIPE]].astype(np.float32) @ rough
            i, j = np.nonzero(cosines >= least(reach + widest)[:, None])
            near = cosines[i, j] >= least(reach[i] + b.reach[j])
            if same:
                near &= j > start + i
            yield start + i[near], j[near]

    def _cosines(self, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", self.vectors[ones], self.vectors[others])

    def _compare(self, a: Level, b: Level, i: np.ndarray, j: np.ndarray, within: bool = False) -> None:
        """Links between nodes side by side, or ``within`` each one, by comparing their vectors."""
        parts = np.flatnonzero(np.diff(np.cumsum(a.sizes[i] * b.sizes[j]) // PAIRS)) + 1
        for i, j in zip(np.split(i, parts), np.split(j, parts)):
            ones, others = member_pairs(a, b, i, j)
            if within:
                ones, others = ones[ones < others], others[ones < others]
            linked = self._cosines(ones, others) >= self.similarity
            ones, others = ones[linked], others[linked]
            np.add.at(self.found, ones, self.weights[others])
            np.add.at(self.found, others, self.weights[ones])
            self.join(ones, others)

    def _link_or_open(self, a: Level, b: Level, i: np.ndarray, j: np.ndarray) -> list[tuple[Node, Node]]:
        """Link nodes side by side as a whole where all their vectors are close enough; the others have to be opened."""
        opened = []
        for at in range(0, len(i), PAIRS):
            x, y = i[at : at + PAIRS], j[at : at + PAIRS]
            cosines, reach = self._cosines(a.centres[x], b.centres[y]), a.reach[x] + b.reach[y]
            away = np.sqrt(np.maximum(2 - 2 * cosines, 0))
            linked = np.where(reach == 0, cosines >= self.similarity, away + reach <= self.limit - SLACK)
            near = (reach > 0) & ~linked & (away - reach <= self.limit + SLACK)
            for one, other in zip(x[linked], y[linked]):
                ours, theirs = a.of(one), b.of(other)
                self.found[ours] += b.weights[other]
                self.found[theirs] += a.weights[one]
                self.join(np.append(ours, theirs[:-1]), np.append(ours[1:], theirs))
            opened += [(a.node(one), b.node(other)) for one, other in zip(x[near], y[near])]
        return opened


def _link_block(similarity: float):
    """Links of the vectors of one node (own is the same for all), or between those of two."""

    def link(key: tuple, rows: pa.Table) -> pa.Table:
        ids, own, weights = (rows.column(c).to_numpy() for c in ("vec_id", "own", "weight"))
        links = Links(unit_rows(as_matrix(rows.column("embedding"))), weights, similarity)
        low, high = (Node(np.flatnonzero(own == part.as_py()), 2.0) for part in key[1:])
        if len(low.members) and len(high.members):
            links.walk(low, low if key[1] == key[2] else high)
        there = np.flatnonzero(links.found)
        root = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(root, links.group, ids)
        return pa.table({"vec_id": ids[there], "links": links.found[there], "root": root[links.group[there]]})

    return link


def link_vectors(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Links between vectors of the same label with a cosine of ``similarity`` (above 0.5) or more.

    ``vectors`` needs vec_id, embedding and label. Returns one row per vec_id:
    n_links (other vectors that it links with), component_id (the smallest
    vec_id that it reaches, itself included) and kept (is it that one?). Vectors
    without a label, null or zero ones, and those with a null or non-finite
    component link with nothing; shorter ones compare as if filled up with
    zeros. Of rows with the same vec_id the greatest counts, and rows without
    one are left out.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    usable = F.col("label").isNotNull() & is_finite("embedding") & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    prints = [F.when(usable, F.xxhash64("label", "embedding")).alias("one"), F.when(usable, F.xxhash64("embedding", F.lit(1))).alias("two")]
    points = one_per_id(vectors).select("vec_id", "label", F.when(usable, F.col("embedding")).alias("embedding"), *prints).checkpoint()

    equal = points.where("one is not null").groupBy("one", "two").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("weight"))
    copies = points.select("vec_id", "one", "two").join(broadcast_numbers(equal.where("weight > 1")), ["one", "two"])
    copies = copies.select("vec_id", "first", "weight").checkpoint()
    single = (
        points.where("one is not null")
        .join(broadcast_numbers(copies), "vec_id", "left")
        .where("first is null or first = vec_id")
        .select("vec_id", "label", "embedding", F.coalesce("weight", F.lit(1)).cast("long").alias("weight"))
    )

    found = _found_links(single, similarity).checkpoint()
    sums = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    edges = found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")).union(copies.select("vec_id", "first"))
    roots = components(edges)
    own = copies.select("vec_id", "first", F.col("weight").alias("copies"))
    return (
        points.select("vec_id")
        .join(own, "vec_id", "left")
        .withColumn("first", F.coalesce("first", "vec_id"))
        .join(sums.withColumnRenamed("vec_id", "first"), "first", "left")
        .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
            F.coalesce("root", "vec_id").alias("component_id"),
            F.coalesce(F.col("root") == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )


def _found_links(vectors: DataFrame, similarity: float) -> DataFrame:
    """vec_id, links and root of the vectors that link with others, from every pair of nodes that can hold a link."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()
    centres = spread_centres(unit_rows(as_matrix(sample.column(0))), CENTRES)
    if not len(centres):
        return vectors.sparkSession.createDataFrame([], "vec_id long, links long, root long")

    def place(rows: pa.RecordBatch) -> list:
        matrix = unit_rows(as_matrix(rows.column(2)))
        if matrix.shape[1] < centres.shape[1]:
            matrix = np.pad(matrix, ((0, 0), (0, centres.shape[1] - matrix.shape[1])))
        away = distances(matrix[:, : centres.shape[1]], centres)
        away = [row[:n] for row, n in zip(away, rows.column(4).to_pylist())]
        return [*rows.columns[:4], [int(row.argmin()) for row in away], away]

    wanted = F.least(F.ceil(F.count(F.lit(1)) / BLOCK), F.lit(len(centres))).cast("int").alias("centres")
    sizes = vectors.groupBy("label").agg(wanted).withColumnRenamed("label", "of")
    schema = "vec_id long, label string, embedding array<double>, weight long, node int, away array<double>"
    placed = map_columns(
        vectors.join(sized_broadcast(sizes), F.col("label") == F.col("of")).select(
            "vec_id", F.col("label").cast("string").alias("label"), "embedding", "weight", "centres"
        ),
        place, schema.replace("array<double>", "array<float>", 1) if dict(vectors.dtypes)["embedding"] == "array<float>" else schema, None,
    )
    nodes = placed.groupBy("label", "node").agg(
        F.max(F.get("away", "node")).alias("reach"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")
    )
    nodes = nodes.groupBy("label").agg(F.collect_list(F.struct("node", "reach", "parts")).alias("nodes")).withColumnRenamed("label", "of")
    limit = float(np.sqrt(2 - 2 * similarity)) + SLACK

    def parts(node):
        return F.transform(F.sequence(F.lit(0), node["parts"] - 1), lambda part: part * CENTRES + node["node"])

    near = F.filter("nodes", lambda n: F.get("away", n["node"]) <= n["reach"] + limit)
    home = F.filter("nodes", lambda n: n["node"] == F.col("node"))[0]
    met = placed.join(sized_broadcast(nodes), F.col("label") == F.col("of")).select(
        "vec_id", "label", "embedding", "weight",
        (F.pmod(F.xxhash64("vec_id"), home["parts"]) * CENTRES + home["node"]).cast("int").alias("own"),
        F.explode(F.flatten(F.transform(near, parts))).alias("other"),
    )
    pairs = met.select("vec_id", "embedding", "weight", "own", "label", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    # small in bytes but much to compute: a fixed number of partitions is not merged into a few
    spread = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(spread, "label", "low", "high").groupBy("label", "low", "high").applyInArrow(_link_block(similarity), "vec_id long, links long, root long")
