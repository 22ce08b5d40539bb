from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cityvoice.llm import hard_negatives, near_vectors

SCHEMA = "vec_id long, label int, embedding array<float>, own string, root string, weight string, block string"


def _rows(seed=0, families=12, copies=25, width=10, noise=0.04):
    """Families of near copies in a few labels, some exact copies, and odd rows."""
    draw = np.random.default_rng(seed)
    vectors = []
    for _ in range(families):
        base = draw.normal(size=width)
        vectors += [base / np.linalg.norm(base) + draw.normal(size=width) * noise * draw.random() for _ in range(copies)]
        vectors += [vectors[-1]] * 4
    rows = [(i, int(i % 97 == 0) + i // 120, (v * draw.choice([1, 1, 3])).tolist()) for i, v in enumerate(vectors)]
    first = rows[0][2]
    rows += [(900, None, first), (901, 0, None), (902, 0, [0.0] * width), (903, 0, [None, *first[1:]]), (904, 0, [math.nan, *first[1:]]), (905, 0, [math.inf, *first[1:]]), (906, 0, []), (907, 0, first[:5]), (None, 0, first)]
    rows += [(908, 0, first), (908, 0, first)]
    return [(*r, "x", "y", "z", "w") for r in rows]


def _usable(v):
    return v and all(x is not None and math.isfinite(x) for x in v)


def _linked(rows, similarity):
    """n_links and component of each vector, by comparing all pairs."""
    rows = {r[0]: r for r in rows if r[0] is not None}
    units = {}
    for i, label, v, *_ in rows.values():
        if label is not None and _usable(v) and any(v):
            v = np.pad(np.float32(v).astype(float), (0, 10 - len(v)))
            units[i] = (label, v / np.linalg.norm(v))
    links = defaultdict(set)
    for i, (a, u) in units.items():
        for j, (b, v) in units.items():
            if i != j and a == b and u @ v >= similarity:
                links[i].add(j)
    found = {}
    for i in sorted(rows):
        left = [] if i in found else [i]
        while left:
            if (at := left.pop()) not in found:
                found[at] = i
                left += links[at]
    return {i: (len(links[i]), found[i], found[i] == i) for i in rows}


@pytest.mark.parametrize("block", [8192, 40, 7])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    """Small blocks spread a label over several nodes and parts."""
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    if block == 7:
        monkeypatch.setattr(near_vectors, "CENTRES", 3)
    rows = _rows(block)
    got = near_vectors.link_vectors(spark.createDataFrame(rows, SCHEMA))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == _linked(rows, 0.98)


def test_trees_open_few_pairs_of_clustered_vectors():
    draw = np.random.default_rng(1)
    centres = near_vectors.unit_rows(draw.normal(size=(40, 16)))
    vectors = near_vectors.unit_rows(np.repeat(centres, 50, 0) + draw.normal(size=(2000, 16)) * 0.002)
    links = near_vectors.Links(vectors, np.ones(2000, np.int64), 0.98)
    opened = []
    children = near_vectors.Node.children
    near_vectors.Node.children = lambda self, *a: opened.append(len(self.members)) or children(self, *a)
    try:
        node = near_vectors.Node(np.arange(2000), 2.0)
        links.walk(node, node)
    finally:
        near_vectors.Node.children = children
    assert (links.found == 49).all() and len(opened) < 200


def test_scattered_vectors_are_compared_without_opening_their_nodes(monkeypatch):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 64))
    vectors[:300] = vectors[300:600] + draw.normal(size=(300, 64)) * 0.2  # some links, many just below the bound
    vectors = near_vectors.unit_rows(vectors)
    opened, children = [], near_vectors.Node.children
    monkeypatch.setattr(near_vectors.Node, "children", lambda self, *a: opened.append(self) or children(self, *a))
    links, node = near_vectors.Links(vectors, np.ones(3000, np.int64), 0.98), near_vectors.Node(np.arange(3000), 2.0)
    links.walk(node, node)
    linked = vectors @ vectors.T >= 0.98
    assert (links.found == linked.sum(1) - 1).all() and 0 < links.found.sum() < 600
    assert (links.group == linked.argmax(1)).all() and len(opened) < 100


def _negatives(rows, anchors):
    """(anchor, positive, rank, negative, scores) by scoring all rows."""
    whole = {i: (label, np.floor(256 * np.pad(np.float32(v).astype(float), (0, 10 - len(v))))) for i, label, v, *_ in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in anchors & whole.keys():
        label, vector = whole[a]
        scored = sorted((-int(v @ vector), i, b) for i, (b, v) in whole.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, j) for s, j, b in scored if b != label and 80 * -p <= 100 * -s <= 100 * -p]
            found |= {(a, i, rank, j, -p, -s) for rank, (s, j) in enumerate(near[:5], 1)}
    return found


@pytest.mark.parametrize("block,batch", [(16_384, 2_048), (50, 8)])
def test_negatives_equal_scoring_all_rows(spark, monkeypatch, block, batch):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "BATCH", batch)
    rows = _rows(5, noise=0.3)
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 9 == 0)
    want = _negatives(rows, {i for i in range(0, 1000, 9)})
    assert {tuple(r) for r in got.collect()} == want and len(want) > 100


def test_search_stops_at_certified_windows():
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(8, 12)) * 300
    vectors = np.floor(np.repeat(centres, 500, 0) + draw.normal(size=(4000, 12)))
    index = hard_negatives.MultiIndex(np.arange(4000), np.zeros(4000, np.int64), vectors)
    scored, score = [], index._score
    index._score = lambda rows, *a: scored.append(len(rows)) or score(rows, *a)
    ((ids, scores),) = index.search(-1, 0, vectors[0], [(-np.inf, np.inf)], True, 5)
    assert scores.tolist() == np.sort(vectors @ vectors[0])[::-1][:5].tolist() and sum(scored) < 4000


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_vectors.link_vectors(none).count() == 0
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 2 == 0).count() == 0
