from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from cityvoice.llm import jaccard


def _shingles(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute(rows):
    sets = {d: _shingles(t) for d, t in rows}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {d: (len(s), find(d)) for d, s in sets.items()}


def test_components_equal_brute_force(corpus, corpus_rows):
    got = {r[0]: (r[1], r[2]) for r in jaccard.link_documents(corpus).collect()}
    assert got == _brute([r[:2] for r in corpus_rows])


def test_chains_of_edits_equal_brute_force(spark):
    """Families whose members drift apart, so that no single centre links to all."""
    draw, rows = random.Random(2), []
    for family in range(6):
        words = [f"w{draw.randrange(10**6)}" for _ in range(draw.choice([8, 40, 120]))]
        for _ in range(30):
            for _ in range(draw.randint(0, 2)):
                words[draw.randrange(len(words))] = f"e{draw.randrange(10**6)}"
            rows.append((len(rows), " ".join(words)))
    got = jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == _brute(rows)


def test_tree_finds_every_close_set():
    draw = np.random.default_rng(0)
    base = draw.integers(0, 2**64, (8, 300), dtype=np.uint64)
    sets = [np.unique(np.concatenate((b[: draw.integers(200, 300)], draw.integers(0, 2**64, 30, dtype=np.uint64)))) for b in base for _ in range(20)]
    points = np.array([np.bincount(s >> np.uint64(58), minlength=64) for s in sets])
    sizes = points.sum(1)
    tree = jaccard.CountTree(points, sizes)
    for i, s in enumerate(sets):
        close = {j for j, t in enumerate(sets) if 180 * len(np.intersect1d(s, t)) >= 80 * (len(s) + len(t))}
        found = set(tree.search(points[i], int(sizes[i]), 80).tolist())
        assert close <= found and len(found) < len(sets) / 2


@pytest.mark.parametrize("block", [1, 1024])
def test_left_buckets_yield_links_without_a_centre(spark, monkeypatch, block):
    """A bucket whose centre links to nobody still gives the pair behind it."""
    monkeypatch.setattr(jaccard, "BLOCK", block)
    draw = np.random.default_rng(1)
    far, near = (draw.integers(0, 2**62, 200) for _ in range(2))
    sets = spark.createDataFrame([(1, far.tolist()), (2, near.tolist()), (3, near[:190].tolist())], "class long, shingles array<long>")
    members = spark.createDataFrame([(7, c, 1, 3) for c in (1, 2, 3)], "key long, class long, centre long, size long")
    roots = spark.createDataFrame([], "node long, root long")
    links = jaccard.remaining_links(members, sets, roots, 80)
    assert {tuple(sorted(r)) for r in links.collect()} == {(2, 3)}


def test_long_chain_is_one_component(spark):
    order = list(range(200))
    random.Random(0).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901)], "a long, b long")
    assert dict(jaccard.components(links).collect()) == {**dict.fromkeys(range(200), 0), 900: 900, 901: 900}


def test_one_of_each_component_stays(corpus, corpus_rows, no_corpus):
    kept = jaccard.drop_near_copies(corpus)
    assert kept.columns == corpus.columns
    assert {r.doc_id for r in kept.collect()} == {root for _, root in _brute([r[:2] for r in corpus_rows]).values()}
    assert jaccard.link_documents(no_corpus).count() == 0
