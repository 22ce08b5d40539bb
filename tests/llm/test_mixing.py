from __future__ import annotations

import re
from collections import defaultdict

import pytest

from cityvoice.llm import mixing


def _targets(sizes: dict, weights=(1, 2, 3), limit=3) -> dict:
    """Share out round by round, as a person would."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and open_:
        total, share = sum(weight[s] for s in open_), left
        left = 0.0
        for s in list(open_):
            target[s] += share * weight[s] / total
            if target[s] >= limit * sizes[s]:
                left += target[s] - limit * sizes[s]
                target[s] = float(limit * sizes[s])
                open_.discard(s)
    return target


def test_mix_meets_every_budget(corpus, corpus_rows):
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in corpus_rows}
    by_source = defaultdict(int)
    for r in corpus_rows:
        by_source[r[3]] += size[r[0]]
    targets = _targets(by_source)
    taken = defaultdict(int)
    rows = mixing.mix_sources(corpus).collect()
    assert sorted(r.doc_id for r in rows) == sorted(size)
    for r in rows:
        assert r["size"] == size[r.doc_id] and r.source_size == by_source[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert {s: pytest.approx(t, abs=1) for s, t in targets.items()} == taken
    assert sorted(rows) == sorted(mixing.mix_sources(corpus.repartition(5)).collect())


def test_sources_at_their_limit_pass_on_the_rest(spark):
    sizes = {"a": 1000, "b": 10, "c": 5, "d": 0, None: 300}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert got == {s: pytest.approx(t) for s, t in _targets(sizes).items()}


def test_mixed_documents_repeat_whole_rows(corpus):
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(corpus).collect()}
    mixed = mixing.mixed_documents(corpus)
    assert mixed.columns == corpus.columns
    got = defaultdict(int)
    for r in mixed.select("doc_id").collect():
        got[r.doc_id] += 1
    assert got == {d: n for d, n in copies.items() if n}


def test_repeated_rows_and_empty_table(corpus, no_corpus):
    doubled = mixing.mix_sources(corpus.union(corpus)).groupBy("source").sum("taken").collect()
    single = dict(mixing.mix_sources(corpus).groupBy("source").sum("taken").collect())
    assert {s: pytest.approx(2 * t, abs=2) for s, t in single.items()} == dict(doubled)
    assert mixing.mix_sources(no_corpus).count() == 0 and mixing.mixed_documents(no_corpus).count() == 0


def test_mixed_texts_are_not_shuffled(corpus):
    plan = mixing.mixed_documents(corpus)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
