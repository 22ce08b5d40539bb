from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from cityvoice.llm import copies


@pytest.mark.parametrize("count", [1, 2, 7, 3000])
@pytest.mark.parametrize("top", [2**64 - 1, 2**40, 5000])
def test_fingerprints_survive_coding(count, top):
    draw = np.random.default_rng(count)
    values = np.unique(draw.integers(0, top, count, dtype=np.uint64, endpoint=True))
    coded = copies.rice_encode(values)
    assert (copies.rice_decode(coded, len(values)) == values).all()
    assert count < 3000 or len(coded) < 8 * len(values)


def test_groups_equal_brute_force(corpus, corpus_rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in corpus_rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    want = {
        doc: (min(g)[1], len(g), doc == min(g)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, g in groups.items()
        for _, doc in g
    }
    got = {r[0]: tuple(r[1:]) for r in copies.find_copies(corpus).collect()}
    assert got == want


def test_owners_split_the_fingerprints(spark):
    rows = [(i % 4, v) for i, v in enumerate([5, 5, -9, 2**62, 7, -9, 2**62, 8, -(2**63), 11, 11, 11])]
    prints = spark.createDataFrame(rows, "sender int, fingerprint long").repartition(4, "sender")
    got = {r[0] for r in copies.repeated_fingerprints(prints, 5).collect()}
    assert got == {5, -9, 2**62, 11}


def test_dropping_keeps_one_of_each(corpus, no_corpus):
    kept = copies.drop_copies(corpus)
    assert kept.columns == corpus.columns
    assert kept.count() == copies.find_copies(corpus).select("text_sha256").distinct().count()
    assert copies.find_copies(no_corpus).count() == 0
