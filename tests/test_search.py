from __future__ import annotations

import math
import unicodedata
from collections import Counter

import pytest

from cityvoice.operators import search
from cityvoice.plans import dashboard


def _grams(text):
    bare = "".join(c for c in unicodedata.normalize("NFKC", text).lower() if not c.isspace() and c != "\u200b")
    return Counter(bare[i : i + 3] for i in range(len(bare) - 2))


def _best(complaints, searches):
    """{(search, ticket): score} of the ten best, by scoring every complaint."""
    counted = {t: _grams(c) for t, c in complaints.items()}
    mean = sum(c.total() for c in counted.values()) / len(counted)
    held = Counter(g for c in counted.values() for g in c)
    found = {}
    for s in searches:
        scores = {}
        for ticket, c in counted.items():
            for g in _grams(s).keys() & c.keys():
                rarity = math.log(1 + (len(counted) - held[g] + 0.5) / (held[g] + 0.5))
                scores[ticket] = scores.get(ticket, 0) + rarity * 2.2 * c[g] / (c[g] + 0.3 + 0.9 * c.total() / mean)
        found |= {(s, t): v for t, v in sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:10]}
    return found


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_best_complaints_equal_scoring_all(spark, request, which):
    source = request.getfixturevalue(which)
    complaints = {r[0]: r[1] for r in dashboard.complaint_store(spark, source, "ticket_id", "complaint").collect()}
    rows = dashboard.search_complaints(spark, source).collect()
    want = _best(complaints, dashboard.SEARCHES)
    got = {(r["search"], r["ticket_id"]): r["score"] for r in rows}
    assert sorted(got.values()) == pytest.approx(sorted(want.values()), rel=1e-9) and len(rows) == len(want) > 0
    assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in got.keys() & want.keys())
    assert all(complaints[r["ticket_id"]] == r["complaint"] for r in rows)


def test_a_saved_index_answers_further_searches(spark, scratch_dir):
    texts = {"a": "ไฟ ทาง\u200bดับ ไฟทางดับ", "b": "ไฟทางดับ", "c": "ＡＢＣ road", "d": "", "e": "ab", "f": None}
    search.save_search_index(spark.createDataFrame(list(texts.items()), "ticket_id string, complaint string"), scratch_dir)
    ask = lambda *s, **k: [(r["search"], r["rank"], r["ticket_id"]) for r in search.search_index(spark, scratch_dir, s, **k).orderBy("search", "rank").collect()]
    assert ask("abc R", "ab", "xyz") == [("abc R", 1, "c")]
    assert ask("ไฟทางดับ", most=1) == [("ไฟทางดับ", 1, "b")]
    want = _best({t: c or "" for t, c in texts.items()}, ["ไฟทางดับ"])
    assert {("ไฟทางดับ", r["ticket_id"]): r["score"] for r in search.search_index(spark, scratch_dir, ["ไฟทางดับ"]).collect()} == pytest.approx(want)


def test_an_index_row_lists_many_complaints(spark, scratch_dir):
    texts = spark.range(2000, numPartitions=2).selectExpr("cast(id as string) ticket_id", "'ไฟทางดับ' complaint")
    search.save_search_index(texts, scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/grams").count() <= 2 * 6
    assert [r["ticket_id"] for r in search.search_index(spark, scratch_dir, ["ทางดับ"], most=3).orderBy("rank").collect()] == ["0", "1", "10"]
