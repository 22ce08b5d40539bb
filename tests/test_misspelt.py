from __future__ import annotations

import random
import unicodedata

import pytest

from cityvoice.operators import misspelt


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def best_match(stated, reference):
    """(edits, candidates, district_name, subdistrict_name) by comparing with every reference pair."""
    def plain(name):
        return unicodedata.normalize("NFKC", name).strip()

    sums = []
    for pair in reference:
        apart = [edits(plain(a), plain(b)) for a, b in zip(stated, pair)]
        if max(apart) <= 2:
            sums.append((sum(apart), pair))
    least = min((s for s, _ in sums), default=None)
    best = [pair for s, pair in sums if s == least]
    return (least, len(best), *(best[0] if len(best) == 1 else (None, None)))


@pytest.mark.parametrize("letters", ["ab", "abcdกำ "])
def test_every_pair_within_two_edits(spark, letters):
    draw = random.Random(len(letters))
    name = lambda: "".join(draw.choices(letters, k=draw.choice([1, 2, 3, 5, 8])))
    reference = sorted({(name(), name()) for _ in range(60)})
    stated = sorted({(name(), name()) for _ in range(80)} | {("", "a"), ("x" * 5000, "a"), ("กํา", "กำ"), *reference[:5]})
    got = misspelt.match_areas(
        spark.createDataFrame([(*s, 1) for s in stated], "district string, subdistrict string, edits_seen int"),
        spark.createDataFrame(reference, "district_name string, subdistrict_name string"),
    )
    assert {(r[0], r[1]): tuple(r)[3:] for r in got.collect()} == {s: best_match(s, reference) for s in stated}


def test_missing_names_find_nothing(spark):
    stated = spark.createDataFrame([(None, "a"), ("a", None), ("a", "a")], "district string, subdistrict string")
    reference = spark.createDataFrame([("a", "a"), ("a", "b")], "district_name string, subdistrict_name string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in misspelt.match_areas(stated, reference).collect()}
    assert got == {(None, "a"): (None, 0, None, None), ("a", None): (None, 0, None, None), ("a", "a"): (0, 1, "a", "a")}
    assert misspelt.match_areas(stated, reference.limit(0)).where("candidates > 0").count() == 0
