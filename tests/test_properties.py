"""Property checks: agreement with brute force, with Spark ML, and across partitionings."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cityvoice.functions import decode_labels
from cityvoice.operators import explore, geo
from cityvoice.operators.vocabulary import encode_categories, fit_vocabulary, vocabulary_labels

# made-up shapes: a concave polygon with a hole, and a two-part multipolygon
SHAPES = [
    '{"type": "Polygon", "coordinates": [[[0,0],[6,0],[6,6],[3,3],[0,6],[0,0]],[[1,1],[2,1],[2,2],[1,2],[1,1]]]}',
    '{"type": "MultiPolygon", "coordinates": [[[[4,4],[8,4],[8,8],[4,8],[4,4]]],[[[9,0],[10,0],[10,1],[9,1],[9,0]]]]}',
]


def _ring_contains(ring, x, y):
    n, inside = len(ring), False
    for i in range(n):
        (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
        if (bx - ax) * (y - ay) - (by - ay) * (x - ax) == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return None  # on the boundary
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            inside = not inside
    return inside


def _brute_force(shapes, x, y):
    import json

    for no, g in enumerate(shapes):
        geom = json.loads(g)
        parts = [geom["coordinates"]] if geom["type"] == "Polygon" else geom["coordinates"]
        for part in parts:
            outer = _ring_contains(part[0], x, y)
            holes = [_ring_contains(h, x, y) for h in part[1:]]
            if outer and all(h is False for h in holes):
                return f"D{no}"
    return None


@pytest.fixture(scope="module")
def regions(spark):
    rows = [(i, '{"SNAME": "แขวงS%d", "DNAME": "เขตD%d"}' % (i, i), g) for i, g in enumerate(SHAPES)]
    return geo.load_regions(spark.createDataFrame(rows, "feature_no long, properties string, geometry string"))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    cell=st.sampled_from([0.25, 0.5, 1.0, 3.0, 20.0]),
    pts=st.lists(
        st.tuples(st.integers(-2, 44).map(lambda v: v / 4), st.integers(-2, 36).map(lambda v: v / 4)),
        min_size=1, max_size=60,
    ),
)
def test_tagging_agrees_with_brute_force(spark, regions, cell, pts):
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "id int, longitude double, latitude double")
    got = {r["id"]: r["district"] for r in geo.tag_regions(df, regions, cell_size=cell).collect()}
    assert got == {i: _brute_force(SHAPES, x, y) for i, (x, y) in enumerate(pts)}


LABELS = st.lists(st.sampled_from(["ถนน", "ทางเท้า", "PM2.5", "a", "B", "ก", "zz"]), min_size=0, max_size=4)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(LABELS, min_size=1, max_size=30))
def test_vocabulary_matches_string_indexer_and_decoding_inverts_encoding(spark, rows):
    from pyspark.ml.feature import StringIndexer

    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id int, categories array<string>")
    vocab = fit_vocabulary(df)
    labels = vocabulary_labels(vocab)
    flat = df.select(F.explode("categories").alias("c"))
    if flat.count():
        model = StringIndexer(inputCol="c", outputCol="i", stringOrderType="alphabetAsc").fit(flat.distinct())
        assert list(model.labels) == labels
    enc = encode_categories(df, vocab)
    back = enc.select("categories", decode_labels(F.col("categories_idx"), labels).alias("decoded")).collect()
    assert all(r["categories"] == r["decoded"] for r in back)


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_top_categories_do_not_depend_on_partitioning(spark, sf_small, parts):
    from cityvoice.plans.dashboard import complaint_store

    store = complaint_store(spark, sf_small)
    base = explore.top_categories(store).collect()
    other = explore.top_categories(store.repartition(parts)).collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, other))


def _python_label_set(text):
    import re

    if text is None:
        return None
    m = re.search(r"\{(.*)\}", text, re.S)
    if not m:
        return []
    return [x.strip(" ") for x in m.group(1).split(",") if x.strip(" ") != ""]


def _python_grouped_number(text):
    import re

    if text is None:
        return None
    m = re.search(r"(\d[\d,]*(\.\d+)?)", text, re.A)
    return float(m.group(1).replace(",", "")) if m else None


TEXT = st.text(alphabet=st.sampled_from(list("{},  ab1.,-ถนน\n")), max_size=20)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_label_sets_and_numbers_agree_with_python(spark, texts):
    from cityvoice.functions import parse_grouped_number, parse_label_set

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: (r["l"], r["n"]) for r in df.select(
        "i", parse_label_set("t").alias("l"), parse_grouped_number("t").alias("n")).collect()}
    for i, t in enumerate(texts):
        want_n = _python_grouped_number(t)
        assert got[i][0] == _python_label_set(t)
        assert (got[i][1] is None and want_n is None) or abs(got[i][1] - want_n) <= 1e-9 * max(1.0, abs(want_n))


STAMP = st.tuples(
    st.integers(2020, 2026), st.integers(1, 12), st.integers(1, 31), st.integers(0, 23), st.integers(0, 59),
    st.integers(0, 59), st.one_of(st.none(), st.integers(0, 999999)), st.sampled_from(["", "+07", "+00", "Z", " "]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(parts=st.lists(STAMP, min_size=1, max_size=30))
def test_wall_clock_agrees_with_python(spark, parts):
    import datetime as dt
    import re

    from cityvoice.functions import parse_wall_clock

    texts = [
        f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}" + (f".{f:06d}" if f is not None else "") + z
        for y, mo, d, h, mi, s, f, z in parts
    ]

    def python_side(t):
        bare = re.sub(r"\+\d{2}$", "", t)
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?", bare):
            return None
        try:
            return dt.datetime.fromisoformat(bare)
        except ValueError:
            return None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_wall_clock("t").alias("v")).collect()}
    assert got == {i: python_side(t) for i, t in enumerate(texts)}


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.text(alphabet=st.sampled_from(list("abถนน ZB1")), min_size=1, max_size=6), min_size=1,
                       max_size=60, unique=True))
def test_parallel_numbering_equals_driver_numbering(spark, values):
    from cityvoice.operators.bounded import number_in_order

    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(5)
    small = {r["v"]: r["i"] for r in number_in_order(df, "v", "i").collect()}
    large = {r["v"]: r["i"] for r in number_in_order(df, "v", "i", bound=1).collect()}
    assert small == large
    assert sorted(small.values()) == list(range(len(values)))
