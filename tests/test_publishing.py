import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from cityvoice.operators import curation
from cityvoice.plans import publishing
from oracle import assert_matches, canon, duckdb_rows

CASES = [
    (publishing.feed_payload_stats, publishing.FEED_PAYLOAD_STATS_SQL),
    (publishing.land_feed_snapshots, publishing.LAND_FEED_SNAPSHOTS_SQL),
    (publishing.publish_reference_tables, publishing.PUBLISH_REFERENCE_TABLES_SQL),
    (publishing.write_curated_by_district, publishing.WRITE_CURATED_BY_DISTRICT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_publishing_matches_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_matches(job(spark, source), sql, source)


def test_feed_stats_flags_non_objects(spark):
    # made-up payloads: an object, an array, truncated text, an error object, an empty feature list
    rows = [
        ("a", '{"type": "FeatureCollection", "features": [{"a": 1}, {"b": 2}]}'),
        ("b", "[1, 2]"),
        ("c", '{"type": "FeatureCollection", "features": [{"a": 1'),
        ("d", '{"error": "rate limited"}'),
        ("e", '{"features": []}'),
        ("f", '{"features": {"not": "an array"}}'),
        ("g", '"ก"'),
    ]
    from cityvoice.sources.feed import feed_stats

    df = spark.createDataFrame(rows, "object_key string, payload string")
    got = {r["object_key"]: (r["is_object"], r["size_bytes"], r["features_count"]) for r in feed_stats(df).collect()}
    assert got["a"] == (True, len(rows[0][1].encode()), 2)
    assert got["b"][0] is False and got["b"][2] is None
    assert got["c"][0] is False and got["c"][2] is None
    assert got["d"] == (True, len(rows[3][1].encode()), None)
    assert got["e"][2] == 0
    assert got["f"][2] is None
    assert got["g"] == (False, 5, None)


def test_rewriting_a_snapshot_replaces_only_it(spark, scratch_dir):
    import datetime as dt

    from cityvoice.sources.feed import read_latest, write_snapshot

    t1, t2 = dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 10)
    schema = publishing.FEED_SCHEMA
    root = os.path.join(scratch_dir, "snap")
    write_snapshot(spark.createDataFrame([("k1", t1, "{}"), ("k2", t2, "[]")], schema), root)
    write_snapshot(spark.createDataFrame([("k3", t2, "x")], schema), root)
    latest = [tuple(r) for r in read_latest(spark, root, schema).collect()]
    assert latest == [("k3", t2, "x")]
    everything = spark.read.parquet(root).select("object_key").collect()
    assert sorted(r[0] for r in everything) == ["k1", "k3"]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_curated_csv_round_trip(spark, request, which):
    source = request.getfixturevalue(which)
    got = publishing.export_curated_csv(spark, source).collect()
    _, want = duckdb_rows(curation.CLEAN_COMPLAINTS_SQL, source)

    def norm(rows):
        out = []
        for r in rows:
            r = list(r)
            for i in (9, 10):
                if isinstance(r[i], str):
                    r[i] = json.loads(r[i])
            out.append(tuple(r))
        return canon(out)

    assert norm(got) == norm(want)


def test_district_layout_prunes_partitions(spark, sf_small):
    df = publishing.write_curated_by_district(spark, sf_small)
    one = df.select("district").first()["district"]
    plan = df.filter(F.col("district") == one)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*district#", plan)


@pytest.mark.parametrize("which", ["sf_small", "sf_mid"])
def test_sample_is_keyed_and_sized(spark, request, which):
    source = request.getfixturevalue(which)
    a = publishing.sample_complaints(spark, source, seed=7)
    b = publishing.sample_complaints(spark, source, seed=7)
    c = publishing.sample_complaints(spark, source, seed=8)
    keys = {r[0] for r in a.select("ticket_id").distinct().collect()}
    assert keys == {r[0] for r in b.select("ticket_id").distinct().collect()}
    assert keys != {r[0] for r in c.select("ticket_id").distinct().collect()}
    raw = spark.read.parquet(f"{source}/complaint_export.parquet")
    kept_rows = raw.join(a.select("ticket_id").distinct(), "ticket_id").count()
    assert kept_rows == a.count()  # every copy of a kept ticket is kept
    t = raw.select("ticket_id").distinct().count()
    f = 0.01
    assert abs(len(keys) - t * f) <= 4 * math.sqrt(t * f * (1 - f))


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
def test_approx_distinct_within_bound(spark, request, which):
    source = request.getfixturevalue(which)
    got = {r["district"]: (r["distinct_tickets"], r["rows"]) for r in
           publishing.approx_distinct_tickets_by_district(spark, source).collect()}
    _, exact = duckdb_rows(
        "SELECT trim(district), count(DISTINCT ticket_id), count(*) FROM complaint_export GROUP BY 1", source
    )
    assert len(got) == len(exact)
    for d, n, rows in exact:
        est, r = got[d]
        assert r == rows and abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_approx_top_categories_bounds(spark, request, which):
    source = request.getfixturevalue(which)
    got = publishing.approx_top_categories_by_district(spark, source).collect()
    _, exact = duckdb_rows(
        curation.STORE_SQL + "\nSELECT district, category, count(*) FROM "
        "(SELECT district, unnest(categories) AS category FROM store) GROUP BY 1, 2", source
    )
    counts, totals = {}, {}
    for d, c, n in exact:
        counts.setdefault(d, {})[c] = n
        totals[d] = totals.get(d, 0) + n
    by_d = {}
    for r in got:
        by_d.setdefault(r["district"], []).append(r)
    assert set(by_d) == set(counts)
    e = 0.01
    for d, rows in by_d.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        for r in rows:
            assert abs(r["estimate"] - counts[d][r["category"]]) <= e * totals[d]
        ordered = sorted(counts[d].values(), reverse=True)
        third = ordered[2] if len(ordered) >= 3 else 0
        must = {c for c, n in counts[d].items() if n > third + 2 * e * totals[d]}
        assert must <= {r["category"] for r in rows}


def test_fixed_size_sample_is_repeatable(spark, sf_small):
    from cityvoice.operators.sampling import sample_rows

    raw = spark.read.parquet(f"{sf_small}/complaint_export.parquet")
    a = sample_rows(raw, n=25, seed=3).collect()
    b = sample_rows(raw, n=25, seed=3).collect()
    assert len(a) == 25 and a == b


def test_features_count_only_as_an_array(spark):
    from cityvoice.sources.feed import feed_stats

    payloads = {'{"features":"[1,2]"}': None, '{"features":[1,null,{"a":1,"a":2}]}': 3, '{"features":[]}': 0, '{"features":null}': None, '{"features":[1]': None}
    rows = feed_stats(spark.createDataFrame([(p, p) for p in payloads], "object_key string, payload string")).collect()
    assert {r["object_key"]: r["features_count"] for r in rows} == payloads
