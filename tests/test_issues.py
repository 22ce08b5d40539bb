from __future__ import annotations

import math
import random

import pytest

from cityvoice.operators import backlog, hotspots, nearest, survival
from cityvoice.plans import issues
from oracle import assert_matches

CASES = [
    (issues.open_backlog_by_day, backlog.OPEN_BACKLOG_BY_DAY_SQL),
    (issues.nearest_traffic_lights, nearest.NEAREST_TRAFFIC_LIGHTS_SQL),
    (issues.resolution_survival, survival.RESOLUTION_SURVIVAL_SQL),
    (issues.complaint_hotspots, hotspots.COMPLAINT_HOTSPOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_matches(job(spark, source), sql, source)


def _metres(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("number", [0, 2, 40])
def test_nearest_places_near_and_far(spark, number):
    """Crowded and sparse places, some across the date line, a pole or the whole earth."""
    draw = random.Random(number)
    spot = lambda: draw.choice([(13.7 + draw.random() / 50, 100.5 + draw.random() / 50), (draw.uniform(-90, 90), draw.uniform(-180, 180)), (0, draw.choice([-179.999, 179.999])), (90, draw.uniform(-180, 180))])
    places = [(f"p{i % 30}", *map(float, spot())) for i in range(number)]
    points = [(i, *map(float, spot())) for i in range(120)]
    got = nearest.nearest_places(
        spark.createDataFrame(points, "id long, latitude double, longitude double"),
        spark.createDataFrame(places * 2, "name string, latitude double, longitude double"),
    )
    found = {(r["id"], r["rank"]): (r["place"]["name"], r["distance_m"]) for r in got.collect()}
    assert len(found) == 120 * min(3, number)
    for i, *at in points:
        ordered = sorted((_metres(at, place), name) for name, *place in set(places))[:3]
        for rank, (metres, _) in enumerate(ordered, 1):
            assert found[i, rank][1] == pytest.approx(metres, rel=1e-7, abs=1e-2)


def test_hotspots_are_planted_ones(spark):
    """Ten floods in one street stand out; lamps spread like everything else don't."""
    draw = random.Random(1)
    rows = [(13.6 + draw.random() / 4, 100.4 + draw.random() / 4, [draw.choice(["lamp", "road", "noise"])]) for _ in range(3000)]
    rows += [(13.701 + i / 10**5, 100.501, ["flood", "flood"]) for i in range(12)]
    found = hotspots.complaint_hotspots(spark.createDataFrame(rows, "latitude double, longitude double, categories array<string>"))
    hot = found.where("hotspot").collect()
    assert {(r["category"], r["complaints"]) for r in hot} == {("flood", 12)}
    assert found.groupBy("category").sum("complaints").where("category = 'flood'").first()[1] == 12


def test_unfinished_ones_keep_the_share_up(spark):
    day = 86_400_000_000
    spans = [("a", day // 2, True), ("a", day, True), ("a", 2 * day, False), ("a", 3 * day, True), ("b", 5 * day, False)]
    got = survival.open_shares(spark.createDataFrame(spans, "kind string, span long, finished boolean"), "kind", (1, 3))
    assert sorted((*r[:3], round(r[3], 9)) for r in got.collect()) == [("a", 1, 3, 0.5), ("a", 3, 1, 0.0), ("b", 1, 1, 1.0), ("b", 3, 1, 1.0)]
