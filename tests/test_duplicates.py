from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from cityvoice import schemas
from cityvoice.operators import curation, duplicates
from cityvoice.plans import issues
from cityvoice.plans.tables import read_export

START = datetime(2024, 1, 1)


def _export(spark, reports):
    """An export of made-up (ticket_id, type, latitude, longitude, created) reports."""
    rows = [{**dict.fromkeys(schemas.RAW_EXPORT_COLUMNS), "ticket_id": t, "type": c, "coords": f"{lon},{lat}", "timestamp": f"{time}+07"} for t, c, lat, lon, time in reports]
    return spark.createDataFrame([tuple(r[c] for c in schemas.RAW_EXPORT_COLUMNS) for r in rows], schemas.RAW_EXPORT)


def _metres(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def _groups(raw):
    """group_id and group_size of each ticket, by comparing all pairs of rows."""
    rows = [r for r in curation.parse_export(raw.withColumn("last_activity", raw["timestamp"])).collect()]
    root = {r["ticket_id"]: r["ticket_id"] for r in rows}

    def find(t):
        while root[t] != t:
            t = root[t]
        return t

    usable = [r for r in rows if r["timestamp"] and r["categories"] and r["latitude"] is not None and r["longitude"] is not None and abs(r["latitude"]) <= 90 and abs(r["longitude"]) <= 180]
    usable.sort(key=lambda r: r["timestamp"])
    for i, a in enumerate(usable):
        for b in usable[i + 1 :]:
            if b["timestamp"] - a["timestamp"] > timedelta(days=14):
                break
            if set(a["categories"]) & set(b["categories"]) and _metres((a["latitude"], a["longitude"]), (b["latitude"], b["longitude"])) <= 100:
                x, y = sorted((find(a["ticket_id"]), find(b["ticket_id"])))
                root[y] = x
    groups = {t: find(t) for t in root}
    return {t: (g, list(groups.values()).count(g)) for t, g in groups.items()}


def _found(df):
    return {r[0]: (r[1], r[2]) for r in df.collect()}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_groups_of_an_export_equal_all_pairs(spark, request, which):
    source = request.getfixturevalue(which)
    assert _found(issues.group_duplicate_reports(spark, source)) == _groups(read_export(spark, source))


@pytest.mark.parametrize("centre", [(13.75, 100.5), (0.0, 180.0), (89.9995, 20.0)])
def test_crowded_places_equal_all_pairs(spark, centre):
    """Reports a few hundred metres apart, at the date line and a pole too."""
    draw, reports = random.Random(4), []
    wide = 0.003 / max(0.01, math.cos(math.radians(centre[0])))
    for i in range(400):
        lat, lon = min(90, centre[0] + draw.uniform(-0.003, 0.003)), centre[1] + draw.uniform(-wide, wide)
        lon = round((lon + 180) % 360 - 180, 6)
        reports.append((f"t{i % 380:03}", draw.choice(["{a}", "{b}", "{a,c}", "{d}", "{}"]), round(lat, 6), lon, START + timedelta(hours=draw.randrange(2400))))
    raw = _export(spark, reports)
    want = _groups(raw)
    assert _found(duplicates.group_duplicate_reports(raw)) == want and len({g for g, _ in want.values()}) > 20


def test_limits_of_place_and_time(spark):
    degree = math.degrees(100 / 6_371_000)
    days = timedelta(days=14)
    reports = [
        ("a1", "{x}", 0, 0, START), ("a2", "{x}", degree * 0.9999, 0, START + days),
        ("b1", "{x}", 1, 0, START), ("b2", "{x}", 1 + degree * 1.0001, 0, START),
        ("c1", "{x}", 2, 0, START), ("c2", "{x}", 2, 0, START + days + timedelta(microseconds=1)),
        ("d1", "{x}", 3, 0, START), ("d2", "{y}", 3, 0, START), ("e1", "{x}", 91, 0, START), ("e2", "{x}", 91, 0, START),
    ]
    got = _found(duplicates.group_duplicate_reports(_export(spark, reports)))
    assert {t for t, (_, n) in got.items() if n > 1} == {"a1", "a2"}
    assert duplicates.group_duplicate_reports(_export(spark, reports).limit(0)).count() == 0


def test_a_crowd_in_one_cell_needs_no_pairs(spark):
    """Thousands of tickets at one spot give one cell, and no pair of cells."""
    reports = [(f"t{i:04}", "{x}", 13.75, 100.5, START) for i in range(3000)]
    assert set(_found(duplicates.group_duplicate_reports(_export(spark, reports))).values()) == {("t0000", 3000)}


def test_the_export_is_read_once_for_its_places_and_once_for_its_tickets(spark, sf_small):
    raw, seen = read_export(spark, sf_small), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    assert duplicates.group_duplicate_reports(raw.mapInArrow(count, raw.schema)).count() == raw.select("ticket_id").distinct().count()
    assert 0 < seen.value <= 2 * raw.count()
