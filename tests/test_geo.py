import pytest

from cityvoice.operators import geo
from cityvoice.plans import intake
from oracle import assert_matches

CASES = [
    (intake.load_regions, intake.LOAD_REGIONS_SQL),
    (intake.tag_regions, intake.TAG_REGIONS_SQL),
    (intake.tag_new_complaints, intake.TAG_NEW_COMPLAINTS_SQL),
    (intake.unlocated_submissions, intake.UNLOCATED_SUBMISSIONS_SQL),
    (intake.geotag_match_rate, intake.GEOTAG_MATCH_RATE_SQL),
    (intake.intake_counts_by_area, intake.INTAKE_COUNTS_BY_AREA_SQL),
    (intake.region_label_audit, intake.REGION_LABEL_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_geo_matches_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_matches(job(spark, source), sql, source)


def _shapes(spark, features):
    rows = [(i, '{"SNAME": "แขวงS%d", "DNAME": "เขตD%d"}' % (i, i), g) for i, g in enumerate(features)]
    return spark.createDataFrame(rows, "feature_no long, properties string, geometry string")


SQUARE_WITH_HOLE = (
    '{"type": "Polygon", "coordinates": [[[0,0],[4,0],[4,4],[0,4],[0,0]],'
    '[[1,1],[2,1],[2,2],[1,2],[1,1]]]}'
)
NOTCHED = '{"type": "Polygon", "coordinates": [[[10,0],[14,0],[14,4],[12,2],[10,4],[10,0]]]}'
MULTI = (
    '{"type": "MultiPolygon", "coordinates": [[[[20,0],[21,0],[21,1],[20,1],[20,0]]],'
    '[[[30,0],[31,0],[31,1],[30,1],[30,0]]]]}'
)
OVERLAP = '{"type": "Polygon", "coordinates": [[[3,3],[6,3],[6,6],[3,6],[3,3]]]}'


@pytest.mark.parametrize("cell", [0.5, 1.0, 7.0])
def test_edges_holes_notches_and_order(spark, cell):
    regions = geo.load_regions(_shapes(spark, [SQUARE_WITH_HOLE, NOTCHED, MULTI, OVERLAP]))
    pts = [
        (0, 3.0, 0.5),    # inside the square
        (1, 4.0, 2.0),    # on its edge
        (2, 0.0, 0.0),    # on a vertex
        (3, 1.5, 1.5),    # in the hole
        (4, 1.0, 1.5),    # on the hole's edge
        (5, 12.0, 3.0),   # in the concave notch
        (6, 12.0, 1.0),   # inside the notched shape
        (7, 30.5, 0.5),   # second part of the multipolygon
        (8, 3.5, 3.5),    # in both the square and the overlapping square
        (9, 5.0, 5.0),    # only in the overlapping square
        (10, None, None),
    ]
    points = spark.createDataFrame(pts, "id int, longitude double, latitude double")
    got = {r["id"]: r["district"] for r in geo.tag_regions(points, regions, cell_size=cell).collect()}
    assert got == {0: "D0", 1: None, 2: None, 3: None, 4: None, 5: None, 6: "D1", 7: "D2", 8: "D0", 9: "D3", 10: None}


def test_tagging_does_not_depend_on_grid(spark, sf_small):
    from cityvoice.plans.tables import read_inbox

    regions = intake.regions_of(spark, sf_small)
    points = read_inbox(spark, sf_small)
    a = geo.tag_regions(points, regions, cell_size=0.005).select("ticket_id", "district", "subdistrict")
    b = geo.tag_regions(points, regions, cell_size=1.0).select("ticket_id", "district", "subdistrict")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_match_rate_of_no_rows(spark):
    empty = spark.createDataFrame([], "district string")
    row = geo.match_rate(empty).first()
    assert (row["rows_processed"], row["rows_located"], row["match_rate"]) == (0, 0, 0.0)


def test_tagging_plan_is_a_broadcast_equi_join(spark, sf_small):
    df = intake.tag_regions(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_geojson_file_round_trip(spark, scratch_dir):
    import json
    import os

    # a made-up two-feature boundary file
    fc = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"SNAME": "แขวง A ", "DNAME": "เขตX"},
             "geometry": json.loads(SQUARE_WITH_HOLE)},
            {"type": "Feature", "properties": {"SNAME": "แขวงB", "DNAME": "เขต Y"}, "geometry": json.loads(MULTI)},
        ],
    }
    path = os.path.join(scratch_dir, "regions.geojson")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(fc, fh, ensure_ascii=False)
    rows = geo.region_summary(geo.read_regions(spark, path)).orderBy("feature_no").collect()
    assert [(r["feature_no"], r["subdistrict"], r["district"], r["geometry_type"], r["part_count"], r["ring_count"])
            for r in rows] == [(0, "A", "X", "Polygon", 1, 2), (1, "B", "Y", "MultiPolygon", 2, 2)]
    assert (rows[1]["min_lon"], rows[1]["max_lon"]) == (20.0, 31.0)


def test_huge_box_grows_the_cell_size(spark):
    big = '{"type": "Polygon", "coordinates": [[[-170,-80],[170,-80],[170,80],[-170,80],[-170,-80]]]}'
    regions = geo.load_regions(_shapes(spark, [big]))
    assert geo.fit_cell_size(regions, 0.001, max_cells=10_000) >= 0.001 * 2 ** 10
    points = spark.createDataFrame([(0, 1.0, 1.0)], "id int, longitude double, latitude double")
    assert geo.tag_regions(points, regions, cell_size=0.001).first()["district"] == "D0"
