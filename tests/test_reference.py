import pytest

from cityvoice.plans import reference
from oracle import assert_matches

CASES = [
    (reference.district_facts, reference.DISTRICT_FACTS_SQL),
    (reference.subdistrict_facts, reference.SUBDISTRICT_FACTS_SQL),
    (reference.subdistrict_ref_typed, reference.SUBDISTRICT_REF_TYPED_SQL),
    (reference.district_landmarks, reference.DISTRICT_LANDMARKS_SQL),
    (reference.pm_monthly_series, reference.PM_MONTHLY_SERIES_SQL),
    (reference.traffic_lights_by_district, reference.TRAFFIC_LIGHTS_BY_DISTRICT_SQL),
    (reference.district_overview, reference.DISTRICT_OVERVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_reference_matches_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_matches(job(spark, source), sql, source)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_parse_district_sheet_matches_python_literals(spark, request, which):
    import ast

    import pandas as pd

    source = request.getfixturevalue(which)
    pdf = pd.read_parquet(f"{source}/district_sheet.parquet")
    lists = ["Place_of_worship", "Education_location", "Cultural_heritage", "Commercial_areas", "Transportation", "Agency"]

    def parse(text):
        if text is None:
            return None
        try:
            v = ast.literal_eval(text.strip())
        except Exception:
            return None
        return v if isinstance(v, list) and all(isinstance(x, str) for x in v) else None

    want = {
        i: (row["District_Thai_Name"], row["SubDistrict_Thai_Name"], *[parse(row[f"District_{c}"]) for c in lists])
        for i, row in enumerate(pdf.to_dict("records"))
    }
    got = {
        r["position"]: (r["District_Thai_Name"], r["SubDistrict_Thai_Name"], *[r[f"District_{c}"] for c in lists])
        for r in reference.parse_district_sheet(spark, source).collect()
    }
    assert got == want


def test_placeholder_and_grouped_numbers(spark):
    from pyspark.sql import functions as F

    from cityvoice.functions import fill_placeholder, parse_grouped_number

    df = spark.createDataFrame([(" - ",), ("[]",), ("nan",), (None,), ("1,105.94",), (" NA ",)], "v string")
    rows = df.select(fill_placeholder("v").alias("f"), parse_grouped_number("v").alias("n")).collect()
    assert [r["f"] for r in rows] == ["ไม่มี", "ไม่มี", "nan", "ไม่มี", "1,105.94", "ไม่มี"]
    assert [r["n"] for r in rows] == [None, None, None, None, 1105.94, None]


def test_landmark_lookup_keeps_rows(spark, sf_small):
    from cityvoice.operators.dimensions import lookup_landmarks
    from cityvoice.plans.dashboard import complaint_store

    store = complaint_store(spark, sf_small).select("ticket_id", "district")
    sheet = spark.read.parquet(f"{sf_small}/district_sheet.parquet")
    out = lookup_landmarks(store, sheet)
    assert out.count() == store.count()
    assert {"place_of_worship", "transportation"} <= set(out.columns)
