import pytest

from cityvoice import schemas
from cityvoice.plans import curated, dashboard


@pytest.mark.parametrize(
    "job", [dashboard.list_districts, dashboard.map_center, dashboard.top_categories_by_district], ids=lambda j: j.__name__
)
def test_small_answers_read_no_texts(spark, sf_small, job):
    store = dashboard.complaint_store(spark, sf_small, *dashboard.PLACED)
    assert store.columns == list(dashboard.PLACED)
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "max(" in line]
    assert not any("complaint" in line.replace("complaint_export", "") or "image" in line for line in shuffled)


def test_saved_table_describes_its_columns(spark, sf_small):
    rows = curated.describe_curated_table(spark, sf_small).collect()
    assert [r["column_name"] for r in rows] == schemas.CURATED_COLUMNS
    assert [r["position"] for r in rows] == list(range(1, 12))
    assert rows[2]["data_type"] == "timestamp_ntz" and rows[2]["description"] == "Timestamp of complaint"
    assert {r["column_name"] for r in rows if r["attribute_type"] == "nominal"} == {"district", "subdistrict"}
