"""Plan shape: filters and column pruning reach the scan, no Python in the cleaning path,
no cartesian products, dimensions broadcast."""

import pytest

from cityvoice.operators.curation import clean_complaints
from cityvoice.plans import dashboard, reference
from cityvoice.plans.tables import read_export


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_pushes_filters_and_prunes_columns(spark, sf_small):
    plan = _plan(clean_complaints(read_export(spark, sf_small)))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state," in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    for unused in ("organization", "address", "province", "star", "count_reopen"):
        assert unused not in scan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_area_filter_reaches_the_stored_table(spark, sf_small):
    from cityvoice.operators import explore
    from cityvoice.plans import curated

    store = curated.store_curated_complaints(spark, sf_small)
    df = explore.filtered_complaints(store, "x", "y", ["ถนน"])
    assert "EqualTo(district,x)" in _plan(df) and "EqualTo(subdistrict,y)" in _plan(df)


@pytest.mark.parametrize(
    "job", [dashboard.map_points, reference.district_overview, reference.traffic_lights_by_district,
            reference.district_facts, reference.subdistrict_facts],
)
def test_no_cartesian_products(spark, sf_small, job):
    df = job(spark, sf_small)
    df.count()
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_dimension_lookups_are_broadcast(spark, sf_small):
    plan = _plan(reference.subdistrict_facts(spark, sf_small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
