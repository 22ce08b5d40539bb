"""A district holding a third of all rows: aggregated map-side, written by several tasks."""

import datetime as dt
import glob
import os

from cityvoice import schemas
from cityvoice.operators import explore
from cityvoice.plans.publishing import write_by_district


def _rows(spark, n=3000):
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        district = "HOT" if i % 3 == 0 else f"D{i % 50}"  # made-up districts; one holds a third of the rows
        rows.append(
            (f"t{i}", "text", t0 + dt.timedelta(minutes=i), "img", "after", 13.0, 100.0, district, "S",
             ["road"] if i % 2 else ["road", "tree"], [0.0] if i % 2 else [0.0, 1.0])
        )
    return spark.createDataFrame(rows, schemas.CURATED)


def test_counts_combine_map_side(spark):
    df = _rows(spark).repartition(6)
    counts = explore.category_counts(df)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    got = {(r["district"], r["category"]): r["occurrences"] for r in counts.collect()}
    assert got[("HOT", "road")] == 1000 and got[("HOT", "tree")] == 500


def test_busy_district_spreads_over_tasks(spark, scratch_dir):
    out = os.path.join(scratch_dir, "by_district")
    write_by_district(_rows(spark), out, num_partitions=12)
    hot_files = glob.glob(os.path.join(out, "district=HOT", "*.parquet"))
    assert len(hot_files) > 1
    back = spark.read.schema(schemas.CURATED).parquet(out)
    assert back.filter("district = 'HOT'").count() == 1000 and back.count() == 3000
