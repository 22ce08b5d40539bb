from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from cityvoice.operators import weekly
from cityvoice.plans import issues
from cityvoice.plans.tables import read_export


def test_forecast_beats_a_plain_guess_and_knows_no_later_week(spark, sf_mid, scratch_dir):
    raw = read_export(spark, sf_mid)
    found = issues.fit_weekly_forecast(spark, raw, scratch_dir)
    errors = spark.read.parquet(f"{scratch_dir}/report").first()
    assert errors["expected_error"] <= 0.85 * errors["plain_guess_error"]
    assert found.where("week = '2024-03-04'").count() == raw.select("district").distinct().count()
    ahead = [r[0] for r in spark.read.parquet(f"{scratch_dir}/forecast").select("week").distinct().orderBy("week").collect()]
    assert len(ahead) == 4 and ahead[0].weekday() == 0
    # without the complaints of the four weeks before, the forecast of a week is the same
    early = raw.where(~F.col("timestamp").between("2024-05-06", "2024-06-03"))
    again = issues.fit_weekly_forecast(spark, early, f"{scratch_dir}/early")
    expected = [{r["district"]: r["expected"] for r in df.where("week = '2024-06-03'").collect()} for df in (found, again)]
    assert expected[0] == expected[1]


def test_expected_is_the_mean_of_the_known_weeks(spark):
    monday = date(2024, 1, 1)
    counts = spark.createDataFrame([("a", monday + timedelta(weeks=i), 10 * i) for i in range(1, 12)] + [(None, monday, 4)], "district string, week date, complaints long")
    target = F.lit(str(monday + timedelta(weeks=9)))
    got = {r["district"]: (r["complaints"], r["expected"], r["plain_guess"]) for r in weekly.expected_complaints(counts, 3, target, target).collect()}
    assert got == {"a": (90, 30.0, 40), None: (0, 0.0, 0)}
