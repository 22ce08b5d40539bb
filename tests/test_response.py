from pyspark.sql import functions as F

from cityvoice.operators import response
from cityvoice.plans import training
from cityvoice.plans.tables import read_export


def test_predicted_bounds_hold_for_later_complaints(spark, sf_mid, scratch_dir):
    result = training.fit_response_model(spark, read_export(spark, sf_mid), f"{scratch_dir}/times")
    assert result.count() == result.select("ticket_id").distinct().count() > 500
    assert result.where("not (0 <= expected_hours and expected_hours <= late_after_hours and hours >= 0)").count() == 0
    report = spark.read.parquet(f"{scratch_dir}/times/report").first()
    assert 0.43 <= report["within_expected_hours"] <= 0.57 and 0.85 <= report["within_late_after_hours"] <= 0.95
    assert spark.read.parquet(f"{scratch_dir}/times/unfinished").where("late_after_hours is null").count() == 0


def test_small_groups_use_wider_ones(spark):
    # made-up durations: district a takes 1 to 9 hours, b has too few rows of its own
    rows = spark.createDataFrame([("a", "{x}", float(h)) for h in range(1, 10)] + [("b", None, 100.0)], "district string, type string, hours double")
    model = response.fit_response_times(rows, least=5)
    new = spark.createDataFrame([("a", "{x}"), ("a", "{y}"), ("b", "{x}"), (None, None)], "district string, type string")
    got = response.predict_response(new, model).select(F.coalesce("district", F.lit("-")), "type", "expected_hours").collect()
    assert sorted(map(tuple, got), key=str) == [("-", None, 5.0), ("a", "{x}", 5.0), ("a", "{y}", 5.0), ("b", "{x}", 5.0)]
    assert response.predict_response(new, model.limit(0)).where("expected_hours is null").count() == 4
