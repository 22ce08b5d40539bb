import pytest

from cityvoice.operators import model
from cityvoice.plans import training


def test_rules_fire_on_indicator_tokens(spark):
    # made-up training texts: "pothole" always goes with road, "dark" with light
    rows = [("t%d" % i, "pothole here" if i % 2 else "dark street", ["road"] if i % 2 else ["light"]) for i in range(10)]
    train = spark.createDataFrame(rows, "ticket_id string, complaint string, categories array<string>")
    rules = model.fit_indicator_rules(train, min_support=3, min_confidence=0.9)
    got = {(r["token"], r["category"]) for r in rules.collect()}
    assert ("pothole", "road") in got and ("dark", "light") in got and ("street", "light") in got
    test = spark.createDataFrame([("a", "a pothole in the dark"), ("b", "nothing")], "ticket_id string, complaint string")
    pred = {r["ticket_id"]: r["predicted"] for r in model.predict_with_rules(test, rules).collect()}
    assert pred == {"a": ["light", "road"], "b": []}


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
def test_held_out_quality(spark, request, which, scratch_dir):
    from cityvoice.plans.tables import read_export

    source = request.getfixturevalue(which)
    result, report = training.fit_and_evaluate(spark, read_export(spark, source), scratch_dir)
    assert report["micro_f1"] >= 0.5 and report["micro_f1"] > report["baseline_micro_f1"]
    assert result.count() == result.select("ticket_id").distinct().count() > 0
    assert spark.read.parquet(f"{scratch_dir}/model").count() > 0
