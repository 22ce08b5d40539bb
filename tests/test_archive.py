"""Checking a batch against the archive of earlier ones."""

from __future__ import annotations

import datetime as dt

from cityvoice.plans import intake


def test_only_the_days_of_a_batch_are_read(spark, scratch_dir):
    start, archive = dt.datetime(2024, 1, 1, 12), f"{scratch_dir}/archive"
    rows = [(f"t{i}", start + dt.timedelta(days=i)) for i in range(100)] + [("none", None)]
    table = spark.createDataFrame(rows, "ticket_id string, arrived_at timestamp_ntz")
    kept = table.withColumn("arrived_day", table.arrived_at.cast("date"))
    kept.repartitionByRange(10, "arrived_day").write.parquet(f"{archive}/batch=1")
    table.where("ticket_id = 't7'").write.parquet(f"{archive}/batch=2")  # archived without a day

    batch = table.where("ticket_id in ('t40', 't42')")
    taken = intake.archived_like(batch, archive)
    assert taken.columns == table.columns
    assert sorted(r.ticket_id for r in taken.collect()) == ["none", "t40", "t41", "t42", "t7"]
    scan = taken._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().get("numOutputRows").get().value() < 50  # of 102 rows
    assert {r.ticket_id for r in intake.archived_like(table.limit(0), archive).collect()} == {"none", "t7"}
