"""Tables beyond the sizes that other tests reach: same rows, each once.

All texts and names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cityvoice import schemas
from cityvoice.operators import bounded, classify, geo
from cityvoice.plans import intake
from cityvoice.sources import feed


def test_a_million_rows_are_numbered_once_each(spark):
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("k"), F.col("id").cast("string").alias("text"), (F.col("id") % 7).alias("n"))
    got = bounded.dense_index(rows, "k", "i")
    assert dict(got.dtypes)["i"] == "bigint"
    assert tuple(got.agg(F.min("i"), F.max("i"), F.count_distinct("i")).first()) == (0, 999_999, 1_000_000)


def test_cell_size_ends_with_more_regions_than_cells(spark):
    regions = spark.createDataFrame([(float(i), i + 0.5, 0.0, 0.5) for i in range(3)], "min_lon double, max_lon double, min_lat double, max_lat double")
    assert geo.fit_cell_size(regions, 0.5, max_cells=2) < 10


def test_factories_without_key_keep_their_own_scores(spark):
    rows = spark.createDataFrame([("a",)], "complaint string")

    def constant(value):
        return lambda: lambda texts: [[value]] * len(texts)

    assert [classify.score_text(rows, constant(float(i))).first()["logits"] for i in range(6)] == [[float(i)] for i in range(6)]


@pytest.mark.parametrize(
    ("payload", "is_object"),
    [('{"features":[1]}', True), (' {} ', True), ('{"features":[1]} junk', False), ("{}{}", False), ('{"a":1},{"b":2}', False),
     ("{'a':1}", False), ("[1]", False), ('{"features":[1', False), ("", False), (None, False)],
)
def test_only_whole_objects_count(spark, payload, is_object):
    row = feed.feed_stats(spark.createDataFrame([("k", payload)], "object_key string, payload string")).first()
    assert row["is_object"] is is_object


def test_snapshots_on_a_clock_change_day_stay_apart(spark, scratch_dir):
    times = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 30), dt.datetime(2024, 3, 10, 3, 30, 0, 1200)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for t in times:
            feed.write_snapshot(spark.createDataFrame([(t,)], "fetched_at timestamp_ntz"), f"{scratch_dir}/feed")
        kept = spark.read.parquet(f"{scratch_dir}/feed").select("fetched_at").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(r[0] for r in kept) == times


def test_inbox_rows_are_archived_once(spark, sf_small, scratch_dir):
    inbox = spark.read.schema(schemas.INBOX).parquet(f"{sf_small}/intake_queue.parquet")
    regions = intake.regions_of(spark, sf_small)
    paths = [f"{scratch_dir}/{name}" for name in ("archive", "queue", "unlocated")]
    first = intake.run_tag_batch(spark, inbox, regions, *paths, batch_id="1")
    again = intake.run_tag_batch(spark, inbox, regions, *paths, batch_id="2")
    retried = intake.run_tag_batch(spark, inbox, regions, *paths, batch_id="1")
    assert first.rows_processed == retried.rows_processed > 0 and again.rows_processed == again.rows_appended == 0
    assert spark.read.parquet(f"{scratch_dir}/archive").count() == inbox.count()
