"""Streaming queries on small made-up inbox files, with stops, restarts and a redelivery."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from cityvoice import schemas
from cityvoice.operators import classify as clf
from cityvoice.operators import geo
from cityvoice.operators.submissions import enrich_submissions
from cityvoice.streaming import queue

SQUARE = '{"type": "Polygon", "coordinates": [[[0,0],[10,0],[10,10],[0,10],[0,0]]]}'


def _regions(spark):
    shapes = spark.createDataFrame(
        [(0, '{"SNAME": "แขวงS", "DNAME": "เขตD"}', SQUARE)], "feature_no long, properties string, geometry string"
    )
    return geo.load_regions(shapes)


def _inbox_rows(spark, ids, text="road"):
    t = dt.datetime(2024, 1, 1)
    rows = [(i, f"{text} {i}", t, "img", None, 5.0 if n % 3 else 50.0, 5.0, t) for n, i in enumerate(ids)]
    return spark.createDataFrame(rows, schemas.INBOX)


def _deliver(df, inbox):
    df.coalesce(1).write.mode("append").parquet(inbox)


def test_drain_takes_each_entry_once(spark, scratch_dir):
    inbox, archive, ckpt = (os.path.join(scratch_dir, n) for n in ("inbox", "archive", "ckpt"))
    _deliver(_inbox_rows(spark, ["a", "b"]), inbox)
    _deliver(_inbox_rows(spark, ["c"]), inbox)
    queue.drain_queue(spark, inbox, archive, ckpt)
    _deliver(_inbox_rows(spark, ["a"]), inbox)  # a redelivered entry is a new entry
    queue.drain_queue(spark, inbox, archive, ckpt)
    queue.drain_queue(spark, inbox, archive, ckpt)  # nothing new
    got = sorted(r[0] for r in spark.read.parquet(archive).select("ticket_id").collect())
    assert got == ["a", "a", "b", "c"]


@pytest.mark.parametrize("buckets", [None, 4])
def test_tag_classify_count_chain_is_idempotent(spark, scratch_dir, buckets):
    def d(name):
        return os.path.join(scratch_dir, name)

    regions = _regions(spark)
    labels = ["road", "tree"]

    def run_all():
        res = queue.tag_stream(
            queue.inbox_stream(spark, d("inbox"), max_files_per_trigger=1), regions, d("located"), d("unlocated"),
            d("tag_ckpt"), metrics=d("metrics"), buckets=buckets,
        )
        located = spark.readStream.schema(schemas.UNPREDICTED).parquet(d("located")).select(*schemas.UNPREDICTED.names)
        queue.classify_stream(
            located, clf.keyword_scorer(labels), labels, d("predictions"), d("store"), d("cls_ckpt"), buckets=buckets
        )
        queue.category_count_stream(spark, d("store"), d("counts"), d("cnt_ckpt"))
        return res

    first = _inbox_rows(spark, ["t1", "t2", "t3"])
    _deliver(first, d("inbox"))
    run_all()
    _deliver(_inbox_rows(spark, ["t4", "t5"], text="tree road"), d("inbox"))
    _deliver(first, d("inbox"))  # the first batch again
    res = run_all()
    run_all()

    located = spark.read.parquet(d("located"))
    assert sorted(r[0] for r in located.select("ticket_id").collect()) == ["t2", "t3", "t5"]
    unlocated = spark.read.parquet(d("unlocated"))
    assert sorted(r[0] for r in unlocated.select("ticket_id").collect()) == ["t1", "t4"]
    store = {r["ticket_id"]: r["categories"] for r in spark.read.parquet(d("store")).collect()}
    assert store == {"t2": ["road"], "t3": ["road"], "t5": ["road", "tree"]}
    counts = {(r["district"], r["category"]): r["occurrences"] for r in spark.read.parquet(d("counts")).collect()}
    assert counts == {("D", "road"): 3, ("D", "tree"): 1}
    metrics = spark.read.parquet(d("metrics")).agg(F.sum("rows_processed"), F.sum("rows_located")).first()
    assert tuple(metrics) == (8, 5)
    assert res.query is not None


def test_enriched_stream_equals_enriched_table(spark, scratch_dir):
    """Submissions give the same rows whether they arrive as a stream or lie in a table."""
    rows = [(f"key{i}", f"road {i}", "img", None, 50.0 if i % 4 == 0 else 5.0, 5.0, dt.datetime(2024, 1, 1)) for i in range(20)]
    schema = "submission_key string, complaint string, image string, image_after string, latitude double, longitude double, timestamp timestamp_ntz"
    table = spark.createDataFrame(rows, schema)
    table.write.parquet(f"{scratch_dir}/arrived")
    enrich = lambda df: enrich_submissions(df, _regions(spark), clf.keyword_scorer(["road", "tree"]), ["road", "tree"]).drop("received_at")
    stream = enrich(spark.readStream.schema(table.schema).parquet(f"{scratch_dir}/arrived"))
    writer = stream.writeStream.option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True)
    writer.format("parquet").start(f"{scratch_dir}/enriched").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.schema(stream.schema).parquet(f"{scratch_dir}/enriched").collect())
    assert got == sorted(tuple(r) for r in enrich(table).collect()) and len(got) == 15
