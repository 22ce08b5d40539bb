from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from cityvoice.sources import counted_store

SCHEMA = "ticket_id string, timestamp timestamp_ntz, district string, categories array<string>"


def _counts(df):
    return {(r[0], r[1]): r[2] for r in df.collect() if r[2]}


def test_counts_equal_a_recount_after_each_load(spark, scratch_dir):
    draw, held = random.Random(6), {}
    for load in range(4):
        rows = [(f"t{draw.randrange(40)}", datetime(2024, 1, 1) + timedelta(seconds=i * 7919 % 1000 + load), draw.choice("xyz"), draw.choices("abc", k=draw.randint(1, 3))) for i in range(30)]
        changed = {}
        for ticket, time, *rest in rows:
            if ticket not in held or time > held[ticket][0]:
                held[ticket] = changed[ticket] = (time, *rest)
        batch = spark.createDataFrame(rows, SCHEMA)
        assert counted_store.load_and_count(batch, scratch_dir) == len(changed)
        assert counted_store.load_and_count(batch, scratch_dir) == 0
        want = Counter((district, c) for _, district, categories in held.values() for c in categories)
        assert _counts(counted_store.read_counts(spark, scratch_dir)) == want


def test_a_broken_load_counts_for_nothing(spark, scratch_dir):
    rows = [("a", datetime(2024, 1, 1), "x", ["p", "p"])]
    later = [("a", datetime(2024, 1, 2), "y", ["q"])]
    counted_store.load_and_count(spark.createDataFrame(rows, SCHEMA), scratch_dir)
    # what a load leaves that stopped while it wrote its rows
    broken = spark.createDataFrame(later, SCHEMA)
    broken.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch_dir}/rows/load=1")
    assert counted_store.finished_loads(spark, scratch_dir) == 1
    assert counted_store.load_and_count(broken, scratch_dir) == 1
    assert _counts(counted_store.read_counts(spark, scratch_dir)) == {("y", "q"): 1}
    assert _counts(counted_store.read_counts(spark, scratch_dir, 0)) == {("x", "p"): 2}
