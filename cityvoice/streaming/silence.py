"""Alerts for unfinished tickets that stop appearing in the public feed.

The stream keeps the stretches of time in which a ticket was seen without a
longer break, with its state at the end of each. That is all it takes: whatever
arrives late falls into a stretch, extends one or joins two. So snapshots may
arrive in any order and more than once, and a ticket's memory stays small.

Each batch writes what it now knows of the tickets that it touched. The alerts
are read from the newest of these rows, at any time, also while the stream runs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityvoice import schemas
from cityvoice.streaming.tickets import has_features, ticket_features
from cityvoice.workers import ship_package

DAYS = 30
SILENCE = "ticket_id string, silent_since timestamp_ntz, state string, seen_again timestamp_ntz, batch long"

# Stands for the feed itself: it is seen whenever a snapshot arrives, which tells the time.
FEED = ""


def add_sighting(stretches: list[list], sighting: list, longest: int) -> list[list]:
    """``stretches`` (start, end, object_key, place, state) with one more (time, object_key, place, state).

    Stretches lie more than ``longest`` apart; the key, place and state are those of their last sighting.
    """
    time, *seen = sighting
    joined, others = [time, time, *seen], []
    for stretch in stretches:
        if stretch[0] - longest <= time <= stretch[1] + longest:
            newest = max(joined, stretch, key=lambda s: (s[1], s[2], s[3]))
            joined = [min(joined[0], stretch[0]), *newest[1:]]
        else:
            others.append(stretch)
    return sorted([*others, joined])


def _follow(days: int):
    """What is known of one ticket after some more sightings: the end of each stretch, and when it was seen again."""
    longest = days * 86_400_000_000

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        stretches = json.loads(state.get[0]) if state.exists else []
        for batch in batches:
            times = batch["fetched_at"].astype("datetime64[us]").astype("int64")
            states = batch["state"].where(batch["state"].notna(), None)
            for sighting in zip(times.tolist(), batch["object_key"], batch["place"].tolist(), states):
                stretches = add_sighting(stretches, list(sighting), longest)
        state.update((json.dumps(stretches, ensure_ascii=False),))
        again = [s[0] for s in stretches[1:]] + [None]
        yield pd.DataFrame({
            "ticket_id": key[0],
            "silent_since": pd.to_datetime([s[1] for s in stretches], unit="us"),
            "state": [s[4] for s in stretches],
            "seen_again": pd.to_datetime(pd.array(again, "Int64"), unit="us"),
        })

    return follow


def watch_silence(snapshots: DataFrame, facts: str, checkpoint: str, days: int = DAYS) -> None:
    """Take the snapshots (object_key, fetched_at, payload) that a stream has ready, and stop.

    Every batch writes a folder of its own under ``facts``, so that a batch
    repeated after a failure replaces what it wrote before.
    """
    ship_package(snapshots.sparkSession)
    columns = ("ticket_id", "object_key", "fetched_at", "place", "state")
    arrivals = snapshots.where(has_features(F.col("payload"))).select(
        F.lit(FEED).alias("ticket_id"), "object_key", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), F.lit(0).alias("place"), F.lit(None).cast("string").alias("state")
    )
    output = T.StructType([f for f in T._parse_datatype_string(SILENCE).fields if f.name != "batch"])
    known = (
        ticket_features(snapshots)
        .select(*columns)
        .union(arrivals)
        .groupBy("ticket_id")
        .applyInPandasWithState(_follow(days), output, "stretches string", "update", "NoTimeout")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{facts}/batch={batch_id}")

    query = known.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def silent_tickets(spark: SparkSession, facts: str, days: int = DAYS) -> DataFrame:
    """ticket_id, silent_since, state and seen_again of every alert, as of the newest snapshot.

    A ticket falls silent when it was not finished and is missing for more than ``days``.
    """
    rows = spark.read.schema(SILENCE).parquet(facts)
    newest = rows.groupBy("ticket_id").agg(F.max("batch").alias("batch"))
    current = rows.join(newest, ["ticket_id", "batch"], "left_semi")
    now = F.lit(current.where(F.col("ticket_id") == FEED).agg(F.max("silent_since").cast("string")).first()[0]).cast("timestamp_ntz")
    missing = F.col("seen_again").isNotNull() | (now > F.col("silent_since") + F.expr(f"INTERVAL {int(days)} DAYS"))
    unfinished = ~F.col("state").eqNullSafe(schemas.FINISHED_STATE)
    return current.where((F.col("ticket_id") != FEED) & unfinished & missing).select("ticket_id", "silent_since", "state", "seen_again")
