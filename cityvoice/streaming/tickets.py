"""Current state of every ticket in the public feed, kept while snapshots arrive.

Each batch of snapshots adds its sightings, one row per ticket and snapshot, to
a table; the newest sighting of a ticket is its state. Snapshots may arrive in
any order and more than once: the result depends only on which ones arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityvoice.functions.parsing import parse_label_set, parse_wall_clock
from cityvoice.sources.feed import feature_texts, is_json_object

STATE = ("state", "district", "categories", "last_activity", "longitude", "latitude")
SIGHTINGS = (
    "ticket_id string, object_key string, fetched_at timestamp_ntz, place int, state string, district string, "
    "categories array<string>, last_activity timestamp_ntz, longitude double, latitude double"
)


def has_features(payload: Column) -> Column:
    """Is the payload a valid JSON object with an array of features?"""
    return is_json_object(payload) & feature_texts(payload).isNotNull()


def parse_feature(text: Column) -> Column:
    """A feature as a variant. If a key is repeated, which a variant can't hold, only the members used here are taken."""
    wanted = {"properties": ("ticket_id", "state", "district", "type", "last_activity"), "geometry": ("coordinates",)}
    listed = F.concat(F.lit("["), text, F.lit("]"))  # of a list's members the path gives the JSON text, quotes included

    def rebuilt(group: str) -> Column:
        members = [
            F.concat(F.lit(f'"{name}":'), F.coalesce(F.get_json_object(listed, f"$[*].{group}.{name}"), F.lit("null")))
            for name in wanted[group]
        ]
        return F.concat(F.lit(f'"{group}":{{'), F.concat_ws(",", *members), F.lit("}"))

    return F.coalesce(F.try_parse_json(text), F.try_parse_json(F.concat(F.lit("{"), F.concat_ws(",", *map(rebuilt, wanted)), F.lit("}"))))


def ticket_features(snapshots: DataFrame) -> DataFrame:
    """One row per feature with a ticket, from snapshots (object_key, fetched_at, payload).

    Features without a non-empty text as ticket_id are left out; other missing
    or unreadable values are NULL.
    """
    rows = snapshots.where(has_features(F.col("payload"))).select(
        "object_key", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), F.posexplode(feature_texts(F.col("payload"))).alias("place", "text")
    )

    def value(path: str, kind: str = "string") -> Column:
        return F.try_variant_get("feature", f"$.{path}", kind)

    return (
        rows.withColumn("feature", parse_feature(F.col("text")))
        .where(F.schema_of_variant(value("properties.ticket_id", "variant")) == "STRING")
        .select(
            value("properties.ticket_id").alias("ticket_id"),
            "object_key",
            "fetched_at",
            "place",
            value("properties.state").alias("state"),
            value("properties.district").alias("district"),
            parse_label_set(value("properties.type")).alias("categories"),
            parse_wall_clock(value("properties.last_activity")).alias("last_activity"),
            value("geometry.coordinates[0]", "double").alias("longitude"),
            value("geometry.coordinates[1]", "double").alias("latitude"),
        )
        .where("ticket_id != ''")
    )


def ticket_sightings(snapshots: DataFrame) -> DataFrame:
    """One row per ticket and snapshot, from the ticket's last feature in it."""
    last = F.max(F.struct("fetched_at", "place", *STATE)).alias("last")
    return ticket_features(snapshots).groupBy("ticket_id", "object_key").agg(last).select("ticket_id", "object_key", "last.*")


def track_tickets(snapshots: DataFrame, sightings: str, rejected: str, checkpoint: str) -> None:
    """Take the snapshots that a stream has ready, and stop.

    Every batch writes a folder of its own, so that a batch repeated after a
    failure replaces what it wrote before. Snapshots without a list of features
    go to ``rejected``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        ticket_sightings(batch).write.mode("overwrite").parquet(f"{sightings}/batch={batch_id}")
        batch.where(~has_features(F.col("payload"))).write.mode("overwrite").parquet(f"{rejected}/batch={batch_id}")

    query = snapshots.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def current_tickets(sightings: DataFrame) -> DataFrame:
    """One row per ticket: its newest state, when it was first and last seen, and in how many snapshots."""
    once = sightings.groupBy("ticket_id", "object_key").agg(F.max(F.struct("fetched_at", "place", *STATE)).alias("seen"))
    newest = F.max(F.struct("seen.fetched_at", "object_key", "seen.place", *(f"seen.{c}" for c in STATE)))
    return once.groupBy("ticket_id").agg(
        newest.alias("newest"), F.min("seen.fetched_at").alias("first_seen"), F.count(F.lit(1)).alias("snapshots")
    ).select(
        "ticket_id", *(f"newest.{c}" for c in STATE), "first_seen", F.col("newest.fetched_at").alias("last_seen"), "snapshots"
    )
