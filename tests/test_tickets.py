import json
from datetime import datetime

from cityvoice.plans.tables import read_table
from cityvoice.streaming import tickets

SNAPSHOT = "object_key string, fetched_at timestamp_ntz, payload string"


def _python_states(snapshots):
    """Newest (state, district, longitude) and number of snapshots of each ticket, found with the json module."""
    newest, seen = {}, {}
    for row in snapshots:
        try:
            payload = json.loads(row["payload"])
        except ValueError:
            continue
        features = payload.get("features") if isinstance(payload, dict) else None
        for place, feature in enumerate(features if isinstance(features, list) else []):
            facts = feature["properties"]
            key = (row["fetched_at"], row["object_key"], place)
            if (ticket := facts.get("ticket_id")) and isinstance(ticket, str):
                seen.setdefault(ticket, set()).add(row["object_key"])
                coordinates = (feature.get("geometry") or {}).get("coordinates") or [None]
                state = (key, facts.get("state"), facts.get("district"), coordinates[0])
                newest[ticket] = max(newest.get(ticket, state), state, key=lambda x: x[0])
    return {t: (*newest[t][1:], len(seen[t])) for t in newest}


def test_states_equal_a_plain_reading_of_the_feed(spark, sf_mid):
    snapshots = read_table(spark, sf_mid, "feed_snapshots")
    sightings = tickets.ticket_sightings(snapshots)
    got = tickets.current_tickets(sightings.union(sightings)).collect()
    assert {r["ticket_id"]: (r["state"], r["district"], r["longitude"], r["snapshots"]) for r in got} == _python_states(snapshots.collect())


def test_stream_restarts_and_sets_other_payloads_aside(spark, scratch_dir):
    # made-up snapshots
    def payload(*features):
        return json.dumps({"features": [{"properties": p, "geometry": None} for p in features]})

    def deliver(*rows):
        snapshots = [(k, datetime(2024, 1, 1 + int(k)), p) for k, p in rows]
        spark.createDataFrame(snapshots, SNAPSHOT).write.mode("append").parquet(f"{scratch_dir}/landed")
        arrived = spark.readStream.schema(SNAPSHOT).parquet(f"{scratch_dir}/landed")
        tickets.track_tickets(arrived, f"{scratch_dir}/seen", f"{scratch_dir}/rejected", f"{scratch_dir}/checkpoint")

    deliver(("2", payload({"ticket_id": "a", "state": "new"}, {"ticket_id": "a", "type": "{x, y}"}, {"ticket_id": 5})), ("3", "[1]"))
    deliver(("1", payload({"ticket_id": "a", "state": "old"}, {"ticket_id": "b", "state": "old"}, {"ticket_id": ""})), ("4", '{"features": [}'))
    deliver(("2", payload({"ticket_id": "a", "state": "new"}, {"ticket_id": "a", "type": "{x, y}"})))
    rows = tickets.current_tickets(spark.read.schema(tickets.SIGHTINGS).parquet(f"{scratch_dir}/seen")).collect()
    got = {r["ticket_id"]: (r["state"], r["categories"], r["first_seen"].day, r["last_seen"].day, r["snapshots"]) for r in rows}
    assert got == {"a": (None, ["x", "y"], 2, 3, 2), "b": ("old", None, 2, 2, 1)}
    assert spark.read.schema(SNAPSHOT).parquet(f"{scratch_dir}/rejected").count() == 2


def test_repeated_keys_and_texts_that_look_like_features(spark):
    # made-up snapshots
    repeated = '{"features":[{"x":1,"x":2,"properties":{"ticket_id":"a","state":"new","type":"{b}","n":{"c":1,"c":1}},"geometry":{"coordinates":[1.5,2]}}]}'
    number = '{"features":[{"x":1,"x":2,"properties":{"ticket_id":5}}]}'
    text = json.dumps({"features": json.dumps([{"properties": {"ticket_id": "b"}}])})
    rows = [(str(i), datetime(2024, 1, 1), p) for i, p in enumerate([repeated, number, text])]
    (row,) = tickets.ticket_sightings(spark.createDataFrame(rows, SNAPSHOT)).collect()
    assert (row["ticket_id"], row["state"], row["categories"], row["longitude"], row["latitude"]) == ("a", "new", ["b"], 1.5, 2.0)
