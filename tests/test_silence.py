from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from cityvoice import schemas
from cityvoice.streaming import silence

SNAPSHOT = "object_key string, fetched_at timestamp_ntz, payload string"


def _alerts(snapshots):
    """Alerts of (object_key, fetched_at, features) snapshots, from the whole list of sightings."""
    seen, now = {}, max(time for _, time, _ in snapshots)
    for key, time, features in snapshots:
        for place, (ticket, state) in enumerate(features):
            at = seen.setdefault(ticket, {})
            at[time] = max(at.get(time, (key, place, state)), (key, place, state), key=lambda s: s[:2])
    found = set()
    for ticket, at in seen.items():
        times = sorted(at)
        for time, again in zip(times, [*times[1:], None]):
            if at[time][2] != schemas.FINISHED_STATE and (again or now) - time > timedelta(days=30):
                found.add((ticket, time, at[time][2], again))
    return found


def test_alerts_after_each_delivery_in_any_order(spark, scratch_dir):
    # made-up snapshots
    draw, snapshots = random.Random(2), []
    for i in range(60):
        time = datetime(2024, 1, 1) + timedelta(days=draw.randrange(300), microseconds=draw.choice([0, 1]))
        features = [(f"t{draw.randrange(12)}", draw.choice(["new", None, schemas.FINISHED_STATE])) for _ in range(draw.randrange(4))]
        snapshots.append((f"k{i:02}", time, features))
    snapshots += [("z1", datetime(2024, 1, 1), [("edge", "new")]), ("z2", datetime(2024, 1, 31), [("edge", "new")])]
    draw.shuffle(snapshots)
    arrived = []
    for delivery in (snapshots[:30], snapshots[20:45], snapshots[40:]):
        rows = [(k, t, json.dumps({"features": [{"properties": {"ticket_id": i, "state": s}} for i, s in f]})) for k, t, f in delivery]
        rows.append(("bad", datetime(2030, 1, 1), "[1]"))  # no features, so it doesn't tell the time
        spark.createDataFrame(rows, SNAPSHOT).write.mode("append").parquet(f"{scratch_dir}/landed")
        arrived += delivery
        stream = spark.readStream.schema(SNAPSHOT).parquet(f"{scratch_dir}/landed")
        silence.watch_silence(stream, f"{scratch_dir}/facts", f"{scratch_dir}/checkpoint")
        got = [tuple(r) for r in silence.silent_tickets(spark, f"{scratch_dir}/facts").collect()]
        assert set(got) == _alerts(arrived) and len(got) == len(set(got)) > 5


def test_late_sightings_join_stretches():
    stretches = []
    for time in (0, 100, 50, 1000):
        stretches = silence.add_sighting(stretches, [time, f"k{time}", 0, None], 50)
    assert stretches == [[0, 100, "k100", 0, None], [1000, 1000, "k1000", 0, None]]
