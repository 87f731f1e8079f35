"""Jobs without SQL statements equal plain-Python models: decoders, dead letters, platoons, quantiles, messages."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone

import pytest
from citystream.sources import topics
from citystream.sources.tables import read_table

TEXT, NUMBER, INTEGER = "text", "number", "integer"
WIRE = {
    "city.bus_gps": {"bus_id": TEXT, "route_id": TEXT, "lat": NUMBER, "lon": NUMBER, "speed_kmh": NUMBER,
                     "occupancy_pct": NUMBER},
    "city.traffic_signals": {"junction_id": TEXT, "zone": TEXT, "avg_wait_sec": NUMBER, "vehicle_count": INTEGER,
                             "signal_phase": TEXT},
    "city.air_quality": {"sensor_id": TEXT, "zone": TEXT, "pm25": NUMBER, "pm10": NUMBER, "no2": NUMBER,
                         "aqi": NUMBER},
    "city.smart_meters": {"meter_id": TEXT, "ward_id": TEXT, "kwh_reading": NUMBER, "power_factor": NUMBER,
                          "voltage": NUMBER},
}
DECODERS = {"city.bus_gps": topics.decode_bus, "city.traffic_signals": topics.decode_traffic,
            "city.air_quality": topics.decode_air, "city.smart_meters": topics.decode_meters}


def _obj(value: bytes):
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _typed(v, kind):
    if v is None:
        return True
    if kind == TEXT:
        return isinstance(v, str)
    if kind == INTEGER:
        return isinstance(v, int) and not isinstance(v, bool)
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _time(text, with_offset):
    if not isinstance(text, str):
        return None
    try:
        t = datetime.fromisoformat(text)
    except ValueError:
        return None
    if with_offset:
        if t.tzinfo is None:
            return None
    else:
        if t.tzinfo is not None or "T" not in text:
            return None
        t = t.replace(tzinfo=timezone.utc)
    return int(t.timestamp() * 1_000_000)


def _model(record, topic):
    obj = _obj(record.value)
    fields = WIRE[topic]
    time_field = "event_time" if topic == "city.smart_meters" else "timestamp"
    if obj is None or not all(_typed(obj.get(f), k) for f, k in fields.items()):
        return (record.partition, record.offset, True, *([None] * len(fields)), None)
    values = [float(obj[f]) if k == NUMBER and obj.get(f) is not None else obj.get(f) for f, k in fields.items()]
    return (record.partition, record.offset, False, *values, _time(obj.get(time_field), topic != "city.smart_meters"))


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, datetime):
        return int(v.replace(tzinfo=timezone.utc).timestamp() * 1_000_000)
    return v


@pytest.mark.parametrize("folder", ["small", "odd", "medium"])
@pytest.mark.parametrize("topic", sorted(WIRE))
def test_decoders_equal_model(spark, request, folder, topic):
    records = read_table(spark, request.getfixturevalue(folder), "topic_messages")
    decoded = DECODERS[topic](records)
    cols = ["partition", "offset", "malformed", *WIRE[topic], "event_time"]
    got = sorted(tuple(_norm(r[c]) for c in cols) for r in decoded.collect())
    want = sorted(_model(r, topic) for r in records.filter(records.topic == topic).collect())
    assert got == want


def _reason(topic, value):
    obj = _obj(value)
    if topic.endswith("air_quality"):
        if obj is None or not _typed(obj.get("aqi"), NUMBER):
            return "malformed_record", obj
        if obj.get("aqi") is None:
            return "null_value", obj
        if not 0 <= obj["aqi"] <= 500:
            return "out_of_range_aqi", obj
    if topic.endswith("bus_gps"):
        if obj is None or not _typed(obj.get("lat"), NUMBER) or not _typed(obj.get("lon"), NUMBER):
            return "malformed_record", obj
        if obj.get("lat") is None or obj.get("lon") is None:
            return "null_value", obj
        if not (12.80 <= obj["lat"] <= 13.15 and 77.45 <= obj["lon"] <= 77.80):
            return "invalid_gps", obj
    return None, obj


def test_platoons_equal_union_find_model(spark, medium):
    from citystream.functions.time import floor_time
    from citystream.operators import transit
    gps = spark.read.parquet(f"{medium}/bus_gps.parquet")
    pairs = transit.bunching_pairs(gps, max_age_seconds=300)
    edges = pairs.select("route_id", floor_time("event_time", 900).alias("w"), "bus_id", "peer_bus_id").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for e in edges:
        a, b = find((e.route_id, e.w, e.bus_id)), find((e.route_id, e.w, e.peer_bus_id))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node[2])
    want = sorted((k[0], k[1], tuple(sorted(v, key=lambda m: m.encode()))) for k, v in groups.items())
    got = sorted((r.route_id, r.window_start, tuple(r.members)) for r in transit.bunching_platoons(pairs).collect())
    assert got == want
    assert all(r.platoon_id == r.members[0] and r.buses == len(r.members) >= 2
               for r in transit.bunching_platoons(pairs).collect())


def test_wait_quantiles_within_rank_bound(spark, medium):
    from citystream.functions.time import hour_start
    from citystream.operators import traffic
    rows = spark.read.parquet(f"{medium}/traffic_signals.parquet")
    got = traffic.wait_quantiles(rows).collect()
    groups = {}
    for r in rows.filter("zone is not null and avg_wait_sec is not null and not isnan(avg_wait_sec)").select(
            "zone", hour_start("event_time").alias("h"), "avg_wait_sec").collect():
        groups.setdefault((r.zone, r.h), []).append(r.avg_wait_sec)
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.zone, r.hour_start)])
        assert r.readings == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            lo, hi = values.index(v) + 1, len(values) - values[::-1].index(v)
            tol = max(1, 0.01 * len(values))
            assert lo - tol <= target <= hi + tol


def test_incident_messages_round_trip(spark, small):
    from citystream.plans import incidents
    feed = incidents.incident_feed(spark, small).collect()
    messages = incidents.incident_messages(spark, small).collect()
    assert all(m.key is None for m in messages)
    decoded = sorted((v["incidentType"], v["location"] or "", v["message"], v["timestamp"])
                     for v in (json.loads(m.value) for m in messages))
    expected = sorted((f.incident_type, f.location or "", f.message,
                       int(f.event_time.replace(tzinfo=timezone.utc).timestamp() * 1000)) for f in feed)
    assert decoded == expected


def test_cases_end_after_more_than_half_an_hour_of_quiet(spark):
    from datetime import datetime, timedelta, timezone

    from citystream.operators.incidents import incident_cases
    start = datetime(2026, 3, 2, 23, 0, tzinfo=timezone.utc)
    # Made-up incidents: place and minutes after the start; the second 30 repeats.
    said = [("A", 0), ("A", 30), ("A", 30), ("A", 60.1), (None, 5), ("B", 0), ("B", 31), ("", 5)]
    feed = spark.createDataFrame([("GRIDLOCK", p, start + timedelta(minutes=m)) for p, m in said],
                                 "incident_type string, location string, event_time timestamp")
    for split in (600, 86_400):
        cases = incident_cases(feed, split_seconds=split).collect()
        assert sorted((str(c.location), c.incidents, (c.last_incident - c.opened).seconds, c.ongoing) for c in cases) == [
            ("", 1, 0, False), ("A", 1, 0, True), ("A", 3, 1800, False), ("B", 1, 0, False), ("B", 1, 0, True),
            ("None", 1, 0, False)]
