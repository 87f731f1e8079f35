"""Streaming jobs equal their batch counterparts, and resume from checkpoints without loss or repeats.

The stored-record tests replay the broker-record table of a folder through
each job; the restart tests write small made-up broker records into a
fresh folder in two steps and run the job once per step on one checkpoint.
"""

from __future__ import annotations

import json
import math
import os
import tempfile
import threading
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from citystream.operators import air
from citystream.plans import streams
from citystream.sources import schemas, topics
from citystream.sources.tables import read_table
from citystream.streaming import jobs
from citystream.streaming.io import AVAILABLE_NOW, BatchReports, RecordSink, RecordSource, read_archive, read_latest, \
    read_published, records_stream, run_to_end

from sql_results import spark_rows


def _multiset(df, cols=None):
    return spark_rows(df, cols or df.columns)


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_aqi_stream_equals_batch(spark, folder):
    got = streams.aqi_emergency_stream(spark, folder)
    decoded = topics.decode_air(read_table(spark, folder, "topic_messages"))
    want = air.aqi_emergencies(decoded.filter(~F.col("malformed")))
    assert _multiset(got) == _multiset(want)


def test_detectors_decode_each_field_on_its_own(spark):
    work = tempfile.mkdtemp(prefix="field-decoding-")
    source = RecordSource(path=os.path.join(work, "in", "*"))
    sink = RecordSink(path=os.path.join(work, "topics"))
    ts = BASE_TIME.isoformat()
    # Made-up records: wrong types in fields the detectors do not need, and in the wait itself.
    rows = [
        _record("city.air_quality", 0, 0, {"sensor_id": "S1", "zone": "Z", "aqi": 350, "pm25": "n/a",
                                           "timestamp": ts}),
        _record("city.air_quality", 0, 1, {"sensor_id": "S2", "zone": "Z", "aqi": "350", "timestamp": ts}),
        _traffic(2, "J1", 190.0, 0), _traffic(3, "J1", 200.0, 1),
        _record("city.traffic_signals", 0, 4, {"junction_id": "J1", "zone": "Z", "avg_wait_sec": "slow",
                                               "vehicle_count": 1.5, "timestamp": ts}),
        _traffic(5, "J1", 210.0, 2), _traffic(6, "J1", 220.0, 3), _traffic(7, "J1", 230.0, 4),
        _record("city.bus_gps", 0, 8, {"bus_id": "A", "route_id": "R", "lat": 12.95, "lon": 77.6,
                                       "speed_kmh": "fast", "timestamp": ts}),
        _record("city.bus_gps", 0, 9, {"bus_id": "B", "route_id": "R", "lat": 12.95, "lon": 77.6,
                                       "timestamp": ts}),
        _record("city.bus_gps", 0, 10, {"bus_id": "C", "route_id": "R", "lat": "12.95", "lon": 77.6,
                                        "timestamp": ts}),
    ]
    _write_records(spark, os.path.join(work, "in"), "a", rows)
    run_to_end(*jobs.start_incident_streams(spark, source, sink, os.path.join(work, "cp"), trigger=AVAILABLE_NOW))
    got = sorted(json.loads(r.value)["message"] for r in read_published(spark, sink, "city.incidents").collect())
    assert got == ["Bus A and Bus B are within 0.00 metres.", "Gridlock detected at Junction J1",
                   "Hazardous AQI detected at Sensor S1 (AQI = 350)"]


def _gridlock_brute(rows):
    out, counts = [], {}
    for r in sorted(rows, key=lambda r: (r["partition"], r["offset"])):
        j = r["junction_id"]
        w = r["avg_wait_sec"]
        if w is not None and not math.isnan(w) and w > 180:
            counts[j] = counts.get(j, 0) + 1
            if counts[j] == 3:
                out.append((r["partition"], r["offset"]))
                counts[j] = 0
        else:
            counts[j] = 0
    return sorted(out)


def test_gridlock_stream_equals_sequential_model(spark, folder):
    got = streams.gridlock_stream(spark, folder)
    decoded = topics.decode_traffic(read_table(spark, folder, "topic_messages")).filter("junction_id is not null")
    want = _gridlock_brute([r.asDict() for r in decoded.collect()])
    assert sorted((r.partition, r.offset) for r in got.collect()) == want
    assert all(r.message.startswith("Gridlock detected at Junction ") for r in got.collect())


def _haversine(lat1, lon1, lat2, lon2):
    dlat, dlon = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dlat / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(dlon / 2) ** 2
    return 6_371_000.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def _bunching_brute(rows, key):
    out, stored = [], {}
    for r in sorted(rows, key=key):
        last = stored.setdefault(r["route_id"], {})
        for peer, (lat, lon) in last.items():
            if peer != r["bus_id"]:
                d = _haversine(lat, lon, r["lat"], r["lon"])
                if d <= 200:
                    out.append((key(r), peer, round(d, 6)))
        last[r["bus_id"]] = (r["lat"], r["lon"])
    return sorted(out)


def _arrival(r):
    return (r["partition"], r["offset"])


def test_bunching_stream_equals_sequential_model(spark, folder):
    got = streams.bunching_stream(spark, folder)
    decoded = topics.decode_bus(read_table(spark, folder, "topic_messages")).filter(
        "bus_id is not null and route_id is not null and lat is not null and lon is not null")
    want = _bunching_brute([r.asDict() for r in decoded.collect()], _arrival)
    have = sorted(((r.partition, r.offset), r.peer_bus_id, round(r.distance_m, 6)) for r in got.collect())
    assert have == want


def test_health_advisory_stream_equals_batch(spark, folder):
    got = streams.health_advisory_stream(spark, folder)
    want = air.health_advisory(read_table(spark, folder, "zone_aqi"), read_table(spark, folder, "zone_profile"))
    assert _multiset(got) == _multiset(want.select(*got.columns))


def test_air_feed_monitor_totals(spark, folder):
    got = streams.air_feed_monitor_stream(spark, folder).collect()
    assert len(got) == 1
    records = read_table(spark, folder, "topic_messages").filter("topic = 'city.air_quality'").collect()
    missing = malformed = 0
    for r in records:
        text = bytes(r.value).decode("utf-8")
        try:
            obj = json.loads(text)
        except ValueError:
            malformed += 1
            continue
        if not isinstance(obj, dict):
            malformed += 1
        elif obj.get("aqi") is None:
            missing += 1
        elif isinstance(obj["aqi"], (str, bool, dict, list)):
            malformed += 1
    row = got[0]
    assert (row.records, row.missing_aqi, row.malformed) == (len(records), missing, malformed)


def test_traffic_feeds(spark, folder):
    got = streams.traffic_priority_feeds(spark, folder)
    records = read_table(spark, folder, "topic_messages").filter("topic = 'city.traffic_signals'")
    analytic = got.filter("feed = 'analytic'")
    assert analytic.count() == records.count()
    assert analytic.select("partition", "offset").distinct().count() == records.count()
    decoded = topics.decode_traffic(records)
    urgent_want = decoded.filter((F.col("avg_wait_sec") > 180) & ~F.isnan("avg_wait_sec")).count()
    assert got.filter("feed = 'urgent'").count() == urgent_want


def test_urgent_feed_needs_no_text_in_other_fields(spark):
    # Made-up records: junction ids of other types beside a numeric wait.
    rows = [_record("city.traffic_signals", 0, i, {"junction_id": j, "zone": "Z", "avg_wait_sec": w})
            for i, (j, w) in enumerate([(12, 200.5), (None, 181), ("J", "200"), ("J", 180)])]
    urgent, analytic = jobs.traffic_feeds(spark.createDataFrame(rows, schemas.TOPIC_MESSAGES))
    assert {r.offset: r.message for r in urgent.collect()} == {
        0: "[HIGH] junction=12 wait=200.5s -> re-time", 1: "[HIGH] junction=null wait=181.0s -> re-time"}
    assert analytic.count() == 4


def test_enrich_routes_stream_values(spark, small):
    got = streams.enrich_routes_stream(spark, small).collect()
    records = read_table(spark, small, "topic_messages").filter("topic = 'city.bus_gps'").collect()
    objects = {}
    for r in records:
        try:
            obj = json.loads(bytes(r.value).decode("utf-8"))
        except ValueError:
            continue
        if isinstance(obj, dict):
            objects[(r.partition, r.offset)] = obj
    assert {(r.partition, r.offset) for r in got} == set(objects)
    latest = {r.route_id for r in read_table(spark, small, "route_schedule").collect()}
    for r in got:
        value = json.loads(r.value)
        src = objects[(r.partition, r.offset)]
        for k, v in src.items():
            if k not in ("route_name", "terminal", "scheduled_arrival_time"):
                assert value[k] == v
        assert r.key == src.get("route_id")
        assert "scheduled_arrival_time" in value
        if src.get("route_id") not in latest:
            assert value["route_name"] == "UNKNOWN" and value["scheduled_arrival_time"] is None


def test_incident_stream_is_union(spark, small):
    got = streams.incident_stream(spark, small)
    parts = [streams.aqi_emergency_stream(spark, small).count(), streams.gridlock_stream(spark, small).count(),
             streams.bunching_stream(spark, small).count()]
    assert got.count() == sum(parts)
    assert all(r.key is None for r in got.collect())
    keys = {tuple(sorted(json.loads(r.value))) for r in got.collect()}
    assert keys <= {("incidentType", "location", "message", "timestamp")}


# --------------------------------------------------------------------------- restarts

BASE_TIME = datetime(2026, 3, 2, 8, 0, tzinfo=timezone.utc)


def _record(topic, partition, offset, payload, minutes=0.0):
    ts = BASE_TIME + timedelta(minutes=minutes)
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return (None, text.encode(), topic, partition, offset, ts, 0)


def _write_records(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.TOPIC_MESSAGES).coalesce(1).write.parquet(os.path.join(folder, name))


def _traffic(offset, junction, wait, minutes):
    # Made-up traffic readings for the test.
    return _record("city.traffic_signals", 0, offset, {
        "junction_id": junction, "zone": "Z-AMBER", "avg_wait_sec": wait, "vehicle_count": 5,
        "signal_phase": "RED", "timestamp": (BASE_TIME + timedelta(minutes=minutes)).isoformat()}, minutes)


def test_gridlock_counter_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="gridlock-restart-")
    source = RecordSource(path=os.path.join(work, "in", "*"))
    sink = RecordSink(path=os.path.join(work, "topics"))
    cp, arch = os.path.join(work, "cp"), os.path.join(work, "archive")
    _write_records(spark, os.path.join(work, "in"), "a", [_traffic(0, "J1", 190.0, 0), _traffic(1, "J1", 200.0, 1),
                                                          _traffic(2, "J2", 250.0, 1)])
    run_to_end(jobs.start_gridlock_stream(spark, source, sink, cp, archive_path=arch, trigger=AVAILABLE_NOW))
    assert read_archive(spark, arch, streams.INCIDENT_ROWS).count() == 0
    _write_records(spark, os.path.join(work, "in"), "b", [_traffic(3, "J1", 210.0, 2), _traffic(4, "J2", 180.0, 2),
                                                          _traffic(5, "J2", 181.0, 3)])
    run_to_end(jobs.start_gridlock_stream(spark, source, sink, cp, archive_path=arch, trigger=AVAILABLE_NOW))
    fired = read_archive(spark, arch, streams.INCIDENT_ROWS).collect()
    assert [(r.offset, r.message) for r in fired] == [(3, "Gridlock detected at Junction J1")]
    published = read_published(spark, sink, "city.incidents").collect()
    assert len(published) == 1 and json.loads(published[0].value)["incidentType"] == "TRAFFIC_GRIDLOCK"


def _bus(offset, bus, route, lat, lon, minutes):
    # Made-up bus positions for the test.
    return _record("city.bus_gps", 0, offset, {
        "bus_id": bus, "route_id": route, "lat": lat, "lon": lon, "speed_kmh": 10.0, "occupancy_pct": 50.0,
        "timestamp": (BASE_TIME + timedelta(minutes=minutes)).isoformat()}, minutes)


def test_bunching_positions_survive_restart(spark):
    work = tempfile.mkdtemp(prefix="bunching-restart-")
    source = RecordSource(path=os.path.join(work, "in", "*"))
    sink = RecordSink(path=os.path.join(work, "topics"))
    cp, arch = os.path.join(work, "cp"), os.path.join(work, "archive")
    _write_records(spark, os.path.join(work, "in"), "a", [
        _bus(0, "A", "R1", 12.95, 77.60, 0), _bus(1, "B", "R1", 12.95, 77.60, 1),
        _record("city.bus_gps", 0, 2, "{broken", 1)])
    run_to_end(jobs.start_bunching_stream(spark, source, sink, cp, archive_path=arch, trigger=AVAILABLE_NOW))
    first = read_archive(spark, arch, streams.BUNCHING_ROWS).collect()
    assert [(r.offset, r.peer_bus_id) for r in first] == [(1, "A")]
    _write_records(spark, os.path.join(work, "in"), "b", [_bus(3, "C", "R1", 12.9501, 77.60, 2000)])
    run_to_end(jobs.start_bunching_stream(spark, source, sink, cp, archive_path=arch, trigger=AVAILABLE_NOW))
    rows = read_archive(spark, arch, streams.BUNCHING_ROWS).collect()
    assert sorted((r.offset, r.peer_bus_id) for r in rows) == [(1, "A"), (3, "A"), (3, "B")]
    msg = [r.message for r in rows if r.offset == 3 and r.peer_bus_id == "A"][0]
    assert msg == "Bus A and Bus C are within 11.12 metres."


def _air(offset, sensor, aqi, minutes):
    # Made-up air-quality readings for the test.
    return _record("city.air_quality", 0, offset, {
        "sensor_id": sensor, "zone": "Z-BIRCH", "pm25": 1.0, "pm10": 2.0, "no2": 3.0, "aqi": aqi,
        "timestamp": (BASE_TIME + timedelta(minutes=minutes)).isoformat()}, minutes)


def test_dead_letters_and_monitor_resume(spark):
    work = tempfile.mkdtemp(prefix="dlq-restart-")
    source = RecordSource(path=os.path.join(work, "in", "*"))
    sink = RecordSink(path=os.path.join(work, "topics"))
    _write_records(spark, os.path.join(work, "in"), "a", [
        _air(0, "S1", 501, 0), _air(1, "S2", 0, 0), _air(2, "S3", None, 0),
        _record("city.air_quality", 0, 3, '{"sensor_id": "S4", "aqi": "high"}')])

    def dlq():
        return jobs.start_dead_letter_stream(spark, source, sink, os.path.join(work, "cp"),
                                             archive_path=os.path.join(work, "archive"), trigger=AVAILABLE_NOW)

    def mon():
        return jobs.start_air_feed_monitor(spark, source, os.path.join(work, "report"),
                                           os.path.join(work, "cp-mon"), trigger=AVAILABLE_NOW)
    run_to_end(dlq(), mon())
    _write_records(spark, os.path.join(work, "in"), "b", [_air(4, "S5", 300.5, 1), _air(5, "S6", -1, 1)])
    run_to_end(dlq(), mon())
    rows = read_archive(spark, os.path.join(work, "archive"), streams.DEAD_LETTER_ROWS).collect()
    assert sorted((r.offset, r.error_reason) for r in rows) == [
        (0, "out_of_range_aqi"), (2, "null_value"), (3, "malformed_record"), (5, "out_of_range_aqi")]
    malformed = [json.loads(r.payload) for r in rows if r.offset == 3][0]
    assert malformed == {"source_topic": "city.air_quality", "error_reason": "malformed_record",
                         "raw": '{"sensor_id": "S4", "aqi": "high"}'}
    report = read_archive(spark, os.path.join(work, "report"), streams.MONITOR_ROWS)
    last = report.orderBy(F.desc("batch_id")).first()
    assert (last.records, last.missing_aqi, last.malformed) == (6, 1, 1)


def _meter(offset, ward, kwh, when):
    # Made-up meter readings for the test.
    return _record("city.smart_meters", 0, offset, {
        "meter_id": "M1", "ward_id": ward, "kwh_reading": kwh, "power_factor": 0.5, "voltage": 230.0,
        "event_time": when})


def test_enrichment_and_feeds_resume_without_repeats(spark):
    work = tempfile.mkdtemp(prefix="feeds-restart-")
    source = RecordSource(path=os.path.join(work, "in", "*"))
    sink = RecordSink(path=os.path.join(work, "topics"))
    # A made-up schedule with one route.
    schedule = spark.createDataFrame([(2, "RT-1", "Name", "Terminal", "08:00:00")], schemas.ROUTE_SCHEDULE)

    def run():
        queries = [jobs.start_enrich_routes_stream(spark, source, schedule, sink, os.path.join(work, "cp-enrich"),
                                                   archive_path=os.path.join(work, "enriched"),
                                                   trigger=AVAILABLE_NOW)]
        queries += jobs.start_traffic_priority_feeds(spark, source, os.path.join(work, "urgent"),
                                                     os.path.join(work, "analytic"), os.path.join(work, "cp-feeds"),
                                                     trigger=AVAILABLE_NOW, analytic_rate_limit=1)
        run_to_end(*queries)

    _write_records(spark, os.path.join(work, "in"), "a", [_bus(0, "A", "RT-1", 12.9, 77.6, 0),
                                                          _traffic(1, "J1", 200.0, 0), _traffic(2, "J1", 20.0, 1)])
    run()
    _write_records(spark, os.path.join(work, "in"), "b", [_bus(3, "B", "RT-9", 12.9, 77.6, 2),
                                                          _traffic(4, "J2", 250.0, 2)])
    run()
    enriched = read_archive(spark, os.path.join(work, "enriched"), streams.ENRICHED_ROWS).collect()
    assert sorted(r.offset for r in enriched) == [0, 3]
    values = {r.offset: json.loads(r.value) for r in enriched}
    assert values[0]["route_name"] == "Name" and values[3]["route_name"] == "UNKNOWN"
    assert values[3]["scheduled_arrival_time"] is None and values[3]["bus_id"] == "B"
    assert sorted(r.key for r in read_published(spark, sink, "city.bus_gps_enriched").collect()) == ["RT-1", "RT-9"]
    urgent = read_archive(spark, os.path.join(work, "urgent"), streams.FEED_ROWS).collect()
    analytic = read_archive(spark, os.path.join(work, "analytic"), streams.FEED_ROWS).collect()
    assert sorted(r.offset for r in urgent) == [1, 4]
    assert sorted(r.offset for r in analytic) == [1, 2, 4]


def test_advisory_stream_resumes_from_json_lines(spark):
    work = tempfile.mkdtemp(prefix="advisory-restart-")
    folder = os.path.join(work, "readings")
    os.makedirs(folder)
    # Made-up zone readings as JSON lines, arriving in two files.
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('{"zone_id": "0701", "aqi": 35, "event_time": "2026-07-31T10:00:00"}\n'
                '{"zone_id": "x", "aqi": 99, "event_time": "2026-07-31T10:00:00"}\n')
    zones = spark.createDataFrame([(701, "Downtown", 120000, 18), (702, "Airport", 80000, None)],
                                  schemas.ZONE_PROFILE)
    out, cp = os.path.join(work, "out"), os.path.join(work, "cp")
    run_to_end(jobs.start_health_advisory_stream(spark, folder, zones, out, cp, trigger=AVAILABLE_NOW))
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write('{"zone_id": "702", "aqi": null, "event_time": "2026-07-31T10:01:00"}\n')
    run_to_end(jobs.start_health_advisory_stream(spark, folder, zones, out, cp, trigger=AVAILABLE_NOW))
    got = sorted((r.zone_id, r.AQI_Category) for r in spark.read.parquet(out).collect())
    assert got == [(701, "Good"), (702, "Hazardous")]


def test_one_detector_failing_leaves_the_others_running(spark):
    from citystream.streaming.io import await_each
    work = tempfile.mkdtemp(prefix="independent-")
    source = RecordSource(path=os.path.join(work, "in", "*"))
    _write_records(spark, os.path.join(work, "in"), "a", [_air(0, "S1", 400, 0), _traffic(1, "J1", 200.0, 0)])
    good = RecordSink(path=os.path.join(work, "topics"))
    # A sink path under a plain file cannot be written, so this detector fails.
    blocker = os.path.join(work, "not-a-folder")
    with open(blocker, "w") as f:
        f.write("x")
    failing = jobs.start_gridlock_stream(spark, source, RecordSink(path=os.path.join(blocker, "topics")),
                                         os.path.join(work, "cp-g"), archive_path=os.path.join(blocker, "a"),
                                         trigger=AVAILABLE_NOW)
    working = jobs.start_aqi_emergency_stream(spark, source, good, os.path.join(work, "cp-a"),
                                              trigger=AVAILABLE_NOW)
    errors = await_each(failing, working)
    assert len(errors) == 1
    assert [json.loads(r.value)["incidentType"] for r in read_published(spark, good, "city.incidents").collect()] \
        == ["AQI_EMERGENCY"]


def test_fan_out_stops_both_sinks_when_one_ends(spark):
    work = tempfile.mkdtemp(prefix="fan-out-")
    source = RecordSource(path=os.path.join(work, "in", "*"))
    _write_records(spark, os.path.join(work, "in"), "a", [_meter(0, "W-001", 1.0, "2026-03-02T10:00:00")])
    queries = jobs.start_ward_energy_stream(spark, source, RecordSink(path=os.path.join(work, "topics")),
                                            os.path.join(work, "parquet"), os.path.join(work, "cp"),
                                            trigger={"processingTime": "1 second"})
    threading.Timer(3.0, queries[0].stop).start()
    jobs.await_any_then_stop(spark, queries)
    assert not any(q.isActive for q in queries)


def _positions(spark, folder, name, rows):
    # Made-up positions of buses on one route: seq, bus, latitude and seconds after the start.
    spark.createDataFrame([(seq, bus, "R", lat, 77.6, None, None, BASE_TIME + timedelta(seconds=t))
                           for seq, bus, lat, t in rows], schemas.BUS_GPS).coalesce(1).write.parquet(os.path.join(folder, name))


def test_bunching_alerts_once_a_stretch_and_across_a_restart(spark):
    work = tempfile.mkdtemp(prefix="alerts-restart-")
    sink, archived = RecordSink(path=os.path.join(work, "topics")), os.path.join(work, "archive")

    def run():
        positions = spark.readStream.schema(schemas.BUS_GPS).parquet(os.path.join(work, "in", "*"))
        run_to_end(jobs.start_bunching_alert_stream(positions, sink, os.path.join(work, "cp"), archive_path=archived,
                                                    trigger=AVAILABLE_NOW))
        return sorted((r.seq, r.peer_bus_id, r.together_since.minute) for r in
                      read_archive(spark, archived, streams.ALERT_ROWS).collect())
    _positions(spark, os.path.join(work, "in"), "a", [(0, "A", 12.95, 0), (1, "B", 12.95, 60), (2, "A", 12.95, 240)])
    assert run() == []
    _positions(spark, os.path.join(work, "in"), "b", [(3, "B", 12.95, 360), (4, "A", 12.95, 400), (5, "B", 12.95, 500)])
    assert run() == [(4, "B", 1)]  # together since the report of B after a minute, and 340 seconds later still so
    _positions(spark, os.path.join(work, "in"), "c", [(6, "B", 12.99, 520), (7, "A", 12.99, 600), (8, "B", 12.99, 880),
                                                      (9, "A", 12.99, 901)])
    assert run() == [(4, "B", 1), (9, "B", 10)]
    messages = [json.loads(r.value) for r in read_published(spark, sink, "city.incidents").collect()]
    assert [m["location"] for m in messages] == ["R", "R"]


def test_stream_alerts_equal_comparisons_in_order(spark, medium):
    busy = read_table(spark, medium, "bus_gps").filter("route_id = 'LN-027' and lat is not null and lon is not null")
    rows = [(r.seq, r.bus_id, r.lat, r.lon, r.event_time.timestamp()) for r in busy.filter("bus_id is not null").orderBy("seq").collect()]
    want, stored, together = [], {}, {}
    for seq, bus, lat, lon, t in rows:
        for peer, (plat, plon, pt) in stored.items():
            pair = frozenset((bus, peer))
            if peer != bus and _haversine(plat, plon, lat, lon) <= 2000 and abs(t - pt) <= 3600:
                since = together.setdefault(pair, [t, False])
                if t - since[0] > 300 and not since[1]:
                    since[1] = True
                    want.append((seq, peer))
            elif peer != bus:
                together.pop(pair, None)
        stored[bus] = (lat, lon, t)
    # Wider bounds than usual, so that the small table holds alerts.
    work = tempfile.mkdtemp(prefix="alerts-")
    positions = streams.stored_table(spark, medium, "bus_gps").filter("route_id = 'LN-027'")
    run_to_end(jobs.start_bunching_alert_stream(positions, RecordSink(path=os.path.join(work, "topics")),
                                                os.path.join(work, "cp"), archive_path=os.path.join(work, "archive"),
                                                trigger=AVAILABLE_NOW, radius_m=2000.0, within_seconds=3600))
    got = read_archive(spark, os.path.join(work, "archive"), streams.ALERT_ROWS).collect()
    assert sorted((r.seq, r.peer_bus_id) for r in got) == sorted(want) != []


def test_a_busy_route_is_dealt_over_three_keys_and_each_position_sent_to_two(spark):
    work = tempfile.mkdtemp(prefix="alerts-keys-")
    _positions(spark, os.path.join(work, "in"), "a", [(i, f"B{i}", 12.95, i) for i in range(60)])
    positions = spark.readStream.schema(schemas.BUS_GPS).parquet(os.path.join(work, "in", "*"))
    query = (jobs.bunching_alerts(positions).writeStream.option("checkpointLocation", os.path.join(work, "cp"))
             .format("noop").trigger(**AVAILABLE_NOW).start())
    run_to_end(query)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
    dealt = jobs._dealt_in_pairs(spark.read.schema(schemas.BUS_GPS).parquet(os.path.join(work, "in", "*")), 3)
    assert dealt.count() == 120


@pytest.mark.parametrize("parts", [1, 2, 3, 4, 5])
def test_any_two_buses_are_compared_under_one_key(spark, parts):
    buses = spark.createDataFrame([("R", f"B{i}") for i in range(40)], "route_id string, bus_id string")
    a, b = (jobs._dealt_in_pairs(buses, parts).alias(n) for n in "ab")
    met = (a.join(b, "pair").filter("a.bus_id < b.bus_id and (a.part != b.part or a.part = 0)")
           .groupBy("a.bus_id", "b.bus_id").count())
    assert [(r["count"], r.n) for r in met.groupBy("count").agg(F.count(F.lit(1)).alias("n")).collect()] == [(1, 40 * 39 // 2)]


def test_archive_keeps_every_record_once(spark, odd):
    counts = {}
    for r in streams.telemetry_archive_stream(spark, odd).collect():
        counts[r.topic] = counts.get(r.topic, 0) + r.archived + r.quarantined
    read = read_table(spark, odd, "topic_messages").groupBy("topic").count()
    assert counts == {r.topic: r["count"] for r in read.collect() if r.topic.startswith("city.")}


def test_archive_replays_a_batch_and_resumes(spark):
    work = tempfile.mkdtemp(prefix="archive-")
    source = RecordSource(path=os.path.join(work, "in", "*"))

    def run():
        run_to_end(jobs.start_telemetry_archive(spark, source, os.path.join(work, "out"), os.path.join(work, "cp"),
                                                trigger=AVAILABLE_NOW))
    first = [_bus(0, "A", "R", 12.9, 77.6, 0), _air(1, "S", 30, 60 * 24), _record("city.bus_gps", 0, 2, "{broken"),
             _record("city.other", 0, 3, "{}"), _record("city.air_quality", 0, 4, {"sensor_id": "S", "aqi": 5})]
    _write_records(spark, os.path.join(work, "in"), "a", first)
    run()
    jobs.archive_telemetry(spark.createDataFrame(first, schemas.TOPIC_MESSAGES), os.path.join(work, "out"), 0)  # once more
    _write_records(spark, os.path.join(work, "in"), "b", [_bus(5, "B", "R", 12.9, 77.6, 1)])
    run()
    rows = streams.archived_per_day(spark, os.path.join(work, "out")).collect()
    assert sorted((r.topic, str(r.event_date), r.archived, r.quarantined) for r in rows) == [
        ("city.air_quality", "2026-03-03", 1, 0), ("city.air_quality", "None", 1, 0),
        ("city.bus_gps", "2026-03-02", 2, 0), ("city.bus_gps", "None", 0, 1)]
    buses = spark.read.parquet(os.path.join(work, "out", "bus_gps"))
    assert {r.bus_id: r.lat for r in buses.collect()} == {"A": 12.9, "B": 12.9}
    assert bytes(spark.read.parquet(os.path.join(work, "out", "quarantine")).first().value) == b"{broken"


def test_a_silent_route_is_forgotten_without_a_further_record(spark):
    work = tempfile.mkdtemp(prefix="forget-")
    found = lambda: jobs.bunching_stream_pairs(
        records_stream(spark, RecordSource(path=os.path.join(work, "in", "*")), ["city.bus_gps"]),
        parts=1, forget_seconds=3600)
    kept = []
    for name, route, minutes in (("a", "R1", 0), ("b", "R2", 30), ("c", "R2", 300)):
        _write_records(spark, os.path.join(work, "in"), name, [_bus(minutes, "A", route, 12.9, 77.6, minutes)])
        query = (found().writeStream.option("checkpointLocation", os.path.join(work, "cp")).format("noop")
                 .trigger(**AVAILABLE_NOW).start())
        run_to_end(query)
        kept.append(query.lastProgress.stateOperators[0].numRowsTotal)
    assert kept == [1, 2, 1]


def test_late_and_incomplete_readings_are_reported(spark):
    work = tempfile.mkdtemp(prefix="reports-")
    reports = []
    listener = BatchReports(reports.append)
    spark.streams.addListener(listener)
    try:
        for name, rows in (("a", [_meter(0, "W-001", 1.0, "2026-03-02T12:00:00"), _meter(1, None, 1.0, "2026-03-02T12:00:00"),
                                  _record("city.smart_meters", 0, 2, "{broken")]),
                           ("b", [_meter(3, "W-001", 1.0, "2026-03-02T10:00:00")])):
            _write_records(spark, os.path.join(work, "in"), name, rows)
            run_to_end(*jobs.start_ward_energy_stream(
                spark, RecordSource(path=os.path.join(work, "in", "*")), RecordSink(path=os.path.join(work, "topics")),
                os.path.join(work, "parquet"), os.path.join(work, "cp"), trigger=AVAILABLE_NOW))
        wait_until = time.monotonic() + 20
        while sum(r["late"] for r in reports if r["query"] == "ward_energy_parquet") < 1 and time.monotonic() < wait_until:
            time.sleep(0.2)
    finally:
        spark.streams.removeListener(listener)
    files = [r for r in reports if r["query"] == "ward_energy_parquet"]
    assert sum(r["late"] for r in files) == 1
    assert [sum(r.get(c, 0) for r in files) for c in ("records", "malformed", "incomplete")] == [4, 1, 1]


def test_newest_records_survive_late_ones_and_a_restart(spark):
    work = tempfile.mkdtemp(prefix="devices-")
    table = os.path.join(work, "devices")

    def run():
        run_to_end(jobs.start_device_state_stream(spark, RecordSource(path=os.path.join(work, "in", "*")), table,
                                                  os.path.join(work, "cp"), trigger=AVAILABLE_NOW))
        return {r.device_id: (r.offset, r.records) for r in read_latest(spark, table, streams.DEVICE_ROWS).collect()}
    _write_records(spark, os.path.join(work, "in"), "a", [_bus(0, "A", "R", 12.9, 77.6, 5), _bus(1, "B", "R", None, 77.6, 1),
                                                          _bus(2, None, "R", 12.9, 77.6, 1), _air(3, "S", 20, 1)])
    assert run() == {"A": (0, 1), "B": (1, 1), "S": (3, 1)}
    _write_records(spark, os.path.join(work, "in"), "b", [_bus(4, "A", "R", 12.9, 77.6, 3), _air(5, "S", None, 1),
                                                          _record("city.air_quality", 0, 6, "{broken", 9)])
    assert run() == {"A": (0, 2), "B": (1, 1), "S": (5, 2)}


def test_device_table_equals_batch(spark, odd):
    got = {(r.topic, r.device_id): r for r in streams.device_state_stream(spark, odd).collect()}
    records = read_table(spark, odd, "topic_messages")
    buses = topics.decode_bus(records).filter("bus_id is not null and event_time is not null")
    want = buses.groupBy("bus_id").agg(F.max("event_time").alias("t"), F.count(F.lit(1)).alias("n")).collect()
    assert {r.bus_id: (r.t, r.n) for r in want} == {
        d: (r.event_time, r.records) for (t, d), r in got.items() if t == "city.bus_gps"}
    values = {(r.topic, r.partition, r.offset): bytes(r.value).decode() for r in records.collect()}
    assert all(values[r.topic, r.partition, r.offset] == r.payload for r in got.values())
