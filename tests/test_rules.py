"""Boundary cases of the batch jobs, on small rows built here (including odd ones).

Every row in this module is made up for the tests.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from citystream.operators import air, monitoring, traffic, transit
from citystream.operators.sequence import with_chunk
from citystream.sources import schemas, topics

T0 = datetime(2026, 3, 2, 10, 0, tzinfo=timezone.utc)


def at(minutes=0.0, ms=0):
    return T0 + timedelta(minutes=minutes, milliseconds=ms)


# ------------------------------------------------------------------ advisories

def test_bands_and_advice(spark):
    values = [-1.0, 50.5, 51.0, 101.0, 201.0, 300.5, 301.0, None]
    rows = spark.createDataFrame([("4101", v, at()) for v in values], schemas.ZONE_AQI)
    zones = spark.createDataFrame([(4101, " Name ", 10, None)], schemas.ZONE_PROFILE)
    got = [(r.aqi, r.AQI_Category, r.Health_Advisory) for r in air.health_advisory(rows, zones).collect()]
    cats = {a: c for a, c, _ in got}
    assert [cats[v] for v in values] == ["Good", "Good", "Moderate", "Unhealthy", "Very Unhealthy",
                                         "Very Unhealthy", "Hazardous", "Hazardous"]
    assert {c: a for _, c, a in got}["Hazardous"] == "Stay indoors. Health emergency"


def test_zone_text_matching(spark):
    texts = ["04101", " 4101", "4101 ", "+4101", "4101.9", "x", "", "-4101", "999", "Z-AMBER"]
    rows = spark.createDataFrame([(t, 10.0, at()) for t in texts], schemas.ZONE_AQI)
    zones = spark.createDataFrame([(4101, "A", 1, 2), (999, "B", 1, 2)], schemas.ZONE_PROFILE)
    got = sorted(r.zone_id for r in air.health_advisory(rows, zones).collect())
    assert got == [999, 4101, 4101, 4101, 4101]


def test_latest_zone_advisory_prefers_null_then_highest(spark):
    rows = spark.createDataFrame([("1", 40.0, at(0)), ("1", 350.0, at(5)), ("1", None, at(5)),
                                  ("1", 20.0, None), ("2", 60.0, at(1)), ("2", 90.0, at(1))], schemas.ZONE_AQI)
    zones = spark.createDataFrame([(1, "A", 1, None), (2, "B", 2, 3)], schemas.ZONE_PROFILE)
    got = {r.zone_id: (r.aqi, r.AQI_Category) for r in air.latest_zone_advisory(rows, zones).collect()}
    assert got == {1: (None, "Hazardous"), 2: (90.0, "Moderate")}


def test_population_at_risk_counts_zone_once(spark):
    rows = spark.createDataFrame([("1", 350.0, at(0)), ("1", 360.0, at(10)), ("2", 20.0, at(20)),
                                  ("2", None, at(70))], schemas.ZONE_AQI)
    zones = spark.createDataFrame([(1, "A", 100, None), (2, "B", 50, 4)], schemas.ZONE_PROFILE)
    got = {r.hour_start.hour: (r.zones_at_risk, r.population_at_risk, r.schools_at_risk)
           for r in air.zone_population_at_risk(rows, zones).collect()}
    assert got == {10: (1, 100, 0), 11: (1, 50, 4)}


def test_zone_labels_skip_nulls(spark):
    zones = spark.createDataFrame([(1, " Ünïcode name ", 10, None), (2, None, 5, 3)], schemas.ZONE_PROFILE)
    got = {r.zone_id: r.zone_label for r in air.zone_labels(zones).collect()}
    assert got == {1: "1  Ünïcode name  10", 2: "2 5 3"}


# ------------------------------------------------------------------ AQI emergencies

def test_aqi_emergency_threshold_and_text(spark):
    values = [300.0, 301.0, 510.0, None, float("nan"), 312.5]
    rows = spark.createDataFrame([(i, f"S{i}", "Z", None, None, None, v, at(-100 if i == 4 else i))
                                  for i, v in enumerate(values)], schemas.AIR_QUALITY)
    got = sorted(r.message for r in air.aqi_emergencies(rows).collect())
    assert got == ["Hazardous AQI detected at Sensor S1 (AQI = 301)",
                   "Hazardous AQI detected at Sensor S2 (AQI = 510)",
                   "Hazardous AQI detected at Sensor S5 (AQI = 312.5)"]


# ------------------------------------------------------------------ gridlock

def signals(spark, waits, junction="J1"):
    return spark.createDataFrame([(i, junction, "Z", w, 1, "RED", at(i)) for i, w in enumerate(waits)],
                                 schemas.TRAFFIC_SIGNALS)


def fired(df):
    return sorted(r.seq for r in df.collect())


def test_gridlock_every_third_long_wait(spark):
    assert fired(traffic.gridlock_incidents(signals(spark, [190.0] * 7))) == [2, 5]
    assert fired(traffic.gridlock_incidents(signals(spark, [190.0, 200.0, 180.0, 190.0, 200.0]))) == []
    assert fired(traffic.gridlock_incidents(signals(spark, [190.0, 200.0, float("nan"), 190.0, 200.0, 181.0]))) \
        == [5]
    assert fired(traffic.gridlock_incidents(signals(spark, [190.0, None, 200.0, 180.1, 300.0]))) == [4]


def _model(waits):
    out, count = [], 0
    for i, w in enumerate(waits):
        if w is not None and not math.isnan(w) and w > 180:
            count += 1
            if count == 3:
                out.append(i)
                count = 0
        else:
            count = 0
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_gridlock_split_points_do_not_matter(spark, seed):
    rnd = random.Random(seed)
    waits = [rnd.choice([None, float("nan"), 100.0, 180.0, 180.1, 200.0, 250.0, 250.0, 250.0]) for _ in range(300)]
    df = signals(spark, waits)
    want = _model(waits)
    for split in (60, 600, 86_400):
        assert fired(traffic.gridlock_incidents(df, split_seconds=split)) == want
    runs = traffic.long_wait_runs(df, split_seconds=60).collect()
    assert sum(r.incidents for r in runs) == len(want)
    assert sum(r.length for r in runs) == sum(1 for w in waits if w is not None and not math.isnan(w) and w > 180)


def test_signal_retiming_rules(spark):
    df = spark.createDataFrame([(0, "J1", "Z", 180.0, 1, "RED", at()), (1, "J1", "Z", 180.1, 1, "RED", at()),
                                (2, "J1", "Z", None, 1, "RED", at()), (3, None, "Z", float("nan"), 1, "RED", at()),
                                (4, None, "Z", 200.0, 1, "RED", at())], schemas.TRAFFIC_SIGNALS)
    got = sorted((r.seq, r.message) for r in traffic.signal_retiming(df).collect())
    assert got == [(1, "[HIGH] junction=J1 wait=180.1s -> re-time"), (4, "[HIGH] junction=null wait=200.0s -> re-time")]


# ------------------------------------------------------------------ bunching

def gps(spark, rows):
    return spark.createDataFrame([(i, b, r, la, lo, None, None, t) for i, (b, r, la, lo, t) in enumerate(rows)],
                                 schemas.BUS_GPS)


def pairs(df):
    return sorted((r.seq, r.peer_bus_id) for r in df.collect())


def test_bunching_compares_latest_positions(spark):
    p = (12.95, 77.60)
    same = [("A", "R", *p, at(0)), ("B", "R", *p, at(1)), ("C", "R", *p, at(2)), ("A", "R", *p, at(3))]
    assert pairs(transit.bunching_incidents(gps(spark, same))) == [(1, "A"), (2, "A"), (2, "B"), (3, "B"), (3, "C")]
    moved = [("A", "R", *p, at(0)), ("A", "R", 12.995, 77.60, at(1)), ("B", "R", *p, at(2))]
    assert pairs(transit.bunching_incidents(gps(spark, moved))) == []
    apart = [("A", "R1", *p, at(0)), ("B", "R2", *p, at(1)), ("A", "R1", *p, at(2))]
    assert pairs(transit.bunching_incidents(gps(spark, apart))) == []
    later = [("A", "R", *p, at(0)), ("B", "R", *p, at(24 * 60))]
    assert pairs(transit.bunching_incidents(gps(spark, later))) == [(1, "A")]
    assert pairs(transit.bunching_recent(gps(spark, later))) == []
    edge = [("A", "R", *p, at(0)), ("B", "R", *p, at(5))]
    assert pairs(transit.bunching_recent(gps(spark, edge))) == [(1, "A")]


def test_bunching_sample_pair(spark):
    rows = [("B101", "R101", 19.0760, 72.8777, at(0)), ("B102", "R101", 19.0762, 72.8778, at(0, 1)),
            ("B201", "R102", 19.2, 72.9, at(0, 2)), ("B202", "R102", 19.5, 73.1, at(0, 3))]
    got = transit.bunching_incidents(gps(spark, rows)).collect()
    assert [r.message for r in got] == ["Bus B101 and Bus B102 are within 24.60 metres."]
    assert got[0].location == "R101" and got[0].incident_type == "BUS_BUNCHING"


def _bunching_model(rows, max_age=None):
    out, stored = [], {}
    order = sorted(range(len(rows)), key=lambda i: (rows[i][4], i))
    for i in order:
        bus, route, lat, lon, t = rows[i]
        if None in (bus, route, lat, lon):
            continue
        last = stored.setdefault(route, {})
        for peer, (plat, plon, pt) in last.items():
            if peer == bus:
                continue
            if max_age is not None and (t - pt).total_seconds() > max_age:
                continue
            dlat, dlon = math.radians(lat - plat), math.radians(lon - plon)
            a = math.sin(dlat / 2) ** 2 + math.cos(math.radians(plat)) * math.cos(math.radians(lat)) \
                * math.sin(dlon / 2) ** 2
            if 6_371_000.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a)) <= 200:
                out.append((i, peer))
        last[bus] = (lat, lon, t)
    return sorted(out)


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_bunching_matches_sequential_model(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        bus = rnd.choice(["A", "B", "C", "D", None])
        route = rnd.choice(["R1", "R1", "R2", "r1 "])
        lat = None if rnd.random() < 0.02 else 12.95 + rnd.choice([0, 0.0005, 0.001, 0.002, 0.01])
        lon = 77.6 + rnd.choice([0, 0, 0.0005, 0.0015, 0.003, 0.05])
        rows.append((bus, route, lat, lon, at(rnd.randint(0, 3000) / 10.0)))
    df = gps(spark, rows)
    for split in (60, 3600):
        for prune in (True, False):
            assert pairs(transit.bunching_incidents(df, split_seconds=split, prune=prune)) == _bunching_model(rows)
            assert pairs(transit.bunching_recent(df, split_seconds=split, prune=prune)) == _bunching_model(rows, 300)


def test_far_apart_buses_are_no_candidates(spark):
    rows = [(f"B{i}", "R", 12.80 + 0.02 * i, 77.6, at(m)) for i in range(10) for m in (0, 1, 40)]
    pos = with_chunk(gps(spark, rows).select(F.col("event_time").alias("_t"), F.col("seq").alias("_s"), "bus_id",
                                             "route_id", "lat", "lon"), "_t", 900)
    assert transit.bunching_probes(pos, 200.0, None, 900).count() == 0


@pytest.mark.parametrize("split", [60, 900])
def test_episodes_end_at_a_comparison_without_incident(spark, split):
    near, far = (12.95, 77.60), (12.99, 77.60)
    rows = [("A", "R", *near, at(0)), ("B", "R", *near, at(1)), ("A", "R", *near, at(2)), ("C", "R", *far, at(2.5)),
            ("B", "R", *far, at(3)), ("A", "R", *near, at(4)), ("B", "R", *near, at(5)), ("A", "R", *near, at(20)),
            ("B", "R", *near, at(21))]
    got = transit.bunching_episodes(gps(spark, rows), split_seconds=split).orderBy("first_seq").collect()
    assert [(r.bus_a, r.bus_b, r.first_seq, r.last_seq, r.incidents) for r in got] == [
        ("A", "B", 1, 2, 2), ("B", "C", 4, 4, 1), ("A", "B", 6, 6, 1), ("A", "B", 8, 8, 1)]


@pytest.mark.parametrize("split", [1, 5, 900])
def test_episodes_go_on_from_one_span_of_time_to_the_next(spark, split):
    near, far = (12.95, 77.60), (12.99, 77.60)
    rows = [("AB"[i % 2], "R", *(far if i == 31 else near), at(i)) for i in range(60)]
    got = transit.bunching_episodes(gps(spark, rows), split_seconds=split).orderBy("first_seq").collect()
    assert [(r.first_seq, r.last_seq, r.incidents) for r in got] == [(1, 30, 30), (33, 59, 27)]


def test_episodes_hold_every_recent_incident(spark, medium):
    rows = spark.read.parquet(f"{medium}/bus_gps.parquet")
    total = transit.bunching_episodes(rows).agg(F.sum("incidents")).first()[0]
    assert total == transit.bunching_recent(rows).count() > 0


def test_a_bus_that_stops_is_silent_to_the_end(spark):
    rows = [("A", "R", 12.9, 77.6, at(0)), ("B", "Q", 12.9, 77.6, at(0)), ("B", "Q", 12.9, 77.6, at(130))]
    got = {(r.route_id, r.positions, r.longest_gap_sec, r.quietest_bus)
           for r in transit.route_reporting_gaps(gps(spark, rows)).collect()}
    assert got == {("R", 1, None, None), ("R", 0, 7800.0, "A"), ("Q", 1, None, None), ("Q", 1, 7800.0, "B")}


def test_platoons_are_components(spark):
    p = (12.95, 77.60)
    rows = [("A", "R", *p, at(0)), ("B", "R", *p, at(1)), ("C", "R", 12.99, 77.6, at(2)),
            ("D", "R", 12.99, 77.6, at(3)), ("E", "R", *p, at(20))]
    got = transit.bunching_platoons(transit.bunching_pairs(gps(spark, rows), max_age_seconds=300)).collect()
    assert sorted((r.window_start.minute, r.platoon_id, r.buses, tuple(r.members)) for r in got) == [
        (0, "A", 2, ("A", "B")), (0, "C", 2, ("C", "D"))]


# ------------------------------------------------------------------ enrichment

def test_enrichment_defaults_and_latest_line(spark):
    schedule = spark.createDataFrame([(2, "RT-001", "Old", "T1", "08:00:00"), (5, "RT-001", "", "T2", "08:15:00"),
                                      (3, "RT-002", "Name", "", "09:00:00")], schemas.ROUTE_SCHEDULE)
    rows = gps(spark, [("A", "RT-001", 1.0, 1.0, at()), ("B", "RT-006", 1.0, 1.0, at()),
                       ("C", None, 1.0, 1.0, at()), ("D", "rt-002", 1.0, 1.0, at()), ("E", "RT-002", 1.0, 1.0, at())])
    got = {r.bus_id: (r.route_name, r.terminal, r.scheduled_arrival_time)
           for r in transit.enrich_routes(rows, schedule).collect()}
    assert got == {"A": ("", "T2", "08:15:00"), "B": ("UNKNOWN", "UNKNOWN", None), "C": ("UNKNOWN", "UNKNOWN", None),
                   "D": ("UNKNOWN", "UNKNOWN", None), "E": ("Name", "", "09:00:00")}


# ------------------------------------------------------------------ validation

def records(spark, rows):
    return spark.createDataFrame([(None, v.encode(), t, 0, i, at(), 0) for i, (t, v) in enumerate(rows)],
                                 schemas.TOPIC_MESSAGES)


def test_decoders_flag_wrong_types(spark):
    rows = [("city.traffic_signals",
             '{"junction_id": "J", "vehicle_count": 12.5, "timestamp": "2026-03-02T00:00:01.5+00:00"}'),
            ("city.traffic_signals", '{"junction_id": "J", "vehicle_count": 12, "avg_wait_sec": 181, '
                                     '"timestamp": "2026-03-02T00:00:01.500000+00:00", "extra": {"x": 1}}'),
            ("city.traffic_signals", '{"junction_id": "J", "timestamp": "yesterday"}')]
    got = {r.offset: r for r in topics.decode_traffic(records(spark, rows)).collect()}
    assert got[0].malformed and got[0].junction_id is None
    assert not got[1].malformed and got[1].vehicle_count == 12 and got[1].avg_wait_sec == 181.0
    assert got[1].event_time == datetime(2026, 3, 2, 0, 0, 1, 500000)
    assert not got[2].malformed and got[2].event_time is None
    air_rows = [("city.air_quality", '{"sensor_id": "S", "aqi": "312"}'), ("city.air_quality", '{"aqi": 312}')]
    decoded = {r.offset: r for r in topics.decode_air(records(spark, air_rows)).collect()}
    assert decoded[0].malformed and not decoded[1].malformed and decoded[1].aqi == 312.0


# ------------------------------------------------------------------ lag

def test_lag_fallbacks(spark):
    committed = [-1001, 0, None, 5, 40, 120]
    rows = [(at(), "G", "T", p, 10, 100, c) for p, c in enumerate(committed)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, schemas.OFFSET_SNAPSHOTS)
    got = sorted((r.partition_id, r.lag) for r in monitoring.partition_lag(df).collect())
    assert [lag for _, lag in got] == [90, 90, 90, 95, 60, 0]
    total = monitoring.consumer_lag(df).first()
    assert (total.partitions, total.total_lag) == (6, 425)


def test_quantiles_are_values_within_rank_bound(spark, medium):
    df = air.aqi_quantiles(spark.read.parquet(f"{medium}/air_quality.parquet"))
    rows = spark.read.parquet(f"{medium}/air_quality.parquet").filter(
        "zone is not null and aqi is not null and not isnan(aqi)")
    from citystream.functions.time import utc_date
    groups = {}
    for r in rows.select("zone", utc_date("event_time").alias("date"), "aqi").collect():
        groups.setdefault((r.zone, r.date), []).append(r.aqi)
    for r in df.collect():
        values = sorted(groups[(r.zone, r.date)])
        assert r.readings == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * len(values))
            lo = values.index(v) + 1
            hi = len(values) - values[::-1].index(v)
            tol = max(1, 0.01 * len(values))
            assert lo - tol <= target <= hi + tol


def test_active_buses_exact_and_sketch(spark, medium):
    rows = spark.read.parquet(f"{medium}/bus_gps.parquet")
    exact = {(r.route_id, r.hour_start): r.buses for r in transit.approx_active_buses(rows).collect()}
    sketch = {(r.route_id, r.hour_start): r.buses for r in transit.approx_active_buses(rows, rsd=0.01).collect()}
    assert exact.keys() == sketch.keys()
    brute = {}
    for r in rows.filter("route_id is not null and bus_id is not null").collect():
        h = r.event_time.replace(minute=0, second=0, microsecond=0)
        brute.setdefault((r.route_id, h), set()).add(r.bus_id)
    assert {k: len(v) for k, v in brute.items()} == exact
    for k, n in exact.items():
        assert abs(sketch[k] - n) <= max(0.05 * n, 2 if n < 40 else 0)


def test_large_waits_print_in_plain_decimals(spark):
    df = spark.createDataFrame([(0, "J1", "Z", 12345678.5, 1, "RED", at()), (1, "J1", "Z", 1e7, 1, "RED", at())],
                               schemas.TRAFFIC_SIGNALS)
    got = sorted(r.message for r in traffic.signal_retiming(df).collect())
    assert got == ["[HIGH] junction=J1 wait=10000000.0s -> re-time", "[HIGH] junction=J1 wait=12345678.5s -> re-time"]


def test_incident_encoding(spark):
    from citystream.operators import incidents
    rows = spark.createDataFrame([("AQI_EMERGENCY", None, "m1", at(0, 1.9)), ("BUS_BUNCHING", "R1", "m2", at(1))],
                                 "incident_type string, location string, message string, event_time timestamp")
    got = sorted(((r.key, json.loads(r.value)) for r in incidents.encode_incidents(rows).collect()),
                 key=lambda kv: kv[1]["message"])
    ms = int(at().timestamp() * 1000)
    assert got == [(None, {"incidentType": "AQI_EMERGENCY", "location": None, "message": "m1", "timestamp": ms + 1}),
                   (None, {"incidentType": "BUS_BUNCHING", "location": "R1", "message": "m2",
                           "timestamp": ms + 60_000})]


def test_reporting_gaps_do_not_depend_on_chunks(spark, medium):
    rows = spark.read.parquet(f"{medium}/bus_gps.parquet")
    results = [sorted(transit.route_reporting_gaps(rows, split_seconds=split).collect())
               for split in (60, 3600, 7 * 86_400)]
    assert results[0] == results[1] == results[2]


def test_null_category_option_and_unknown_advice(spark):
    rows = spark.createDataFrame([("4101", None, at()), ("4101", 20.0, at())], schemas.ZONE_AQI)
    zones = spark.createDataFrame([(4101, "A", 1, 2)], schemas.ZONE_PROFILE)
    got = {r.aqi: (r.AQI_Category, r.Health_Advisory)
           for r in air.health_advisory(rows, zones, null_category="Unknown").collect()}
    assert got == {None: ("Unknown", None), 20.0: ("Good", "Enjoy outdoor activities")}


def test_lookup_join_falls_back_to_a_shuffle_join(spark, small):
    from citystream.operators.joins import lookup_join
    gps = spark.read.parquet(f"{small}/bus_gps.parquet")
    schedule = transit.latest_schedule(spark.read.parquet(f"{small}/route_schedule.parquet"))
    broadcast = lookup_join(gps, schedule, "route_id", "left")
    shuffled = lookup_join(gps, schedule, "route_id", "left", max_rows=0)
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())
