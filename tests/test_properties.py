"""Property tests: the chunked detectors equal small sequential models on generated rows.

All rows are generated (made up) by Hypothesis.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from citystream.operators import traffic
from citystream.sources import schemas

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)

waits = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([100.0, 180.0, 180.1, 200.0, 250.0]))
readings = st.lists(st.tuples(st.sampled_from(["J1", "J2", "J3"]), waits, st.integers(0, 600)), max_size=80)


def model(rows):
    """Per junction in (time, seq) order: count long waits, fire at 3, clear."""
    fired, counts = [], {}
    order = sorted(range(len(rows)), key=lambda i: (rows[i][2], i))
    for i in order:
        junction, wait, _ = rows[i]
        if wait is not None and not math.isnan(wait) and wait > 180:
            counts[junction] = counts.get(junction, 0) + 1
            if counts[junction] == 3:
                fired.append(i)
                counts[junction] = 0
        else:
            counts[junction] = 0
    return sorted(fired)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings, split=st.sampled_from([60, 300, 3600]))
def test_gridlock_equals_model(spark, rows, split):
    df = spark.createDataFrame(
        [(i, j, "Z", w, 1, "RED", T0 + timedelta(seconds=s)) for i, (j, w, s) in enumerate(rows)],
        schemas.TRAFFIC_SIGNALS)
    got = sorted(r.seq for r in traffic.gridlock_incidents(df, split_seconds=split).collect())
    assert got == model(rows)


class _State:
    """A stand-in for Spark's per-key state, for driving a state function directly."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None


def _bunching_model(rows, max_age):
    out, stored = [], {}
    for offset, bus, lat, lon, t in rows:
        for peer, (plat, plon, pt) in stored.items():
            if peer == bus or (max_age is not None and (t - pt) > max_age):
                continue
            dlat, dlon = math.radians(lat - plat), math.radians(lon - plon)
            a = math.sin(dlat / 2) ** 2 + math.cos(math.radians(plat)) * math.cos(math.radians(lat)) \
                * math.sin(dlon / 2) ** 2
            if 6_371_000.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a)) <= 200:
                out.append((offset, peer))
        stored[bus] = (lat, lon, t)
        if max_age is not None:
            stored = {b: v for b, v in stored.items() if t - v[2] <= max_age}
    return sorted(out)


positions = st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D"]),
                               st.one_of(st.just(float("nan")), st.sampled_from([12.95, 12.9505, 12.951, 12.96])),
                               st.sampled_from([77.6, 77.6005, 77.61]), st.integers(0, 120)),
                     min_size=1, max_size=40)


@settings(max_examples=60, deadline=None)
@given(rows=positions, cuts=st.lists(st.integers(0, 40), max_size=3), max_age=st.sampled_from([None, 300]),
       cells=st.sampled_from([1, 10, 1 << 20]))
def test_stream_bunching_state_equals_model(rows, cuts, max_age, cells):
    import pandas as pd

    from citystream.streaming.state import bunching_positions
    # Times rise with arrival, as one route's records do on its partition.
    ordered, t = [], 0
    for i, (bus, lat, lon, step) in enumerate(rows):
        t += step
        ordered.append((i, bus, lat, lon, t))
    update = bunching_positions(max_age_seconds=max_age, cells=cells)
    state, got = _State(), []
    bounds = sorted({0, len(ordered), *[c for c in cuts if c < len(ordered)]})
    for lo, hi in zip(bounds, bounds[1:]):
        part = ordered[lo:hi]
        frame = pd.DataFrame({"partition": [0] * len(part), "offset": [r[0] for r in part],
                              "bus_id": [r[1] for r in part], "lat": [r[2] for r in part],
                              "lon": [r[3] for r in part],
                              "event_time": [pd.Timestamp(T0) + pd.Timedelta(seconds=r[4]) for r in part]})
        for out in update(("R",), iter([frame]), state):
            got += [(int(o), p) for o, p in zip(out["offset"], out["peer_bus_id"])]
    want = _bunching_model([(o, b, la, lo_, t) for o, b, la, lo_, t in ordered], max_age)
    assert sorted(got) == want


@settings(max_examples=60, deadline=None)
@given(waits_list=st.lists(waits, min_size=1, max_size=40), cuts=st.lists(st.integers(0, 40), max_size=3))
def test_stream_gridlock_state_equals_model(waits_list, cuts):
    import pandas as pd

    from citystream.streaming.state import gridlock_counter
    update = gridlock_counter()
    state, got = _State(), []
    bounds = sorted({0, len(waits_list), *[c for c in cuts if c < len(waits_list)]})
    for lo, hi in zip(bounds, bounds[1:]):
        frame = pd.DataFrame({"partition": [0] * (hi - lo), "offset": list(range(lo, hi)),
                              "zone": ["Z"] * (hi - lo), "avg_wait_sec": waits_list[lo:hi],
                              "event_time": [pd.Timestamp(T0)] * (hi - lo)})
        for out in update(("J1",), iter([frame]), state):
            got += [int(o) for o in out["offset"]]
    assert sorted(got) == model([("J1", w, 0) for w in waits_list])


def _alert_model(rows):
    """Two buses at a time, comparison by comparison."""
    out, stored, together = [], {}, {}
    for seq, bus, lat, lon, t in rows:
        for peer, (plat, plon, pt) in stored.items():
            if peer == bus:
                continue
            pair = frozenset((bus, peer))
            if _bunching_model([(0, peer, plat, plon, pt), (1, bus, lat, lon, t)], None) and abs(t - pt) <= 300:
                since = together.setdefault(pair, [t, False])
                if t - since[0] > 300 and not since[1]:
                    since[1] = True
                    out.append((seq, peer, since[0]))
            else:
                together.pop(pair, None)
        stored[bus] = (lat, lon, t)
    return sorted(out)


near_positions = st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D"]),
                                    st.sampled_from([12.95] * 9 + [12.9505, 12.96, float("nan")]),
                                    st.just(77.6), st.integers(-60, 200)), min_size=1, max_size=60)


@settings(max_examples=100, deadline=None)
@given(rows=near_positions, cuts=st.lists(st.integers(0, 60), max_size=4), cells=st.sampled_from([1, 10, 1 << 20]),
       parts=st.integers(1, 4))
def test_stream_alert_state_equals_model(rows, cuts, cells, parts):
    import pandas as pd

    from citystream.streaming.state import bunching_stretches
    ordered, t = [], 3600
    for i, (bus, lat, lon, step) in enumerate(rows):
        t += step
        ordered.append((i, bus, lat, lon, t))
    update = bunching_stretches(cells=cells)
    got = []
    keys = {}
    for bus in "ABCD":
        part = ord(bus) % 3 % parts
        for step in range(1, max(parts, 2)):  # the other part, and 0 where buses of its own part are compared too
            keys.setdefault(frozenset((part, (part + step) % parts)), {})[bus] = 0 if step == 1 else part + 1
    for key, dealt in keys.items():
        state = _State()
        mine = [r for r in ordered if r[1] in dealt]
        bounds = sorted({0, len(mine), *[c for c in cuts if c < len(mine)]})
        for lo, hi in zip(bounds, bounds[1:]):
            part = mine[lo:hi]
            frame = pd.DataFrame({"seq": [r[0] for r in part], "bus_id": [r[1] for r in part], "lat": [r[2] for r in part],
                                  "lon": [r[3] for r in part], "part": [dealt[r[1]] for r in part],
                                  "event_time": [pd.Timestamp(r[4], unit="s") for r in part]})
            for out in update(("R", str(key)), iter([frame.sample(frac=1, random_state=1)]), state):
                got += [(int(s), p, int(since.timestamp())) for s, p, since in
                        zip(out["seq"], out["peer_bus_id"], out["together_since"])]
    assert sorted(got) == _alert_model(ordered)


def test_a_long_backlog_takes_no_more_memory_than_its_rows():
    import tracemalloc

    import numpy as np
    import pandas as pd

    from citystream.streaming.state import bunching_stretches

    class State:
        exists = False

        def update(self, value):
            self.value = value

    def peak(n):
        # Made-up positions: 50 buses stay in one place, so that every record is near all others.
        at = np.arange(n)
        rows = pd.DataFrame({"seq": at, "bus_id": [f"B{i % 50}" for i in at], "lat": 12.95, "lon": 77.6, "part": 0,
                             "event_time": pd.to_datetime(1_772_409_600_000_000 + at * 1_000_000, unit="us", utc=True)})
        tracemalloc.start()
        alerts = sum(len(a) for a in bunching_stretches(cells=1 << 12)(("R", 0, 0), iter([rows]), State()))
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert alerts == 50 * 49 // 2
        return used
    peak(1000)
    assert peak(8000) - peak(2000) < 6000 * 200


def test_buses_near_a_pole_or_the_date_line_are_found():
    import numpy as np

    from citystream.streaming.state import Fleet
    # Made-up places: across the date line, across the pole, a place beside it, and no place at all.
    lats, lons = [0.0, 89.9995, 12.95, float("nan")], [179.9995, 10.0, 77.6, 77.6]
    fleet = Fleet(["A", "B", "C", "D"], lats, lons, [0, 0, 0, 0])
    record, peer, distance, _ = fleet.near(np.array([4] * 4), np.array([0.0, 89.9995, 12.9518, 12.95]),
                                           np.array([-179.9995, -170.0, 77.6, float("nan")]), np.zeros(4), 200.0, 5)
    assert [(int(r), int(p)) for r, p in zip(record, peer)] == [(0, 0), (1, 1)]
    assert [round(d) for d in distance] == [111, 111]
