"""Per-key state for the streaming detectors (``applyInPandasWithState``).

Streams cannot run the ordered windows of the batch detectors, so each key
keeps its own state between micro-batches: a counter per junction for
gridlock, the last position of every bus per route for bunching, and how
long two buses have been together for its alerts.  A key's rows may arrive in several pandas chunks; they are concatenated and
taken in arrival order (partition, offset) before the state is updated.

The module is pickled by value, so executors run these functions without
the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState


EARTH_RADIUS_M = 6_371_000.0

GRIDLOCK_OUT = "partition int, offset long, junction_id string, zone string, event_time timestamp"
GRIDLOCK_STATE = "count int"

BUNCHING_OUT = ("partition int, offset long, bus_id string, peer_bus_id string, route_id string, "
                "distance_m double, event_time timestamp")
BUNCHING_STATE = "buses array<string>, lats array<double>, lons array<double>, micros array<long>"


def _ordered(chunks: Iterator[pd.DataFrame], order: Sequence[str] = ("partition", "offset")) -> pd.DataFrame:
    frames = [c for c in chunks if len(c)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(list(order), kind="stable", ignore_index=True)


def _in_turns(chunks: Iterator[pd.DataFrame], order: Sequence[str], columns: Sequence[str], known: int,
              cells: int) -> Iterator[dict[str, np.ndarray]]:
    """The columns in ``order``, as many at a time as make some ``cells`` comparisons with all buses (one at least).

    A busy route's backlog is held once, without its texts; the rest of the
    work then takes no more memory for a long backlog than for a short one.
    """
    held, codes, places = {}, [], {}
    for c in chunks:
        own, names = pd.factorize(c["bus_id"])
        codes.append(np.array([places.setdefault(b, len(places)) for b in names], dtype="int32")[own])
        for name in columns:
            if name in c:
                held.setdefault(name, []).append(c[name].to_numpy(dtype="datetime64[us]" if name == "event_time" else None))
    if not places:
        return
    for name in held:  # one column at a time, so that no second copy of all rows is made
        held[name] = np.concatenate(held[name])
    codes, buses = np.concatenate(codes), np.array(list(places), dtype=object)
    turn = np.lexsort([held[name] for name in reversed(order)])
    step = max(4 * cells // (known + len(buses)), 1)
    for begin in range(0, len(turn), step):
        at = turn[begin:begin + step]
        yield {"bus_id": buses[codes[at]], **{name: values[at] for name, values in held.items()}}


def gridlock_counter(wait_sec: float = 180.0, cycles: int = 3):
    """State function: count consecutive long waits per junction, fire at ``cycles`` and clear.

    A wait that is null, NaN or not above ``wait_sec`` clears the count.
    The state is dropped whenever the count is zero, so only junctions in
    the middle of a run hold state.  Vectorized per micro-batch.
    """
    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _ordered(chunks)
        count = int(state.get[0]) if state.exists else 0
        fired = np.array([], dtype=int)
        if len(rows):
            waits = pd.to_numeric(rows["avg_wait_sec"], errors="coerce").to_numpy(dtype=float)
            long = np.nan_to_num(waits, nan=-np.inf) > wait_sec
            # Position of each long row in its run of long rows: rows since the last
            # other row, plus the carried count for the batch's first run.
            at = np.arange(len(long))
            last_break = np.maximum.accumulate(np.where(~long, at, -1))
            position = np.where(long, at - last_break + np.where(last_break < 0, count, 0), 0)
            fired = np.flatnonzero(long & (position % cycles == 0))
            count = int(position[-1] % cycles) if long[-1] else 0
        if count == 0:
            if state.exists:
                state.remove()
        else:
            state.update((count,))
        if len(fired):
            out = rows.iloc[fired]
            yield pd.DataFrame({"partition": out["partition"], "offset": out["offset"], "junction_id": key[0], "zone": out["zone"],
                                "event_time": out["event_time"]})
    return update


def _haversine(lat1: np.ndarray, lon1: np.ndarray, lat2: float, lon2: float) -> np.ndarray:
    dlat = np.radians(lat2 - lat1)
    dlon = np.radians(lon2 - lon1)
    a = np.sin(dlat / 2) ** 2 + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * np.sin(dlon / 2) ** 2
    return EARTH_RADIUS_M * 2 * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


class Fleet:
    """The last position of every bus that a key keeps, and when it was reported.

    A NaN coordinate is kept as infinity, so it still replaces the bus's
    stored position and then matches nothing.
    """

    def __init__(self, buses=(), lats=(), lons=(), micros=()):
        self.buses = list(buses)
        self.lat, self.lon, self.micros = (np.array(v, dtype=float) for v in (lats, lons, micros))

    def places(self, buses: np.ndarray, kept: np.ndarray) -> np.ndarray:
        """Each record's place in the fleet; new buses join it, and those kept elsewhere share the place behind it."""
        index = {b: i for i, b in enumerate(self.buses)}
        codes, names = pd.factorize(buses)
        for b in names[pd.unique(codes[kept])]:
            index.setdefault(b, len(index))
        self.buses = list(index)
        pad = np.full(len(index) - len(self.lat), np.nan)
        self.lat, self.lon, self.micros = (np.concatenate([a, pad]) for a in (self.lat, self.lon, self.micros))
        return np.where(kept, np.array([index.get(b, len(index)) for b in names], dtype=int)[codes], len(index))

    def near(self, own: np.ndarray, lat: np.ndarray, lon: np.ndarray, micros: np.ndarray, radius_m: float, cells: int,
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Other buses within ``radius_m`` of each record, which then replaces the position of its own bus.

        Returns record, place of the other bus, distance and the time of its
        position.  The fleet's positions and the records' are numbered in this
        order, and a records x buses matrix holds, for each record, the number
        of every bus's last position before it.  It is made for as many
        records at a time as keep it within ``cells`` (one at least), so a
        long backlog of a busy route takes no more memory than a short one.
        """
        known, step = len(self.buses), max(cells // (len(self.buses) + 1), 1)
        lat, lon = (np.concatenate([a, np.nan_to_num(b, nan=np.inf)]) for a, b in ((self.lat, lat), (self.lon, lon)))
        micros = np.concatenate([self.micros, micros])
        newest = np.arange(known, dtype="int32")
        found = [(np.array([], dtype=int),) * 2 + (np.array([]),) * 2]
        with np.errstate(invalid="ignore"):
            # Straight through the earth, buses are never further apart than along its surface.
            axes = (np.cos(np.radians(lat)) * np.cos(np.radians(lon)), np.cos(np.radians(lat)) * np.sin(np.radians(lon)),
                    np.sin(np.radians(lat)))
            reach = (radius_m / EARTH_RADIUS_M + 1e-9) ** 2
            for begin in range(0, len(own), step):
                place = own[begin:begin + step]
                record = known + np.arange(begin, begin + len(place), dtype="int32")
                last = np.zeros((len(place) + 1, known), dtype="int32")
                last[0] = newest
                kept = np.flatnonzero(place < known)
                last[kept + 1, place[kept]] = record[kept]
                np.maximum.accumulate(last, axis=0, out=last)
                newest = last[-1].copy()
                ri, bi = np.nonzero(sum((a[last[:-1]] - a[record, None]) ** 2 for a in axes) <= reach)
                ri, bi = ri[place[ri] != bi], bi[place[ri] != bi]
                at, here = last[ri, bi], record[ri]
                distance = _haversine(lat[at], lon[at], lat[here], lon[here])
                close = distance <= radius_m
                found.append((ri[close] + begin, bi[close], distance[close], micros[at[close]]))
        self.lat, self.lon, self.micros = lat[newest], lon[newest], micros[newest]
        return tuple(np.concatenate(x) for x in zip(*found))

    def state(self, kept: np.ndarray) -> tuple[list, list, list, list]:
        return ([b for b, k in zip(self.buses, kept) if k], self.lat[kept].tolist(), self.lon[kept].tolist(),
                self.micros[kept].astype("int64").tolist())


def _micros(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Microseconds since the epoch (0 where there is no time), and where there is one."""
    has_time = ~np.isnat(times)
    return np.where(has_time, times.astype("int64"), 0).astype(float), has_time


def bunching_positions(radius_m: float = 200.0, max_age_seconds: int | None = None, cells: int = 1 << 20):
    """State function: compare each position with the stored positions of the route's other buses.

    A pair within ``radius_m`` (inclusive) is emitted, then the position
    replaces its own bus's stored one.  Positions never expire unless
    ``max_age_seconds`` is set, in which case older ones are ignored and
    dropped from the state.  A key may hold only some of a route's buses:
    ``kept`` tells for each record whether its bus is one of them.
    """
    max_age_us = None if max_age_seconds is None else int(max_age_seconds) * 1_000_000
    columns = ["partition", "offset", "lat", "lon", "event_time", "kept"]

    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        fleet = Fleet(*state.get) if state.exists else Fleet()
        latest = None
        for rows in _in_turns(chunks, ["partition", "offset"], columns, len(fleet.buses), cells):
            kept = rows["kept"].astype(bool) if "kept" in rows else np.ones(len(rows["bus_id"]), bool)
            micros, has_time = _micros(rows["event_time"])
            own = fleet.places(rows["bus_id"], kept)
            ri, bi, distance, stored = fleet.near(own, rows["lat"], rows["lon"], micros, radius_m, cells)
            if max_age_us is not None:
                fresh = has_time[ri] & (micros[ri] - stored <= max_age_us)
                ri, bi, distance = ri[fresh], bi[fresh], distance[fresh]
                if has_time.any():
                    latest = max(micros[has_time].max(), -np.inf if latest is None else latest)
            if len(ri):
                yield pd.DataFrame({
                    "partition": rows["partition"][ri].astype("int32"), "offset": rows["offset"][ri].astype("int64"),
                    "bus_id": rows["bus_id"][ri], "peer_bus_id": np.array(fleet.buses, dtype=object)[bi], "route_id": key[0],
                    "distance_m": distance, "event_time": rows["event_time"][ri]})
        if latest is not None:
            fleet.lat[latest - fleet.micros > max_age_us] = np.nan
        present = ~np.isnan(fleet.lat)
        if present.any():
            state.update(fleet.state(present))
        elif state.exists:
            state.remove()
    return update


ALERT_OUT = ("seq long, bus_id string, peer_bus_id string, route_id string, distance_m double, "
             "event_time timestamp, together_since timestamp")
ALERT_STATE = (BUNCHING_STATE + ", parts array<int>, reports array<long>, firsts array<long>, seconds array<long>, "
               "numbers array<long>, sinces array<long>, alerted array<boolean>")


def bunching_stretches(radius_m: float = 200.0, within_seconds: int = 300, after_seconds: int = 300,
                       cells: int = 1 << 20):
    """State function: alert once when two buses have stayed together for over ``after_seconds``.

    Whenever either of two buses reports, the two are compared; they are
    together if their positions are near enough in place and time.  The
    reports of both, counted together, number the comparisons, so a stretch
    is a run of numbers without a gap and only buses that are together need
    looking at.  A key may hold only some of a route's buses.  Those whose
    records have the same ``part`` are left to another key, unless it is 0.
    """
    within_us, after_us = within_seconds * 1_000_000, after_seconds * 1_000_000

    def compare(key: tuple, rows: dict[str, np.ndarray], held: tuple) -> tuple[tuple, pd.DataFrame]:
        """What is held after some more records, and their alerts."""
        fleet = Fleet(*held[:4])
        n = len(rows["bus_id"])
        micros, has_time = _micros(rows["event_time"])
        own = fleet.places(rows["bus_id"], np.ones(n, bool))
        parts, reports = np.zeros(len(fleet.buses), int), np.zeros(len(fleet.buses), int)
        parts[:len(held[4])], reports[:len(held[5])] = held[4], held[5]
        parts[own] = rows["part"]
        ri, bi, distance, stored = fleet.near(own, rows["lat"], rows["lon"], micros, radius_m, cells)
        mine = own[ri]
        near = has_time[ri] & (np.abs(micros[ri] - stored) <= within_us) & ((parts[mine] != parts[bi]) | (parts[mine] == 0))
        ri, bi, mine, distance = ri[near], bi[near], mine[near], distance[near]
        total = reports + np.bincount(own, minlength=len(reports))
        buses = fleet.state(np.ones(len(fleet.buses), bool)) + (parts.tolist(), total.tolist())
        if not len(ri) and not len(held[6]):  # as for most buses, none are together or were before
            return buses + ([],) * 5, pd.DataFrame()
        # Reports of a bus up to a record: the records of every bus in order, bus after bus.
        order = np.sort(own * n + np.arange(n))
        upto = lambda bus, record: reports[bus] + np.searchsorted(order, bus * n + record, "right") - np.searchsorted(order, bus * n)
        now = pd.DataFrame({"first": np.minimum(mine, bi), "second": np.maximum(mine, bi),
                            "number": upto(mine, ri) + upto(bi, ri), "since": micros[ri].astype("int64"),
                            "over": False, "record": ri, "peer": bi, "distance": distance})
        before = pd.DataFrame({"first": held[6], "second": held[7], "number": held[8], "since": held[9], "over": held[10]},
                              dtype="int64").assign(record=-1, peer=-1, distance=0.0)
        runs = pd.concat([before.astype({"over": bool}), now], ignore_index=True).sort_values(["first", "second", "number"])
        same = (runs["first"].diff() == 0) & (runs["second"].diff() == 0) & (runs["number"].diff() == 1)
        run = (~same).cumsum()
        seen = runs["record"] >= 0
        at = runs["since"]
        runs["since"] = at.groupby(run).transform("first")
        runs["over"] |= seen & (at - runs["since"] > after_us)
        alert = runs[runs["over"] & (runs["over"].groupby(run).cumsum() == 1) & seen]
        runs["over"] = runs["over"].groupby(run).transform("any")
        last = runs[runs["number"].to_numpy() == total[runs["first"].astype(int)] + total[runs["second"].astype(int)]]
        held = buses + tuple(last[c].tolist() for c in ("first", "second", "number", "since", "over"))
        record = alert["record"].to_numpy(dtype=int)
        return held, pd.DataFrame({
            "seq": rows["seq"][record], "bus_id": rows["bus_id"][record],
            "peer_bus_id": np.array(fleet.buses, dtype=object)[alert["peer"].to_numpy(dtype=int)], "route_id": key[0],
            "distance_m": alert["distance"].to_numpy(), "event_time": rows["event_time"][record],
            "together_since": alert["since"].to_numpy().astype("datetime64[us]")})

    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = before = state.get if state.exists else ((),) * 11
        for rows in _in_turns(chunks, ["seq"], ["seq", "lat", "lon", "event_time", "part"], len(held[0]), cells):
            held, alerts = compare(key, rows, held)
            if len(alerts):
                yield alerts
        if held is not before:
            state.update(held)
    return update


def forgetting(update, seconds: int):
    """``update`` for keys whose state goes away once the stream's event time is ``seconds`` past their last record."""
    def forget(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        frames = list(chunks)
        yield from update(key, iter(frames), state)
        if state.exists:
            latest = max((f["event_time"].max() for f in frames if f["event_time"].notna().any()), default=None)
            until = 0 if latest is None else int(latest.timestamp() * 1000) + seconds * 1000
            state.setTimeoutTimestamp(max(until, state.getCurrentWatermarkMs() + 1))
    return forget


cloudpickle.register_pickle_by_value(sys.modules[__name__])
