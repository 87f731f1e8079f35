"""Bus jobs: GPS validation, schedule enrichment, bus bunching and service reports."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citystream.functions.geo import EARTH_RADIUS_M, haversine_m, in_box
from citystream.functions.text import fixed2
from citystream.functions.time import floor_time, hour_start, tumbling
from citystream.operators.components import components
from citystream.operators.joins import is_small, lookup_join
from citystream.operators.sequence import running_last, with_chunk

BUS_COLUMNS = ["seq", "bus_id", "route_id", "lat", "lon", "speed_kmh", "occupancy_pct", "event_time"]
SCHEDULE_FIELDS = ["route_name", "terminal", "scheduled_arrival_time"]
BUNCHING_RADIUS_M = 200.0
RECENT_SECONDS = 300
DEFAULT_ORDER = ("event_time", "seq")
# Time span of one chunk of a route's history (see ``operators.sequence``).  Short
# chunks keep each bus's per-chunk box small, so probe pruning drops more probes.
DEFAULT_SPLIT_SECONDS = 900
# So many chunks of a route make a span, which one task holds: longer spans carry fewer
# positions over, shorter ones spread a busy route over more tasks.
SPAN_CHUNKS = 24
# A task sorts so many positions by place, or about one kilobyte of memory for each.
PART_POSITIONS = 1 << 17
UNKNOWN = "UNKNOWN"


def valid_position(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """True inside the city's GPS box (bounds included); false for null or NaN."""
    return F.coalesce(in_box(lat, lon), F.lit(False))


def valid_bus_positions(gps: DataFrame) -> DataFrame:
    """Positions that pass GPS validation; the rest are the bus dead letters."""
    return gps.filter(valid_position())


def bus_last_positions(gps: DataFrame) -> DataFrame:
    """The latest known position of every bus, last by (event_time, seq).

    ``max_by`` is a partial aggregate: each task keeps one candidate per
    bus, so a bus with many rows never gathers in one place.
    """
    rows = gps.filter(F.col("bus_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    latest = rows.groupBy("bus_id").agg(
        F.max_by(F.struct(*[c for c in BUS_COLUMNS if c != "bus_id"]), F.struct("event_time", "seq")).alias("r"))
    return latest.select("bus_id", "r.route_id", "r.lat", "r.lon", "r.speed_kmh", "r.occupancy_pct",
                         "r.event_time", "r.seq")


def bus_track_repair(gps: DataFrame, split_seconds: int = 6 * 3600) -> DataFrame:
    """Every position of a bus, with missing and invalid ones put between the valid ones around them.

    ``origin`` says where a position comes from: ``measured``; ``interpolated``
    in proportion to time between the last valid position before and the first
    after, ``gap_sec`` apart; ``carried`` from the only one of the two there
    is; or ``none``.  A bus's history is split into chunks of time.
    """
    rows = gps.filter(F.col("bus_id").isNotNull()).select("seq", "bus_id", "route_id", "event_time", "lat", "lon")
    rows = with_chunk(rows, "event_time", split_seconds).withColumn(
        "valid", F.when(valid_position(), F.struct("lat", "lon", F.unix_micros("event_time").alias("at"))))
    # The first valid position after a row is the last one before it when time runs backwards.
    back = {"_time": -F.unix_micros("event_time"), "_seq": -F.col("seq"), "_chunk": -F.col("chunk")}
    rows = running_last(rows, ["bus_id"], "chunk", ["event_time", "seq"], "valid", "a").withColumns(back)
    rows = running_last(rows, ["bus_id"], "_chunk", ["_time", "_seq"], "valid", "b")
    a, b, gap = F.col("a"), F.col("b"), F.col("b.at") - F.col("a.at")
    part = F.when(gap > 0, (F.unix_micros("event_time") - a["at"]) / gap).otherwise(0.0)

    def between(axis: str) -> Column:
        point = a[axis] + (b[axis] - a[axis]) * part
        inside = F.greatest(F.least(a[axis], b[axis]), F.least(F.greatest(a[axis], b[axis]), point))
        return F.when(a.isNotNull() & b.isNotNull(), inside).otherwise(F.coalesce(a[axis], b[axis])).alias(axis)
    origin = (F.when(F.col("valid").isNotNull(), "measured").when(a.isNotNull() & b.isNotNull(), "interpolated")
              .when(a.isNotNull() | b.isNotNull(), "carried").otherwise("none"))
    return rows.select("seq", "bus_id", "route_id", "event_time", between("lat"), between("lon"), origin.alias("origin"),
                       F.when(origin == "interpolated", gap / 1_000_000).alias("gap_sec"))


def route_service_summary(gps: DataFrame, window: str = "15 minutes") -> DataFrame:
    """Positions, distinct buses, mean speed and occupancy per route and tumbling window."""
    rows = gps.filter(F.col("route_id").isNotNull())
    agg = (rows.groupBy("route_id", tumbling("event_time", window).alias("w"))
           .agg(F.count(F.lit(1)).alias("positions"),
                F.count_distinct("bus_id").alias("buses"),
                F.avg("speed_kmh").alias("avg_speed_kmh"),
                F.avg("occupancy_pct").alias("avg_occupancy_pct"),
                F.max("occupancy_pct").alias("max_occupancy_pct")))
    return agg.select("route_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "positions", "buses", "avg_speed_kmh", "avg_occupancy_pct", "max_occupancy_pct")


def approx_active_buses(gps: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct reporting buses per route and UTC hour, an estimate within the usual HLL bounds.

    Buses per route and hour are bounded by the fleet, so by default the
    count is exact in two aggregations: (route, hour, bus) triples are
    deduplicated map-side, then counted.  That is cheaper than a dense
    HyperLogLog++ buffer per group and has no error.  Pass ``rsd`` to use
    ``approx_count_distinct`` instead (for groups with very many ids).
    """
    rows = gps.filter(F.col("route_id").isNotNull() & F.col("bus_id").isNotNull())
    keys = ["route_id", hour_start("event_time").alias("hour_start")]
    if rsd is not None:
        return rows.groupBy(*keys).agg(F.approx_count_distinct("bus_id", rsd).alias("buses"))
    pairs = rows.groupBy(*keys, "bus_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("route_id", "hour_start").agg(F.count(F.lit(1)).alias("buses"))


def latest_schedule(schedule: DataFrame) -> DataFrame:
    """One row per route: the schedule line with the largest ``line_no`` wins."""
    latest = schedule.groupBy("route_id").agg(
        F.max_by(F.struct("route_name", "terminal", "scheduled_arrival_time", "line_no"), "line_no").alias("s"))
    return latest.select("route_id", "s.route_name", "s.terminal", "s.scheduled_arrival_time", "s.line_no")


def enrich_routes(gps: DataFrame, schedule: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Every position with route name, terminal and scheduled arrival from the current schedule.

    Exact text match on ``route_id``; a miss (null route included) gets
    ``unknown`` for name and terminal and a null arrival, while a matched
    blank name stays blank, so a match flag decides rather than a coalesce.
    The schedule is reduced to one row per route first, so a repeated route
    never multiplies positions, and it is broadcast after a size check.
    """
    current = latest_schedule(schedule).select(
        "route_id", *[F.col(c).alias(f"_s_{c}") for c in SCHEDULE_FIELDS], F.lit(True).alias("_hit"))
    joined = lookup_join(gps, current, "route_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        *gps.columns,
        F.when(hit, F.col("_s_route_name")).otherwise(F.lit(unknown)).alias("route_name"),
        F.when(hit, F.col("_s_terminal")).otherwise(F.lit(unknown)).alias("terminal"),
        F.when(hit, F.col("_s_scheduled_arrival_time")).alias("scheduled_arrival_time"))


def enrich_valid_routes(gps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Validation first, then enrichment of the valid positions only."""
    return enrich_routes(valid_bus_positions(gps), schedule)


def unscheduled_routes(gps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Routes seen in positions that no schedule line names, with their traffic.

    Positions are aggregated per route first (partial aggregation keeps a
    hot route cheap), and only the per-route rows meet the schedule in an
    anti join.
    """
    per_route = (gps.filter(F.col("route_id").isNotNull()).groupBy("route_id")
                 .agg(F.count(F.lit(1)).alias("positions"), F.count_distinct("bus_id").alias("buses"),
                      F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")))
    routes = schedule.select("route_id").distinct()
    side = F.broadcast(routes) if is_small(routes) else routes
    return per_route.join(side, "route_id", "left_anti")


def bunching_message(peer: Column | str, bus: Column | str, distance: Column | str) -> Column:
    peer = F.col(peer) if isinstance(peer, str) else peer
    bus = F.col(bus) if isinstance(bus, str) else bus
    return F.concat(F.lit("Bus "), peer, F.lit(" and Bus "), bus, F.lit(" are within "), fixed2(distance),
                    F.lit(" metres."))


def _axes(lat: Column | str, lon: Column | str) -> list[Column]:
    """The point on the sphere in metres along three axes; two points are never farther apart on an
    axis than on the ground."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [axis * F.lit(EARTH_RADIUS_M) for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _cell(lat: Column | str, lon: Column | str, radius_m: float, side: tuple[int, int, int] = (0, 0, 0)) -> Column:
    """Key of the cube (eight radii wide) that holds the point, or the point moved one radius along ``side``."""
    return F.xxhash64(*[F.floor((axis + F.lit(s * radius_m * 1.001)) / F.lit(8.0 * radius_m))
                        for axis, s in zip(_axes(lat, lon), side)])


def _near_cells(lat: Column | str, lon: Column | str, radius_m: float) -> Column:
    """Keys of all cubes with points within the radius: eight at most, mostly one or two."""
    return F.array_distinct(F.array(*[_cell(lat, lon, radius_m, side) for side in product((-1, 1), repeat=3)]))


def _by_span(pos: DataFrame, max_age_seconds: int | None, span_seconds: int, numbered: bool) -> DataFrame:
    """Positions brought together by route and span of time, with those that buses still hold when a span begins.

    The last position of a bus in a span is carried to the route's later
    spans, up to the one in which the bus reports again or to its greatest
    age.  With ``numbered``, ``_n`` says for a carried one how many reports
    the bus has made so far, and every span in which it reports gets one.

    The number of parts grows with the positions, which are counted first, and
    is at least the one the session shuffles into.  Adaptive execution would
    merge parts by their size here, but each position takes up many times
    that once it waits in every chunk, more than a task can sort in memory.
    """
    pos = with_chunk(pos.select("route_id", "bus_id", "_t", "_s", "lat", "lon"), "_t", span_seconds, "span")
    bus = Window.partitionBy("route_id", "bus_id").orderBy("span")
    last = (pos.groupBy("route_id", "bus_id", "span")
            .agg(F.max(F.struct("_t", "_s", "lat", "lon")).alias("last"), F.count(F.lit(1)).alias("rows"))
            .withColumns({"next": F.lead("span").over(bus), "_n": F.sum("rows").over(bus)}))
    spans = pos.select("route_id", "span").distinct().groupBy("route_id").agg(F.collect_list("span").alias("spans"))

    def holds(span: Column) -> Column:
        later = (span > F.col("span")) & (F.col("next").isNull() | (span <= F.col("next")))
        if max_age_seconds is None:
            return later
        young = span <= F.unix_micros("last._t") + F.lit(int(max_age_seconds) * 1_000_000)
        return later & ((young | F.coalesce(span == F.col("next"), F.lit(False))) if numbered else young)
    carried = last.join(spans, "route_id").select(
        "route_id", "bus_id", "last.*", "_n", F.explode(F.filter("spans", holds)).alias("span"))
    rows = pos.withColumn("_n", F.lit(None).cast("long")).unionByName(carried)
    parts = max(int(pos.sparkSession.conf.get("spark.sql.shuffle.partitions")), pos.count() // PART_POSITIONS + 1)
    return (rows if numbered else rows.drop("_n")).repartition(parts, "route_id", "span")


def _not_after(t: str, s: str, other_t: str, other_s: str) -> Column:
    """Row ``t, s`` comes before the other in order, or is level with it."""
    level = F.struct(F.col(s).alias("s")) <= F.struct(F.col(other_s).alias("s"))
    return (F.col(t) < F.col(other_t)) | ((F.col(t) == F.col(other_t)) & level)


def bunching_probes(pos: DataFrame, radius_m: float, max_age_seconds: int | None, split_seconds: int,
                    prune: bool = True, numbered: bool = False) -> DataFrame:
    """Each position with the stored positions of the other buses on its route, of those in cells near it if ``prune``.

    A stored position holds after its own row up to and with the bus's next
    report, ``until`` (null: to the end of the span), and waits in its own
    cell in every chunk of that time.  A position looks for others in its own
    chunk, in all cells near it.
    """
    split, span = split_seconds * 1_000_000, SPAN_CHUNKS * split_seconds * 1_000_000
    rows = _by_span(pos, max_age_seconds, SPAN_CHUNKS * split_seconds, numbered)
    bus = Window.partitionBy("route_id", "bus_id", "span")
    report = bus.orderBy("_t", "_s", "lat", "lon")
    numbers = {}
    if numbered:
        numbers = {"_n": F.sum(F.coalesce("_n", F.lit(1))).over(report), "_before": F.sum(F.coalesce("_n", F.lit(0))).over(bus),
                   "_total": F.sum(F.coalesce("_n", F.lit(1))).over(bus)}
    chunk = lambda micros: micros - F.pmod(micros, F.lit(split))
    since = F.unix_micros("_t")
    until = F.coalesce(F.unix_micros("until._t"), F.col("span") + F.lit(span - 1))
    if max_age_seconds is not None:
        until = F.least(until, since + F.lit(int(max_age_seconds) * 1_000_000))
    rows = rows.withColumns(numbers | {"until": F.lead(F.struct("_t", "_s")).over(report)}).withColumns(
        {"until": F.struct(F.col("until._t").alias("t"), F.col("until._s").alias("s"), chunk(until).alias("chunk")),
         "own_chunk": chunk(since), "own_cell": _cell("lat", "lon", radius_m) if prune else F.lit(0).cast("long")})
    place = lambda chunk, cell, held: F.struct(chunk.alias("chunk"), cell.alias("cell"), F.lit(held).alias("held"))
    first = F.greatest("own_chunk", "span")
    places = F.transform(F.sequence(first, F.greatest(first, "until.chunk"), F.lit(split)), lambda c: place(c, F.col("own_cell"), True))
    if prune:
        around = F.array_except(_near_cells("lat", "lon", radius_m), F.array("own_cell"))
        places = F.concat(places, F.transform(around, lambda c: place(F.col("own_chunk"), c, False)))
    stored = F.struct(F.col("bus_id").alias("peer"), F.col("lat").alias("peer_lat"), F.col("lon").alias("peer_lon"),
                      F.col("_t").alias("since_t"), F.col("_s").alias("since_s"), F.col("until.t").alias("until_t"),
                      F.col("until.s").alias("until_s"), *[F.col(c).alias(f"peer{c}") for c in numbers])
    # A row in a place has only what it is there for: most are only met, and all of them are sorted by place.
    # Positions carried from earlier spans are only met: their own chunk lies before the span, where none is stored.
    rows = rows.withColumn("place", F.explode(places)).select(
        "route_id", "span", "place.chunk", "place.cell", F.when(F.col("place.held"), stored).alias("stored"),
        F.when(F.col("place.chunk") == F.col("own_chunk"), F.struct("bus_id", "_t", "_s", "lat", "lon", *numbers)).alias("report"))
    # No join: its keys would have to be those by which the rows lie together, and it would move them all again.
    met = F.collect_list("stored").over(Window.partitionBy("route_id", "span", "chunk", "cell"))
    return (rows.withColumn("met", met).filter(F.col("report").isNotNull())
            .select("route_id", "span", "report.*", F.inline("met"))
            .filter((F.col("peer") != F.col("bus_id")) & ~_not_after("_t", "_s", "since_t", "since_s")
                    & (F.col("until_t").isNull() | _not_after("_t", "_s", "until_t", "until_s"))))


def bunching_pairs(gps: DataFrame, radius_m: float = BUNCHING_RADIUS_M, max_age_seconds: int | None = None,
                   order: Sequence[str] = DEFAULT_ORDER,
                   split_seconds: int = DEFAULT_SPLIT_SECONDS, prune: bool = True,
                   numbered: bool = False) -> DataFrame:
    """Every (position, other bus) pair where the other bus's stored position is within ``radius_m``.

    The stored position of a bus is its latest earlier row on the route in
    ``order``; it never expires unless ``max_age_seconds`` is given.  Rows
    need a bus id, a route id, both coordinates and a time.

    Plan: positions are brought together once, by route and span of time, with
    those that buses still hold from earlier spans.  There, each position
    meets the stored positions in its time chunk and in the grid cells near it,
    each with the time in which it holds, so neither these nor the pairs are
    shuffled: what is moved grows with the positions, about one row for each.
    Without ``prune``, it meets those of the whole route, with the same rows.  Returns ``bus_id``, ``peer_bus_id``, ``route_id``, the
    order columns, ``distance_m`` and the stored time ``peer_time``.  With
    ``numbered`` also ``comparison``, which counts the comparisons of the two
    buses, those without an incident included, the ``span``, and in
    ``first_of_span`` and ``last_of_span`` the numbers with which it begins and ends.
    """
    t, s = order
    pos = (gps.filter(F.col("bus_id").isNotNull() & F.col("route_id").isNotNull()
                      & F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col(t).isNotNull())
           .select(F.col(t).alias("_t"), F.col(s).alias("_s"), "bus_id", "route_id", "lat", "lon"))
    pairs = bunching_probes(pos, radius_m, max_age_seconds, split_seconds, prune, numbered)
    if max_age_seconds is not None:
        age = F.unix_micros("_t") - F.unix_micros("since_t")
        pairs = pairs.filter(age <= F.lit(int(max_age_seconds) * 1_000_000))
    pairs = pairs.withColumn("distance_m", haversine_m("peer_lat", "peer_lon", "lat", "lon"))
    return pairs.filter(F.col("distance_m") <= F.lit(float(radius_m))).select(
        F.col("_s").alias(s), "bus_id", F.col("peer").alias("peer_bus_id"), "route_id",
        F.col("_t").alias(t), "distance_m", F.col("since_t").alias("peer_time"),
        # The nth report of a bus on its route meets the mth of the other: their sum numbers the comparisons.
        *([(F.col("_n") + F.col("peer_n")).alias("comparison"), "span",
           (F.col("_before") + F.col("peer_before") + 1).alias("first_of_span"),
           (F.col("_total") + F.col("peer_total")).alias("last_of_span")] if numbered else []))


def bunching_incidents(gps: DataFrame, radius_m: float = BUNCHING_RADIUS_M, max_age_seconds: int | None = None,
                       order: Sequence[str] = DEFAULT_ORDER,
                       split_seconds: int = DEFAULT_SPLIT_SECONDS, prune: bool = True) -> DataFrame:
    """A bus-bunching incident per position and other bus of its route last seen within ``radius_m``."""
    pairs = bunching_pairs(gps, radius_m, max_age_seconds, order, split_seconds, prune)
    return pairs.select(
        order[1], "peer_bus_id", F.lit("BUS_BUNCHING").alias("incident_type"),
        F.col("route_id").alias("location"),
        bunching_message("peer_bus_id", "bus_id", "distance_m").alias("message"),
        "distance_m", order[0])


def bunching_recent(gps: DataFrame, max_age_seconds: int = RECENT_SECONDS, **kwargs) -> DataFrame:
    """Bunching that ignores stored positions older than ``max_age_seconds`` (exactly the age still counts)."""
    return bunching_incidents(gps, max_age_seconds=max_age_seconds, **kwargs)


def bunching_valid_positions(gps: DataFrame, **kwargs) -> DataFrame:
    """Bunching over validated positions only: rejected rows neither alert nor update state."""
    return bunching_incidents(valid_bus_positions(gps), **kwargs)


def bunching_episodes(gps: DataFrame, max_age_seconds: int = RECENT_SECONDS, **kwargs) -> DataFrame:
    """How long buses run together: each unbroken run of incidents between two buses of a route.

    The two are compared whenever either reports.  A comparison without an
    incident ends the episode, so the incidents of one are numbered without
    a gap.  One row per episode, the smaller bus id first.

    Incidents are put together where they arise, within a span of time.  Only
    what reaches the first or last comparison of a span is moved, to be
    joined with what comes before or after it.
    """
    pairs = bunching_pairs(gps, max_age_seconds=max_age_seconds, numbered=True, **kwargs)
    keys = ["route_id", "bus_a", "bus_b"]
    pairs = pairs.withColumns({"bus_a": F.least("bus_id", "peer_bus_id"), "bus_b": F.greatest("bus_id", "peer_bus_id")})
    run = F.col("comparison") - F.row_number().over(Window.partitionBy("route_id", "span", "bus_a", "bus_b").orderBy("comparison"))
    parts = (pairs.withColumn("run", run).groupBy("route_id", "span", "bus_a", "bus_b", "run")
             .agg(F.min_by("seq", "comparison").alias("first_seq"), F.max_by("seq", "comparison").alias("last_seq"),
                  F.min_by("event_time", "comparison").alias("started"),
                  F.max_by("event_time", "comparison").alias("ended"),
                  F.count(F.lit(1)).alias("incidents"), F.min("distance_m").alias("closest_m"),
                  F.min("comparison").alias("first"),
                  ((F.min("comparison") == F.min("first_of_span")) | (F.max("comparison") == F.min("last_of_span"))).alias("open")))
    before = Window.partitionBy(*keys).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    joined = (parts.filter("open").withColumn("run", F.col("first") - F.coalesce(F.sum("incidents").over(before), F.lit(0)))
              .groupBy(*keys, "run")
              .agg(F.min_by("first_seq", "first").alias("first_seq"), F.max_by("last_seq", "first").alias("last_seq"),
                   F.min_by("started", "first").alias("started"), F.max_by("ended", "first").alias("ended"),
                   F.sum("incidents").alias("incidents"), F.min("closest_m").alias("closest_m")).drop("run"))
    return parts.filter("not open").select(*joined.columns).unionByName(joined)


def route_bunching_hourly(pairs: DataFrame) -> DataFrame:
    """Per route and UTC hour: bunching incidents, buses involved, mean and closest distance.

    ``pairs`` are bunching pairs (``bunching_pairs``), which are searched for
    once.  Each counts for both of its buses, but its distance only for the
    one that reported, so sums per bus give the incidents and exact buses.
    """
    both = F.array(F.struct(F.col("bus_id").alias("bus"), F.col("distance_m").alias("distance")),
                   F.struct(F.col("peer_bus_id").alias("bus"), F.lit(None).cast("double").alias("distance")))
    buses = (pairs.select("route_id", hour_start("event_time").alias("hour_start"), F.inline(both))
             .groupBy("route_id", "hour_start", "bus")
             .agg(F.count("distance").alias("incidents"), F.sum("distance").alias("total"), F.min("distance").alias("closest")))
    return buses.groupBy("route_id", "hour_start").agg(
        F.sum("incidents").alias("incidents"), F.count(F.lit(1)).alias("buses"),
        (F.sum("total") / F.sum("incidents")).alias("mean_distance_m"), F.min("closest").alias("min_distance_m"))


def route_reporting_gaps(gps: DataFrame, split_seconds: int = 3600) -> DataFrame:
    """Per route and UTC hour: the longest silence of any bus, and which bus it was.

    A gap is the time from a bus's previous report on the route to its
    current one, attributed to the hour of the current report (first
    reports have none).  A bus that stops for good is silent until the latest
    report of any bus; that gap belongs to the latest hour, which may have no
    positions on the route.  The previous report comes from a window inside
    (route, bus, time chunk), with the chunk's first row taking the bus's
    last report of earlier chunks from a per-chunk summary, so a bus with a
    long history never sits in one task.
    """
    pos = (gps.filter(F.col("route_id").isNotNull() & F.col("bus_id").isNotNull())
           .select("route_id", "bus_id", "event_time", "seq"))
    pos = with_chunk(pos, "event_time", split_seconds)
    keys = ["route_id", "bus_id", "chunk"]
    local = pos.withColumn("_prev", F.lag("event_time").over(Window.partitionBy(*keys).orderBy("event_time", "seq")))
    last = local.groupBy(*keys).agg(F.max("event_time").alias("_last"))
    carry = last.select(*keys, F.lag("_last").over(
        Window.partitionBy("route_id", "bus_id").orderBy("chunk")).alias("_carry"))
    rows = (local.join(carry, keys, "inner")
            .withColumn("prev", F.coalesce("_prev", "_carry"))
            .withColumn("gap_sec", (F.unix_micros("event_time") - F.unix_micros("prev")) / F.lit(1_000_000)))
    end = F.lit(pos.agg(F.max("event_time")).first()[0]).cast("timestamp")
    silent = (last.groupBy("route_id", "bus_id").agg(F.max("_last").alias("_last")).filter(F.col("_last") < end)
              .select("route_id", "bus_id", end.alias("event_time"), F.lit(None).cast("long").alias("seq"),
                      ((F.unix_micros(end) - F.unix_micros("_last")) / F.lit(1_000_000)).alias("gap_sec")))
    rows = rows.select(*silent.columns, F.lit(1).alias("report")).unionByName(silent.withColumn("report", F.lit(0)))
    return (rows.groupBy("route_id", hour_start("event_time").alias("hour_start"))
            .agg(F.sum("report").alias("positions"),
                 F.max("gap_sec").alias("longest_gap_sec"),
                 F.max_by("bus_id", F.when(F.col("gap_sec").isNotNull(), F.struct("gap_sec", "bus_id")))
                 .alias("quietest_bus")))


def _joined_buses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same connections with fewer links: in every batch, each bus is linked once, with the first of those it hangs together with."""
    for batch in batches:
        if not len(batch):
            continue
        route, window = (batch.column(c).dictionary_encode().indices.to_numpy() for c in ("route_id", "window_start"))
        bus = pa.concat_arrays([batch.column("bus"), batch.column("other")]).dictionary_encode()
        place = route.astype(np.int64) * len(batch) + window
        nodes, first, at = np.unique(np.tile(place, 2) * len(bus.dictionary) + bus.indices.to_numpy(),
                                     return_index=True, return_inverse=True)
        a, b = np.split(at, 2)
        label, before = np.arange(len(nodes)), None
        while before is None or (label != before).any():
            before = label.copy()
            low = np.minimum(before[a], before[b])
            for end in (a, b):
                np.minimum.at(label, before[end], low)
            while (label != label[label]).any():
                label = label[label]
        linked = np.flatnonzero(label != np.arange(len(nodes)))
        row = pa.array(first[linked] % len(batch))
        ends = [bus.dictionary.take(bus.indices.take(pa.array(first[i]))) for i in (linked, label[linked])]
        yield pa.RecordBatch.from_arrays([batch.column("route_id").take(row), batch.column("window_start").take(row), *ends],
                                         names=["route_id", "window_start", "bus", "other"])


def bunching_platoons(pairs: DataFrame, window_seconds: int = 900) -> DataFrame:
    """Buses chained by bunching on a route within each window: connected components of the pair graph.

    ``pairs`` are bunching pairs (``bunching_pairs``, usually with the
    five-minute age rule).  Where they arise, they are first reduced to a link
    or so for each bus.  All windows and routes are then solved together in
    one distributed search, so a busy route's pairs never gather in one task.
    A platoon is named by its smallest bus id in binary order.
    """
    links = pairs.select("route_id", floor_time("event_time", window_seconds).alias("window_start"),
                         F.col("bus_id").alias("bus"), F.col("peer_bus_id").alias("other"))
    links = links.mapInArrow(_joined_buses, links.schema)
    node = lambda bus: F.struct("route_id", "window_start", F.col(bus).alias("bus"))
    found = components(links.select(node("bus").alias("a"), node("other").alias("b")))
    return (found.groupBy("component").agg(F.array_sort(F.collect_list("node.bus")).alias("members"))
            .select("component.route_id", "component.window_start", F.col("component.bus").alias("platoon_id"),
                    F.size("members").alias("buses"), "members"))
