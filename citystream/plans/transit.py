"""Named bus queries over a folder of tables, with SQL statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citystream.operators import transit
from citystream.sources.tables import read_table


def _gps(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "bus_gps")


def _schedule(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "route_schedule")


def valid_bus_positions(spark: SparkSession, base: str) -> DataFrame:
    return transit.valid_bus_positions(_gps(spark, base))


def bus_last_positions(spark: SparkSession, base: str) -> DataFrame:
    return transit.bus_last_positions(_gps(spark, base))


def route_service_summary(spark: SparkSession, base: str) -> DataFrame:
    return transit.route_service_summary(_gps(spark, base))


def approx_active_buses(spark: SparkSession, base: str) -> DataFrame:
    return transit.approx_active_buses(_gps(spark, base))


def latest_schedule(spark: SparkSession, base: str) -> DataFrame:
    return transit.latest_schedule(_schedule(spark, base))


def enrich_routes(spark: SparkSession, base: str) -> DataFrame:
    return transit.enrich_routes(_gps(spark, base), _schedule(spark, base))


def enrich_valid_routes(spark: SparkSession, base: str) -> DataFrame:
    return transit.enrich_valid_routes(_gps(spark, base), _schedule(spark, base))


def unscheduled_routes(spark: SparkSession, base: str) -> DataFrame:
    return transit.unscheduled_routes(_gps(spark, base), _schedule(spark, base))


def bunching_incidents(spark: SparkSession, base: str) -> DataFrame:
    return transit.bunching_incidents(_gps(spark, base))


def bunching_recent(spark: SparkSession, base: str) -> DataFrame:
    return transit.bunching_recent(_gps(spark, base))


def bunching_valid_positions(spark: SparkSession, base: str) -> DataFrame:
    return transit.bunching_valid_positions(_gps(spark, base))


def bunching_platoons(spark: SparkSession, base: str) -> DataFrame:
    pairs = transit.bunching_pairs(_gps(spark, base), max_age_seconds=transit.RECENT_SECONDS)
    return transit.bunching_platoons(pairs)


def route_bunching_hourly(spark: SparkSession, base: str) -> DataFrame:
    return transit.route_bunching_hourly(transit.bunching_pairs(_gps(spark, base)))


def bunching_episodes(spark: SparkSession, base: str) -> DataFrame:
    return transit.bunching_episodes(_gps(spark, base))


def route_reporting_gaps(spark: SparkSession, base: str) -> DataFrame:
    return transit.route_reporting_gaps(_gps(spark, base))


_VALID = "lat is not null and lon is not null and lat between 12.80 and 13.15 and lon between 77.45 and 77.80 " \
         "and not isnan(lat) and not isnan(lon)"

def bus_track_repair(spark: SparkSession, base: str) -> DataFrame:
    return transit.bus_track_repair(read_table(spark, base, "bus_gps"))


VALID_BUS_POSITIONS_SQL = f"select * from bus_gps where {_VALID}"

BUS_LAST_POSITIONS_SQL = """
with ranked as (
  select *, row_number() over (partition by bus_id order by event_time desc, seq desc) as rn
  from bus_gps where bus_id is not null and lat is not null and lon is not null)
select bus_id, route_id, lat, lon, speed_kmh, occupancy_pct, event_time, seq from ranked where rn = 1
"""

ROUTE_SERVICE_SUMMARY_SQL = """
select route_id, time_bucket(interval 15 minute, event_time) as window_start,
       time_bucket(interval 15 minute, event_time) + interval 15 minute as window_end,
       count(*) as positions, count(distinct bus_id) as buses, avg(speed_kmh) as avg_speed_kmh,
       avg(occupancy_pct) as avg_occupancy_pct, max(occupancy_pct) as max_occupancy_pct
from bus_gps where route_id is not null group by 1, 2, 3
"""

LATEST_SCHEDULE_SQL = """
select route_id, route_name, terminal, scheduled_arrival_time, line_no from (
  select *, row_number() over (partition by route_id order by line_no desc) as rn from route_schedule)
where rn = 1
"""

_ENRICH = "with cur as (" + LATEST_SCHEDULE_SQL + """)
select g.seq, g.bus_id, g.route_id, g.lat, g.lon, g.speed_kmh, g.occupancy_pct, g.event_time,
       case when c.route_id is null then 'UNKNOWN' else c.route_name end as route_name,
       case when c.route_id is null then 'UNKNOWN' else c.terminal end as terminal,
       c.scheduled_arrival_time
from {source} g left join cur c on c.route_id = g.route_id
"""

ENRICH_ROUTES_SQL = _ENRICH.format(source="bus_gps")
ENRICH_VALID_ROUTES_SQL = _ENRICH.format(source=f"(select * from bus_gps where {_VALID})")

UNSCHEDULED_ROUTES_SQL = """
select route_id, count(*) as positions, count(distinct bus_id) as buses, min(event_time) as first_seen,
       max(event_time) as last_seen
from bus_gps where route_id is not null and route_id not in (select route_id from route_schedule)
group by route_id
"""

# Brute force by as-of join: every position meets every other bus of its
# route, and the ASOF JOIN picks that bus's latest earlier position.
_BUNCHING = """
with pos as (
  select seq, bus_id, route_id, lat, lon, event_time,
         cast(epoch_us(event_time) as hugeint) * 10000000000 + seq as ord
  from {source}
  where bus_id is not null and route_id is not null and lat is not null and lon is not null),
roster as (select distinct route_id, bus_id as peer from pos),
probes as (
  select r.*, ro.peer from pos r join roster ro on ro.route_id = r.route_id and ro.peer <> r.bus_id),
cand as (
  select pr.*, p.lat as plat, p.lon as plon, p.event_time as pt
  from probes pr asof join pos p on p.route_id = pr.route_id and p.bus_id = pr.peer and p.ord < pr.ord),
hv as (
  select *, pow(sin(radians(lat - plat) / 2), 2)
            + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2) as a
  from cand),
d as (select *, 6371000.0 * 2 * atan2(sqrt(a), sqrt(1 - a)) as dist from hv)
select seq, peer as peer_bus_id, 'BUS_BUNCHING' as incident_type, route_id as location,
       'Bus ' || peer || ' and Bus ' || bus_id || ' are within ' || printf('%.2f', round(dist, 2))
       || ' metres.' as message, dist as distance_m, event_time
from d where dist <= 200 {extra}
"""

BUNCHING_INCIDENTS_SQL = _BUNCHING.format(source="bus_gps", extra="")
BUNCHING_RECENT_SQL = _BUNCHING.format(source="bus_gps", extra="and epoch_us(event_time) - epoch_us(pt) <= 300000000")
BUNCHING_VALID_POSITIONS_SQL = _BUNCHING.format(source=f"(select * from bus_gps where {_VALID})", extra="")

ROUTE_BUNCHING_HOURLY_SQL = "with inc as (" + BUNCHING_INCIDENTS_SQL + """),
parsed as (
  select location as route_id, date_trunc('hour', event_time) as hour_start, peer_bus_id,
         regexp_extract(message, '^Bus .* and Bus (.*) are within', 1) as bus_id, distance_m
  from inc),
buses as (
  select route_id, hour_start, count(distinct b) as buses
  from (select route_id, hour_start, bus_id as b from parsed
        union all select route_id, hour_start, peer_bus_id from parsed)
  group by 1, 2)
select p.route_id, p.hour_start, count(*) as incidents, any_value(b.buses) as buses,
       avg(distance_m) as mean_distance_m, min(distance_m) as min_distance_m
from parsed p join buses b using (route_id, hour_start)
group by 1, 2
"""

ROUTE_REPORTING_GAPS_SQL = """
with g as (
  select route_id, bus_id, event_time,
         (epoch_us(event_time) - epoch_us(lag(event_time) over (
             partition by route_id, bus_id order by event_time, seq))) / 1e6 as gap_sec
  from bus_gps where route_id is not null and bus_id is not null),
last as (
  select route_id, bus_id, max(event_time) as t from bus_gps
  where route_id is not null and bus_id is not null group by 1, 2),
silent as (
  select route_id, bus_id, e as event_time, (epoch_us(e) - epoch_us(t)) / 1e6 as gap_sec
  from last, (select max(t) as e from last) where t < e),
every as (select *, 1 as report from g union all select *, 0 from silent)
select route_id, date_trunc('hour', event_time) as hour_start, sum(report) as positions,
       max(gap_sec) as longest_gap_sec,
       arg_max(bus_id, (gap_sec, bus_id)) filter (where gap_sec is not null) as quietest_bus
from every group by 1, 2
"""

BUS_TRACK_REPAIR_SQL = f"""
with used as (
  select *, coalesce({_VALID}, false) as ok from bus_gps where bus_id is not null),
around as (
  select *, last_value(case when ok then {{'lat': lat, 'lon': lon, 't': epoch_us(event_time)}} end ignore nulls) over (
              partition by bus_id order by event_time, seq rows between unbounded preceding and current row) as a,
         first_value(case when ok then {{'lat': lat, 'lon': lon, 't': epoch_us(event_time)}} end ignore nulls) over (
              partition by bus_id order by event_time, seq rows between current row and unbounded following) as b
  from used),
placed as (
  select *, case when b.t > a.t then (epoch_us(event_time) - a.t) / (b.t - a.t) else 0 end as part from around)
select seq, bus_id, route_id, event_time,
       case when a is not null and b is not null then a.lat + (b.lat - a.lat) * part else coalesce(a.lat, b.lat) end as lat,
       case when a is not null and b is not null then a.lon + (b.lon - a.lon) * part else coalesce(a.lon, b.lon) end as lon,
       case when ok then 'measured' when a is not null and b is not null then 'interpolated'
            when a is not null or b is not null then 'carried' else 'none' end as origin,
       case when not ok and a is not null and b is not null then (b.t - a.t) / 1e6 end as gap_sec
from placed
"""
