"""Named traffic queries over a folder of tables, with SQL statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citystream.operators import traffic
from citystream.sources.tables import read_table


def _signals(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "traffic_signals")


def gridlock_incidents(spark: SparkSession, base: str) -> DataFrame:
    return traffic.gridlock_incidents(_signals(spark, base))


def long_wait_runs(spark: SparkSession, base: str) -> DataFrame:
    return traffic.long_wait_runs(_signals(spark, base))


def gridlock_warnings(spark: SparkSession, base: str) -> DataFrame:
    return traffic.gridlock_warnings(_signals(spark, base))


def top_gridlock_junctions(spark: SparkSession, base: str) -> DataFrame:
    return traffic.top_gridlock_junctions(gridlock_incidents(spark, base))


def signal_retiming(spark: SparkSession, base: str) -> DataFrame:
    return traffic.signal_retiming(_signals(spark, base))


def zone_feed(spark: SparkSession, base: str) -> DataFrame:
    return traffic.zone_feed(_signals(spark, base))


def junction_wait_summary(spark: SparkSession, base: str) -> DataFrame:
    return traffic.junction_wait_summary(_signals(spark, base))


def retiming_by_junction(spark: SparkSession, base: str) -> DataFrame:
    return traffic.retiming_by_junction(_signals(spark, base))


def wait_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return traffic.wait_quantiles(_signals(spark, base))


def zone_traffic_counts(spark: SparkSession, base: str) -> DataFrame:
    return traffic.zone_traffic_counts(_signals(spark, base))


def junction_phase_mix(spark: SparkSession, base: str) -> DataFrame:
    return traffic.junction_phase_mix(_signals(spark, base))


# Per junction in (event_time, seq) order: a run id that every row of one
# run of long waits shares, and the position of each long row in its run.
_RUNS = """
with r as (
  select *, coalesce(avg_wait_sec > 180 and not isnan(avg_wait_sec), false) as long
  from traffic_signals where junction_id is not null),
g as (
  select *, sum(case when long then 0 else 1 end) over (
              partition by junction_id order by event_time, seq rows unbounded preceding) as run_id
  from r),
p as (
  select *, row_number() over (partition by junction_id, run_id order by event_time, seq) as pos
  from g where long)
"""

GRIDLOCK_INCIDENTS_SQL = _RUNS + """
select seq, 'TRAFFIC_GRIDLOCK' as incident_type, zone as location,
       'Gridlock detected at Junction ' || junction_id as message, event_time
from p where pos % 3 = 0
"""

LONG_WAIT_RUNS_SQL = _RUNS + """
select junction_id, arg_min(seq, (event_time, seq)) as first_seq, arg_max(seq, (event_time, seq)) as last_seq,
       min(event_time) as started, max(event_time) as ended, count(*) as length,
       cast(floor(count(*) / 3) as bigint) as incidents
from p group by junction_id, run_id
"""

TOP_GRIDLOCK_JUNCTIONS_SQL = "with inc as (" + GRIDLOCK_INCIDENTS_SQL + """),
counts as (
  select substr(message, 31) as junction_id, count(*) as incidents from inc group by 1)
select cast(row_number() over (order by incidents desc, junction_id asc) as integer) as rank,
       junction_id, incidents
from counts order by incidents desc, junction_id limit 20
"""

SIGNAL_RETIMING_SQL = """
select seq, junction_id, avg_wait_sec,
       '[HIGH] junction=' || coalesce(junction_id, 'null') || ' wait=' || cast(avg_wait_sec as varchar)
       || 's -> re-time' as message
from traffic_signals where avg_wait_sec > 180 and not isnan(avg_wait_sec)
"""

ZONE_FEED_SQL = "select seq, zone from traffic_signals"

JUNCTION_WAIT_SUMMARY_SQL = """
select junction_id, time_bucket(interval 15 minute, event_time) as window_start,
       time_bucket(interval 15 minute, event_time) + interval 15 minute as window_end,
       count(*) as readings,
       avg(avg_wait_sec) filter (where not isnan(avg_wait_sec)) as avg_wait_sec,
       max(avg_wait_sec) filter (where not isnan(avg_wait_sec)) as max_wait_sec,
       count(*) filter (where avg_wait_sec > 180 and not isnan(avg_wait_sec)) as long_readings,
       cast(coalesce(sum(vehicle_count), 0) as bigint) as vehicles
from traffic_signals group by 1, 2, 3
"""

RETIMING_BY_JUNCTION_SQL = """
select junction_id, count(*) as flags, min(event_time) as first_flag, max(event_time) as last_flag,
       max(avg_wait_sec) as max_wait_sec
from traffic_signals where avg_wait_sec > 180 and not isnan(avg_wait_sec) group by 1
"""

ZONE_TRAFFIC_COUNTS_SQL = """
select zone, date_trunc('minute', event_time) as minute_start, count(*) as events,
       cast(coalesce(sum(vehicle_count), 0) as bigint) as vehicles
from traffic_signals group by 1, 2
"""

JUNCTION_PHASE_MIX_SQL = """
with p as (select junction_id, event_time, upper(trim(signal_phase)) as phase from traffic_signals)
select junction_id, date_trunc('hour', event_time) as hour_start, count(*) as readings,
       count(*) filter (where phase = 'RED') as red, count(*) filter (where phase = 'GREEN') as green,
       count(*) filter (where phase = 'YELLOW') as yellow,
       count(*) filter (where phase is null or phase not in ('RED', 'GREEN', 'YELLOW')) as other,
       greatest(count(*) filter (where phase = 'RED'), count(*) filter (where phase = 'GREEN'),
                count(*) filter (where phase = 'YELLOW')) / count(*) as top_phase_share
from p group by 1, 2
"""
