"""Named incident queries across the three detectors, with SQL statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citystream.operators import incidents
from citystream.plans import air, traffic, transit


def incident_feed(spark: SparkSession, base: str) -> DataFrame:
    return incidents.incident_feed(air.aqi_emergencies(spark, base), traffic.gridlock_incidents(spark, base),
                                   transit.bunching_incidents(spark, base))


def incident_messages(spark: SparkSession, base: str) -> DataFrame:
    return incidents.encode_incidents(incident_feed(spark, base))


def incident_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    return incidents.incident_counts_hourly(incident_feed(spark, base))


def incident_cases(spark: SparkSession, base: str) -> DataFrame:
    return incidents.incident_cases(incident_feed(spark, base))


INCIDENT_FEED_SQL = ("select incident_type, location, message, event_time from (" + air.AQI_EMERGENCIES_SQL
                     + ") union all select incident_type, location, message, event_time from ("
                     + traffic.GRIDLOCK_INCIDENTS_SQL + ") union all select incident_type, location, message, "
                     "event_time from (" + transit.BUNCHING_INCIDENTS_SQL + ")")

INCIDENT_COUNTS_HOURLY_SQL = "with f as (" + INCIDENT_FEED_SQL + """)
select incident_type, location, date_trunc('hour', event_time) as hour_start, count(*) as incidents
from f group by 1, 2, 3
"""

INCIDENT_CASES_SQL = "with f as (" + INCIDENT_FEED_SQL + """),
marked as (
  select *, coalesce(event_time > lag(event_time) over w + interval 30 minute, true) as opens
  from f window w as (partition by incident_type, location order by event_time)),
numbered as (
  select *, sum(cast(opens as int)) over (partition by incident_type, location order by event_time
                                          rows between unbounded preceding and current row) as nth
  from marked)
select incident_type, location, min(event_time) as opened, max(event_time) as last_incident, count(*) as incidents,
       max(event_time) >= (select max(event_time) from f) - interval 30 minute as ongoing
from numbered group by incident_type, location, nth
"""
