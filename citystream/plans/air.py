"""Named air-quality queries over a folder of tables, with SQL statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citystream.operators import air
from citystream.session import fresh_path
from citystream.sources.tables import read_table
from citystream.sources.topics import TOPICS
from citystream.streaming.io import RecordSink, publish_result


def _advisory_inputs(spark: SparkSession, base: str):
    return read_table(spark, base, "zone_aqi"), read_table(spark, base, "zone_profile")


def health_advisory(spark: SparkSession, base: str) -> DataFrame:
    return air.health_advisory(*_advisory_inputs(spark, base))


def latest_zone_advisory(spark: SparkSession, base: str) -> DataFrame:
    return air.latest_zone_advisory(*_advisory_inputs(spark, base))


def zone_advisory_changes(spark: SparkSession, base: str) -> DataFrame:
    """Changes of each zone's advisory, also published to the advisories topic."""
    run = fresh_path(spark, "zone_advisory_changes")
    changes = air.zone_advisory_changes(*_advisory_inputs(spark, base))
    return publish_result(changes, air.encode_advisories, RecordSink(path=f"{run}/topics"), TOPICS["health_advisories"],
                          f"{run}/changes")


def aqi_category_counts(spark: SparkSession, base: str) -> DataFrame:
    return air.aqi_category_counts(*_advisory_inputs(spark, base))


def zone_population_at_risk(spark: SparkSession, base: str) -> DataFrame:
    return air.zone_population_at_risk(*_advisory_inputs(spark, base))


def zone_labels(spark: SparkSession, base: str) -> DataFrame:
    return air.zone_labels(read_table(spark, base, "zone_profile"))


def aqi_emergencies(spark: SparkSession, base: str) -> DataFrame:
    return air.aqi_emergencies(read_table(spark, base, "air_quality"))


def sensor_advisories(spark: SparkSession, base: str) -> DataFrame:
    return air.sensor_advisories(read_table(spark, base, "air_quality"))


def valid_air_readings(spark: SparkSession, base: str) -> DataFrame:
    return air.valid_air_readings(read_table(spark, base, "air_quality"))


def zone_air_summary(spark: SparkSession, base: str) -> DataFrame:
    return air.zone_air_summary(read_table(spark, base, "air_quality"))


def aqi_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return air.aqi_quantiles(read_table(spark, base, "air_quality"))


def sensor_null_rates(spark: SparkSession, base: str) -> DataFrame:
    return air.sensor_null_rates(read_table(spark, base, "air_quality"))


def missing_aqi_estimates(spark: SparkSession, base: str) -> DataFrame:
    return air.missing_aqi_estimates(read_table(spark, base, "air_quality"))


def sensor_zone_drift(spark: SparkSession, base: str) -> DataFrame:
    return air.sensor_zone_drift(read_table(spark, base, "air_quality"))


# AQI band of a value: the first bound it is below, else Hazardous (null included).
_BAND = """case when {a} < 51 then 'Good' when {a} < 101 then 'Moderate'
     when {a} < 201 then 'Unhealthy' when {a} < 301 then 'Very Unhealthy' else 'Hazardous' end"""
_ADVICE = """case {c} when 'Good' then 'Enjoy outdoor activities'
     when 'Moderate' then 'Sensitive groups should be careful' when 'Unhealthy' then 'Wear masks outdoors'
     when 'Very Unhealthy' then 'Avoid outdoor activities' when 'Hazardous' then 'Stay indoors. Health emergency' end"""

# Readings matched to the profile whose id their zone text names as an integer.
_MATCHED = f"""
with keyed as (
  select *, case when regexp_matches(zone_id, '^\\s*[+-]?[0-9]+\\s*$')
                 then try_cast(trim(zone_id, ' \t\r\n') as integer) end as zone_key
  from zone_aqi),
matched as (
  select p.zone_id, p.zone_name, p.population, p.num_schools, k.aqi, k.event_time,
         {_BAND.format(a='k.aqi')} as AQI_Category
  from keyed k join zone_profile p on p.zone_id = k.zone_key)
"""

HEALTH_ADVISORY_SQL = _MATCHED + f"""
select zone_id, zone_name, population, num_schools, aqi, AQI_Category,
       {_ADVICE.format(c='AQI_Category')} as Health_Advisory, event_time
from matched
"""

LATEST_ZONE_ADVISORY_SQL = _MATCHED + f"""
, ranked as (
  select *, row_number() over (partition by zone_id
                               order by event_time desc, aqi desc nulls first) as rn
  from matched where event_time is not null)
select zone_id, zone_name, population, aqi, AQI_Category,
       {_ADVICE.format(c='AQI_Category')} as Health_Advisory, event_time
from ranked where rn = 1
"""

AQI_CATEGORY_COUNTS_SQL = _MATCHED + """
select zone_id, cast(event_time as date) as date, AQI_Category, count(*) as readings
from matched where event_time is not null group by 1, 2, 3
"""

ZONE_POPULATION_AT_RISK_SQL = _MATCHED + """
, per_zone as (
  select date_trunc('hour', event_time) as hour_start, zone_id, any_value(population) as population,
         any_value(num_schools) as num_schools,
         bool_or(AQI_Category in ('Very Unhealthy', 'Hazardous')) as risk
  from matched where event_time is not null group by 1, 2)
select hour_start, count(*) filter (where risk) as zones_at_risk,
       cast(coalesce(sum(population) filter (where risk), 0) as bigint) as population_at_risk,
       cast(coalesce(sum(coalesce(num_schools, 0)) filter (where risk), 0) as bigint) as schools_at_risk
from per_zone group by 1
"""

ZONE_LABELS_SQL = """
select zone_id, concat_ws(' ', cast(zone_id as varchar), zone_name, cast(population as varchar),
                          cast(num_schools as varchar)) as zone_label
from zone_profile
"""

AQI_EMERGENCIES_SQL = """
select 'AQI_EMERGENCY' as incident_type, zone as location,
       'Hazardous AQI detected at Sensor ' || sensor_id || ' (AQI = ' ||
       case when aqi = floor(aqi) then cast(cast(aqi as bigint) as varchar) else cast(aqi as varchar) end
       || ')' as message, event_time
from air_quality where aqi > 300 and not isnan(aqi)
"""

SENSOR_ADVISORIES_SQL = f"""
select seq, sensor_id, zone, aqi, {_BAND.format(a='aqi')} as AQI_Category,
       {_ADVICE.format(c=_BAND.format(a='aqi'))} as Health_Advisory, event_time
from air_quality where aqi is not null and not isnan(aqi)
"""

VALID_AIR_READINGS_SQL = """
select * from air_quality where aqi is not null and not isnan(aqi) and aqi between 0 and 500
"""

ZONE_AIR_SUMMARY_SQL = """
select zone, time_bucket(interval 15 minute, event_time) as window_start,
       time_bucket(interval 15 minute, event_time) + interval 15 minute as window_end,
       count(*) as readings, avg(pm25) as avg_pm25, avg(pm10) as avg_pm10, avg(no2) as avg_no2,
       max(aqi) filter (where not isnan(aqi)) as max_aqi,
       count(*) filter (where aqi > 300 and not isnan(aqi)) as emergencies
from air_quality where zone is not null group by 1, 2, 3
"""

SENSOR_NULL_RATES_SQL = """
select sensor_id, count(*) as readings,
       count(*) filter (where aqi is null or isnan(aqi)) as failed,
       count(*) filter (where not isnan(aqi) and (aqi < 0 or aqi > 500)) as out_of_range,
       (count(*) filter (where aqi is null or isnan(aqi))) / count(*) as fail_rate
from air_quality group by sensor_id
"""

SENSOR_ZONE_DRIFT_SQL = """
with per_zone as (
  select sensor_id, zone, count(*) as n from air_quality where zone is not null group by 1, 2),
ranked as (
  select *, row_number() over (partition by sensor_id order by n desc, zone) as rk,
         sum(n) over (partition by sensor_id) as readings
  from per_zone)
select sensor_id, zone as home_zone, cast(readings as bigint) as readings,
       cast(readings - n as bigint) as drifted, (readings - n) / readings as drift_rate
from ranked where rk = 1
"""

ZONE_ADVISORY_CHANGES_SQL = _MATCHED + f"""
, ranked as (
  select *, row_number() over (partition by zone_id, event_time order by aqi desc nulls first) as rn
  from matched where event_time is not null),
banded as (
  select *, lag(AQI_Category) over (partition by zone_id order by event_time) as previous_category
  from ranked where rn = 1)
select zone_id, zone_name, aqi, AQI_Category, {_ADVICE.format(c='AQI_Category')} as Health_Advisory, previous_category,
       event_time, lead(event_time) over (partition by zone_id order by event_time) as valid_until
from banded where previous_category is distinct from AQI_Category
"""
