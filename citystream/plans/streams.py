"""Streaming jobs replayed over stored broker records, returning their final results.

Each query starts the job's streaming queries against the stored
``topic_messages`` table (read as a file stream), runs them with an
``availableNow`` trigger until the input is used up, and reads back what
the job published or archived.  Outputs and checkpoints go to a fresh
folder under the session's checkpoint root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citystream.operators.energy import SUMMARY_COLUMNS
from citystream.session import fresh_path
from citystream.sources.schemas import TABLE_SCHEMAS
from citystream.sources.tables import read_table, table_path
from citystream.sources.topics import TOPICS
from citystream.streaming import jobs
from citystream.streaming.io import AVAILABLE_NOW, RecordSink, RecordSource, await_each, read_archive, \
    read_latest, read_published, run_to_end

INCIDENT_JSON = "incidentType string, location string, message string, timestamp long"


def stored_records(base: str) -> RecordSource:
    """The stored broker records of a table folder, as a stream source."""
    return RecordSource(path=table_path(base, "topic_messages") + "*")


def stored_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stored table, one file or a folder of them, read as a stream."""
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name) + "*")


def decode_incident_messages(messages: DataFrame) -> DataFrame:
    v = F.from_json("value", INCIDENT_JSON)
    return messages.select(v["incidentType"].alias("incident_type"), v["location"].alias("location"),
                           v["message"].alias("message"), F.timestamp_millis(v["timestamp"]).alias("event_time"))


def aqi_emergency_stream(spark: SparkSession, base: str) -> DataFrame:
    run = fresh_path(spark, "aqi_emergency_stream")
    run_to_end(jobs.start_aqi_emergency_stream(spark, stored_records(base), RecordSink(path=f"{run}/topics"),
                                               f"{run}/checkpoint", archive_path=f"{run}/archive",
                                               trigger=AVAILABLE_NOW))
    return read_archive(spark, f"{run}/archive", INCIDENT_ROWS).drop("partition", "offset")


INCIDENT_ROWS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                          T.StructField("incident_type", T.StringType()), T.StructField("location", T.StringType()),
                          T.StructField("message", T.StringType()), T.StructField("event_time", T.TimestampType())])


def gridlock_stream(spark: SparkSession, base: str) -> DataFrame:
    run = fresh_path(spark, "gridlock_stream")
    run_to_end(jobs.start_gridlock_stream(spark, stored_records(base), RecordSink(path=f"{run}/topics"),
                                          f"{run}/checkpoint", archive_path=f"{run}/archive", trigger=AVAILABLE_NOW))
    return read_archive(spark, f"{run}/archive", INCIDENT_ROWS)


BUNCHING_ROWS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                          T.StructField("peer_bus_id", T.StringType()), T.StructField("incident_type", T.StringType()),
                          T.StructField("location", T.StringType()), T.StructField("message", T.StringType()),
                          T.StructField("distance_m", T.DoubleType()),
                          T.StructField("event_time", T.TimestampType())])


def bunching_stream(spark: SparkSession, base: str) -> DataFrame:
    run = fresh_path(spark, "bunching_stream")
    run_to_end(jobs.start_bunching_stream(spark, stored_records(base), RecordSink(path=f"{run}/topics"),
                                          f"{run}/checkpoint", archive_path=f"{run}/archive", trigger=AVAILABLE_NOW))
    return read_archive(spark, f"{run}/archive", BUNCHING_ROWS)


def incident_stream(spark: SparkSession, base: str) -> DataFrame:
    run = fresh_path(spark, "incident_stream")
    sink = RecordSink(path=f"{run}/topics")
    errors = await_each(*jobs.start_incident_streams(spark, stored_records(base), sink, f"{run}/checkpoints",
                                                     trigger=AVAILABLE_NOW))
    if errors:
        raise errors[0]
    return read_published(spark, sink, TOPICS["incidents"])


DEAD_LETTER_ROWS = T.StructType([
    T.StructField("source_topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("error_reason", T.StringType()),
    T.StructField("payload", T.StringType())])


def dead_letter_stream(spark: SparkSession, base: str) -> DataFrame:
    run = fresh_path(spark, "dead_letter_stream")
    run_to_end(jobs.start_dead_letter_stream(spark, stored_records(base), RecordSink(path=f"{run}/topics"),
                                             f"{run}/checkpoint", archive_path=f"{run}/archive",
                                             trigger=AVAILABLE_NOW))
    return read_archive(spark, f"{run}/archive", DEAD_LETTER_ROWS)


def meter_dead_letter_stream(spark: SparkSession, base: str) -> DataFrame:
    run = fresh_path(spark, "meter_dead_letter_stream")
    run_to_end(jobs.start_meter_dead_letter_stream(spark, stored_records(base), RecordSink(path=f"{run}/topics"),
                                                   f"{run}/checkpoint", archive_path=f"{run}/archive",
                                                   trigger=AVAILABLE_NOW))
    return read_archive(spark, f"{run}/archive", DEAD_LETTER_ROWS)


ENRICHED_ROWS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                          T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def enrich_routes_stream(spark: SparkSession, base: str) -> DataFrame:
    run = fresh_path(spark, "enrich_routes_stream")
    schedule = read_table(spark, base, "route_schedule")
    run_to_end(jobs.start_enrich_routes_stream(spark, stored_records(base), schedule,
                                               RecordSink(path=f"{run}/topics"), f"{run}/checkpoint",
                                               archive_path=f"{run}/archive", trigger=AVAILABLE_NOW))
    return read_archive(spark, f"{run}/archive", ENRICHED_ROWS)


def health_advisory_stream(spark: SparkSession, base: str) -> DataFrame:
    run = fresh_path(spark, "health_advisory_stream")
    zones = read_table(spark, base, "zone_profile")
    run_to_end(jobs.start_health_advisory_stream(spark, table_path(base, "zone_aqi") + "*", zones, f"{run}/out",
                                                 f"{run}/checkpoint", trigger=AVAILABLE_NOW, fmt="parquet"))
    return spark.read.parquet(f"{run}/out")


MONITOR_ROWS = T.StructType([T.StructField("records", T.LongType()), T.StructField("missing_aqi", T.LongType()),
                         T.StructField("malformed", T.LongType()), T.StructField("missing_rate", T.DoubleType()),
                         T.StructField("batch_id", T.LongType())])


def air_feed_monitor_stream(spark: SparkSession, base: str) -> DataFrame:
    run = fresh_path(spark, "air_feed_monitor_stream")
    run_to_end(jobs.start_air_feed_monitor(spark, stored_records(base), f"{run}/report", f"{run}/checkpoint",
                                           trigger=AVAILABLE_NOW))
    report = read_archive(spark, f"{run}/report", MONITOR_ROWS)
    latest = report.agg(F.max_by(F.struct("records", "missing_aqi", "malformed", "missing_rate"),
                                 "batch_id").alias("r"))
    return latest.select("r.records", "r.missing_aqi", "r.malformed", "r.missing_rate")


FEED_ROWS = T.StructType([T.StructField("feed", T.StringType()), T.StructField("partition", T.IntegerType()),
                      T.StructField("offset", T.LongType()), T.StructField("zone", T.StringType()),
                      T.StructField("message", T.StringType())])


def traffic_priority_feeds(spark: SparkSession, base: str) -> DataFrame:
    run = fresh_path(spark, "traffic_priority_feeds")
    run_to_end(*jobs.start_traffic_priority_feeds(spark, stored_records(base), f"{run}/urgent", f"{run}/analytic",
                                                  f"{run}/checkpoints", analytic_rate_limit=1, trigger=AVAILABLE_NOW))
    urgent = read_archive(spark, f"{run}/urgent", FEED_ROWS)
    return urgent.unionByName(read_archive(spark, f"{run}/analytic", FEED_ROWS))


SUMMARY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("total_kwh_consumed", T.DoubleType()), T.StructField("avg_power_factor", T.DoubleType()),
    T.StructField("peak_voltage", T.DoubleType()), T.StructField("ward_id", T.StringType()),
    T.StructField("date", T.DateType())])


def ward_energy_stream(spark: SparkSession, base: str) -> DataFrame:
    run = fresh_path(spark, "ward_energy_stream")
    run_to_end(*jobs.start_ward_energy_stream(spark, stored_records(base), RecordSink(path=f"{run}/topics"),
                                              f"{run}/parquet", f"{run}/checkpoints", trigger=AVAILABLE_NOW))
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{run}/parquet").select(*SUMMARY_COLUMNS)


ALERT_ROWS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("peer_bus_id", T.StringType()),
                           T.StructField("incident_type", T.StringType()), T.StructField("location", T.StringType()),
                           T.StructField("message", T.StringType()), T.StructField("event_time", T.TimestampType()),
                           T.StructField("together_since", T.TimestampType())])


def bunching_alert_stream(spark: SparkSession, base: str) -> DataFrame:
    """One alert for each time that two buses of a route stayed together for over five minutes."""
    run = fresh_path(spark, "bunching_alert_stream")
    run_to_end(jobs.start_bunching_alert_stream(stored_table(spark, base, "bus_gps"), RecordSink(path=f"{run}/topics"),
                                                f"{run}/checkpoint", archive_path=f"{run}/archive", trigger=AVAILABLE_NOW))
    return read_archive(spark, f"{run}/archive", ALERT_ROWS)


DATED = T.StructType([T.StructField("event_date", T.DateType())])
QUARANTINED = T.StructType([T.StructField("topic", T.StringType())])


def archived_per_day(spark: SparkSession, path: str) -> DataFrame:
    """Records per topic and event date in a telemetry archive, with those in quarantine."""
    counts = [read_archive(spark, f"{path}/{feed}", DATED).select(
        F.lit(TOPICS[feed]).alias("topic"), "event_date", F.lit(1).alias("archived"), F.lit(0).alias("quarantined"))
        for feed in jobs.DECODERS]
    counts.append(read_archive(spark, f"{path}/quarantine", QUARANTINED).select(
        "topic", F.lit(None).cast("date").alias("event_date"), F.lit(0).alias("archived"), F.lit(1).alias("quarantined")))
    return reduce(DataFrame.unionByName, counts).groupBy("topic", "event_date").agg(
        F.sum("archived").alias("archived"), F.sum("quarantined").alias("quarantined"))


def telemetry_archive_stream(spark: SparkSession, base: str) -> DataFrame:
    """The four feeds archived as typed tables, counted per topic and day."""
    run = fresh_path(spark, "telemetry_archive_stream")
    run_to_end(jobs.start_telemetry_archive(spark, stored_records(base), f"{run}/archive", f"{run}/checkpoint",
                                            trigger=AVAILABLE_NOW))
    return archived_per_day(spark, f"{run}/archive")


DEVICE_ROWS = T.StructType([T.StructField("topic", T.StringType()), T.StructField("device_id", T.StringType()),
                            T.StructField("event_time", T.TimestampType()), T.StructField("partition", T.IntegerType()),
                            T.StructField("offset", T.LongType()), T.StructField("payload", T.StringType()),
                            T.StructField("records", T.LongType())])


def device_state_stream(spark: SparkSession, base: str) -> DataFrame:
    """The newest record of every bus, junction, sensor and meter."""
    run = fresh_path(spark, "device_state_stream")
    run_to_end(jobs.start_device_state_stream(spark, stored_records(base), f"{run}/devices", f"{run}/checkpoint",
                                              trigger=AVAILABLE_NOW))
    return read_latest(spark, f"{run}/devices", DEVICE_ROWS)
