"""Command-line entry points of the batch and streaming jobs.

Run with ``spark-submit citystream/cli.py <job> [options]`` or
``python -m citystream.cli <job> [options]``.  Streaming jobs need the
Kafka connector on the classpath (``--packages
org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version>``) and a shared
checkpoint folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from citystream.operators import air, quality
from citystream.session import build_session
from citystream.sources.files import read_schedule_csv, read_zone_aqi_json, read_zone_profiles_csv, \
    write_csv, write_single_csv
from citystream.sources.topics import TOPICS, decode_bus, replay_topic
from citystream.streaming import jobs
from citystream.streaming.io import BatchReports, RecordSink, RecordSource, await_each, records_stream


def health_advisory_job(spark: SparkSession, readings: str, zones: str, output: str,
                        single_file: bool = True) -> None:
    """Advisory batch job: JSON-line readings + CSV zone profiles -> CSV with header (overwritten)."""
    out = air.health_advisory(read_zone_aqi_json(spark, readings), read_zone_profiles_csv(spark, zones))
    (write_single_csv if single_file else write_csv)(out, output)


def dead_letter_report_csv(dead_records, output: str) -> None:
    """Overwrites a one-file CSV report (error_reason, count, pct) from dead-letter records."""
    dead = dead_records.select(
        F.get_json_object(F.col("value").cast("string"), "$.error_reason").alias("error_reason"))
    write_single_csv(quality.dead_letter_report(dead), output)


def dead_letter_report_job(spark: SparkSession, servers: str, output: str, topic: str = TOPICS["dlq"]) -> None:
    """Replays the dead-letter topic from the earliest offset (a bounded read) and writes the report."""
    dead_letter_report_csv(replay_topic(spark, servers, topic), output)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="citystream")
    sub = p.add_subparsers(dest="job", required=True)
    a = sub.add_parser("health-advisory", help="zone advisories from JSON readings and CSV profiles")
    a.add_argument("readings")
    a.add_argument("zones")
    a.add_argument("output")
    a.add_argument("--partitioned", action="store_true", help="write part files instead of one CSV")
    r = sub.add_parser("dead-letter-report", help="count and share of dead letters per reason")
    r.add_argument("servers")
    r.add_argument("output")
    e = sub.add_parser("ward-energy", help="stream ward energy windows to a topic and to Parquet")
    e.add_argument("servers")
    e.add_argument("parquet")
    e.add_argument("checkpoint_root")
    e.add_argument("--max-offsets-per-trigger", type=int, default=None)
    for name, text in (("validator", "dead letters of the bus and air feeds"),
                       ("meter-dead-letters", "dead letters of the meter feed"),
                       ("detectors", "AQI, gridlock and bunching incidents"),
                       ("bunching-alerts", "one alert when two buses have stayed together for five minutes"),
                       ("archive", "typed tables of all feeds that outlive the broker's retention"),
                       ("enrichment", "bus positions with schedule fields")):
        s = sub.add_parser(name, help=text)
        s.add_argument("servers")
        s.add_argument("checkpoint_root")
        if name == "enrichment":
            s.add_argument("schedule_csv")
        if name == "archive":
            s.add_argument("output")
    args = p.parse_args(argv)

    spark = build_session(app_name=f"citystream-{args.job}")
    if args.job == "health-advisory":
        health_advisory_job(spark, args.readings, args.zones, args.output, single_file=not args.partitioned)
        return
    if args.job == "dead-letter-report":
        dead_letter_report_job(spark, args.servers, args.output)
        return
    source, sink = RecordSource(servers=args.servers, starting="latest"), RecordSink(servers=args.servers)
    if args.job == "ward-energy":
        spark.streams.addListener(BatchReports(lambda batch: print(batch, flush=True)))
        queries = jobs.start_ward_energy_stream(spark, source, sink, args.parquet, args.checkpoint_root,
                                                rate_limit=args.max_offsets_per_trigger)
    elif args.job == "validator":
        queries = [jobs.start_dead_letter_stream(spark, source, sink, args.checkpoint_root)]
    elif args.job == "meter-dead-letters":
        queries = [jobs.start_meter_dead_letter_stream(spark, source, sink, args.checkpoint_root)]
    elif args.job == "bunching-alerts":
        positions = decode_bus(records_stream(spark, source, [TOPICS["bus_gps"]]))
        queries = [jobs.start_bunching_alert_stream(positions, sink, args.checkpoint_root)]
    elif args.job == "archive":
        queries = [jobs.start_telemetry_archive(spark, source, args.output, args.checkpoint_root)]
    elif args.job == "detectors":
        # Independent detectors: a failed one is reported, the others keep running.
        await_each(*jobs.start_incident_streams(spark, source, sink, args.checkpoint_root),
                   on_failure=lambda error: print(f"detector stopped: {error}", flush=True))
        return
    else:
        schedule = read_schedule_csv(spark, args.schedule_csv)
        queries = [jobs.start_enrich_routes_stream(spark, source, schedule, sink, args.checkpoint_root)]
    jobs.await_any_then_stop(spark, queries)


if __name__ == "__main__":
    main()
