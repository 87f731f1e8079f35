"""Streaming jobs: source to sink, checkpointed, restartable.

Every job takes a ``RecordSource``, a ``RecordSink`` and a checkpoint
folder, starts its queries and returns them.  Checkpoints hold offsets and
state, so a stopped job resumes where it left off; outputs written per
micro-batch are replaced, not duplicated, when a batch is replayed.

``trigger`` defaults to a 10-second processing-time trigger; pass
``{"availableNow": True}`` to process what is available and stop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from citystream.functions.aqi import above
from citystream.functions.json import extend_map, json_object
from citystream.functions.time import utc_date
from citystream.operators import air, energy, incidents, quality, traffic, transit
from citystream.operators.joins import is_small
from citystream.sources import schemas
from citystream.sources.topics import TOPICS, decode_air, decode_bus, decode_fields, decode_meters, decode_traffic, \
    json_items, keep_decoded, object_ok, parse_object, value_text
from citystream.streaming import state
from citystream.streaming.io import (RecordSink, RecordSource, archive, archive_dated, publish, records_stream,
                                     start_batches, start_publisher)

def _fanout(df: DataFrame, sink: RecordSink, topic: str, encode, archive_path: str | None,
            checkpoint: str, name: str, trigger: dict | None, output_mode: str = "append") -> StreamingQuery:
    """One query per job: each micro-batch is published (encoded) and, optionally, archived typed."""
    outputs = [lambda b, i: publish(encode(b), sink, topic, name, i)]
    if archive_path:
        outputs.append(lambda b, i: archive(b, archive_path, i))
    return start_batches(df, outputs, checkpoint, name, trigger, output_mode)


# ---------------------------------------------------------------- incidents

def aqi_emergency_incidents(records: DataFrame, threshold: float = 300.0) -> DataFrame:
    """Stateless AQI detector on air records; late records still alert.

    Only the fields it needs are decoded, each on its own: a record alerts
    whenever its ``aqi`` is a number above the threshold, whatever the type
    of its other fields.
    """
    rows = decode_fields(records, ["sensor_id", "zone"], ["aqi"])
    found = keep_decoded(rows, above("aqi", threshold)).select(
        "partition", "offset", F.lit("AQI_EMERGENCY").alias("incident_type"),
        F.col("zone").alias("location"), air.aqi_message("sensor_id", "aqi").alias("message"), "event_time")
    return found


def _with_state(rows: DataFrame, keys: list[str], update, out: str, kept: str,
                forget_seconds: int | None = None) -> DataFrame:
    """Runs a state function per key.

    With ``forget_seconds``, a key that has been silent for that long, by the
    event time of the stream, loses its state without a further record, and
    records that come later than that are left out.
    """
    if forget_seconds is None:
        return rows.groupBy(*keys).applyInPandasWithState(update, out, kept, "append", "NoTimeout")
    return (rows.withWatermark("event_time", f"{int(forget_seconds)} seconds").groupBy(*keys)
            .applyInPandasWithState(state.forgetting(update, int(forget_seconds)), out, kept, "append", "EventTimeTimeout"))


def gridlock_stream_incidents(records: DataFrame, wait_sec: float = 180.0, cycles: int = 3,
                              forget_seconds: int | None = None) -> DataFrame:
    """Stateful gridlock detector: one counter per junction kept in checkpointed state.

    A record with a junction id but a missing, null or non-numeric wait
    still reaches its junction and clears the count.  ``forget_seconds``
    drops the count of a junction that has been silent for that long.
    """
    rows = (keep_decoded(decode_fields(records, ["junction_id", "zone"], ["avg_wait_sec"]), F.col("junction_id").isNotNull())
            .select("partition", "offset", "junction_id", "zone", "avg_wait_sec", "event_time"))
    fired = _with_state(rows, ["junction_id"], state.gridlock_counter(wait_sec, cycles), state.GRIDLOCK_OUT,
                        state.GRIDLOCK_STATE, forget_seconds)
    return fired.select("partition", "offset", F.lit("TRAFFIC_GRIDLOCK").alias("incident_type"),
                        F.col("zone").alias("location"), traffic.gridlock_message("junction_id").alias("message"),
                        "event_time")


# A route's buses are dealt over this many keys, so that a busy route takes several tasks.
# A checkpoint belongs to the number it was begun with.
ROUTE_PARTS = 4


def _bus_part(parts: int) -> Column:
    return F.pmod(F.xxhash64("bus_id"), F.lit(parts)).cast("int")


def bunching_stream_pairs(records: DataFrame, radius_m: float = 200.0, max_age_seconds: int | None = None,
                          parts: int = ROUTE_PARTS, forget_seconds: int | None = None) -> DataFrame:
    """Stateful bunching detector: the last position of every bus per route in checkpointed state.

    A record takes part when it has a bus id, a route id and numeric lat and
    lon, whatever the type of its other fields.  Every record goes to all
    parts of its route, each of which holds the positions of some buses.
    ``forget_seconds`` drops the state of a route part that has been silent
    for that long.
    """
    complete = F.col("bus_id").isNotNull() & F.col("route_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    rows = (keep_decoded(decode_fields(records, ["bus_id", "route_id"], ["lat", "lon"]), complete)
            .select("partition", "offset", "bus_id", "route_id", "lat", "lon", "event_time",
                    F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
            .withColumn("kept", F.col("part") == _bus_part(parts)))
    return _with_state(rows, ["route_id", "part"], state.bunching_positions(radius_m, max_age_seconds),
                       state.BUNCHING_OUT, state.BUNCHING_STATE, forget_seconds)


def bunching_stream_incidents(records: DataFrame, radius_m: float = 200.0,
                              max_age_seconds: int | None = None) -> DataFrame:
    pairs = bunching_stream_pairs(records, radius_m, max_age_seconds)
    return pairs.select("partition", "offset", "peer_bus_id", F.lit("BUS_BUNCHING").alias("incident_type"),
                        F.col("route_id").alias("location"),
                        transit.bunching_message("peer_bus_id", "bus_id", "distance_m").alias("message"),
                        "distance_m", "event_time")


# Parts that meet in pairs: with three, every record goes to two keys, and each key has two thirds of a route's buses.
# A checkpoint belongs to the number it was begun with.
PAIRED_PARTS = 3


def _dealt_in_pairs(rows: DataFrame, parts: int) -> DataFrame:
    """Each record once for every other part of its route's buses, so that any two buses meet under a key ``route_id, pair``.

    Two buses of the same part meet under several keys but are compared under
    one only: there their ``part`` is 0.
    """
    part, step = F.col("part"), F.col("step")
    other = F.pmod(part + step, F.lit(parts))
    return (rows.select("*", _bus_part(parts).alias("part"), F.explode(F.sequence(F.lit(1), F.lit(max(parts - 1, 1)))).alias("step"))
            .withColumns({"pair": F.least(part, other) * parts + F.greatest(part, other),
                          "part": F.when(step == 1, 0).otherwise(part + 1)}).drop("step"))


def bunching_alerts(positions: DataFrame, radius_m: float = 200.0, within_seconds: int = 300, after_seconds: int = 300,
                    parts: int = PAIRED_PARTS, forget_seconds: int | None = None) -> DataFrame:
    """One alert when two buses of a route have stayed together for over ``after_seconds``.

    ``positions`` is a stream with the columns of ``schemas.BUS_GPS``; rows
    without a bus, a route or a coordinate take no part, and each route's rows
    are taken in ``seq`` order.  Whenever one of two buses reports, they are
    together if its position and the other's last one lie within ``radius_m``
    and ``within_seconds`` of each other.  The comparison that finds them
    apart ends the stretch; the next one can alert again.

    A route's buses are dealt into ``parts``, and every two different parts
    are a state key of their own (``_dealt_in_pairs``).
    """
    rows = (positions.filter(F.col("bus_id").isNotNull() & F.col("route_id").isNotNull()
                             & F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("seq", "bus_id", "route_id", "lat", "lon", "event_time"))
    found = _with_state(_dealt_in_pairs(rows, parts), ["route_id", "pair"],
                        state.bunching_stretches(radius_m, within_seconds, after_seconds),
                        state.ALERT_OUT, state.ALERT_STATE, forget_seconds)
    return found.select("seq", "peer_bus_id", F.lit("BUS_BUNCHING").alias("incident_type"), F.col("route_id").alias("location"),
                        transit.bunching_message("peer_bus_id", "bus_id", "distance_m").alias("message"),
                        "event_time", "together_since")


def start_bunching_alert_stream(positions: DataFrame, sink: RecordSink, checkpoint: str, archive_path: str | None = None,
                                trigger: dict | None = None, topic_out: str = TOPICS["incidents"], **how) -> StreamingQuery:
    """Publishes ``bunching_alerts`` as incidents; ``positions`` come from a stored table or from ``decode_bus``."""
    return _fanout(bunching_alerts(positions, **how), sink, topic_out, incidents.encode_incidents, archive_path, checkpoint,
                   "bunching_alerts", trigger)


def start_aqi_emergency_stream(spark: SparkSession, source: RecordSource, sink: RecordSink, checkpoint: str,
                               archive_path: str | None = None, trigger: dict | None = None,
                               topic_in: str = TOPICS["air_quality"],
                               topic_out: str = TOPICS["incidents"]) -> StreamingQuery:
    found = aqi_emergency_incidents(records_stream(spark, source, [topic_in]))
    return _fanout(found, sink, topic_out, incidents.encode_incidents, archive_path, checkpoint,
                   "aqi_emergencies", trigger)


def start_gridlock_stream(spark: SparkSession, source: RecordSource, sink: RecordSink, checkpoint: str,
                          archive_path: str | None = None, trigger: dict | None = None,
                          topic_in: str = TOPICS["traffic_signals"],
                          topic_out: str = TOPICS["incidents"]) -> StreamingQuery:
    found = gridlock_stream_incidents(records_stream(spark, source, [topic_in]))
    return _fanout(found, sink, topic_out, incidents.encode_incidents, archive_path, checkpoint, "gridlock",
                   trigger)


def start_bunching_stream(spark: SparkSession, source: RecordSource, sink: RecordSink, checkpoint: str,
                          archive_path: str | None = None, trigger: dict | None = None,
                          topic_in: str = TOPICS["bus_gps"], topic_out: str = TOPICS["incidents"],
                          radius_m: float = 200.0, max_age_seconds: int | None = None) -> StreamingQuery:
    found = bunching_stream_incidents(records_stream(spark, source, [topic_in]), radius_m, max_age_seconds)
    return _fanout(found, sink, topic_out, incidents.encode_incidents, archive_path, checkpoint, "bunching",
                   trigger)


def start_incident_streams(spark: SparkSession, source: RecordSource, sink: RecordSink, checkpoint_root: str,
                           trigger: dict | None = None) -> list[StreamingQuery]:
    """The three detectors as independent queries, each with its own checkpoint, one incidents topic.

    A failure of one query does not stop the others; each restarts from its
    own checkpoint.
    """
    root = checkpoint_root.rstrip("/")
    return [start_aqi_emergency_stream(spark, source, sink, f"{root}/aqi_emergencies", trigger=trigger),
            start_gridlock_stream(spark, source, sink, f"{root}/gridlock", trigger=trigger),
            start_bunching_stream(spark, source, sink, f"{root}/bunching", trigger=trigger)]


# ---------------------------------------------------------------- validation

def start_dead_letter_stream(spark: SparkSession, source: RecordSource, sink: RecordSink, checkpoint: str,
                             archive_path: str | None = None, trigger: dict | None = None,
                             topics_in: tuple[str, ...] = (TOPICS["bus_gps"], TOPICS["air_quality"]),
                             topic_out: str = TOPICS["dlq"]) -> StreamingQuery:
    """The validator: both feeds in one stream; rejected records go to the dead-letter topic, no key.

    Unreadable records become ``malformed_record`` dead letters and never
    stop the job.
    """
    dead = quality.dead_letters(records_stream(spark, source, list(topics_in)))
    return _fanout(dead, sink, topic_out, _payloads, archive_path, checkpoint, "dead_letters", trigger)


def _payloads(dead: DataFrame) -> DataFrame:
    return dead.select(F.lit(None).cast("string").alias("key"), F.col("payload").alias("value"))


def start_meter_dead_letter_stream(spark: SparkSession, source: RecordSource, sink: RecordSink, checkpoint: str,
                                   archive_path: str | None = None, trigger: dict | None = None,
                                   topic_in: str = TOPICS["smart_meters"],
                                   topic_out: str = TOPICS["dlq"]) -> StreamingQuery:
    """Meter records that the energy job leaves out go to the dead-letter topic, no key."""
    dead = quality.meter_dead_letters(records_stream(spark, source, [topic_in]), topic_in)
    return _fanout(dead, sink, topic_out, _payloads, archive_path, checkpoint, "meter_dead_letters", trigger)


def feed_monitor_counts(records: DataFrame) -> DataFrame:
    """Running counters of an AQI feed: records, missing AQI, malformed records, missing rate."""
    read = records.select(value_text().alias("t")).withColumn("items", json_items(F.col("t")))
    parsed, _ = parse_object(F.col("t"), F.col("items"), T.StructType([schemas.AIR_WIRE["aqi"]]))
    staged = read.select("t", parsed.alias("p"))
    ok = object_ok(F.col("t"), F.col("p"))
    totals = staged.agg(F.count(F.lit(1)).alias("records"),
                        F.count_if(ok & F.col("p.aqi").isNull()).alias("missing_aqi"),
                        F.count_if(~ok).alias("malformed"))
    return totals.withColumn("missing_rate", F.when(F.col("records") > 0,
                                                     F.col("missing_aqi") / F.col("records")))


def start_air_feed_monitor(spark: SparkSession, source: RecordSource, report_path: str, checkpoint: str,
                           trigger: dict | None = None, topic_in: str = TOPICS["air_quality"]) -> StreamingQuery:
    """Reports the running counters after every micro-batch (``batch=<id>`` rows under ``report_path``)."""
    counts = feed_monitor_counts(records_stream(spark, source, [topic_in]))
    return start_batches(counts, [lambda b, i: archive(b.withColumn("batch_id", F.lit(i).cast("long")),
                                                       report_path, i)],
                         checkpoint, "air_feed_monitor", trigger, output_mode="complete")


# ---------------------------------------------------------------- archive

DECODERS = {"bus_gps": decode_bus, "traffic_signals": decode_traffic, "air_quality": decode_air,
            "smart_meters": decode_meters}


def archive_telemetry(records: DataFrame, path: str, batch_id: int) -> None:
    """Stores one micro-batch: readable records in their feed's typed table, the others in the quarantine.

    Each feed is decoded once and held while its two parts are written.
    """
    for feed, decode in DECODERS.items():
        rows = decode(records, keep_raw=True).withColumn("event_date", utc_date("event_time")).persist()
        try:
            archive_dated(rows.filter("not malformed").drop("seq", "malformed", "raw"), f"{path}/{feed}", batch_id)
            unreadable = rows.filter("malformed").select(F.lit(TOPICS[feed]).alias("topic"), "partition", "offset",
                                                         F.col("raw").cast("binary").alias("value"))
            archive(unreadable, f"{path}/quarantine/feed={feed}", batch_id)
        finally:
            rows.unpersist()


def start_telemetry_archive(spark: SparkSession, source: RecordSource, path: str, checkpoint: str,
                            trigger: dict | None = None, rate_limit: int | None = None) -> StreamingQuery:
    """Keeps the four feeds for longer than the broker does.

    ``path`` holds one table per feed, partitioned by the UTC date of the
    event (none for records without a readable time), and ``quarantine`` with
    the raw value of records that can't be read.
    """
    records = records_stream(spark, source, [TOPICS[feed] for feed in DECODERS], rate_limit)
    return start_batches(records, [lambda b, i: archive_telemetry(b, path.rstrip("/"), i)], checkpoint, "telemetry_archive",
                         trigger)


def newest_records(records: DataFrame) -> DataFrame:
    """Per device of the four feeds its newest record by event time, and how many records it has sent.

    Ties go to the later broker time, then the larger partition and offset.
    Records that can't be read, or name no device or time, do not count.
    """
    found = []
    for feed, device in (("bus_gps", "bus_id"), ("traffic_signals", "junction_id"), ("air_quality", "sensor_id"),
                         ("smart_meters", "meter_id")):
        rows = keep_decoded(DECODERS[feed](records, keep_raw=True, keep_time=True),
                            F.col(device).isNotNull() & F.col("event_time").isNotNull())
        found.append(rows.select(F.lit(TOPICS[feed]).alias("topic"), F.col(device).alias("device_id"), "event_time",
                                 "timestamp", "partition", "offset", F.col("raw").alias("payload")))
    newest = F.max_by(F.struct("event_time", "partition", "offset", "payload"),
                      F.struct("event_time", "timestamp", "partition", "offset")).alias("r")
    return (reduce(DataFrame.unionByName, found).groupBy("topic", "device_id")
            .agg(newest, F.count(F.lit(1)).alias("records")).select("topic", "device_id", "r.*", "records"))


def start_device_state_stream(spark: SparkSession, source: RecordSource, path: str, checkpoint: str,
                              trigger: dict | None = None, rate_limit: int | None = None) -> StreamingQuery:
    """Keeps one table with a row per device; every micro-batch writes it anew as ``batch=<id>`` under ``path``.

    The newest batch is the current table (``io.read_latest``), so readers
    never see one that is half written.
    """
    records = records_stream(spark, source, [TOPICS[feed] for feed in DECODERS], rate_limit)
    return start_batches(newest_records(records), [lambda b, i: archive(b, path, i)], checkpoint, "device_state", trigger,
                         output_mode="complete")


# ---------------------------------------------------------------- traffic feeds

def traffic_feeds(records: DataFrame, wait_sec: float = 180.0) -> tuple[DataFrame, DataFrame]:
    """The urgent re-timing feed and the analytic zone feed of traffic records."""
    rows = decode_fields(records, ["junction_id", "zone"], ["avg_wait_sec"])
    analytic = rows.select(F.lit("analytic").alias("feed"), "partition", "offset", "zone",
                           F.lit(None).cast("string").alias("message"))
    urgent = (rows.filter(above("avg_wait_sec", wait_sec))
              .select(F.lit("urgent").alias("feed"), "partition", "offset", "zone",
                      traffic.retiming_message("junction_id", "avg_wait_sec").alias("message")))
    return urgent, analytic


def start_traffic_priority_feeds(spark: SparkSession, source: RecordSource, urgent_path: str, analytic_path: str,
                                 checkpoint_root: str, analytic_rate_limit: int, trigger: dict | None = None,
                                 topic_in: str = TOPICS["traffic_signals"]) -> list[StreamingQuery]:
    """Two independent readers of the traffic topic, each with its own checkpoint and offsets.

    Only the analytic reader is rate limited, so its backlog never delays
    the urgent feed.  ``analytic_rate_limit`` counts records per trigger from
    Kafka and files per trigger from a folder; it must exceed the arrival
    rate times the trigger interval, or the feed falls behind for good.
    """
    root = checkpoint_root.rstrip("/")
    urgent, _ = traffic_feeds(records_stream(spark, source, [topic_in]))
    _, analytic = traffic_feeds(records_stream(spark, source, [topic_in], rate_limit=analytic_rate_limit))
    return [
        start_batches(urgent, [lambda b, i: archive(b, urgent_path, i)], f"{root}/urgent", "urgent_feed", trigger),
        start_batches(analytic, [lambda b, i: archive(b, analytic_path, i)], f"{root}/analytic", "analytic_feed",
                      trigger),
    ]


# ---------------------------------------------------------------- enrichment

def enriched_records(records: DataFrame, schedule: DataFrame, unknown: str = transit.UNKNOWN) -> DataFrame:
    """Bus records keyed by route with schedule fields merged into their JSON object.

    Records that are not JSON objects are dropped.  The current schedule is
    a static table joined to the stream (broadcast after a size check).
    """
    text = value_text()
    route = F.from_json(text, "route_id string")["route_id"]
    rows = (records.select("partition", "offset", json_object(text).alias("obj"), route.alias("route_id"))
            .filter(F.col("obj").isNotNull()))
    current = transit.latest_schedule(schedule).select(
        "route_id", *[F.col(c).alias(f"_s_{c}") for c in transit.SCHEDULE_FIELDS], F.lit(True).alias("_hit"))
    side = F.broadcast(current) if is_small(current) else current
    joined = rows.join(side, "route_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    added = F.struct(
        F.when(hit, F.col("_s_route_name")).otherwise(F.lit(unknown)).alias("route_name"),
        F.when(hit, F.col("_s_terminal")).otherwise(F.lit(unknown)).alias("terminal"),
        F.when(hit, F.col("_s_scheduled_arrival_time")).alias("scheduled_arrival_time"))
    return joined.select("partition", "offset", F.col("route_id").alias("key"),
                         extend_map(F.col("obj"), added).alias("value"))


def start_enrich_routes_stream(spark: SparkSession, source: RecordSource, schedule: DataFrame, sink: RecordSink,
                               checkpoint: str, archive_path: str | None = None, trigger: dict | None = None,
                               topic_in: str = TOPICS["bus_gps"],
                               topic_out: str = TOPICS["bus_gps_enriched"]) -> StreamingQuery:
    rows = enriched_records(records_stream(spark, source, [topic_in]), schedule)
    return _fanout(rows, sink, topic_out, lambda b: b.select("key", "value"), archive_path, checkpoint,
                   "enrich_routes", trigger)


# ---------------------------------------------------------------- advisories

def start_health_advisory_stream(spark: SparkSession, readings_path: str, zones: DataFrame, output_path: str,
                                 checkpoint: str, trigger: dict | None = None, fmt: str = "json",
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Zone AQI readings from a folder of JSON lines, joined to static zone profiles, appended to Parquet.

    Each reading is output once, with no waiting for later data: the join is
    stream-static and stateless.
    """
    reader = spark.readStream.schema(schemas.ZONE_AQI).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    readings = reader.load(readings_path)
    out = air.health_advisory(readings, zones)
    return (out.writeStream.queryName("health_advisory").outputMode("append").format("parquet")
            .option("path", output_path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


# ---------------------------------------------------------------- energy

def ward_energy_windows(records: DataFrame, window: str = "15 minutes", watermark: str = "5 minutes") -> DataFrame:
    """Closed ward windows of a meter stream: decode, drop incomplete rows, watermark, aggregate.

    The stream counts its records on the way (see ``io.BatchReports``).
    """
    meters = decode_meters(records).observe(
        "meter_records", F.count(F.lit(1)).alias("records"), F.count_if("malformed").alias("malformed"),
        F.count_if(~F.col("malformed") & ~energy.is_complete("event_time")).alias("incomplete"))
    return energy.ward_energy_summary(meters, window=window, watermark=watermark, time_col="event_time")


def start_ward_energy_stream(spark: SparkSession, source: RecordSource, sink: RecordSink, parquet_path: str,
                             checkpoint_root: str, trigger: dict | None = None, rate_limit: int | None = None,
                             topic_in: str = TOPICS["smart_meters"],
                             topic_out: str = TOPICS["ward_energy_summary"]) -> list[StreamingQuery]:
    """The energy job: closed windows to the summary topic and to Parquet by ward and date.

    Two queries with their own checkpoints (the topic is at least once,
    Parquet exactly once); the message key ``<ward>_<yyyyMMddHHmm>`` lets
    readers drop repeats.  ``rate_limit`` caps records per trigger.
    """
    root = checkpoint_root.rstrip("/")
    # Windows that closed without the expired records stay useful, so lost offsets do not stop this job.
    readings = lambda: records_stream(spark, source, [topic_in], rate_limit, fail_on_data_loss=False)
    summary_for_topic, summary_for_files = ward_energy_windows(readings()), ward_energy_windows(readings())
    to_topic = start_publisher(energy.ward_energy_messages(summary_for_topic), sink, topic_out, f"{root}/topic",
                               "ward_energy_topic", trigger)
    # Closed windows are few per batch; grouping them by the folder columns first
    # writes one file per (ward, date) folder instead of one per task and folder.
    to_files = (summary_for_files.repartition("ward_id", "date")
                .writeStream.queryName("ward_energy_parquet").outputMode("append")
                .format("parquet").partitionBy("ward_id", "date").option("path", parquet_path)
                .option("checkpointLocation", f"{root}/parquet")
                .trigger(**(trigger or {"processingTime": "10 seconds"})).start())
    return [to_topic, to_files]


def await_any_then_stop(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Blocks until one of ``queries`` ends, then stops the rest (the fan-out stops as a whole).

    Only the given queries are watched, not every query of the session.
    A failure of the query that ended is raised after the others stopped.
    """
    ended = None
    try:
        while ended is None:
            for q in queries:
                if q.awaitTermination(poll_seconds / max(len(queries), 1)) or not q.isActive:
                    ended = q
                    break
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
