"""The common incident shape of the three detectors and its broker encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.functions.time import epoch_millis, hour_start
from citystream.operators.components import stored
from citystream.operators.sequence import previous, running_last, with_chunk

INCIDENT_COLUMNS = ["incident_type", "location", "message", "event_time"]


def incident_feed(*detections: DataFrame) -> DataFrame:
    """Union (duplicates kept) of detector outputs reduced to the common incident columns."""
    parts = [d.select(*INCIDENT_COLUMNS) for d in detections]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encode_incidents(incidents: DataFrame) -> DataFrame:
    """Broker records of incidents: no key, JSON value with camelCase keys and epoch-millisecond time."""
    value = F.to_json(F.struct(F.col("incident_type").alias("incidentType"), F.col("location"),
                               F.col("message"), epoch_millis("event_time").alias("timestamp")),
                      {"ignoreNullFields": "false"})
    return incidents.select(F.lit(None).cast("string").alias("key"), value.alias("value"))


def incident_counts_hourly(incidents: DataFrame) -> DataFrame:
    """Incidents per type, location (null its own group) and UTC hour."""
    return (incidents.groupBy("incident_type", "location", hour_start("event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def incident_cases(incidents: DataFrame, quiet_seconds: int = 1800, split_seconds: int = 6 * 3600) -> DataFrame:
    """Incidents of one type and place merged until it has been quiet for longer than ``quiet_seconds``.

    ``ongoing`` says whether a case may still go on when the feed ends.  A
    null location is a place of its own.  The incidents of a place are split
    into chunks of time, so one with very many takes several tasks.
    """
    place = F.struct("incident_type", F.col("location").isNull().alias("nowhere"), F.coalesce("location", F.lit("")).alias("at"))
    # Stored once: the steps below read these rows several times, and each time would detect all incidents again.
    rows = stored(incidents.groupBy(place.alias("place"), "event_time").agg(F.count(F.lit(1)).alias("n")), "incident_times")
    rows = previous(with_chunk(rows, "event_time", split_seconds), ["place"], "chunk", ["event_time"], "event_time", "before")
    goes_on = F.unix_micros("event_time") - F.unix_micros("before") <= quiet_seconds * 1_000_000
    rows = rows.withColumn("opens", F.when(F.coalesce(goes_on, F.lit(False)), None).otherwise(F.col("event_time")))
    rows = running_last(rows, ["place"], "chunk", ["event_time"], "opens", "opened")
    cases = stored(rows.groupBy("place", "opened").agg(F.max("event_time").alias("last_incident"), F.sum("n").alias("incidents")),
                   "incident_cases")
    end = F.lit(cases.agg(F.max("last_incident")).first()[0]).cast("timestamp")
    return cases.select("place.incident_type", F.when(~F.col("place.nowhere"), F.col("place.at")).alias("location"), "opened",
                        "last_incident", "incidents",
                        (F.col("last_incident") >= end - F.expr(f"INTERVAL {int(quiet_seconds)} SECONDS")).alias("ongoing"))
