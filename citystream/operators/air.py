"""Air-quality jobs: zone health advisories, AQI emergencies and pollution reports.

Two inputs feed them: zone-level AQI readings (``zone_aqi``, zone id as text)
joined to the fixed zone dimension (``zone_profile``), and the per-sensor
air-quality feed (``air_quality``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citystream.functions.aqi import (AQI_MAX, AQI_MIN, EMERGENCY_AQI, TOP_BAND, above, aqi_category,
                                      health_advice, is_number)
from citystream.functions.text import compact_number, join_present
from citystream.functions.time import DAY_SECONDS, hour_start, tumbling, utc_date, utc_iso
from citystream.operators.joins import lookup_join
from citystream.operators.sequence import previous, with_chunk

ADVISORY_COLUMNS = ["zone_id", "zone_name", "population", "num_schools", "aqi", "AQI_Category",
                    "Health_Advisory", "event_time"]
AT_RISK_BANDS = ("Very Unhealthy", "Hazardous")

# Integer text: optional surrounding white space, optional sign, digits only.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def zone_key(text: Column | str) -> Column:
    """Zone id text as an integer: white space, a sign and leading zeros are fine; anything else is null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def with_bands(df: DataFrame, aqi: str = "aqi", null_category: str | None = TOP_BAND) -> DataFrame:
    """Adds ``AQI_Category`` and ``Health_Advisory`` for the AQI column."""
    return (df.withColumn("AQI_Category", aqi_category(aqi, null_category))
            .withColumn("Health_Advisory", health_advice("AQI_Category")))


def matched_readings(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Readings joined to the profile whose integer id their zone text names (inner join).

    The profile is a fixed dimension; ``lookup_join`` broadcasts it after a
    bounded size check and falls back to a shuffle join beyond the bound.
    """
    keyed = readings.withColumn("zone_key", zone_key("zone_id")).drop("zone_id")
    keyed = keyed.filter(F.col("zone_key").isNotNull())
    profile = zones.withColumnRenamed("zone_id", "zone_key")
    return lookup_join(keyed, profile, "zone_key", "inner").withColumnRenamed("zone_key", "zone_id")


def health_advisory(readings: DataFrame, zones: DataFrame, null_category: str | None = TOP_BAND) -> DataFrame:
    """Every matched reading with its zone profile, AQI band and advice."""
    joined = with_bands(matched_readings(readings, zones), null_category=null_category)
    return joined.select(*ADVISORY_COLUMNS)


def latest_zone_advisory(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone, the band and advice of its latest reading (highest AQI on a tie, null highest).

    Readings are reduced to one per zone key with ``max_by`` (partial
    aggregation, so a busy zone never gathers in one task) before the
    lookup join, which then sees one row per zone.
    """
    keyed = (readings.filter(F.col("event_time").isNotNull())
             .withColumn("zone_key", zone_key("zone_id")).filter(F.col("zone_key").isNotNull()))
    order = F.struct(F.col("event_time"), F.col("aqi").isNull().alias("aqi_null"), F.col("aqi"))
    latest = (keyed.groupBy("zone_key")
              .agg(F.max_by(F.struct("aqi", "event_time"), order).alias("r"))
              .select("zone_key", "r.aqi", "r.event_time"))
    profile = zones.withColumnRenamed("zone_id", "zone_key")
    joined = lookup_join(latest, profile, "zone_key", "inner").withColumnRenamed("zone_key", "zone_id")
    return with_bands(joined).select("zone_id", "zone_name", "population", "aqi", "AQI_Category",
                                     "Health_Advisory", "event_time")


def zone_advisory_changes(readings: DataFrame, zones: DataFrame, split_seconds: int = DAY_SECONDS) -> DataFrame:
    """A zone's advisory whenever its AQI band changes, with the time until the next change.

    Of several readings at one time the worst counts: null above NaN above
    every number.  Readings without a time are ignored.
    """
    rows = matched_readings(readings.filter(F.col("event_time").isNotNull()), zones)
    worst = rows.groupBy("zone_id", "zone_name", "event_time").agg(
        F.max_by("aqi", F.struct(F.col("aqi").isNull(), "aqi")).alias("aqi"))
    rows = with_chunk(with_bands(worst), "event_time", split_seconds)
    rows = previous(rows, ["zone_id"], "chunk", ["event_time"], "AQI_Category", "previous_category")
    changes = rows.filter(~F.col("previous_category").eqNullSafe(F.col("AQI_Category")))
    until = F.lead("event_time").over(Window.partitionBy("zone_id").orderBy("event_time"))
    return changes.select("zone_id", "zone_name", "aqi", "AQI_Category", "Health_Advisory", "previous_category",
                          "event_time", until.alias("valid_until"))


def encode_advisories(advisories: DataFrame) -> DataFrame:
    """Broker records of advisories: keyed by zone, so that the latest one of each stands; JSON value."""
    value = F.to_json(F.struct(*[utc_iso(c).alias(c) if c in ("event_time", "valid_until") else F.col(c)
                                 for c in advisories.columns]), {"ignoreNullFields": "false"})
    return advisories.select(F.col("zone_id").cast("string").alias("key"), value.alias("value"))


def aqi_category_counts(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Matched readings per zone, UTC day and band (readings without a time are ignored)."""
    rows = with_bands(matched_readings(readings.filter(F.col("event_time").isNotNull()), zones))
    return (rows.groupBy("zone_id", utc_date("event_time").alias("date"), "AQI_Category")
            .agg(F.count(F.lit(1)).alias("readings")))


def zone_population_at_risk(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Per UTC hour: zones with a Very Unhealthy or Hazardous reading, their population and schools.

    Readings collapse to one row per (hour, zone) first, so each zone counts
    once per hour; only then is the small result joined to the profile.
    """
    keyed = (readings.filter(F.col("event_time").isNotNull())
             .withColumn("zone_key", zone_key("zone_id")).filter(F.col("zone_key").isNotNull())
             .withColumn("risk", aqi_category("aqi").isin(*AT_RISK_BANDS)))
    per_zone = (keyed.groupBy(hour_start("event_time").alias("hour_start"), "zone_key")
                .agg(F.max(F.col("risk").cast("int")).alias("risk")))
    profile = zones.select(F.col("zone_id").alias("zone_key"), "population", "num_schools")
    joined = lookup_join(per_zone, profile, "zone_key", "inner")
    at_risk = F.col("risk") == 1
    return (joined.groupBy("hour_start")
            .agg(F.count_if(at_risk).alias("zones_at_risk"),
                 F.coalesce(F.sum(F.when(at_risk, F.col("population"))), F.lit(0)).cast("bigint")
                 .alias("population_at_risk"),
                 F.coalesce(F.sum(F.when(at_risk, F.coalesce(F.col("num_schools"), F.lit(0)))), F.lit(0))
                 .cast("bigint").alias("schools_at_risk")))


def zone_labels(zones: DataFrame) -> DataFrame:
    """One display label per zone: id, name, population and schools joined by spaces, nulls skipped."""
    return zones.select("zone_id", join_present("zone_id", "zone_name", "population", "num_schools")
                        .alias("zone_label"))


def aqi_message(sensor: Column | str, aqi: Column | str) -> Column:
    sensor = F.col(sensor) if isinstance(sensor, str) else sensor
    return F.concat(F.lit("Hazardous AQI detected at Sensor "), F.coalesce(sensor, F.lit("null")),
                    F.lit(" (AQI = "), compact_number(aqi), F.lit(")"))


def aqi_emergencies(air: DataFrame, threshold: float = EMERGENCY_AQI) -> DataFrame:
    """One incident per reading strictly above ``threshold``; null and NaN never alert.

    A stateless filter and projection, so it works on a stream as well and
    late readings still alert.
    """
    return air.filter(above("aqi", threshold)).select(
        F.lit("AQI_EMERGENCY").alias("incident_type"),
        F.col("zone").alias("location"),
        aqi_message("sensor_id", "aqi").alias("message"),
        "event_time")


def sensor_advisories(air: DataFrame) -> DataFrame:
    """Band and advice for every sensor reading with a numeric AQI."""
    rows = with_bands(air.filter(is_number("aqi")))
    return rows.select("seq", "sensor_id", "zone", "aqi", "AQI_Category", "Health_Advisory", "event_time")


def valid_aqi(aqi: Column | str) -> Column:
    aqi = F.col(aqi) if isinstance(aqi, str) else aqi
    return F.coalesce(is_number(aqi) & aqi.between(AQI_MIN, AQI_MAX), F.lit(False))


def valid_air_readings(air: DataFrame) -> DataFrame:
    """Readings that pass validation: a numeric AQI from 0 to 500, bounds included."""
    return air.filter(valid_aqi("aqi"))


def zone_air_summary(air: DataFrame, window: str = "15 minutes") -> DataFrame:
    """Pollution means, peak AQI and emergency count per zone and tumbling window."""
    rows = air.filter(F.col("zone").isNotNull())
    agg = (rows.groupBy("zone", tumbling("event_time", window).alias("w"))
           .agg(F.count(F.lit(1)).alias("readings"),
                F.avg("pm25").alias("avg_pm25"),
                F.avg("pm10").alias("avg_pm10"),
                F.avg("no2").alias("avg_no2"),
                F.max(F.when(is_number("aqi"), F.col("aqi"))).alias("max_aqi"),
                F.count_if(above("aqi", EMERGENCY_AQI)).alias("emergencies")))
    return agg.select("zone", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "readings", "avg_pm25", "avg_pm10", "avg_no2", "max_aqi", "emergencies")


def aqi_quantiles(air: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of AQI per zone and UTC day (values that occur)."""
    rows = air.filter(F.col("zone").isNotNull() & is_number("aqi"))
    agg = (rows.groupBy("zone", utc_date("event_time").alias("date"))
           .agg(F.count(F.lit(1)).alias("readings"),
                F.percentile_approx("aqi", [0.5, 0.95], accuracy).alias("q")))
    return agg.select("zone", "date", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def sensor_null_rates(air: DataFrame) -> DataFrame:
    """Per sensor: readings, failed (null or NaN AQI), out of range (below 0 or above 500) and fail rate."""
    failed = ~is_number("aqi")
    out_of_range = F.coalesce(is_number("aqi") & ((F.col("aqi") < AQI_MIN) | (F.col("aqi") > AQI_MAX)),
                              F.lit(False))
    agg = (air.groupBy("sensor_id")
           .agg(F.count(F.lit(1)).alias("readings"),
                F.count_if(failed).alias("failed"),
                F.count_if(out_of_range).alias("out_of_range")))
    return agg.withColumn("fail_rate", F.col("failed") / F.col("readings"))


def sensor_zone_drift(air_rows: DataFrame) -> DataFrame:
    """Per sensor: its home zone (most frequent, smallest name on a tie) and how often it reports another.

    Sensors usually report their home zone; a high drift rate points at a
    misconfigured or moved sensor before zone reports rely on it.  Counts
    per (sensor, zone) come first (partial aggregation), so the ranking runs
    over sensors x zones rows only.
    """
    per_zone = (air_rows.filter(F.col("zone").isNotNull())
                .groupBy("sensor_id", "zone").agg(F.count(F.lit(1)).alias("n")))
    ranked = per_zone.withColumn("rank", F.row_number().over(
        Window.partitionBy("sensor_id").orderBy(F.desc("n"), F.asc("zone"))))
    totals = per_zone.groupBy("sensor_id").agg(F.sum("n").cast("bigint").alias("readings"))
    home = ranked.filter(F.col("rank") == 1).select("sensor_id", F.col("zone").alias("home_zone"),
                                                    F.col("n").alias("home_readings"))
    out = totals.join(home, "sensor_id")
    return out.select("sensor_id", "home_zone", "readings",
                      (F.col("readings") - F.col("home_readings")).cast("bigint").alias("drifted"),
                      ((F.col("readings") - F.col("home_readings")) / F.col("readings")).alias("drift_rate"))


def _positive(x: str) -> Column:
    return is_number(x) & (F.col(x) > 0) & (F.col(x) < float("inf"))


def missing_aqi_estimates(air: DataFrame, least: int = 30) -> DataFrame:
    """Every reading with an estimate of its AQI, so that a failed measurement need not count as an emergency.

    The AQI is taken to be a multiple of PM2.5.  The multiple is the median
    of readings with a similar PM2.5 (within a factor of two), or of all
    readings where fewer than ``least`` are similar; without PM2.5 the
    estimate is the median AQI.  Readings are parted in two halves by ``seq``
    and each half is estimated from the other, so no reading's own AQI
    reaches its estimate.  NaN counts as missing.
    """
    half = F.pmod(F.xxhash64("seq"), F.lit(2))
    band = F.when(_positive("pm25"), F.floor(F.log2("pm25")))
    rows = air.select("seq", "sensor_id", "zone", "event_time", "pm25", F.when(is_number("aqi"), F.col("aqi")).alias("aqi"),
                      half.alias("half"), band.alias("band"))
    known = rows.filter(F.abs("aqi") < float("inf"))
    # One row per half and band, and the totals of a half where level is 1.
    learned = (known.rollup("half", "band")
               .agg(F.grouping_id().alias("level"), F.percentile_approx("aqi", 0.5, 10_000).alias("usual"),
                    F.percentile_approx(F.col("aqi") / F.when(_positive("pm25"), F.col("pm25")), 0.5, 10_000).alias("ratio"),
                    F.count("band").alias("n")))
    other = (1 - F.col("half")).alias("half")
    overall = learned.filter("level = 1").select(other, "usual", F.col("ratio").alias("any_ratio"))
    banded = learned.filter((F.col("level") == 0) & (F.col("n") >= least)).select(other, "band", "ratio")
    multiple = F.col("pm25") * F.coalesce("ratio", "any_ratio")
    estimate = F.when(F.col("band").isNotNull() & (F.abs(multiple) < float("inf")), multiple)
    found = (rows.join(F.broadcast(overall), "half", "left").join(F.broadcast(banded), ["half", "band"], "left")
             .withColumn("estimated_aqi", F.coalesce(estimate, "usual")))
    return found.select("seq", "sensor_id", "zone", "event_time", F.col("aqi").alias("measured_aqi"), "estimated_aqi",
                        aqi_category(F.coalesce("aqi", "estimated_aqi")).alias("AQI_Category"))
