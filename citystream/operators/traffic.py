"""Traffic-signal jobs: gridlock detection, re-timing flags, the analytic zone feed and wait reports.

A reading is *long* when its wait is a number above 180 seconds; null and
NaN waits are not long and break a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citystream.functions.aqi import above, is_number
from citystream.functions.text import double_text, null_text
from citystream.functions.time import hour_start, minute_start, tumbling, utc_date
from citystream.operators.sequence import with_chunk

LONG_WAIT_SEC = 180.0
GRIDLOCK_CYCLES = 3
DEFAULT_ORDER = ("event_time", "seq")
# Time span of one chunk of a junction's history (see ``operators.sequence``).
DEFAULT_SPLIT_SECONDS = 3600


def is_long(wait: Column | str = "avg_wait_sec", threshold: float = LONG_WAIT_SEC) -> Column:
    return above(wait, threshold)


def retiming_message(junction: Column | str, wait: Column | str) -> Column:
    return F.concat(F.lit("[HIGH] junction="), null_text(junction), F.lit(" wait="), double_text(wait),
                    F.lit("s -> re-time"))


def signal_retiming(traffic: DataFrame, wait_sec: float = LONG_WAIT_SEC) -> DataFrame:
    """Flags every reading whose wait exceeds ``wait_sec`` (stateless; works on streams)."""
    return traffic.filter(is_long("avg_wait_sec", wait_sec)).select(
        "seq", "junction_id", "avg_wait_sec", retiming_message("junction_id", "avg_wait_sec").alias("message"))


def zone_feed(traffic: DataFrame) -> DataFrame:
    """The analytic feed: the zone of every traffic event, repeats included."""
    return traffic.select("seq", "zone")


def gridlock_message(junction: Column | str) -> Column:
    return F.concat(F.lit("Gridlock detected at Junction "), null_text(junction))


def run_positions(traffic: DataFrame, wait_sec: float = LONG_WAIT_SEC,
                  order: Sequence[str] = DEFAULT_ORDER,
                  split_seconds: int = DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Each reading with ``long``, its run id and, for long rows, its position in the run.

    Per junction in ``order``: the count of not-long rows so far is shared
    by every row of one maximal run of long rows (the run id); the count of
    long rows so far, minus that count at the run's last not-long row, is a
    long row's position in its run.

    Both counts are running values over the junction's whole history.  They
    are computed in two levels so a hot junction never lands in one task:
    a window inside each (junction, time chunk) gives the counts from the
    chunk start, and a per-chunk summary (long rows, short rows, long count
    at the chunk's last short row) scanned per junction gives what earlier
    chunks carry in.  The rows are shuffled once, by (junction, chunk).
    """
    keys = ["junction_id", "chunk"]
    rows = (traffic.filter(F.col("junction_id").isNotNull())
            .withColumn("long", is_long("avg_wait_sec", wait_sec)))
    rows = with_chunk(rows, order[0], split_seconds)
    local_w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("_longs", F.sum(F.col("long").cast("long")).over(local_w))
            .withColumn("_shorts", F.sum((~F.col("long")).cast("long")).over(local_w)))
    rows = rows.withColumn("_longs_at_short",
                           F.last(F.when(~F.col("long"), F.col("_longs")), ignorenulls=True).over(local_w))
    summary = rows.groupBy(*keys).agg(
        F.max("_longs").alias("n_long"), F.max("_shorts").alias("n_short"),
        F.max(F.when(~F.col("long"), F.col("_longs"))).alias("last_short_longs"))
    before = Window.partitionBy("junction_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (summary
             .withColumn("carry_long", F.coalesce(F.sum("n_long").over(before), F.lit(0)))
             .withColumn("carry_short", F.coalesce(F.sum("n_short").over(before), F.lit(0)))
             .withColumn("_global_last_short", F.col("carry_long") + F.col("last_short_longs"))
             .withColumn("carry_longs_before",
                         F.last("_global_last_short", ignorenulls=True).over(before))
             .select(*keys, "carry_long", "carry_short", "carry_longs_before"))
    joined = rows.join(carry, keys, "inner")
    longs_before = F.coalesce(F.col("carry_long") + F.col("_longs_at_short"), F.col("carry_longs_before"),
                              F.lit(0))
    return (joined.withColumn("run_id", F.col("carry_short") + F.col("_shorts"))
            .withColumn("run_pos", F.when(F.col("long"), F.col("carry_long") + F.col("_longs") - longs_before))
            .drop("_longs", "_shorts", "_longs_at_short", "carry_long", "carry_short", "carry_longs_before"))


def gridlock_incidents(traffic: DataFrame, wait_sec: float = LONG_WAIT_SEC, cycles: int = GRIDLOCK_CYCLES,
                       order: Sequence[str] = DEFAULT_ORDER,
                       split_seconds: int = DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """An incident at every ``cycles``-th consecutive long wait of a junction, the count then cleared.

    A run of n long readings fires floor(n / cycles) times, at its
    ``cycles``-th, 2 x ``cycles``-th ... row; any other reading clears the
    count, and time gaps do not matter.
    """
    rows = run_positions(traffic, wait_sec, order, split_seconds)
    fired = rows.filter(F.col("long") & (F.pmod(F.col("run_pos"), F.lit(cycles)) == 0))
    return fired.select("seq", F.lit("TRAFFIC_GRIDLOCK").alias("incident_type"),
                        F.col("zone").alias("location"), gridlock_message("junction_id").alias("message"),
                        "event_time")


def long_wait_runs(traffic: DataFrame, wait_sec: float = LONG_WAIT_SEC, cycles: int = GRIDLOCK_CYCLES,
                   order: Sequence[str] = DEFAULT_ORDER,
                   split_seconds: int = DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Each maximal run of consecutive long waits per junction, with the incidents it raised."""
    rows = run_positions(traffic, wait_sec, order, split_seconds).filter(F.col("long"))
    pos = F.struct(*[F.col(c) for c in order])
    runs = (rows.groupBy("junction_id", "run_id")
            .agg(F.min_by(F.struct("seq", "event_time"), pos).alias("first"),
                 F.max_by(F.struct("seq", "event_time"), pos).alias("last"),
                 F.count(F.lit(1)).alias("length")))
    return runs.select("junction_id", F.col("first.seq").alias("first_seq"), F.col("last.seq").alias("last_seq"),
                       F.col("first.event_time").alias("started"), F.col("last.event_time").alias("ended"),
                       "length", F.floor(F.col("length") / cycles).cast("bigint").alias("incidents"))


def gridlock_warnings(traffic: DataFrame, wait_sec: float = LONG_WAIT_SEC, cycles: int = GRIDLOCK_CYCLES,
                      weight: float = 10.0, split_seconds: int = DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """A warning at the first long wait of every run on the last day: how likely it grows to ``cycles`` long waits.

    The probability is the share of the junction's earlier runs that did, as
    of the end of the day before.  The share of the whole city counts like
    ``weight`` further runs, so that a junction with a short past or none
    gets a sensible value.  ``gridlocked`` says what became of the run.
    """
    last = F.lit(traffic.agg(F.max(utc_date("event_time"))).first()[0]).cast("date")
    rows = run_positions(traffic, wait_sec, DEFAULT_ORDER, split_seconds).filter("long")
    runs = (rows.groupBy("junction_id", "run_id")
            .agg(F.min_by(F.struct("seq", "zone", "event_time"), F.struct(*DEFAULT_ORDER)).alias("first"),
                 F.count("*").alias("length"), F.count_if(utc_date("event_time") < last).alias("length_before")))
    past = (runs.filter("length_before > 0").groupBy("junction_id")
            .agg(F.count("*").alias("runs"), F.count_if(F.col("length_before") >= cycles).alias("jams")))
    city = past.agg(((F.coalesce(F.sum("jams"), F.lit(0)) + 1) / (F.coalesce(F.sum("runs"), F.lit(0)) + 2)).alias("share"))
    usual = F.lit(weight * city.first().share)
    share = (F.coalesce("jams", F.lit(0)) + usual) / (F.coalesce("runs", F.lit(0)) + weight)
    return (runs.filter(utc_date("first.event_time") == last).join(past, "junction_id", "left")
            .select("first.seq", "junction_id", "first.zone", "first.event_time",
                    (F.col("length") >= cycles).alias("gridlocked"), share.alias("probability")))


def top_gridlock_junctions(incidents: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` junctions with most gridlock incidents (ties by junction id), ranked from 1.

    The junction is read back from the message.  Counting is a partial
    aggregation; only the per-junction counts reach the final top-n sort.
    """
    prefix = "Gridlock detected at Junction "
    counts = (incidents.select(F.substr("message", F.lit(len(prefix) + 1)).alias("junction_id"))
              .groupBy("junction_id").agg(F.count(F.lit(1)).alias("incidents")))
    top = counts.orderBy(F.desc("incidents"), F.asc("junction_id")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("incidents"), F.asc("junction_id")))
                      .alias("rank"), "junction_id", "incidents")


def junction_wait_summary(traffic: DataFrame, window: str = "15 minutes") -> DataFrame:
    """Readings, wait mean and maximum, long readings and vehicles per junction and window."""
    wait = F.when(is_number("avg_wait_sec"), F.col("avg_wait_sec"))
    agg = (traffic.groupBy("junction_id", tumbling("event_time", window).alias("w"))
           .agg(F.count(F.lit(1)).alias("readings"),
                F.avg(wait).alias("avg_wait_sec"),
                F.max(wait).alias("max_wait_sec"),
                F.count_if(is_long("avg_wait_sec")).alias("long_readings"),
                F.coalesce(F.sum("vehicle_count"), F.lit(0)).cast("bigint").alias("vehicles")))
    return agg.select("junction_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "readings", "avg_wait_sec", "max_wait_sec", "long_readings", "vehicles")


def retiming_by_junction(traffic: DataFrame, wait_sec: float = LONG_WAIT_SEC) -> DataFrame:
    """Per junction: how often it was flagged, first and last flag time and the largest wait."""
    flagged = traffic.filter(is_long("avg_wait_sec", wait_sec))
    return (flagged.groupBy("junction_id")
            .agg(F.count(F.lit(1)).alias("flags"), F.min("event_time").alias("first_flag"),
                 F.max("event_time").alias("last_flag"), F.max("avg_wait_sec").alias("max_wait_sec")))


def wait_quantiles(traffic: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile wait per zone and UTC hour (values that occur)."""
    rows = traffic.filter(F.col("zone").isNotNull() & is_number("avg_wait_sec"))
    agg = (rows.groupBy("zone", hour_start("event_time").alias("hour_start"))
           .agg(F.count(F.lit(1)).alias("readings"),
                F.percentile_approx("avg_wait_sec", [0.5, 0.9, 0.99], accuracy).alias("q")))
    return agg.select("zone", "hour_start", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def zone_traffic_counts(traffic: DataFrame) -> DataFrame:
    """Events and vehicles per zone (null its own group) and UTC minute."""
    return (traffic.groupBy("zone", minute_start("event_time").alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.coalesce(F.sum("vehicle_count"), F.lit(0)).cast("bigint").alias("vehicles")))


PHASES = ("RED", "GREEN", "YELLOW")


def junction_phase_mix(traffic: DataFrame) -> DataFrame:
    """Per junction and UTC hour: readings and the count and share of each signal phase.

    Phases are compared after trimming spaces and upper-casing (``red`` and
    ``Green `` count as RED and GREEN); a missing or other phase counts as
    ``other``.  A junction stuck in one phase shows a share near 1.
    """
    phase = F.upper(F.trim("signal_phase"))
    counts = [F.count_if(phase == F.lit(p)).alias(p.lower()) for p in PHASES]
    other = F.count_if(phase.isNull() | ~phase.isin(*PHASES)).alias("other")
    agg = (traffic.groupBy("junction_id", hour_start("event_time").alias("hour_start"))
           .agg(F.count(F.lit(1)).alias("readings"), *counts, other))
    share = F.greatest(*[F.col(p.lower()) for p in PHASES]) / F.col("readings")
    return agg.withColumn("top_phase_share", share)
