"""Estimates learned from the telemetry: no leaks from what they predict, and better than a single number."""

from __future__ import annotations

from statistics import median

from pyspark.sql import functions as F

from citystream.operators import air, traffic
from citystream.sources.tables import read_table


def test_warnings_match_runs_and_use_only_the_past(spark, medium):
    rows = read_table(spark, medium, "traffic_signals")
    got = {r.seq: r for r in traffic.gridlock_warnings(rows).collect()}
    last = rows.agg(F.max("event_time")).first()[0].date()
    runs = traffic.long_wait_runs(rows).collect()
    assert {s: r.gridlocked for s, r in got.items()} == {r.first_seq: r.length >= 3 for r in runs if r.started.date() == last}
    ended = [r.length >= 3 for r in runs if r.ended.date() < last]
    naive = sum(ended) / len(ended)
    error = lambda p: sum((p(r) - r.gridlocked) ** 2 for r in got.values()) / len(got)
    assert error(lambda r: r.probability) <= 1.05 * error(lambda r: naive)
    quiet = F.when(F.to_date("event_time") == F.lit(last), 200.0).otherwise(F.col("avg_wait_sec"))
    for r in traffic.gridlock_warnings(rows.withColumn("avg_wait_sec", quiet)).collect():
        assert r.seq not in got or r.probability == got[r.seq].probability


def test_warnings_without_a_past(spark, medium):
    rows = read_table(spark, medium, "traffic_signals")
    assert traffic.gridlock_warnings(rows.limit(0)).count() == 0
    day = rows.filter(F.to_date("event_time") == rows.agg(F.max(F.to_date("event_time"))).first()[0])
    assert {r.probability for r in traffic.gridlock_warnings(day).collect()} == {0.5}


def test_aqi_estimates_are_close_and_ignore_the_own_value(spark, medium):
    rows = read_table(spark, medium, "air_quality")
    got = {r.seq: r for r in air.missing_aqi_estimates(rows).collect()}
    assert len(got) == rows.count() and all(abs(r.estimated_aqi) < float("inf") for r in got.values())
    known = [(r.seq, r.aqi, r.pm25) for r in rows.collect() if r.aqi is not None and r.aqi == r.aqi and (r.pm25 or 0) > 0]
    middle, ratio = median(a for _, a, _ in known), median(a / p for _, a, p in known)
    error = median(abs(got[s].estimated_aqi - a) for s, a, _ in known)
    assert error <= 1.02 * min(median(abs(middle - a) for _, a, _ in known), median(abs(p * ratio - a) for _, a, p in known))
    seq = known[0][0]
    changed = rows.withColumn("aqi", F.when(F.col("seq") == seq, 499.0).otherwise(F.col("aqi")))
    again = air.missing_aqi_estimates(changed).filter(F.col("seq") == seq).first()
    assert again.estimated_aqi == got[seq].estimated_aqi and again.AQI_Category == "Hazardous"


def test_aqi_estimates_of_odd_and_empty_tables(spark, odd):
    rows = read_table(spark, odd, "air_quality")
    got = air.missing_aqi_estimates(rows)
    assert got.count() == rows.count() and got.filter("estimated_aqi IS NULL OR isnan(estimated_aqi)").count() == 0
    assert air.missing_aqi_estimates(rows.limit(0)).count() == 0
