"""Inputs that lenient parsing would let through, values that decimals cannot hold, and job defaults."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from citystream.functions.text import compact_number
from citystream.functions.time import utc_compact
from citystream.sources.topics import decode_air, topic_options

# Deliberately broken payloads, made up for these tests.
BROKEN = ['{"aqi": "NaN"}', '{"aqi": "Infinity"}', "{'aqi': 10}", '{"aqi": 10} and more', '{"aqi": NaN}',
          '{"aqi": 10, "aqi": 20}', '{"aqi": 1},{"aqi": 2}', "[1]", "", '{"aqi": "312"}']


def _records(spark, texts):
    rows = [(t.encode(), "city.air_quality", 0, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")


def test_decoder_rejects_a_number_in_a_text_field(spark):
    texts = ['{"sensor_id": 7, "aqi": 5}', '{"sensor_id": "7", "aqi": 5}', '{"sensor_id": null, "aqi": 5.5}']
    rows = decode_air(_records(spark, texts)).orderBy("offset").collect()
    assert [r.malformed for r in rows] == [True, False, False]
    assert [r.aqi for r in rows] == [None, 5.0, 5.5]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_utc_keys_differ_in_a_repeated_local_hour(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        hours = spark.createDataFrame([(1792886400,), (1792890000,)], "s long")  # 00:00 and 01:00 UTC, 25 October 2026
        keys = [r[0] for r in hours.select(utc_compact(F.timestamp_seconds("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert keys == ["202610250000", "202610250100"]


def test_whole_numbers_print_without_a_fraction_at_any_size(spark):
    rows = spark.createDataFrame([(340.0,), (312.5,), (1e16,), (12345678.5,)], "x double")
    assert [r[0] for r in rows.select(compact_number("x")).collect()] == \
        ["340", "312.5", "10000000000000000", "12345678.5"]


def test_kafka_jobs_stop_on_lost_records_unless_told_otherwise():
    assert topic_options("host:9092", ["a", "b"])["failOnDataLoss"] == "true"
    options = topic_options("host:9092", "a", fail_on_data_loss=False, max_offsets_per_trigger=5)
    assert (options["failOnDataLoss"], options["maxOffsetsPerTrigger"]) == ("false", "5")
