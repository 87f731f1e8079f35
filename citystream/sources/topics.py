"""Broker records: topic names, readers and decoders of the JSON payloads.

Records have Kafka's columns (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``).  They come from the Kafka source in production,
or from any stored table or file stream with the same columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citystream.functions.time import parse_iso_instant, parse_utc_text
from citystream.sources import schemas

# Default topic names of the four feeds and of the outputs.
TOPICS = {
    "bus_gps": "city.bus_gps",
    "traffic_signals": "city.traffic_signals",
    "air_quality": "city.air_quality",
    "smart_meters": "city.smart_meters",
    "incidents": "city.incidents",
    "dlq": "city.dlq",
    "bus_gps_enriched": "city.bus_gps_enriched",
    "ward_energy_summary": "ward_energy_summary",
    "health_advisories": "city.health_advisories",
}

CORRUPT = "_corrupt_record"


def topic_options(servers: str, topics: str | list[str], starting: str = "latest",
                  fail_on_data_loss: bool = True, max_offsets_per_trigger: int | None = None,
                  options: dict[str, str] | None = None) -> dict[str, str]:
    """Options of an unbounded Kafka scan.

    A job stops when records expired before it read them, unless it says
    that it can do without them.
    """
    found = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topics if isinstance(topics, str) else ",".join(topics),
        "startingOffsets": starting,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        found["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return found | (options or {})


def read_topic(spark: SparkSession, servers: str, topics: str | list[str], **how) -> DataFrame:
    """Unbounded Kafka scan of one or more topics (see ``topic_options``); each row keeps its ``topic``."""
    return spark.readStream.format("kafka").options(**topic_options(servers, topics, **how)).load()


def replay_topic(spark: SparkSession, servers: str, topics: str | list[str],
                 options: dict[str, str] | None = None) -> DataFrame:
    """Bounded Kafka read from the earliest to the latest offset."""
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", names).option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def of_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.filter(F.col("topic") == F.lit(topic))


def value_text(col: str = "value") -> Column:
    return F.col(col).cast("string")


def json_items(text: Column) -> Column:
    """``text`` read as the only item of a list, so that anything after it counts as an error; null if unreadable.

    Give it a column of its own before fields are looked up in it: then each
    record is read once, however many fields are asked for.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).try_cast("array<variant>")


def _field(items: Column, name: str) -> Column:
    return F.try_variant_get(F.get(items, F.lit(0)), f"$['{name}']", "variant")


def _kind(field: Column) -> Column:
    """Type name of a variant, without the digits of a decimal; null where there is no field."""
    return F.split_part(F.schema_of_variant(field), F.lit("("), F.lit(1))


NUMBERS = ("BIGINT", "DOUBLE", "FLOAT", "DECIMAL")


def number_field(items: Column, name: str) -> Column:
    """A field of the only object in ``items`` as a double; null when missing, null or not a number."""
    return F.when(_kind(_field(items, name)).isin(*NUMBERS), F.try_variant_get(F.get(items, F.lit(0)), f"$['{name}']", "double"))


def strict_object(text: Column, items: Column, schema: T.StructType, typed_text: bool = True) -> Column:
    """Whether ``text`` is one standard JSON object whose listed fields have the declared types.

    ``items`` is the column of its ``json_items``.  With ``typed_text`` off,
    text fields may hold other values.
    """
    ok = (F.size(items) == 1) & F.rtrim(text).endswith("}")
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            kinds = ("STRING",) if typed_text else None
        else:
            kinds = ("BIGINT",) if isinstance(f.dataType, T.IntegralType) else NUMBERS
        if kinds:
            ok = ok & F.coalesce(_kind(_field(items, f.name)).isin(*kinds, "VOID"), F.lit(True))
    return F.coalesce(ok, F.lit(False))


def parse_object(text: Column, items: Column, schema: T.StructType, typed_text: bool = True) -> tuple[Column, Column]:
    """Parses JSON object text with ``schema``: returns the struct and an ``ok`` flag.

    ``items`` is the column of the text's ``json_items``.  ``ok`` is false
    when the text is not a JSON object or a listed field holds a value of the
    wrong type (text where a number is due, a fraction where an integer is
    due); unknown fields are ignored.  Project the struct once and read
    fields from the projected column: the flag refers to the struct it was
    built from.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    parsed = F.from_json(F.when(strict_object(text, items, schema, typed_text), text), with_corrupt,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    return parsed, object_ok(text, parsed)


def object_ok(text: Column, parsed: Column) -> Column:
    """True when ``text`` is a JSON object whose listed fields all had the declared types."""
    return F.coalesce(F.ltrim(text).startswith("{") & parsed.isNotNull() & parsed[CORRUPT].isNull(),
                      F.lit(False))


def decode_records(messages: DataFrame, wire: T.StructType, time_field: str,
                   parse_time: Callable[[Column], Column], keep_raw: bool = False, keep_time: bool = False) -> DataFrame:
    """One typed row per record: ``partition``, ``offset``, ``seq`` (the offset), the wire
    fields, the parsed ``event_time`` and ``malformed``; a malformed record has all fields null.
    ``keep_raw`` adds the record's text as ``raw``, ``keep_time`` its broker ``timestamp``.

    The JSON is checked and parsed into columns of their own and the fields
    are read from them in later projections, so no record is parsed again
    for each of its fields.
    """
    text = F.col("_t")
    at = ["partition", "offset", *(["timestamp"] if keep_time else [])]
    read = messages.select(*at, value_text().alias("_t")).withColumn("_items", json_items(text))
    parsed, _ = parse_object(text, F.col("_items"), wire)
    stage = read.select(*at, "_t", parsed.alias("_p")).select(
        *at, "_p", object_ok(text, F.col("_p")).alias("_ok"), *([text.alias("raw")] if keep_raw else []))
    p, ok_col = F.col("_p"), F.col("_ok")
    fields = [F.when(ok_col, p[f.name]).alias(f.name) for f in wire.fields if f.name != time_field]
    cols = [F.col("partition"), F.col("offset"), F.col("offset").alias("seq"), *fields,
            F.when(ok_col, parse_time(p[time_field])).alias("event_time"), (~ok_col).alias("malformed")]
    cols += [F.col(c) for c, kept in (("raw", keep_raw), ("timestamp", keep_time)) if kept]
    return stage.select(*cols)


def decode_bus(messages: DataFrame, topic: str = TOPICS["bus_gps"], **kw) -> DataFrame:
    return decode_records(of_topic(messages, topic), schemas.BUS_WIRE, "timestamp", parse_iso_instant, **kw)


def decode_traffic(messages: DataFrame, topic: str = TOPICS["traffic_signals"], **kw) -> DataFrame:
    return decode_records(of_topic(messages, topic), schemas.TRAFFIC_WIRE, "timestamp", parse_iso_instant, **kw)


def decode_air(messages: DataFrame, topic: str = TOPICS["air_quality"], **kw) -> DataFrame:
    return decode_records(of_topic(messages, topic), schemas.AIR_WIRE, "timestamp", parse_iso_instant, **kw)


def decode_meters(messages: DataFrame, topic: str = TOPICS["smart_meters"], **kw) -> DataFrame:
    return decode_records(of_topic(messages, topic), schemas.METER_WIRE, "event_time", parse_utc_text, **kw)


def decode_fields(messages: DataFrame, text_fields: list[str], number_fields: list[str],
                  time_field: str = "timestamp",
                  parse_time: Callable[[Column], Column] = parse_iso_instant) -> DataFrame:
    """Decodes each number field on its own: a wrong type nulls that field, not the record.

    Text fields (and the time text) are read whenever the value is a JSON
    object; each number field is null when missing, null or not a number.
    Adds ``obj``: whether the value is a JSON object at all.
    """
    text, items = F.col("_t"), F.col("_items")
    texts = T.StructType([T.StructField(f, T.StringType(), True) for f in [*text_fields, time_field]])
    parsed, _ = parse_object(text, items, texts, typed_text=False)
    read = messages.select("partition", "offset", value_text().alias("_t")).withColumn("_items", json_items(text))
    stage = read.select("partition", "offset", "_t", "_items", parsed.alias("_p")).withColumn(
        "obj", object_ok(text, F.col("_p")))
    cols = [F.col("partition"), F.col("offset"), F.col("obj")]
    cols += [F.when(F.col("obj"), F.col("_p")[f]).alias(f) for f in text_fields]
    cols += [F.when(F.col("obj"), number_field(items, f)).alias(f) for f in number_fields]
    cols.append(F.when(F.col("obj"), parse_time(F.col("_p")[time_field])).alias("event_time"))
    return stage.select(*cols)


def keep_decoded(rows: DataFrame, condition: Column) -> DataFrame:
    """The decoded records that meet ``condition``, each parsed once.

    Spark moves a filter ahead of the parsing, where it parses every record
    again for each field it names.  Exploding a list that has one item, or is
    null, keeps the same rows and is done after the parsing.
    """
    return rows.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(True))))).drop("_kept")
