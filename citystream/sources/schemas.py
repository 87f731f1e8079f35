"""Declared schemas of the telemetry tables and of the JSON records on the wire.

Every reader declares its schema: inference is opt-in and never used by the
jobs themselves.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Decoded feed tables: arrival order ``seq`` (the broker offset) and a parsed event time.
BUS_GPS = _struct(("seq", L), ("bus_id", S), ("route_id", S), ("lat", D), ("lon", D),
                  ("speed_kmh", D), ("occupancy_pct", D), ("event_time", TS))
TRAFFIC_SIGNALS = _struct(("seq", L), ("junction_id", S), ("zone", S), ("avg_wait_sec", D),
                          ("vehicle_count", I), ("signal_phase", S), ("event_time", TS))
AIR_QUALITY = _struct(("seq", L), ("sensor_id", S), ("zone", S), ("pm25", D), ("pm10", D),
                      ("no2", D), ("aqi", D), ("event_time", TS))
SMART_METERS = _struct(("seq", L), ("meter_id", S), ("ward_id", S), ("kwh_reading", D),
                       ("power_factor", D), ("voltage", D), ("event_time", S))
ZONE_AQI = _struct(("zone_id", S), ("aqi", D), ("event_time", TS))
ZONE_PROFILE = _struct(("zone_id", I), ("zone_name", S), ("population", L), ("num_schools", I))
ROUTE_SCHEDULE = _struct(("line_no", I), ("route_id", S), ("route_name", S), ("terminal", S),
                         ("scheduled_arrival_time", S))
ROUTE_SCHEDULE_CSV = _struct(("route_id", S), ("route_name", S), ("terminal", S),
                             ("scheduled_arrival_time", S))
OFFSET_SNAPSHOTS = _struct(("snapshot_time", TS), ("group_id", S), ("topic", S), ("partition_id", I),
                           ("low_offset", L), ("high_offset", L), ("committed_offset", L))

# Broker records as a streaming or batch Kafka reader returns them.
TOPIC_MESSAGES = _struct(("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S),
                         ("partition", I), ("offset", L), ("timestamp", TS), ("timestampType", I))

# JSON payloads on the wire.  Event times are text: ``timestamp`` with an
# offset for the three sensor feeds, ``event_time`` without one for meters.
BUS_WIRE = _struct(("bus_id", S), ("route_id", S), ("lat", D), ("lon", D), ("speed_kmh", D),
                   ("occupancy_pct", D), ("timestamp", S))
TRAFFIC_WIRE = _struct(("junction_id", S), ("zone", S), ("avg_wait_sec", D), ("vehicle_count", I),
                       ("signal_phase", S), ("timestamp", S))
AIR_WIRE = _struct(("sensor_id", S), ("zone", S), ("pm25", D), ("pm10", D), ("no2", D),
                   ("aqi", D), ("timestamp", S))
METER_WIRE = _struct(("meter_id", S), ("ward_id", S), ("kwh_reading", D), ("power_factor", D),
                     ("voltage", D), ("event_time", S))

TABLE_SCHEMAS = {
    "bus_gps": BUS_GPS,
    "traffic_signals": TRAFFIC_SIGNALS,
    "air_quality": AIR_QUALITY,
    "smart_meters": SMART_METERS,
    "zone_aqi": ZONE_AQI,
    "zone_profile": ZONE_PROFILE,
    "route_schedule": ROUTE_SCHEDULE,
    "topic_messages": TOPIC_MESSAGES,
    "offset_snapshots": OFFSET_SNAPSHOTS,
}
