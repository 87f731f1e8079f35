"""Time expressions.

Buckets are computed from epoch microseconds, so an hour, a day or a
15-minute window is the same instant range whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
DAY_SECONDS = 86_400

# Wire layout of meter readings: ISO date and time without a zone, optional
# fraction of one to six digits.  The text is a UTC wall-clock time.
LOCAL_TIME_LAYOUT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"


def parse_utc_text(text: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.f]`` text read as UTC, null when it is not that layout.

    A ``Z`` is appended and parsed as the zone, which pins the instant to UTC
    independent of the session zone; text that already carries a zone, or
    any other layout, fails the strict parser and gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(LOCAL_TIME_LAYOUT))


def parse_iso_instant(text: Column | str) -> Column:
    """ISO-8601 text with an offset (``+00:00`` or ``Z``) to an instant, else null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X")),
    )


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(ts)
    step = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(us - F.pmod(us, step))


def hour_start(ts: Column | str) -> Column:
    return floor_time(ts, 3600)


def minute_start(ts: Column | str) -> Column:
    return floor_time(ts, 60)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(DAY_SECONDS * MICROS_PER_SECOND)).cast("int")
    return F.date_from_unix_date(days)


def _utc_wall_time(ts: Column) -> Column:
    """UTC wall time of ``ts``, counted from the epoch so that no local time comes in between."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_compact(ts: Column | str) -> Column:
    """``yyyyMMddHHmm`` text of ``ts`` in UTC, for message keys."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(_utc_wall_time(ts), "yyyyMMddHHmm")


def utc_iso(ts: Column | str) -> Column:
    """ISO-8601 text of ``ts`` in UTC with a ``Z`` suffix and milliseconds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(_utc_wall_time(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since the epoch, rounded down."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(ts)


def tumbling(ts: Column | str, duration: str = "15 minutes") -> Column:
    """Epoch-aligned, half-open tumbling window struct (``start``, ``end``)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.window(ts, duration)
