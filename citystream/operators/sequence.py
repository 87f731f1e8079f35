"""Running totals and last-seen values over ordered keys, split for hot keys.

A running value over one key (a junction, a route and peer bus) is a window
ordered through the key's whole history.  Computed directly, all rows of a
key meet in one task, and a key that holds a third of the data would sink
that task.  These helpers compute the same values in two levels:

1. rows are cut into chunks, ``(key, chunk)``, where the chunk is a time
   bucket of the ordering column; a window inside each chunk gives the
   running value from the chunk start;
2. a per-chunk summary, one row per ``(key, chunk)``, is scanned per key to
   give the value carried in from all earlier chunks, and joined back.

The big side is shuffled once, by ``(key, chunk)``; the summary is small
(keys times chunks) and its own window holds one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citystream.functions.time import floor_time

UNBOUNDED = Window.unboundedPreceding


def with_chunk(df: DataFrame, time_col: str, split_seconds: int, name: str = "chunk") -> DataFrame:
    """Adds the chunk column: the epoch-aligned time bucket of ``time_col``."""
    return df.withColumn(name, F.unix_micros(floor_time(time_col, split_seconds)))


def running_last(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str | Column],
                 value: str, out: str) -> DataFrame:
    """Adds ``out``: the last non-null ``value`` at or before each row of the key, in ``order``.

    The chunk summary is taken over all rows of each chunk (the last
    non-null value, or null when the chunk has none), so every chunk has a
    summary row and the carry is the last non-null summary before it.  The
    summary groups by the same columns the local window partitioned by, so
    it adds no shuffle of the rows.
    """
    local_w = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(UNBOUNDED, 0)
    local = df.withColumn("_last_local", F.last(value, ignorenulls=True).over(local_w))
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    summary = local.groupBy(*keys, chunk).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order_struct)).alias("_last_chunk"))
    carry_w = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(UNBOUNDED, -1)
    carry = summary.select(*keys, chunk, F.last("_last_chunk", ignorenulls=True).over(carry_w).alias("_carry"))
    return (local.join(carry, [*keys, chunk], "inner")
            .withColumn(out, F.coalesce("_last_local", "_carry"))
            .drop("_last_local", "_carry"))


def previous(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Adds ``out``: the ``value`` (never null) of the row just before in the key's ``order``; null for its first row."""
    local = df.withColumn("_before", F.lag(value).over(Window.partitionBy(*keys, chunk).orderBy(*order)))
    last = df.groupBy(*keys, chunk).agg(F.max_by(value, F.struct(*order)).alias("_last"))
    carry = last.select(*keys, chunk, F.lag("_last").over(Window.partitionBy(*keys).orderBy(chunk)).alias("_carry"))
    return (local.join(carry, [*keys, chunk]).withColumn(out, F.coalesce("_before", "_carry"))
            .drop("_before", "_carry"))
