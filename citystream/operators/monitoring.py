"""Consumer-group lag and topic throughput, from stored offset samples and broker records.

Offsets are sampled per (snapshot, group, topic, partition); a committed
offset that is null or not positive falls back to the partition's low
offset, and each partition's backlog is floored at zero before summing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystream.functions.time import hour_start, minute_start

SAMPLE_KEY = ["snapshot_time", "group_id", "topic", "partition_id"]


def position(committed: Column | str = "committed_offset", low: Column | str = "low_offset") -> Column:
    committed = F.col(committed) if isinstance(committed, str) else committed
    low = F.col(low) if isinstance(low, str) else low
    return F.when(committed > 0, committed).otherwise(low)


def lag(high: Column | str = "high_offset", pos: Column | str = "position") -> Column:
    high = F.col(high) if isinstance(high, str) else high
    pos = F.col(pos) if isinstance(pos, str) else pos
    return F.greatest(high - pos, F.lit(0).cast("bigint"))


def partition_lag(offsets: DataFrame) -> DataFrame:
    """Backlog per partition sample; repeated samples of one partition count once."""
    samples = offsets.dropDuplicates(SAMPLE_KEY)
    return (samples.withColumn("position", position())
            .withColumn("lag", lag())
            .select(*SAMPLE_KEY, "low_offset", "high_offset", "committed_offset", "position", "lag"))


def consumer_lag(offsets: DataFrame) -> DataFrame:
    """Total backlog of each group on a topic at every snapshot, with the partitions polled."""
    return (partition_lag(offsets).groupBy("snapshot_time", "group_id", "topic")
            .agg(F.count(F.lit(1)).alias("partitions"), F.sum("lag").cast("bigint").alias("total_lag")))


def consumer_lag_peaks(lags: DataFrame) -> DataFrame:
    """Per group, topic and UTC hour: samples, peak, lowest and latest total backlog."""
    return (lags.groupBy("group_id", "topic", hour_start("snapshot_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("samples"), F.max("total_lag").alias("max_lag"),
                 F.min("total_lag").alias("min_lag"), F.max_by("total_lag", "snapshot_time").alias("last_lag")))


def topic_throughput(messages: DataFrame) -> DataFrame:
    """Records, value bytes and keyless records per topic and broker-time minute, and the
    busiest partition's record count; partial counts per partition come first."""
    per_partition = (messages.groupBy("topic", minute_start("timestamp").alias("minute_start"), "partition")
                     .agg(F.count(F.lit(1)).alias("records"),
                          F.sum(F.coalesce(F.length("value"), F.lit(0))).alias("value_bytes"),
                          F.count_if(F.col("key").isNull()).alias("keyless")))
    return (per_partition.groupBy("topic", "minute_start")
            .agg(F.sum("records").cast("bigint").alias("records"),
                 F.sum("value_bytes").cast("bigint").alias("value_bytes"),
                 F.sum("keyless").cast("bigint").alias("keyless"),
                 F.max("records").cast("bigint").alias("max_partition_records")))
