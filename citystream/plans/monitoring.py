"""Named lag and throughput queries, with SQL statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citystream.operators import monitoring
from citystream.sources.tables import read_table


def partition_lag(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.partition_lag(read_table(spark, base, "offset_snapshots"))


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.consumer_lag(read_table(spark, base, "offset_snapshots"))


def consumer_lag_peaks(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.consumer_lag_peaks(consumer_lag(spark, base))


def topic_throughput(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.topic_throughput(read_table(spark, base, "topic_messages"))


PARTITION_LAG_SQL = """
with s as (select distinct * from offset_snapshots),
p as (select *, case when committed_offset > 0 then committed_offset else low_offset end as position from s)
select snapshot_time, group_id, topic, partition_id, low_offset, high_offset, committed_offset, position,
       greatest(high_offset - position, 0) as lag
from p
"""

CONSUMER_LAG_SQL = "with pl as (" + PARTITION_LAG_SQL + """)
select snapshot_time, group_id, topic, count(distinct partition_id) as partitions,
       cast(sum(lag) as bigint) as total_lag
from pl group by 1, 2, 3
"""

CONSUMER_LAG_PEAKS_SQL = "with cl as (" + CONSUMER_LAG_SQL + """)
select group_id, topic, date_trunc('hour', snapshot_time) as hour_start, count(*) as samples,
       max(total_lag) as max_lag, min(total_lag) as min_lag, arg_max(total_lag, snapshot_time) as last_lag
from cl group by 1, 2, 3
"""

TOPIC_THROUGHPUT_SQL = """
with p as (
  select topic, date_trunc('minute', "timestamp") as minute_start, partition, count(*) as records,
         sum(coalesce(octet_length(value), 0)) as value_bytes, count(*) filter (where key is null) as keyless
  from topic_messages group by 1, 2, 3)
select topic, minute_start, cast(sum(records) as bigint) as records, cast(sum(value_bytes) as bigint) as value_bytes,
       cast(sum(keyless) as bigint) as keyless, max(records) as max_partition_records
from p group by 1, 2
"""
