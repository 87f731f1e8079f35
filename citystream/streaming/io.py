"""Stream endpoints: broker records in, broker records and archives out.

A ``RecordSource`` is a Kafka cluster or a folder of stored broker records
(Parquet with Kafka's columns); a ``RecordSink`` is a Kafka cluster or a
folder standing in for one.  Jobs are written once against these and run
unchanged in both settings.

Folder outputs are written per micro-batch under ``batch=<id>`` with
overwrite, so a batch replayed after a failure replaces its own files
rather than adding copies.  Kafka outputs are at least once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from citystream.sources import schemas
from citystream.sources.topics import read_topic

BatchOutput = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class RecordSource:
    """Kafka bootstrap ``servers``, or ``path`` to stored records (a folder or a glob)."""
    servers: str | None = None
    path: str | None = None
    starting: str = "earliest"
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class RecordSink:
    """Kafka bootstrap ``servers``, or ``path`` of a folder that stands in for the broker."""
    servers: str | None = None
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def records_stream(spark: SparkSession, source: RecordSource, topics: Sequence[str],
                   rate_limit: int | None = None, fail_on_data_loss: bool = True) -> DataFrame:
    """Broker records of ``topics`` as one stream that keeps each record's topic.

    ``rate_limit`` caps each micro-batch: records per trigger from Kafka,
    files per trigger from a folder.
    """
    if source.servers:
        return read_topic(spark, source.servers, list(topics), starting=source.starting,
                          max_offsets_per_trigger=rate_limit, fail_on_data_loss=fail_on_data_loss,
                          options=source.options)
    reader = spark.readStream.schema(schemas.TOPIC_MESSAGES)
    if rate_limit:
        reader = reader.option("maxFilesPerTrigger", rate_limit)
    for k, v in source.options.items():
        reader = reader.option(k, v)
    return reader.parquet(source.path).filter(F.col("topic").isin(*topics))


def topic_folder(sink: RecordSink, topic: str) -> str:
    return f"{sink.path.rstrip('/')}/{topic}"


def publish(records: DataFrame, sink: RecordSink, topic: str, writer: str, batch_id: int) -> None:
    """Writes one micro-batch of ``key``/``value`` records to ``topic``."""
    cols = [c for c in ("key", "value") if c in records.columns]
    if sink.servers:
        w = (records.select(*cols).write.format("kafka")
             .option("kafka.bootstrap.servers", sink.servers).option("topic", topic))
        for k, v in sink.options.items():
            w = w.option(k, v)
        w.save()
        return
    out = f"{topic_folder(sink, topic)}/writer={writer}/batch={batch_id}"
    (records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
     .withColumn("topic", F.lit(topic)).write.mode("overwrite").parquet(out))


def archive(rows: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch of typed rows under ``path/batch=<id>``."""
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def archive_dated(rows: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch to a table partitioned by ``event_date``.

    Each date has one folder per batch, and a batch replayed after a failure
    replaces only its own.  Large dates are written by several tasks.
    """
    (rows.withColumn("batch", F.lit(batch_id)).hint("rebalance", "event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "batch").parquet(path))


def publish_result(rows: DataFrame, encode: Callable[[DataFrame], DataFrame], sink: RecordSink, topic: str,
                   path: str) -> DataFrame:
    """Stores a batch result under ``path``, publishes it to ``topic`` and returns the stored rows."""
    archive(rows, path, 0)
    result = read_archive(rows.sparkSession, path, rows.schema)
    publish(encode(result), sink, topic, "batch", 0)
    return result


def read_published(spark: SparkSession, sink: RecordSink, topic: str) -> DataFrame:
    """The records a folder sink holds for ``topic`` (all writers and batches)."""
    folder = topic_folder(sink, topic)
    return spark.read.option("basePath", folder).parquet(folder).select("key", "value")


def read_archive(spark: SparkSession, path: str, schema) -> DataFrame:
    """Typed rows archived by ``archive``; empty with ``schema`` when nothing was written."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_latest(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest batch that ``archive`` wrote, for tables that every batch writes anew."""
    with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    rows = read_archive(spark, path, with_batch)
    return rows.filter(F.col("batch") == F.lit(rows.agg(F.max("batch")).first()[0])).drop("batch")


def start_batches(df: DataFrame, outputs: Sequence[BatchOutput], checkpoint: str, name: str,
                  trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    """Runs ``df`` as a checkpointed query whose every micro-batch goes to all ``outputs``.

    The batch is persisted while the outputs write it, so a stateful plan
    runs once per batch however many outputs there are.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for out in outputs:
                out(batch, batch_id)
        finally:
            batch.unpersist()

    w = (df.writeStream.queryName(name).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).foreachBatch(each))
    return w.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def start_publisher(records: DataFrame, sink: RecordSink, topic: str, checkpoint: str, name: str,
                    trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    """Streams ``key``/``value`` records to ``topic``: the Kafka sink, or per-batch folders."""
    if sink.servers:
        w = (records.writeStream.queryName(name).format("kafka").outputMode(output_mode)
             .option("kafka.bootstrap.servers", sink.servers).option("topic", topic)
             .option("checkpointLocation", checkpoint))
        for k, v in sink.options.items():
            w = w.option(k, v)
        return w.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
    return start_batches(records, [lambda b, i: publish(b, sink, topic, name, i)], checkpoint, name,
                         trigger, output_mode)


def start_console(df: DataFrame, checkpoint: str, name: str, trigger: dict | None = None,
                  output_mode: str = "append", rows: int = 20) -> StreamingQuery:
    """Prints each micro-batch (for watching a job by hand; not a durable output)."""
    return (df.writeStream.queryName(name).format("console").outputMode(output_mode)
            .option("numRows", rows).option("truncate", False).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


class BatchReports(StreamingQueryListener):
    """Hands ``report`` one dictionary per micro-batch of the session's stream queries.

    ``query`` and ``batch`` say which, ``late`` counts the rows that came
    after the watermark had passed them (as they reach the state: late
    readings of one task, key and window count as one), and every named
    observation of the query adds its counts.  Add it with
    ``spark.streams.addListener``.
    """

    def __init__(self, report: Callable[[dict], None]):
        self.report = report

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        found = {"query": p.name, "batch": p.batchId, "late": sum(o.numRowsDroppedByWatermark for o in p.stateOperators)}
        for counts in p.observedMetrics.values():
            found |= counts.asDict()
        self.report(found)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def run_to_end(*queries: StreamingQuery) -> None:
    """Waits for queries started with an ``availableNow`` trigger; stops all if one fails."""
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def await_each(*queries: StreamingQuery, on_failure: Callable[[Exception], None] | None = None,
               poll_seconds: float = 1.0) -> list[Exception]:
    """Waits for every query on its own: one query's failure does not stop the others.

    ``on_failure`` gets a failure as soon as it is seen, while the others
    still run.  Returns all failures once every query has ended.
    """
    errors: list[Exception] = []
    running = list(queries)
    while running:
        for q in list(running):
            try:
                if q.awaitTermination(poll_seconds / len(running)):
                    running.remove(q)
            except Exception as exc:
                running.remove(q)
                errors.append(exc)
                if on_failure:
                    on_failure(exc)
    return errors


AVAILABLE_NOW = {"availableNow": True}
