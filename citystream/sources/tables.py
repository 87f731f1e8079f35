"""Reading the stored telemetry tables.

A table folder holds one Parquet dataset per table, ``<base>/<name>.parquet``.
Readers pass the declared schema so that scans never infer and so that
column pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citystream.sources.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table as a DataFrame, with its declared schema when known."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_table_stream(spark: SparkSession, base: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table replayed as a file stream (the files of its folder in order)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(base, name))
