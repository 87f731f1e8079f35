"""File readers and writers: CSV dimensions, JSON-line readings, single-file reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citystream.sources import schemas


def read_csv(spark: SparkSession, path: str, schema=None, infer: bool = False) -> DataFrame:
    """CSV with a header: with a declared ``schema``, or all strings, or inferred types on request."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_zone_profiles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone profiles from CSV with a header, with the declared integer and long types."""
    return spark.read.schema(schemas.ZONE_PROFILE).option("header", True).csv(path)


def read_zone_aqi_json(spark: SparkSession, path: str) -> DataFrame:
    """Zone AQI readings from JSON lines with a declared schema (zone id kept as text)."""
    return spark.read.schema(schemas.ZONE_AQI).json(path)


def read_schedule_csv(spark: SparkSession, path: str) -> DataFrame:
    """The route schedule from CSV with a header, all strings, empty cells as empty text.

    ``line_no`` is the file line (the header is line 1).  It follows the
    reader's row order, which keeps file order inside a partition and
    across the partitions of one file; the schedule is a small dimension,
    so the single-partition numbering window is cheap.
    """
    fields = [f.name for f in schemas.ROUTE_SCHEDULE_CSV.fields]
    rows = (spark.read.schema(schemas.ROUTE_SCHEDULE_CSV).option("header", True).csv(path)
            .withColumn("_pos", F.monotonically_increasing_id()))
    numbered = rows.withColumn("line_no", (F.row_number().over(Window.orderBy("_pos")) + 1).cast("int"))
    # The CSV reader gives null for an empty cell; the schedule keeps it as empty text.
    return numbered.select("line_no", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in fields])


def write_single_csv(df: DataFrame, path: str) -> None:
    """Overwrites ``path`` with one CSV part file with a header.

    Every row passes through one task: use it only for reports whose size is
    bounded (one row per reason, per zone...), and a plain partitioned
    write otherwise.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrites ``path`` with partitioned CSV part files with headers."""
    df.write.mode("overwrite").option("header", True).csv(path)
