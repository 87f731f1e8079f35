"""Session helpers shared by jobs, command-line entry points and tests."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, AQE for skew and partition
# coalescing, no web UI.  Callers on a cluster pass their own master and
# may override any of these.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "citystream",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Taken from ``spark.checkpoint.dir`` (or the checkpoint folder set on the
    context), else from ``spark.sql.streaming.checkpointLocation``, else a
    ``_checkpoints`` folder under the warehouse (shared storage on a
    cluster).  Jobs never pick a machine-local temporary folder themselves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if warehouse:
            root = warehouse.rstrip("/") + "/_checkpoints"
    if not root:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    return root


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, *parts, uuid.uuid4().hex])


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` if none is set.

    For tests and single-machine runs only: a cluster names its own shared
    folder in ``spark.checkpoint.dir`` and this leaves it alone.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    os.makedirs(fallback, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback
