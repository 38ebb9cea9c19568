"""Session construction and the shared working folder.

Jobs that write (table refreshes, streams, landing) need a folder that every
executor can reach. They take it as an argument; when none is given they use
``spark.checkpoint.dir`` from the session, which on a cluster points at shared
storage. Nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with
# skew-join splitting, and ANSI semantics so malformed input fails loudly
# unless an operator asks for a tolerant ``try_`` form.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",  # JSON bodies that repeat a key keep its last value
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tidewater", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession, path: str | None = None) -> str:
    """Folder for tables, staging and stream checkpoints.

    An explicit ``path`` wins; otherwise the session's ``spark.checkpoint.dir``.
    """
    if path:
        return path.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError(
            "no working folder: pass one explicitly or set spark.checkpoint.dir to shared storage"
        )
    return configured.rstrip("/")


def run_folder(spark: SparkSession, purpose: str, path: str | None = None) -> str:
    """A new, uniquely named folder under the shared folder for one run."""
    return f"{shared_folder(spark, path)}/{purpose}/{uuid.uuid4().hex}"
