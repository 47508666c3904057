"""Reading the landed input tables and finding shared working folders."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.fs import qualified


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed input table, stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone") or "UTC"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs keep landing runs, quarantine copies and stream checkpoints below it.
    Falls back to the table warehouse, which is shared storage as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str, root: str | None = None) -> str:
    """A new, never used folder path for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    base = (root or work_root(spark)).rstrip("/")
    return qualified(spark, f"{base}/{purpose}/run-{stamp}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder ``DataFrame.checkpoint`` writes to, set from the session when missing.

    Uses the cluster's ``spark.checkpoint.dir``; a session without one gets a
    folder below the table warehouse, which is shared storage as well.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{work_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder
