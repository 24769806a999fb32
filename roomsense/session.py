"""Session-level settings the jobs read but do not own."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, state and job output tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a fresh temporary folder, which
    is then registered as its checkpoint folder; on a cluster the setting is
    required, because a machine-local folder would not survive the loss of
    an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running streaming jobs")
    folder = tempfile.mkdtemp(prefix="roomsense-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
