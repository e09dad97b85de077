"""Session conventions shared by every job.

All times in the lake are UTC, so each job pins the session time zone before it builds a plan.
Jobs that write intermediate layers put them under a run folder inside the shared folder that the
cluster names in ``spark.checkpoint.dir``; a machine-local temporary folder is only used when the
session runs in local mode and names no such folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (timestamps in every table are UTC instants)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and checkpoints.

    Read from ``spark.checkpoint.dir``. If the setting is missing and the session is local, a fresh
    temporary folder is created and registered; on a cluster a missing setting is an error, because
    executors cannot see each other's local disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakekit-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/lakekit/{name}-{uuid.uuid4().hex[:12]}"
