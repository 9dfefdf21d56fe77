"""Session settings and the shared folder that jobs save tables into."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Timestamps in the tables are naive wall-clock values and date text carries
    GMT, so the session zone is UTC. Adaptive execution re-plans joins and
    splits skewed shuffle partitions at run time. It joins small partitions up
    to 16 MB: rows are packed tightly there, and a task that removes copies or
    sorts needs some twenty times that in memory. Files are read in pieces of
    up to 16 MB for the same reason: a shuffle to more than 200 tasks keeps a
    piece's rows in memory, and Parquet packs them tightly.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for saved tables, quarantines and stream checkpoints.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the
    one set on the SparkContext), so every executor can read what a job saves
    and lineage can be cut there. A local-mode session that has none gets a
    fresh folder of its own; any other session without one is an error,
    because a machine-local folder is not visible to a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "jobs save their tables and stream checkpoints there"
        )
    folder = tempfile.mkdtemp(prefix="tidepool-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def input_dir(spark: SparkSession, name: str, folder: str) -> str:
    """Folder of a job's saved copies of one input folder, so that copies of
    another input are never served for it."""
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{job_dir(spark, name)}/{key}"


def job_dir(spark: SparkSession, name: str) -> str:
    """Folder of one named job inside :func:`work_dir`."""
    return f"{work_dir(spark)}/{name}"
