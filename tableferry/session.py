"""Session settings the transfer jobs rely on, and where they keep their files.

The caller owns the ``SparkSession``.  Jobs only pin the few settings whose
defaults would change results, and they never pick a machine-local folder on
a cluster: scratch and staging data go under the shared folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from tableferry.sources import fs

# Settings that decide results, not just speed.
RESULT_SETTINGS = {
    # Filters are Spark SQL text such as "creation > '2023-08-08'"; the literal
    # is read in the session time zone, and transfers are defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Staged Parquet keeps instants as microseconds with the UTC flag, the
    # same physical type as the source tables, instead of legacy INT96.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Settings for scale: runtime re-planning merges small shuffle partitions and
# splits skewed join partitions, which matters for hot stores and build ids.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Merged partitions end at this compressed size; repetitive rows take tens
    # of times as much once a task sorts them.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB",
    # For the same reason a table is broadcast by ten times its files' size.
    "spark.sql.sources.fileCompressionFactor": "10.0",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Pin the settings transfers depend on and return the session."""
    for key, value in {**RESULT_SETTINGS, **SCALE_SETTINGS}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job files.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh temporary folder, which is
    then registered as its checkpoint folder; a cluster without a shared
    folder is an error, because executors cannot see a driver-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: transfers need a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="tableferry-")
    spark.sparkContext.setCheckpointDir(root)
    # setCheckpointDir makes a random child folder; use that one
    root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root, unique to this call.

    Sink and job results are lazy DataFrames over files written here, so the
    folder outlives the call; nothing here is deleted by the library.
    """
    base = shared_root(spark)
    path = f"{base}/tableferry/{purpose}-{uuid.uuid4().hex[:12]}"
    fs.mkdirs(spark, path)
    return path
