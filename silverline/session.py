"""Session helpers: time zone pinning and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

MADRID = "Europe/Madrid"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, and let few tasks list many folders.

    Instants (``timestamp``) are rendered and split into calendar parts as
    UTC wall-clock before any explicit zone conversion, so every job here
    assumes a UTC session. Warehouses hold a folder for each table; by default
    Spark starts a task for each folder that it lists.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(2 * spark.sparkContext.defaultParallelism))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a
    laptop), a fresh private folder is created and registered. On a
    cluster an absent setting is an error: a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="silverline-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/silverline/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def read_table_file(spark: SparkSession, root: str, name: str):
    """Read one named Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def cut_lineage(df):
    """Checkpoint ``df`` (reliably, to the checkpoint folder) computing it once.

    ``Dataset.checkpoint`` runs its plan for the eager count and again to
    write the checkpoint files; persisting first lets the second pass read
    the cached blocks. The cache is dropped once the checkpoint is written.
    """
    from pyspark import StorageLevel

    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
