"""Spark session defaults and the shared folder used for materialised tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed partitions at run time, and dates are computed in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "shiftledger",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


# Spark sizes tasks by compressed bytes. Staged rows take about 10 bytes each on disk, but
# 200 and more while they are sorted. Each setting: what a session reports that sets no
# value of its own, and the value for sorting such rows.
NARROW_ROW_TASKS = {
    "spark.sql.files.maxPartitionBytes": ("134217728b", "16m"),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": ("67108864b", "8m"),
}


def size_tasks_for_narrow_rows(spark: SparkSession) -> None:
    """Let tasks read less, so that sorting many narrow rows doesn't fill an executor's memory.

    The limits are lowered for the session, unless it has set its own.
    """
    for key, (unset, value) in NARROW_ROW_TASKS.items():
        if spark.conf.get(key) == unset:
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The folder all executors share for written tables and stream checkpoints.

    This is the cluster's ``spark.checkpoint.dir``; a session without one falls
    back to its SQL warehouse folder, which is shared storage on a cluster too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under :func:`shared_root` for one run."""
    return f"{shared_root(spark)}/shiftledger/{purpose}-{uuid.uuid4().hex[:12]}"
