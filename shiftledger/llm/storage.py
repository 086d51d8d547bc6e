"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.session import new_run_folder


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    This computes it once and cuts its lineage: executors that are lost later
    cost no recomputation. The folder stays, since the result may be read late.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


EARLY_REMOVAL = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed_early(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove what a query shuffled when it ends, and not when memory is next cleaned up."""
    before = spark.conf.get(EARLY_REMOVAL, None)
    spark.conf.set(EARLY_REMOVAL, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(EARLY_REMOVAL)
        else:
            spark.conf.set(EARLY_REMOVAL, before)


def broadcast_if_small(table: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """A written table of a few narrow columns, to be broadcast if it has at most ``rows`` rows.

    The other side of a join then stays where it is. A larger table is shuffled.
    """
    return F.broadcast(table) if table.count() <= rows else table
