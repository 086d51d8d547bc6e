"""Relational tables through JDBC: partitioned reads and appends.

The daily job reads the whole stored table before diffing a batch against it.
``read_table_ranges`` reads it in parallel: the key's range is split into
``partitions`` slices, each read by its own task with a ``WHERE`` on the key,
so no single connection pulls the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` whole, in ``partitions`` parallel ranges of numeric column ``key``.

    The bounds come from one ``MIN``/``MAX`` query; rows outside them (none,
    at the time of the query) and NULL keys are still read by the first and
    last slice, as Spark's JDBC source does.
    """
    options = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}", **options)
        .load()
        .collect()[0]
    )
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **options)
    if bounds.lo is None:
        return reader.load()
    return (
        reader.option("partitionColumn", key)
        .option("lowerBound", int(bounds.lo))
        .option("upperBound", int(bounds.hi) + 1)
        .option("numPartitions", max(1, partitions))
        .load()
    )


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append the rows of ``df`` to ``table``; nothing is written when ``df`` is empty."""
    if df.limit(1).count() == 0:
        return
    df.write.format("jdbc").options(url=url, dbtable=table, **(properties or {})).mode("append").save()


def cast_like(df: DataFrame, template: DataFrame) -> DataFrame:
    """Cast ``df``'s columns to the types of the same-named columns of ``template``.

    Databases widen or rename types (a DATE may come back as a TIMESTAMP); this
    restores the stored table's schema after a read.
    """
    types = {f.name: f.dataType for f in template.schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
