"""A store of named Parquet tables with atomic replacement.

Each stored table is a table in the Spark catalog whose data live in a folder
under the store's root. Replacing a table writes the new content to a fresh
folder first and only then points the catalog entry at it
(``ALTER TABLE ... SET LOCATION``), so a reader sees either the old or the new
table, never a half-written one, and a job that stops half-way leaves the
previous content in place. Appends add files to the current folder.

Where each table lies is also logged under the root, so that a later process,
whose catalog may be empty, opens the same root and finds the same tables.

Plain Parquet has no row-level update; a keyed update therefore computes the
next state as a DataFrame and replaces the table with it. A large table can be
stored in parts (such as months), which are partitions of the catalog table with
a folder each. An update then writes only the parts it touches and points their
partitions at the new folders. The new places are logged first, as one file, so
an update that stops between two partitions is completed when the store is next
opened.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Table property marking a table whose data the store did not write.
_ATTACHED = "shiftledger.attached"
# The partition column of tables stored in parts; readers of a stored table don't see it.
PART = "_part"
_PART_LOG = "name string, part string, location string, at bigint"


def _ident(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a valid table name: {name!r}")
    return name


class TableStore:
    """Named tables under ``root``, registered in catalog database ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = _ident(database or "shiftledger_" + uuid.uuid5(uuid.NAMESPACE_URL, self.root).hex[:12])
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        # No table can have this name, since it holds a hyphen.
        self._places = f"{self.root}/table-places"
        self._part_places = f"{self.root}/part-places"
        self._reopen()

    def _log(self, path: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _reopen(self) -> None:
        """Register the tables that earlier processes stored under this root, and complete a stopped update."""
        log = self._log(self._places, "name string, location string, attached boolean, columns string, at bigint")
        if log is None:
            return
        for row in log.groupBy("name").agg(F.max_by(F.struct("location", "attached", "columns"), "at").alias("last")).collect():
            new = not self.exists(row.name)
            if new:
                self._create(row.name, row.last.location, row.last.attached, row.last.columns)
            if row.last.columns:
                self._point_parts(row.name, everything=new)

    def _create(self, name: str, location: str, attached: bool, columns: str | None = None) -> None:
        """``columns`` are those of a table stored in parts."""
        parts = f"({columns}, {PART} STRING) USING parquet PARTITIONED BY ({PART})" if columns else "USING parquet"
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} {parts} LOCATION '{location}' "
            f"TBLPROPERTIES ('{_ATTACHED}' = '{str(attached).lower()}')"
        )

    def _log_place(self, name: str, location: str, attached: bool, columns: str | None = None) -> None:
        row = {"name": name, "location": location, "attached": attached, "columns": columns, "at": time.time_ns()}
        named = [F.lit(v).alias(c) if v is not None else F.lit(None).cast("string").alias(c) for c, v in row.items()]
        self.spark.range(1).coalesce(1).select(*named).write.mode("append").parquet(self._places)

    def qualified(self, name: str) -> str:
        return f"{self.database}.{_ident(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{_ident(name)}")

    def _fresh_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for r in rows:
            if r.col_name == "Location":
                return r.data_type
        raise KeyError(name)

    def table(self, name: str) -> DataFrame:
        """The current content of a stored table."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name)).drop(PART)

    def pinned(self, name: str) -> DataFrame:
        """The current version of ``name``, still readable after the table is replaced.

        Replacing never deletes the previous folder, so a pinned read keeps
        seeing the version it started from.
        """
        if not self.in_parts(name):
            return self.spark.read.parquet(self.location(name))
        columns = self.table(name).schema
        places = [r.location for r in self._last_places(name).where("location IS NOT NULL").collect()]
        return self.spark.read.schema(columns).parquet(*places) if places else self.spark.createDataFrame([], columns)

    def attach(self, name: str, path: str) -> DataFrame:
        """Register existing Parquet data at ``path`` as table ``name``, without copying it.

        The store never writes into an attached location: the first replace
        moves the table to a folder of its own, and an append to a table that
        is still attached writes the combined rows to such a folder.
        """
        self._create(name, path, attached=True)
        self._log_place(name, path, attached=True)
        return self.table(name)

    def is_attached(self, name: str) -> bool:
        props = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}
        return props.get(_ATTACHED) == "true"

    def replace(self, name: str, df: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new content of ``name`` and return the stored table.

        The data are fully written before the catalog entry moves, so readers
        and a rerun after a failure never see a partial table. ``cluster_by``
        sorts each written file by those columns (no shuffle), so Parquet
        row-group statistics let later range filters on them skip row groups.
        """
        folder = self._fresh_folder(name)
        if cluster_by:
            df = df.sortWithinPartitions(*cluster_by)
        df.write.mode("errorifexists").parquet(folder)
        q = self.qualified(name)
        if self.exists(name) and self.in_parts(name):
            self.spark.sql(f"DROP TABLE {q}")  # the catalog's entry only: stored tables are external
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{folder}'")
            self.spark.sql(f"ALTER TABLE {q} SET TBLPROPERTIES ('{_ATTACHED}' = 'false')")
        else:
            self._create(name, folder, attached=False)
        self._log_place(name, folder, attached=False)
        return self.table(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` to ``name`` (created when missing)."""
        if not self.exists(name):
            return self.replace(name, df)
        if self.in_parts(name):
            raise ValueError(f"{name} is stored in parts: add rows with replace_parts")
        current = self.table(name)
        if self.is_attached(name):
            return self.replace(name, self.pinned(name).unionByName(df.select(*current.columns)))
        df.select(*current.columns).write.insertInto(self.qualified(name))
        return self.table(name)

    def in_parts(self, name: str) -> bool:
        return PART in self.spark.table(self.qualified(name)).columns

    def parts(self, name: str, parts: Sequence[str]) -> DataFrame:
        """The rows of some parts of ``name``; the files of the others are not read."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name)).where(F.col(PART).isin(*parts)).drop(PART)

    def replace_parts(
        self, name: str, df: DataFrame, part: Column, parts: Sequence[str] | None = None, cluster_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as the new content of the ``parts`` of ``name``; the files of all others stay.

        ``part`` is a text column of letters, digits, ``-`` and ``_`` that tells which part a
        row is in. Without ``parts``, ``df`` is the whole table, which is stored in parts from
        then on. A part that gets no rows is empty. Large parts are written by several tasks.
        """
        if parts is not None and not self.in_parts(name):
            raise ValueError(f"{name} is not stored in parts")
        folder = self._fresh_folder(name)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        df.withColumn(PART, part).hint("rebalance", PART).sortWithinPartitions(PART, *cluster_by).write.partitionBy(PART).parquet(folder)
        written = {r[0] for r in self.spark.read.schema(f"{PART} string").parquet(folder).distinct().collect()}
        if parts is not None and not written <= set(parts):
            raise ValueError(f"rows outside the parts to replace: {sorted(written - set(parts))}")
        replaced = {r.part for r in self._last_places(name).collect()} if parts is None else set(parts)
        places = [(name, p, f"{folder}/{PART}={p}" if p in written else None, time.time_ns()) for p in sorted(written | replaced)]
        self.spark.createDataFrame(places, _PART_LOG).coalesce(1).write.mode("append").parquet(self._part_places)
        if parts is None:
            self._log_place(name, folder, attached=False, columns=columns)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            self._create(name, folder, False, columns)
        self._point_parts(name, everything=parts is None)
        return self.table(name)

    def _part_log(self, name: str) -> DataFrame:
        log = self._log(self._part_places, _PART_LOG)
        return (self.spark.createDataFrame([], _PART_LOG) if log is None else log).where(F.col("name") == name)

    def _last_places(self, name: str) -> DataFrame:
        """Where each part of a stored table was last put, and when; NULL for an empty part."""
        last = self._part_log(name).where("part IS NOT NULL").groupBy("part").agg(F.max_by(F.struct("location", "at"), "at").alias("last"))
        return last.select("part", "last.*")

    def _point_parts(self, name: str, everything: bool = False) -> None:
        """Point the partitions at the last places of their parts, and log that this is done."""
        q, places = self.qualified(name), self._last_places(name)
        done = self._part_log(name).where("part IS NULL").agg(F.max("at")).first()[0]
        rows = places.collect() if everything or done is None else places.where(F.col("at") > done).collect()
        if not rows:
            return
        known = {r.partition.split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {q}").collect()}
        for r in rows:
            if r.part in known:
                place = f"PARTITION ({PART} = '{r.part}')"
                self.spark.sql(f"ALTER TABLE {q} {place} SET LOCATION '{r.location}'" if r.location else f"ALTER TABLE {q} DROP {place}")
        added = [f"PARTITION ({PART} = '{r.part}') LOCATION '{r.location}'" for r in rows if r.location and r.part not in known]
        if added:
            self.spark.sql(f"ALTER TABLE {q} ADD {' '.join(added)}")
        end = self.spark.createDataFrame([(name, None, None, max(r.at for r in rows))], _PART_LOG)
        end.coalesce(1).write.mode("append").parquet(self._part_places)

    def materialise(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once and read it back, cutting its lineage.

        Used for a change set that is counted and then applied: both steps read
        the same written rows instead of recomputing them against a table that
        has meanwhile changed.
        """
        return self.replace(name, df)
