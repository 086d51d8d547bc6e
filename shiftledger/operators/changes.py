"""Change detection and keyed upserts: insert or update, never delete.

A batch is compared with the stored table on a one-column key:

* ``insert``    - the key is not stored;
* ``update``    - some non-key column differs (both set and unequal, or exactly
  one NULL; two NULLs are equal);
* ``unchanged`` - otherwise.

Values are compared as typed values, so text that differed only in padding or
quoting before parsing is no change. Stored keys that are absent from the
batch are never touched.

The stored table is usually far larger than a daily batch. Every join here
streams the stored table past the batch keys (broadcast when proven small), so
only the stored rows of batch keys are ever shuffled or compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shiftledger.functions.compare import any_differs, strip_text
from shiftledger.operators.dedup import keep_last
from shiftledger.operators.joins import broadcast_if_small
from shiftledger.sources.tables import ARRIVAL_ORDER

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"


def latest_batch(
    staging: DataFrame,
    key: str,
    columns: Sequence[str],
    loaded_after: str | None = None,
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """The batch: per non-NULL ``key`` the staged row last in arrival order.

    ``loaded_after`` keeps only rows whose ``load_date`` is after that day (the
    day the stored table reflects). The filter is pushed into the scan.
    """
    rows = staging.where(F.col(key).isNotNull())
    if loaded_after is not None:
        rows = rows.where(F.col("load_date") > F.lit(loaded_after).cast("date"))
    values = [c for c in columns if c != key]
    return keep_last(rows, [key], list(order_by), values).select(key, *values)


def stored_rows_of(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The stored rows whose key occurs in the batch (a semi-join on the key)."""
    return existing.join(broadcast_if_small(batch.select(key)), key, "left_semi")


def classify_changes(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The batch rows, each with ``change_type`` insert, update or unchanged.

    Every batch column must exist in the stored table; a stored column the
    batch lacks keeps its stored value and takes no part in the comparison.
    Text is compared without leading and trailing white space, so padding
    alone is no change (an update still writes the incoming text as it is).
    Batch rows with a NULL key are dropped: they can match nothing.
    """
    missing = [c for c in batch.columns if c not in existing.columns]
    if missing:
        raise ValueError(f"batch columns not in the stored table: {missing}")
    batch = batch.where(F.col(key).isNotNull())
    values = [c for c in batch.columns if c != key]
    text = {f.name for f in batch.schema.fields if isinstance(f.dataType, StringType)}
    old = stored_rows_of(existing, batch, key).select(
        key, *[F.col(c).alias(f"__old_{c}") for c in values], F.lit(True).alias("__stored")
    )
    joined = batch.join(old, key, "left")

    def comparable(c: Column, name: str) -> Column:
        return strip_text(c) if name in text else c

    pairs = [(comparable(F.col(f"__old_{c}"), c), comparable(F.col(c), c)) for c in values]
    change = (
        F.when(F.col("__stored").isNull(), F.lit(INSERT))
        .when(any_differs(pairs), F.lit(UPDATE))
        .otherwise(F.lit(UNCHANGED))
    )
    return joined.select(key, *values, change.alias("change_type"))


def new_records(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Batch rows whose key the stored table does not have."""
    return batch.join(stored_rows_of(existing, batch, key).select(key), key, "left_anti")


def changed_records(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Batch rows of stored keys whose values differ from the stored row."""
    return (
        classify_changes(existing, batch, key)
        .where(F.col("change_type") == UPDATE)
        .drop("change_type")
    )


def apply_changes(existing: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The next state: stored rows of untouched keys plus every inserted or updated row.

    ``changes`` carries ``change_type``; unchanged rows are ignored. A stored
    column the batch lacks keeps its stored value on update and is NULL on insert.
    """
    moved = changes.where(F.col("change_type") != UNCHANGED).drop("change_type")
    extra = [c for c in existing.columns if c not in moved.columns]
    if extra:
        carried = existing.select(key, *extra).join(broadcast_if_small(moved.select(key)), key, "left_semi")
        moved = moved.join(carried, key, "left")
    kept = existing.join(broadcast_if_small(moved.select(key)), key, "left_anti")
    return kept.unionByName(moved.select(*existing.columns))


def upsert_state(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Insert-or-update ``batch`` into ``existing`` without deletes (no materialisation)."""
    return apply_changes(existing, classify_changes(existing, batch, key), key)


def change_counts(changes: DataFrame, table_name: str) -> DataFrame:
    """One row: ``table_name`` with the numbers of inserts, updates and unchanged keys."""
    ct = F.col("change_type")
    return changes.agg(
        F.count(F.when(ct == INSERT, 1)).alias("inserts"),
        F.count(F.when(ct == UPDATE, 1)).alias("updates"),
        F.count(F.when(ct == UNCHANGED, 1)).alias("unchanged"),
    ).select(F.lit(table_name).alias("table_name"), "inserts", "updates", "unchanged")


def change_summary(changes_by_table: dict[str, DataFrame]) -> DataFrame:
    """Counts per table plus ``rebuild``: whether any table had an insert or an update."""
    parts = [change_counts(df, name) for name, df in changes_by_table.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    moved = counts.agg(F.sum(F.col("inserts") + F.col("updates"))).scalar()
    return counts.select("table_name", "inserts", "updates", "unchanged", (moved > 0).alias("rebuild"))
