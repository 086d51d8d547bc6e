"""Keep-last deduplication: the latest arrival of each key is its current version.

``keep_last`` is written as a grouped ``max`` over a struct whose leading
fields are the ordering columns. Unlike a ``row_number`` window, this is an
aggregate: every map task first reduces its own rows to one per key, so a hot
key (a shared badge, or the NULL-key group) reaches the shuffle as one row per
task instead of all of its rows landing in one sorted window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.session import size_tasks_for_narrow_rows

_LAST = "__last"


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` (NULL forms one group): the row with the largest ``order_by``.

    The whole winning row is returned, NULLs included; values are never mixed
    across rows. ``columns`` are the non-key columns to return (default: all
    columns other than the keys and the ordering columns).
    """
    size_tasks_for_narrow_rows(df.sparkSession)
    keys = list(keys)
    order_by = list(order_by)
    if columns is None:
        columns = [c for c in df.columns if c not in keys and c not in order_by]
    columns = list(columns)
    packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_by)], *[F.col(c) for c in columns])
    return df.groupBy(*keys).agg(F.max(packed).alias(_LAST)).select(
        *keys, *[F.col(f"{_LAST}.{c}").alias(c) for c in columns]
    )


def drop_exact_repeats(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Drop rows that repeat another row's ``identity`` columns (a file loaded twice).

    Rows with equal identity are exact copies, so any of them may stay.
    """
    return df.dropDuplicates(list(identity))
