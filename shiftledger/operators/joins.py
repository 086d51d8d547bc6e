"""Joins against dimension tables with a checked broadcast.

A dimension is broadcast only after a bounded count proves it has at most
``max_rows`` rows; a larger one is joined with a shuffle, and adaptive
execution splits skewed partitions of the larger side at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# About 64 bytes per dimension row keeps a broadcast under ~130 MB.
BROADCAST_MAX_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows.

    Every task counts its own rows, so no rows are moved for the check.
    """
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its size is proven small, else unchanged."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a large ``fact`` to a ``dim`` that is broadcast when proven small.

    ``how`` must keep the fact on the streamed side (inner, left, left_semi,
    left_anti), so the broadcast side is always the dimension.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti", "leftsemi", "leftanti"):
        raise ValueError(f"join_dimension streams the fact side; unsupported join type {how!r}")
    on_arg = list(on) if not isinstance(on, Column) else on
    return fact.join(broadcast_if_small(dim, max_rows), on_arg, how)
