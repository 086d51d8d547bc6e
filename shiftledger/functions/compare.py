"""Null-aware comparisons used by change detection and history building."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(old: Column, new: Column) -> Column:
    """True when two values differ: both set and unequal, or exactly one NULL."""
    return ~old.eqNullSafe(new)


def any_differs(pairs: list[tuple[Column, Column]]) -> Column:
    """OR of :func:`differs` over column pairs; FALSE for an empty list."""
    if not pairs:
        return F.lit(False)
    return reduce(lambda acc, c: acc | c, [differs(o, n) for o, n in pairs])


def strip_text(c: Column) -> Column:
    """Remove leading and trailing white space of any kind, as Python's ``str.strip`` does.

    ``(?U)`` makes ``\\s`` match Unicode white space such as the no-break space;
    plain ``trim`` only removes the ASCII space.
    """
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
