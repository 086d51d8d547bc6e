"""Column expressions for employment periods and monthly calendars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(date: Column | str) -> Column:
    """First day of the month of a date, kept as DATE."""
    return F.trunc(col_of(date), "month")


def within_period(date: Column | str, join_date: Column | str, resign_date: Column | str) -> Column:
    """Half-open employment period: joined on or before ``date``, not yet resigned.

    The resignation day itself is outside the period; a NULL resignation date
    leaves the period open. A NULL ``join_date`` matches nothing.
    """
    d, start, end = col_of(date), col_of(join_date), col_of(resign_date)
    return (d >= start) & (end.isNull() | (d < end))


def month_sequence(first: Column, last: Column) -> Column:
    """Array of month starts from ``first`` through ``last``, both included.

    NULL (so ``explode`` yields no rows) when either bound is NULL or the first
    month is after the last; ``sequence`` itself would fail on such a range.
    """
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def year_month(date: Column | str) -> list[Column]:
    d = col_of(date)
    return [F.year(d).alias("year"), F.month(d).alias("month")]


def weekday_iso(date: Column | str) -> Column:
    """1 = Monday through 7 = Sunday."""
    return ((F.dayofweek(col_of(date)) + F.lit(5)) % 7 + 1).cast("int")
