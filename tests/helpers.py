"""Small helpers shared by the tests: building frames and comparing results."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from shiftledger.sources.tables import EMPLOYEE_SCHEMA, TIMESHEET_SCHEMA


def d(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


def hms(text: str | None) -> int | None:
    if text is None:
        return None
    h, m, s = (int(x) for x in text.split(":"))
    return h * 3600 + m * 60 + s


def employees_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        [(e, b, s, d(j), d(r)) for e, b, s, j, r in rows], EMPLOYEE_SCHEMA
    )


def timesheets_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        [(t, e, d(day), hms(ci), hms(co)) for t, e, day, ci, co in rows], TIMESHEET_SCHEMA
    )


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    return v


def rows_of(df: DataFrame, key=None) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.collect()]
    return sorted(out, key=key or (lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)))


def _sort_key(t):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in t)


def as_sorted(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(actual: DataFrame | list, expected: list, rel: float = 1e-9):
    """Compare two bags of rows; doubles compare with a relative tolerance."""
    a = as_sorted(actual.collect() if isinstance(actual, DataFrame) else actual)
    e = as_sorted(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}\nfirst extra: {set(a) ^ set(e) if len(a) < 50 else ''}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is ve, (ra, re_)
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert va == ve, (ra, re_)
