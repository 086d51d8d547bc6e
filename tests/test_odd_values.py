"""Values at the edge of what the tables may hold; all rows are made up for the tests."""

import datetime as dt

from shiftledger.operators.history import salary_changes
from shiftledger.operators.reports import work_streaks
from shiftledger.sources.landed import _typed
from pyspark.sql import functions as F


def test_a_salary_too_large_for_its_type_is_invalid(spark):
    df = spark.createDataFrame([("99999999999999999999",), ("8750000.0",)], "t string")
    value, ok = _typed(F.col("t"), "whole_decimal")
    assert [tuple(r) for r in df.select(value, ok).collect()] == [(None, False), (8750000, True)]


def test_rows_without_a_date_are_no_work_days(spark):
    rows = [(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 2)), (1, None), (2, None)]
    found = work_streaks(spark.createDataFrame(rows, "employee_id bigint, date date")).collect()
    assert [tuple(r) for r in found] == [(1, 2, 2, dt.date(2024, 1, 1))]


def test_a_raise_from_zero_has_no_percentage(spark):
    day = dt.date(2024, 1, 1)
    rows = [(1, 5, s, day, None, day, "a.csv", n) for n, s in enumerate((0, 100, 150), 2)]
    schema = (
        "employee_id bigint, branch_id bigint, salary bigint, join_date date, resign_date date, "
        "load_date date, file_name string, line_no bigint"
    )
    found = salary_changes(spark.createDataFrame(rows, schema)).orderBy("new_salary").collect()
    assert [(r.new_salary, r.change_pct) for r in found] == [(100, None), (150, 50.0)]
