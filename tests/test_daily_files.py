"""The daily run from landed files, worked out by hand."""

import datetime as dt
import os

from shiftledger.operators.changes import latest_batch, upsert_state
from shiftledger.operators.mart import cost_per_hour
from shiftledger.plans.daily import KeyedTable
from shiftledger.plans.daily_files import (
    EMPLOYEE_FEED,
    TIMESHEET_FEED,
    FileFeed,
    daily_run_from_files,
    quarantine_of,
    run_day,
)
from shiftledger.plans.file_jobs import csv_scan_employees, csv_scan_timesheets
from shiftledger.sources.store import TableStore
from shiftledger.sources.tables import EMPLOYEE_COLUMNS, TIMESHEET_COLUMNS, read_employees, read_timesheets
from tests.helpers import assert_same_rows, employees_df, timesheets_df

# Made-up files. The employees file lists its columns in another order and writes
# the salary as a decimal; one line of each file doesn't parse.
EMPLOYEES_FILE = [
    "branch_id,employee_id,salary,join_date,resign_date",
    "1,7,9000,2024-01-01,",
    '1, "7" ,2000.0,2024-01-01,',
    "1,x,2000,2024-01-01,",
]
TIMESHEETS_FILE = [
    "timesheet_id,employee_id,date,checkin,checkout",
    "2,7,2024-01-03,08:00:00,10:00:00",
    "3,7,2024-01-03,26:00:00,10:00:00",
]


def _lines(spark):
    day = dt.date(2024, 1, 8)
    files = {"hr/employees/e.csv": EMPLOYEES_FILE, "ops/timesheets/t.csv": TIMESHEETS_FILE}
    rows = [(name, n, line, day) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    # Both files are delivered twice.
    return spark.createDataFrame(rows * 2, "file_name string, line_no bigint, line string, load_date date")


def test_a_day_of_files_updates_both_tables_and_the_mart(spark, scratch):
    employees = FileFeed(KeyedTable("staff", "employee_id"), EMPLOYEE_FEED.prefix, EMPLOYEE_FEED.fields)
    timesheets = FileFeed(KeyedTable("shifts", "timesheet_id"), TIMESHEET_FEED.prefix, TIMESHEET_FEED.fields)
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.replace("staff", employees_df(spark, [(7, 1, 1000, "2024-01-01", None)]))
    store.replace("shifts", timesheets_df(spark, [(1, 7, "2024-01-02", "08:00:00", "16:00:00")]))

    first = run_day(store, _lines(spark), "monday", employees, timesheets, mart="costs")
    assert first.summary_rows() == [("staff", 0, 1, 0), ("shifts", 1, 0, 0)]
    assert first.rebuilt
    # 8 + 2 hours for a salary of 2000.
    assert_same_rows(store.table("costs"), [(1, 2024, 1, 2000, 10.0, 200.0)])

    again = run_day(store, _lines(spark), "monday", employees, timesheets, mart="costs")
    assert again.summary_rows() == [("staff", 0, 0, 1), ("shifts", 0, 0, 1)]
    assert not again.rebuilt
    for feed, line in ((employees, 4), (timesheets, 3)):
        assert [r.line_no for r in store.table(quarantine_of(feed)).collect()] == [line]


def test_day_by_day_ends_in_the_last_line_of_each_key(spark, data_root):
    folder = os.path.join(data_root, "odd")
    employees = latest_batch(csv_scan_employees(spark, folder), "employee_id", EMPLOYEE_COLUMNS)
    timesheets = latest_batch(csv_scan_timesheets(spark, folder), "timesheet_id", TIMESHEET_COLUMNS)
    expected = cost_per_hour(
        upsert_state(read_employees(spark, folder), employees, "employee_id"),
        upsert_state(read_timesheets(spark, folder), timesheets, "timesheet_id"),
    )
    assert_same_rows(daily_run_from_files(spark, folder), expected.collect())
