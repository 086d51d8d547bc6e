"""Hand-worked mart cases: each row of the input exercises one counting rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftledger.operators.dedup import keep_last
from shiftledger.operators.hours import employee_monthly_hours, worked_hours
from shiftledger.operators.mart import ALL_RULES, MartRules, branch_monthly_salary, cost_per_hour
from shiftledger.operators.periods import active_months, active_timesheets, date_bounds, month_spine
from tests.helpers import assert_same_rows, employees_df, timesheets_df

# Staged rows in arrival order; the position in the list is the arrival order.
EMPLOYEES = [
    (1, 10, 6000000, "2020-01-01", None),  # superseded by the next row
    (1, 10, 9000000, "2020-01-01", None),  # the last row wins
    (2, 10, 6000000, "2020-01-15", "2020-02-01"),  # paid in full for January and February
    (3, 10, 3000000, "2019-06-01", None),  # paid without timesheets
    (4, 20, 5000000, "2020-01-01", None),  # zero hours
    (5, 30, 7000000, "2020-01-01", None),  # an idle branch
    (6, 10, 8000000, "2020-06-01", None),  # joins after the calendar ends
    (7, 10, 1000000, "2020-01-20", "2020-01-10"),  # inverted within a month; paid for January
]

TIMESHEETS = [
    (101, 1, "2020-01-06", "09:00:00", "12:00:00"),  # superseded
    (101, 1, "2020-01-06", "08:00:59", "18:30:01"),  # 630 minutes: truncation, no cap
    (102, 1, "2020-01-06", "17:00:00", "19:00:00"),  # 120: an overlap counts twice
    (103, 1, "2020-01-07", None, "17:00:00"),  # 480: a missing punch
    (104, 2, "2020-01-14", "09:00:00", "17:00:00"),  # dropped: before joining
    (105, 2, "2020-01-15", "09:00:00", "12:30:00"),  # 210: on the joining date
    (106, 2, "2020-02-01", "09:00:00", "17:00:00"),  # dropped: on the resignation date
    (107, 1, "2020-02-03", "09:00:59", "09:01:00"),  # 1: one second across a minute
    (108, 1, "2020-02-04", "09:00:00", "10:59:30"),  # 119: truncation
    (109, 4, "2020-01-08", "22:00:00", "06:00:00"),  # 0: overnight
    (110, 4, "2020-01-09", "09:00:05", "09:00:55"),  # 0: the same minute
    (111, 99, "2020-03-02", "09:00:00", "17:00:00"),  # dropped: an orphan that extends the calendar
]


@pytest.fixture(scope="module")
def clean(spark):
    emp = employees_df(spark, EMPLOYEES).withColumn("_seq", F.monotonically_increasing_id())
    ts = timesheets_df(spark, TIMESHEETS).withColumn("_seq", F.monotonically_increasing_id())
    emp = spark.createDataFrame(emp.collect(), emp.schema).coalesce(1)
    ts = spark.createDataFrame(ts.collect(), ts.schema).coalesce(1)
    e = keep_last(emp, ["employee_id"], ["_seq"])
    t = keep_last(ts, ["timesheet_id"], ["_seq"])
    return e, t


def test_default_mart(clean):
    e, t = clean
    out = cost_per_hour(e, t)
    assert_same_rows(
        out,
        [
            (10, 2020, 1, 19000000, 24.0, 19000000 / 24.0),
            (10, 2020, 2, 18000000, 2.0, 9000000.0),
            (20, 2020, 1, 5000000, 0.0, 5000000.0),
        ],
    )


def test_daily_cap(clean):
    e, t = clean
    out = cost_per_hour(e, t, MartRules(daily_cap_minutes=480)).where("branch_id = 10 and month = 1")
    assert_same_rows(out, [(10, 2020, 1, 19000000, 19.5, 19000000 / 19.5)])


def test_merged_punches(clean):
    e, t = clean
    out = cost_per_hour(e, t, MartRules(merge_daily_punches=True)).where("branch_id = 10 and month = 1")
    assert_same_rows(out, [(10, 2020, 1, 19000000, 22.5, 19000000 / 22.5)])


def test_idle_months(clean):
    e, t = clean
    out = cost_per_hour(e, t, MartRules(keep_idle_months=True))
    assert out.count() == 9
    idle = out.where("total_hours_per_branch = 0 and not (branch_id = 20 and month = 1)")
    assert_same_rows(
        idle,
        [
            (10, 2020, 3, 12000000, 0.0, 12000000.0),
            (20, 2020, 2, 5000000, 0.0, 5000000.0),
            (20, 2020, 3, 5000000, 0.0, 5000000.0),
            (30, 2020, 1, 7000000, 0.0, 7000000.0),
            (30, 2020, 2, 7000000, 0.0, 7000000.0),
            (30, 2020, 3, 7000000, 0.0, 7000000.0),
        ],
    )


def test_all_rules_cap_after_merge(clean):
    e, t = clean
    out = cost_per_hour(e, t, ALL_RULES).where("branch_id = 10 and month = 1")
    assert_same_rows(out, [(10, 2020, 1, 19000000, 19.5, 19000000 / 19.5)])


def test_phantom_hours_and_stages(clean):
    e, t = clean
    monthly = employee_monthly_hours(e, t)
    phantom = monthly.where("year is null").select("employee_id", "total_hours_per_month")
    assert_same_rows(phantom, [(3, 8.0), (5, 8.0), (6, 8.0), (7, 8.0)])
    bounds = date_bounds(t).collect()[0]
    assert bounds.start_date == dt.date(2020, 1, 1) and bounds.end_date == dt.date(2020, 3, 1)
    assert [r.month_start.month for r in month_spine(date_bounds(t)).orderBy("month_start").collect()] == [1, 2, 3]
    act = active_months(e, date_bounds(t)).where("employee_id = 7").collect()
    assert [r.month_start for r in act] == [dt.date(2020, 1, 1)]
    six = active_months(e, date_bounds(t)).where("employee_id = 6").count()
    assert six == 0
    pay = branch_monthly_salary(e, date_bounds(t)).where("branch_id = 10")
    assert_same_rows(
        pay,
        [(2020, 1, 10, 19000000), (2020, 2, 10, 18000000), (2020, 3, 10, 12000000)],
    )
    at = active_timesheets(e, t)
    assert at.where("timesheet_id is null").count() == 4
    wh = {r.timesheet_id: r.worked_minutes for r in worked_hours(t).collect()}
    assert wh == {101: 630, 102: 120, 103: 480, 104: 480, 105: 210, 106: 480, 107: 1, 108: 119, 109: 0, 110: 0, 111: 480}


def test_payroll_month_without_anyone(spark):
    e = employees_df(spark, [(1, 5, 100, "2020-01-01", "2020-01-20")])
    t = timesheets_df(spark, [(1, 1, "2020-01-02", "09:00:00", "10:00:00"), (2, 9, "2020-03-05", None, None)])
    pay = branch_monthly_salary(e, date_bounds(t))
    assert_same_rows(pay, [(2020, 1, 5, 100), (2020, 2, None, 0), (2020, 3, None, 0)])


def test_readme_ratio(spark):
    # A payroll of 100,000,000 over 1,000 hours costs 100,000 per hour.
    e = employees_df(spark, [(1, 1, 100_000_000, "2020-01-01", None)])
    rows = [(i, 1, f"2020-01-{(i % 28) + 1:02d}", "00:00:00", "20:00:00") for i in range(50)]
    t = timesheets_df(spark, rows)
    out = cost_per_hour(e, t).collect()
    assert len(out) == 1 and out[0].total_hours_per_branch == 1000.0 and out[0].cost_per_hour == 100000.0


def test_null_joining_date_is_never_paid(spark):
    e = employees_df(spark, [(1, 5, 100, None, None), (2, 5, 10, "2020-01-01", None)])
    t = timesheets_df(spark, [(1, 2, "2020-01-02", "09:00:00", "10:00:00"), (2, 2, "2020-02-03", None, None)])
    pay = branch_monthly_salary(e, date_bounds(t))
    assert_same_rows(pay, [(2020, 1, 5, 10), (2020, 2, 5, 10)])
