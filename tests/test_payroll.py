"""Payroll with the salaries of the time, by day and by hour, and presence: worked out by hand."""

import datetime as dt

from shiftledger.operators import payroll, presence
from shiftledger.operators.audit import unexplained_rows
from shiftledger.operators.periods import date_bounds
from tests.helpers import assert_same_rows, d, employees_df, timesheets_df


def staged(spark, *rows):
    """(employee, branch, salary, load day), all joined on 2023-01-01; lines of a day are in the order given."""
    full = [(e, b, s, d("2023-01-01"), None, d(day), f"{day}.csv", n) for n, (e, b, s, day) in enumerate(rows)]
    return spark.createDataFrame(
        full, "employee_id long, branch_id long, salary long, join_date date, resign_date date, load_date date, file_name string, line_no long"
    )


def test_months_keep_the_branch_and_salary_that_they_had(spark):
    staging = staged(
        spark,
        (1, 5, 100, "2023-01-01"), (1, 5, 200, "2023-02-28"),  # a raise, loaded on the last day of February
        (2, 5, 50, "2023-01-01"), (2, 6, 50, "2023-02-10"), (2, 6, 70, "2023-02-11"),  # a transfer and a raise in one month
        (3, 5, 30, "2023-01-01"), (3, 5, None, "2023-03-01"),  # the salary is lost in March
        (4, 7, 10, "2023-02-01"), (4, 8, 20, "2023-02-02"),  # first loaded after January
    )
    employees = employees_df(spark, [(1, 5, 200, "2023-01-01", None), (2, 6, 70, "2023-01-01", None), (3, 5, None, "2023-01-01", None), (4, 8, 20, "2023-01-01", None)])
    days = [(e, f"2023-0{m}-15") for e in (1, 2, 3, 4) for m in (1, 2, 3)]
    timesheets = timesheets_df(spark, [(i, e, day, "08:00:00", "10:00:00") for i, (e, day) in enumerate(days)])
    staff = payroll.staff_at_the_time(staging, employees, date_bounds(timesheets.select("date")))
    found = payroll.cost_per_hour_at_the_time(staff, employees, timesheets)
    assert_same_rows(found.select("branch_id", "month", "total_salary_per_month", "total_hours_per_branch"), [
        (5, 1, 180, 6.0), (7, 1, 10, 2.0),
        (5, 2, 230, 4.0), (6, 2, 70, 2.0), (8, 2, 20, 2.0),
        (5, 3, 200, 4.0), (6, 3, 70, 2.0), (8, 3, 20, 2.0),
    ])


def test_partial_months_accrue_by_day(spark):
    employees = employees_df(spark, [
        (1, 1, 3100, "2023-01-22", None), (2, 1, 3100, "2022-05-01", "2023-01-11"), (3, 2, 2800, "2023-02-01", "2023-02-01"), (4, None, 280, "2023-02-15", None),
    ])
    bounds = date_bounds(spark.createDataFrame([(dt.date(2023, 1, 5),), (dt.date(2023, 2, 5),)], "date date"))
    assert_same_rows(payroll.accrued_payroll(employees, bounds), [
        (2023, 1, 1, 6200, 2000.0), (2023, 2, 1, 3100, 3100.0), (2023, 2, 2, 2800, 0.0), (2023, 2, None, 280, 140.0),
    ])


def test_pay_by_the_hour(spark):
    employees = employees_df(spark, [(1, 1, 1000, "2023-01-01", None), (2, 1, None, "2023-01-01", None), (3, 2, 500, "2023-01-01", None)])
    timesheets = timesheets_df(spark, [(1, 1, "2023-01-02", "08:00:00", "10:30:00"), (2, 2, "2023-01-02", "08:00:00", "10:30:00")])
    assert_same_rows(payroll.hourly_pay_comparison(employees, timesheets, 50), [(1, 2023, 1, 1000, 50.0, 0.05), (2, 2023, 1, 500, 0.0, 0.0)])


def test_everyone_counts_once_at_the_peak(spark):
    employees = employees_df(spark, [(i, 1, 100, "2023-01-01", None) for i in (1, 2, 3)])
    timesheets = timesheets_df(spark, [
        (1, 1, "2023-01-02", "08:00:00", "12:00:00"), (2, 1, "2023-01-02", "10:00:00", "14:00:00"),  # overlap
        (3, 2, "2023-01-02", "11:00:00", "11:30:00"), (4, 3, "2023-01-02", "11:30:00", "11:45:00"),  # one comes as the other goes
        (5, 2, "2023-01-02", "13:00:59", "13:10:00"), (6, 3, "2023-01-02", "09:00:00", None),
    ])
    assert_same_rows(presence.peak_presence(employees, timesheets), [(1, dt.date(2023, 1, 2), 2, 660, 55)])


def test_why_an_hour_became_dearer(spark):
    months = {m: dt.date(2023, m, 1) for m in (1, 2)}
    staff = [
        (1, 1, 9, 100), (1, 2, 9, 150),  # a raise of 50
        (2, 1, 9, 200),  # leaves
        (3, 2, 9, 30),  # joins
        (4, 1, 9, 70), (4, 2, 8, 80),  # goes to branch 8 with a raise
        (5, 1, None, 10), (5, 2, 9, None),  # comes from no branch, without a salary
    ]
    rows = spark.createDataFrame([(e, months[m], b, s) for e, m, b, s in staff], "employee_id long, month_start date, branch_id long, salary long")
    mart = spark.createDataFrame(
        [(9, 2023, 1, 370, 10.0, 37.0), (9, 2023, 2, 180, 5.0, 36.0), (8, 2023, 2, 80, 1.0, 80.0)],
        "branch_id long, year int, month int, total_salary_per_month long, total_hours_per_branch double, cost_per_hour double",
    )
    # 37 + 37 (half the hours) + 6 (joined) - 40 (left) - 14 (gone to branch 8) + 10 (raise) = 36
    assert_same_rows(payroll.cost_change_drivers(mart, rows), [(9, 2023, 2, 37.0, 37.0, 6.0, -40.0, -14.0, 10.0, 36.0)])


def test_rows_that_no_load_explains(spark):
    loads = staged(spark, (1, 5, 100, "2023-01-01"), (1, 5, 200, "2023-02-01"), (2, 5, 50, "2023-01-01"), (3, 5, None, "2023-01-01"), (4, 5, 1, "2023-01-01"), (None, 1, 1, "2023-01-01"))
    stored = employees_df(spark, [(1, 5, 100, "2023-01-01", None), (2, 6, 55, "2023-01-01", None), (3, 5, None, "2023-01-01", None), (9, 5, 1, None, None)])
    assert_same_rows(unexplained_rows(stored, loads, "employee_id"), [(1, "outdated", "salary"), (2, "edited", "branch_id,salary"), (4, "missing", None), (9, "never_loaded", None)])
