"""Calendar bounds, the monthly calendar and employment periods.

The payroll calendar runs from the month of the first timesheet through the
month of the last one, over all timesheets (also those of unknown employees or
outside any employment period). Employees are paid the full salary for every
month from their joining month through their resignation month, or through the
last calendar month while still employed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.periods import month_sequence, month_start, within_period
from shiftledger.operators.joins import join_dimension


def date_bounds(timesheets: DataFrame) -> DataFrame:
    """One row: ``start_date`` and ``end_date``, the first days of the first and last months."""
    return timesheets.agg(
        month_start(F.min("date")).alias("start_date"),
        month_start(F.max("date")).alias("end_date"),
    )


def bound_values(bounds: DataFrame) -> tuple[Column, Column]:
    """``start_date`` and ``end_date`` of a one-row bounds frame as scalar columns."""
    return bounds.select("start_date").scalar(), bounds.select("end_date").scalar()


def month_spine(bounds: DataFrame) -> DataFrame:
    """One row per month start between the bounds, both included."""
    return bounds.select(
        F.explode(month_sequence(F.col("start_date"), F.col("end_date"))).alias("month_start")
    )


def active_months(
    employees: DataFrame, bounds: DataFrame, clip_to_calendar: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Expand each employee into the month starts they are paid for.

    From the joining month through the resignation month (paid in full), or
    through ``bounds.end_date`` when there is no resignation. A NULL joining date
    or a first month after the last gives no rows; a resignation before joining
    within the same month gives one month. With ``clip_to_calendar`` months
    outside the bounds are not generated at all, which is what the mart needs
    and keeps the expansion bounded by the calendar.

    ``bounds`` is a single row; its dates enter as scalar subqueries. The columns
    in ``carry`` are returned with every month.
    """
    start_date, end_date = bound_values(bounds)
    first = month_start("join_date")
    last = F.coalesce(month_start("resign_date"), end_date)
    if clip_to_calendar:
        # greatest and least skip NULLs, so a NULL joining date must stay NULL explicitly.
        first = F.when(first.isNotNull(), F.greatest(first, start_date))
        last = F.least(last, end_date)
    return employees.select(
        "employee_id",
        "branch_id",
        "salary",
        *carry,
        F.explode(month_sequence(first, last)).alias("month_start"),
    )


def valid_timesheets(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Timesheets dated inside their employee's period, with the employee's branch and salary.

    An inner join: timesheets of unknown employees or outside the period drop
    out. The timesheets are the streamed side; the employees are broadcast when
    they are proven small.
    """
    emp = employees.select(
        "employee_id", "branch_id", "salary", F.col("join_date").alias("_join"), F.col("resign_date").alias("_resign")
    ).where(F.col("employee_id").isNotNull() & F.col("_join").isNotNull())
    joined = join_dimension(timesheets, emp, ["employee_id"], "inner")
    return joined.where(within_period("date", "_join", "_resign")).drop("_join", "_resign")


def active_timesheets(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Each employee paired with their valid timesheets; an employee with none keeps one padded row.

    Built as the inner join of :func:`valid_timesheets` plus, for employees
    without any valid timesheet, one row with NULL timesheet columns. Avoiding a
    left outer join keeps the large timesheet side splittable when one employee
    holds a large share of the rows.
    """
    ts = timesheets.select("timesheet_id", "employee_id", "date", "checkin", "checkout")
    valid = valid_timesheets(employees, ts).select(
        "employee_id", "branch_id", "salary", "timesheet_id", "date", "checkin", "checkout"
    )
    with_rows = valid.select("employee_id").distinct()
    padded = (
        employees.join(with_rows, employees["employee_id"].eqNullSafe(with_rows["employee_id"]), "left_anti")
        .select(
            "employee_id",
            "branch_id",
            "salary",
            F.lit(None).cast("bigint").alias("timesheet_id"),
            F.lit(None).cast("date").alias("date"),
            F.lit(None).cast("bigint").alias("checkin"),
            F.lit(None).cast("bigint").alias("checkout"),
        )
    )
    return valid.unionByName(padded)
