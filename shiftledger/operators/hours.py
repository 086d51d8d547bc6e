"""Worked time: per timesheet, per employee-day, per employee-month and per branch-month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.punches import minutes_to_hours, worked_minutes
from shiftledger.operators.periods import active_timesheets


def worked_hours(timesheets: DataFrame) -> DataFrame:
    """Each timesheet with ``worked_minutes`` (INT) and ``worked_hours`` (DOUBLE)."""
    return timesheets.select(
        "timesheet_id",
        "employee_id",
        "date",
        worked_minutes().alias("worked_minutes"),
    ).withColumn("worked_hours", minutes_to_hours(F.col("worked_minutes")))


def employee_daily_hours(timesheets: DataFrame) -> DataFrame:
    """One row per (employee_id, date): number of timesheets and minutes summed.

    Uncapped, overlaps counted twice, no employment-period filter.
    """
    return timesheets.groupBy("employee_id", "date").agg(
        F.count(F.lit(1)).alias("timesheets"),
        F.sum(worked_minutes()).cast("bigint").alias("worked_minutes"),
    )


def employee_monthly_hours(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Hours each employee worked in each month inside their employment period.

    Summed over :func:`active_timesheets`; an employee with only the padded row
    gets one row with NULL year and month and 8.0 hours, because the padded
    row's missing punches count as a missing punch.
    """
    rows = active_timesheets(employees, timesheets)
    return rows.groupBy(
        "employee_id", "branch_id", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(minutes_to_hours(F.sum(worked_minutes())).alias("total_hours_per_month"))


def branch_monthly_hours(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Worked hours of each branch in each month (NULL branch is its own group).

    The padded rows of employees without timesheets have no month and are left
    out, so they never reach a branch total.
    """
    monthly = employee_monthly_hours(employees, timesheets).where(F.col("year").isNotNull())
    return monthly.groupBy("branch_id", "year", "month").agg(
        F.sum("total_hours_per_month").alias("total_hours_per_branch")
    )


def daily_pairs_merged(timesheets: DataFrame) -> DataFrame:
    """Merge each employee-day's timesheets into one pair: earliest check-in, latest check-out.

    ``min`` and ``max`` skip missing punches; a side stays NULL only when every
    row of the day lacks it.
    """
    return timesheets.groupBy("employee_id", "date").agg(
        F.min("checkin").alias("checkin"), F.max("checkout").alias("checkout")
    )
