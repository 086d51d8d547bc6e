"""A ledger of worked minutes, from which the mart is restated without reading timesheets.

It has one row per employee and month, with the minutes and timesheets of each work day.
New, corrected and moved timesheets are booked as differences. A raise, a transfer or
another joining or resignation date changes no row: which days count, and for which
branch, is decided when the mart is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.periods import month_start, within_period
from shiftledger.functions.punches import worked_minutes
from shiftledger.operators.joins import join_dimension
from shiftledger.operators.mart import branch_monthly_salary, hourly_cost
from shiftledger.sources.tables import MART_KEY


def bookings(timesheets: DataFrame, sign: int = 1) -> DataFrame:
    """Timesheets as (employee_id, date, minutes, timesheets) to add to a ledger, or with ``sign`` -1 to take back."""
    rows = timesheets.where(F.col("date").isNotNull())
    return rows.select("employee_id", "date", (worked_minutes() * sign).cast("bigint").alias("minutes"), F.lit(sign).cast("bigint").alias("timesheets"))


def ledger_of(booked: DataFrame) -> DataFrame:
    """(employee_id, month_start, days): the sums of bookings, for days that have timesheets.

    Days are summed before they are gathered, so ``days`` has at most 31 entries however many
    timesheets an employee has.
    """
    daily = booked.groupBy("employee_id", "date").agg(F.sum("minutes").alias("minutes"), F.sum("timesheets").alias("timesheets"))
    days = F.collect_list(F.struct("date", "minutes", "timesheets")).alias("days")
    return daily.where("timesheets <> 0").groupBy("employee_id", month_start("date").alias("month_start")).agg(days)


def booked_days(ledger: DataFrame) -> DataFrame:
    """A ledger as bookings again, to which others can be added."""
    return ledger.select("employee_id", F.inline("days"))


def mart_from_ledger(employees: DataFrame, ledger: DataFrame) -> DataFrame:
    """The cost-per-hour mart of ``employees`` over the timesheets booked in ``ledger``."""
    bounds = ledger.agg(F.min("month_start").alias("start_date"), F.max("month_start").alias("end_date"))
    staff = employees.where("employee_id IS NOT NULL AND branch_id IS NOT NULL").select("employee_id", "branch_id", "join_date", "resign_date")
    valid = F.filter("days", lambda day: within_period(day["date"], "join_date", "resign_date"))
    months = join_dimension(ledger, staff, ["employee_id"], "inner").withColumn("days", valid).where(F.size("days") > 0)
    minutes = F.aggregate("days", F.lit(0).cast("bigint"), lambda total, day: total + day["minutes"])
    hours = months.groupBy("branch_id", F.year("month_start").alias("year"), F.month("month_start").alias("month")).agg(F.sum(minutes).alias("minutes"))
    return hourly_cost(hours.join(branch_monthly_salary(employees, bounds), MART_KEY))
