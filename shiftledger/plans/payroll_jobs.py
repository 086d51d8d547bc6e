"""Jobs about the payroll beside the mart, and about presence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.operators import payroll, presence
from shiftledger.operators.audit import unexplained_rows
from shiftledger.operators.mart import ordered_mart
from shiftledger.operators.periods import date_bounds
from shiftledger.plans.change_jobs import STORED_AS_OF
from shiftledger.plans.snapshot_jobs import clean_employees, clean_timesheets
from shiftledger.sources.tables import EMPLOYEE_COLUMNS, TIMESHEET_COLUMNS, read_employees, read_table, read_timesheets


def _at_the_time(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The mart with the salaries and branches of each month, and the staff behind it."""
    staging = read_table(spark, tables_dir, "employee_staging")
    employees, timesheets = clean_employees(staging), clean_timesheets(read_table(spark, tables_dir, "timesheet_staging"))
    staff = payroll.staff_at_the_time(staging, employees, date_bounds(timesheets.select("date")))
    return payroll.cost_per_hour_at_the_time(staff, employees, timesheets), staff


def cost_per_hour_at_the_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an hour cost with the salaries and branches of that month, whatever was loaded later."""
    mart, _ = _at_the_time(spark, tables_dir)
    return ordered_mart(mart)


def cost_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why an hour became dearer or cheaper than the month before: hours, hiring, leaving, transfers or raises."""
    return payroll.cost_change_drivers(*_at_the_time(spark, tables_dir))


def stored_table_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored employees and timesheets that no load explains: edited by hand, lost or left behind."""
    parts = []
    for name, key, columns in (("employee", "employee_id", EMPLOYEE_COLUMNS), ("timesheet", "timesheet_id", TIMESHEET_COLUMNS)):
        loads = read_table(spark, tables_dir, f"{name}_staging").where(F.col("load_date") <= F.lit(STORED_AS_OF).cast("date"))
        found = unexplained_rows(read_table(spark, tables_dir, f"{name}_current").select(*columns), loads, key)
        parts.append(found.select(F.lit(f"{name}s").alias("table_name"), F.col(key).alias("record_id"), "issue", "changed_columns"))
    return parts[0].unionByName(parts[1])


def payroll_accrual_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll of each branch and month pro-rated to the days employed, beside the full payroll."""
    return payroll.accrued_payroll(read_employees(spark, tables_dir), date_bounds(read_timesheets(spark, tables_dir).select("date")))


def hourly_pay_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch-month's payroll against paying the same people by worked hour."""
    return payroll.hourly_pay_comparison(read_employees(spark, tables_dir), read_timesheets(spark, tables_dir))


def peak_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most people at work at once in each branch on each day, and when."""
    return presence.peak_presence(read_employees(spark, tables_dir), read_timesheets(spark, tables_dir))
