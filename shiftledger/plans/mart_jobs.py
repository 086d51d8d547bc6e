"""Jobs over the stored clean tables: the mart, its stages and its rule variants.

Every job takes a session and the folder holding the tables as
``<name>.parquet`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.operators import hours as hours_ops
from shiftledger.operators import mart as mart_ops
from shiftledger.operators import periods as period_ops
from shiftledger.sources.tables import read_employees, read_timesheets


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_employees(spark, tables_dir), read_timesheets(spark, tables_dir)


def worked_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes and hours worked on each stored timesheet."""
    return hours_ops.worked_hours(read_timesheets(spark, tables_dir))


def active_timesheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees paired with the timesheets dated inside their employment period."""
    e, t = _inputs(spark, tables_dir)
    return period_ops.active_timesheets(e, t)


def employee_monthly_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours each employee worked in each month inside their employment period."""
    e, t = _inputs(spark, tables_dir)
    return hours_ops.employee_monthly_hours(e, t)


def employee_daily_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timesheets and minutes per employee and work day, all rows counted."""
    return hours_ops.employee_daily_hours(read_timesheets(spark, tables_dir))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last month of the timesheet history."""
    return period_ops.date_bounds(read_timesheets(spark, tables_dir).select("date"))


def month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly payroll calendar."""
    return period_ops.month_spine(period_ops.date_bounds(read_timesheets(spark, tables_dir).select("date")))


def active_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee expanded into the months they are paid for."""
    e, t = _inputs(spark, tables_dir)
    return period_ops.active_months(e, period_ops.date_bounds(t.select("date")))


def branch_monthly_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly payroll of each branch over the calendar."""
    e, t = _inputs(spark, tables_dir)
    return mart_ops.branch_monthly_salary(e, period_ops.date_bounds(t.select("date")))


def branch_monthly_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worked hours of each branch in each month."""
    e, t = _inputs(spark, tables_dir)
    return hours_ops.branch_monthly_hours(e, t)


def cost_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart: payroll over worked hours per branch and month."""
    e, t = _inputs(spark, tables_dir)
    return mart_ops.ordered_mart(mart_ops.cost_per_hour(e, t))


def daily_hours_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart with at most 8 counted hours per employee and day."""
    e, t = _inputs(spark, tables_dir)
    return mart_ops.ordered_mart(mart_ops.cost_per_hour(e, t, mart_ops.MartRules(daily_cap_minutes=480)))


def merge_daily_punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart with each employee-day's timesheets merged into one pair."""
    e, t = _inputs(spark, tables_dir)
    return mart_ops.ordered_mart(mart_ops.cost_per_hour(e, t, mart_ops.MartRules(merge_daily_punches=True)))


def idle_branch_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart keeping paid branch-months without recorded hours."""
    e, t = _inputs(spark, tables_dir)
    return mart_ops.ordered_mart(mart_ops.cost_per_hour(e, t, mart_ops.MartRules(keep_idle_months=True)))


def cost_per_hour_all_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart with merged punches, the daily cap and idle months all on."""
    e, t = _inputs(spark, tables_dir)
    return mart_ops.ordered_mart(mart_ops.cost_per_hour(e, t, mart_ops.ALL_RULES))


def missing_punch_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of timesheets with a missing punch, per year."""
    t = read_timesheets(spark, tables_dir)
    missing = F.col("checkin").isNull() | F.col("checkout").isNull()
    return (
        t.groupBy(F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("timesheets"), F.count(F.when(missing, 1)).alias("missing"))
        .withColumn("missing_share", F.col("missing") / F.col("timesheets"))
    )
