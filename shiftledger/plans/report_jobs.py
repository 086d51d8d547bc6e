"""Report jobs over the stored clean tables and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.operators import reports as report_ops
from shiftledger.operators.imputation import impute_missing_minutes
from shiftledger.operators.forecast import forecast_branch_cost
from shiftledger.operators.mart import cost_per_hour as mart_of
from shiftledger.operators.periods import date_bounds
from shiftledger.plans.daily import MART
from shiftledger.session import new_run_folder
from shiftledger.sources.store import TableStore
from shiftledger.sources.tables import read_employees, read_timesheets


def _mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_of(read_employees(spark, tables_dir), read_timesheets(spark, tables_dir))


def _bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_bounds(read_timesheets(spark, tables_dir).select("date"))


def headcount_by_branch_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid headcount, joiners and leavers per branch and month."""
    return report_ops.headcount_by_branch_month(read_employees(spark, tables_dir), _bounds(spark, tables_dir))


def branch_cost_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of each branch's cost per hour."""
    return report_ops.branch_cost_trend(_mart(spark, tables_dir))


def branch_cost_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches ranked by cost per hour within each month."""
    return report_ops.branch_cost_rank(_mart(spark, tables_dir))


def top_cost_branch_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most expensive branch-months per hour, ties included."""
    return report_ops.top_cost_branch_months(_mart(spark, tables_dir), 10)


def cost_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll, hours and cost per hour by branch-year, year and in total."""
    return report_ops.cost_rollup(_mart(spark, tables_dir))


def employee_cost_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost per worked hour of each employee in each month."""
    return report_ops.employee_cost_per_hour(read_employees(spark, tables_dir), read_timesheets(spark, tables_dir))


def weekend_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend share of valid timesheets and minutes per branch-month."""
    return report_ops.weekend_work(read_employees(spark, tables_dir), read_timesheets(spark, tables_dir))


def checkin_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timesheets by weekday and check-in hour."""
    return report_ops.checkin_hour_profile(read_timesheets(spark, tables_dir))


def work_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive work days per employee."""
    return report_ops.work_streaks(read_timesheets(spark, tables_dir))


def absence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps of 30 days or more between valid timesheets while employed."""
    return report_ops.absence_gaps(read_employees(spark, tables_dir), read_timesheets(spark, tables_dir))


def branch_hours_per_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours and salary per paid employee beside each mart row."""
    e, t = read_employees(spark, tables_dir), read_timesheets(spark, tables_dir)
    head = report_ops.headcount_by_branch_month(e, date_bounds(t.select("date")))
    return report_ops.branch_hours_per_head(mart_of(e, t), head)


def approx_distinct_workers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct employees punching per month."""
    return report_ops.approx_distinct_workers(read_timesheets(spark, tables_dir))


def approx_shift_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of worked minutes per year."""
    return report_ops.approx_shift_quantiles(read_timesheets(spark, tables_dir))


def frequent_badges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids holding at least 1% of all staged timesheet rows."""
    from shiftledger.sources.tables import read_table

    return report_ops.frequent_badges(read_table(spark, tables_dir, "timesheet_staging").select("employee_id"))


def timesheet_sample(spark: SparkSession, tables_dir: str, seed: int = 17) -> DataFrame:
    """A seeded one-percent sample of stored timesheets."""
    return report_ops.sample_rows(read_timesheets(spark, tables_dir), ["timesheet_id"], 0.01, seed)


def orphan_timesheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timesheets of unknown employees, per unknown id."""
    return report_ops.orphan_timesheets(read_employees(spark, tables_dir), read_timesheets(spark, tables_dir))


def employee_period_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose employment period cannot be paid normally."""
    return report_ops.employee_period_anomalies(read_employees(spark, tables_dir), _bounds(spark, tables_dir))


def overtime_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes beyond 8 hours a day, per employee and month."""
    return report_ops.overtime_minutes(read_timesheets(spark, tables_dir))


def punch_overlap_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes counted more than once by overlapping timesheets, per employee-day."""
    return report_ops.punch_overlap_minutes(read_timesheets(spark, tables_dir))


def timesheet_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored timesheet with its first data-quality issue; problem rows go to quarantine."""
    labelled = report_ops.timesheet_validation(read_employees(spark, tables_dir), read_timesheets(spark, tables_dir))
    store = TableStore(spark, new_run_folder(spark, "validation"))
    stored = store.replace("timesheet_issues", labelled)
    store.replace("timesheet_quarantine", stored.where(F.col("issue").isNotNull()))
    return stored


def missing_punch_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated minutes for timesheets with exactly one missing punch."""
    return impute_missing_minutes(read_employees(spark, tables_dir), read_timesheets(spark, tables_dir))


def branch_cost_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost per hour of each branch for the coming months, from a linear trend of the mart."""
    store = TableStore(spark, new_run_folder(spark, "forecast"))
    mart = store.replace(MART, _mart(spark, tables_dir))
    return forecast_branch_cost(mart)


def unpaid_work_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid work of employees without a salary, per branch and month."""
    return report_ops.unpaid_work_days(read_employees(spark, tables_dir), read_timesheets(spark, tables_dir))


def mart_rule_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart's cost per hour under each documented counting rule, side by side."""
    from shiftledger.operators.mart import ALL_RULES, MartRules

    e, t = read_employees(spark, tables_dir), read_timesheets(spark, tables_dir)
    return report_ops.mart_rule_effects(
        {
            "default": mart_of(e, t),
            "daily_cap": mart_of(e, t, MartRules(daily_cap_minutes=480)),
            "merged_punches": mart_of(e, t, MartRules(merge_daily_punches=True)),
            "all_rules": mart_of(e, t, ALL_RULES),
        }
    )


def branch_overtime_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overtime hours of each branch-month, their share of the hours and their cost."""
    e, t = read_employees(spark, tables_dir), read_timesheets(spark, tables_dir)
    return report_ops.branch_overtime_cost(e, t, mart_of(e, t))
