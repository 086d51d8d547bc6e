"""The cost-per-hour mart: monthly payroll over worked hours, per branch.

Hours and payroll are aggregated separately and joined only at the
branch-month level, so a salary is never multiplied by the number of
timesheets.

Plan shape, chosen for a large timesheet table and a much smaller employee
dimension:

* hours: timesheets stream through a broadcast hash join with the employees
  (when they are proven small), then aggregate partially on every map task
  down to (branch, year, month) before the only shuffle. When the employees
  are too large to broadcast, timesheets are first reduced to one row per
  employee-day, which also collapses any employee holding a large share of
  the rows, and then joined with a shuffle.
* payroll: employees expand into at most one row per calendar month (the
  expansion is clipped to the calendar) and aggregate to branch-months.
* the two small aggregates are joined on (branch_id, year, month).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.punches import worked_minutes
from shiftledger.functions.periods import within_period
from shiftledger.operators.hours import daily_pairs_merged
from shiftledger.operators.joins import BROADCAST_MAX_ROWS, has_at_most
from shiftledger.operators.periods import active_months, date_bounds, month_spine
from shiftledger.sources.tables import MART_KEY


@dataclass(frozen=True)
class MartRules:
    """Optional counting rules; all off by default.

    * ``merge_daily_punches``: an employee-day's timesheets become one pair
      (earliest check-in, latest check-out), so overlapping shifts count once.
    * ``daily_cap_minutes``: each employee-day counts at most this many minutes.
    * ``keep_idle_months``: branch-months that pay salaries but recorded no
      valid timesheet are kept with 0 hours and a cost equal to the payroll.
    """

    merge_daily_punches: bool = False
    daily_cap_minutes: int | None = None
    keep_idle_months: bool = False

    @property
    def per_day(self) -> bool:
        return self.merge_daily_punches or self.daily_cap_minutes is not None


DEFAULT_RULES = MartRules()
ALL_RULES = MartRules(merge_daily_punches=True, daily_cap_minutes=480, keep_idle_months=True)


def _employee_dim(employees: DataFrame) -> DataFrame:
    return employees.select(
        "employee_id", "branch_id", F.col("join_date").alias("_join"), F.col("resign_date").alias("_resign")
    ).where(F.col("employee_id").isNotNull() & F.col("_join").isNotNull() & F.col("branch_id").isNotNull())


def employee_day_minutes(timesheets: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """(employee_id, date, minutes): the minutes each employee-day counts under ``rules``."""
    if rules.merge_daily_punches:
        day = daily_pairs_merged(timesheets).select(
            "employee_id", "date", worked_minutes().cast("bigint").alias("minutes")
        )
    else:
        day = timesheets.groupBy("employee_id", "date").agg(
            F.sum(worked_minutes()).cast("bigint").alias("minutes")
        )
    if rules.daily_cap_minutes is not None:
        day = day.withColumn("minutes", F.least(F.col("minutes"), F.lit(rules.daily_cap_minutes).cast("bigint")))
    return day


def branch_month_minutes(
    employees: DataFrame,
    timesheets: DataFrame,
    rules: MartRules = DEFAULT_RULES,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """(branch_id, year, month, minutes) over valid timesheets of employees with a branch."""
    dim = _employee_dim(employees)
    ts = timesheets.select("employee_id", "date", "checkin", "checkout").where(F.col("employee_id").isNotNull())
    small_dim = has_at_most(dim, max_broadcast_rows)
    if rules.per_day or not small_dim:
        # Reduce to one row per employee-day first; validity depends only on
        # (employee_id, date), so filtering after the reduction is exact.
        facts = employee_day_minutes(ts, rules)
    else:
        facts = ts.select("employee_id", "date", worked_minutes().cast("bigint").alias("minutes"))
    joined = facts.join(F.broadcast(dim) if small_dim else dim, ["employee_id"], "inner")
    valid = joined.where(within_period("date", "_join", "_resign"))
    return valid.groupBy("branch_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("minutes").alias("minutes")
    )


def branch_monthly_salary(employees: DataFrame, bounds: DataFrame) -> DataFrame:
    """Payroll of each branch in each calendar month.

    Full salaries of everyone employed in the month (NULL salaries skipped, 0
    when all are NULL); NULL branch is its own group; a calendar month with no
    active employee gives one row with NULL branch and 0.
    """
    active = active_months(employees, bounds, clip_to_calendar=True)
    paid = active.groupBy("month_start", "branch_id").agg(
        F.coalesce(F.sum("salary"), F.lit(0)).cast("bigint").alias("total_salary_per_month")
    )
    # The calendar has one row per month; a century is 1,200 rows.
    spine = month_spine(bounds)
    empty = (
        spine.join(paid.select("month_start").distinct(), "month_start", "left_anti")
        .select("month_start", F.lit(None).cast("bigint").alias("branch_id"), F.lit(0).cast("bigint").alias("total_salary_per_month"))
    )
    return paid.unionByName(empty).select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        "branch_id",
        "total_salary_per_month",
    )


def _ratio(salary: str, minutes: str):
    hours = F.col(minutes).cast("double") / F.lit(60.0)
    return F.when(F.col(minutes) > 0, F.col(salary) / hours).otherwise(F.col(salary).cast("double"))


def hourly_cost(branch_months: DataFrame, key: Sequence[str] = MART_KEY) -> DataFrame:
    """The mart's columns from the payroll (``total_salary_per_month``) and ``minutes`` of each branch-month."""
    return branch_months.select(
        *key,
        "total_salary_per_month",
        (F.col("minutes").cast("double") / F.lit(60.0)).alias("total_hours_per_branch"),
        _ratio("total_salary_per_month", "minutes").alias("cost_per_hour"),
    )


def cost_per_hour(
    employees: DataFrame,
    timesheets: DataFrame,
    rules: MartRules = DEFAULT_RULES,
    bounds: DataFrame | None = None,
    months: DataFrame | None = None,
    date_range: tuple | None = None,
) -> DataFrame:
    """The mart: one row per (branch_id, year, month) with a valid timesheet.

    ``total_salary_per_month`` is the branch's payroll in the month,
    ``total_hours_per_branch`` the valid minutes summed and divided by 60, and
    ``cost_per_hour`` their ratio, or the payroll itself when hours are 0.

    ``bounds`` overrides the calendar (by default taken from ``timesheets``).
    ``months`` (a column ``month_start``) restricts the work to those months:
    only timesheets dated in them are read and only their payroll is built,
    which is how a refresh recomputes just the months a batch touched.
    ``date_range`` (first day, day after the last) adds a literal date filter
    that reaches the Parquet scan, so row groups outside it are skipped.
    """
    emp = employees.select("employee_id", "branch_id", "salary", "join_date", "resign_date")
    if bounds is None:
        bounds = date_bounds(timesheets.select("date"))
    ts = timesheets
    if date_range is not None:
        lo, hi = date_range
        ts = ts.where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)))
    if months is not None:
        # One row per calendar month at most, so the month list is broadcast.
        wanted = F.broadcast(months.select("month_start").distinct())
        ts = ts.withColumn("month_start", F.trunc("date", "month")).join(wanted, "month_start", "left_semi")
    hours = branch_month_minutes(emp, ts, rules)
    payroll = branch_monthly_salary(emp, bounds).where(F.col("branch_id").isNotNull())
    if months is not None:
        wanted = F.broadcast(
            months.select(F.year("month_start").alias("year"), F.month("month_start").alias("month")).distinct()
        )
        payroll = payroll.join(wanted, ["year", "month"], "left_semi")
    how = "right" if rules.keep_idle_months else "inner"
    joined = hours.join(payroll, MART_KEY, how).withColumn("minutes", F.coalesce(F.col("minutes"), F.lit(0)))
    return hourly_cost(joined)


def ordered_mart(df: DataFrame) -> DataFrame:
    """The mart in delivery order: by branch, year and month.

    The mart has one row per branch-month, so this range-partitioned sort is
    small; operators leave their output unordered so they compose freely.
    """
    return df.orderBy(*MART_KEY)
