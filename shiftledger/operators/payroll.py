"""Other readings of the payroll: with the salaries of the time, by day employed, and by worked hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftledger.functions.periods import month_start
from shiftledger.functions.punches import worked_minutes
from shiftledger.operators.dedup import keep_last
from shiftledger.operators.mart import MartRules, branch_monthly_salary, cost_per_hour, hourly_cost
from shiftledger.operators.periods import active_months, date_bounds, valid_timesheets
from shiftledger.sources.tables import ARRIVAL_ORDER, MART_KEY

FULL_MONTH_HOURS = 173


def versions_by_month(staging: DataFrame) -> DataFrame:
    """Branch and salary of each employee with the months they hold for: from ``first_month``, before ``next_month``.

    A month's version is the last one loaded by its end, as a whole row. Months before the
    first load have the very first version, with a NULL ``first_month``; the last version has
    no ``next_month``.
    """
    rows = staging.where(F.col("employee_id").isNotNull()).withColumn("loaded", month_start("load_date"))
    # One row per employee and load month, so the windows stay small whatever the number of loads.
    monthly = keep_last(rows, ["employee_id", "loaded"], ARRIVAL_ORDER, ["branch_id", "salary"])
    next_load = F.lead("loaded").over(Window.partitionBy("employee_id").orderBy("loaded"))
    earliest = rows.groupBy("employee_id").agg(F.min(F.struct(*ARRIVAL_ORDER, "branch_id", "salary", "loaded")).alias("first"))
    return monthly.select("employee_id", "branch_id", "salary", F.col("loaded").alias("first_month"), next_load.alias("next_month")).union(
        earliest.select("employee_id", "first.branch_id", "first.salary", F.lit(None).cast("date"), "first.loaded")
    )


def staff_at_the_time(staging: DataFrame, employees: DataFrame, bounds: DataFrame) -> DataFrame:
    """(employee_id, month_start, branch_id, salary) for every month that an employee is paid for, as it was then.

    ``staging`` holds all loaded versions; ``employees`` the clean table, which says when people were employed.
    """
    employees = employees.where(F.col("employee_id").isNotNull())
    months = active_months(employees, bounds, clip_to_calendar=True).select("employee_id", "month_start")
    current = (F.col("first_month").isNull() | (F.col("month_start") >= F.col("first_month"))) & (
        F.col("next_month").isNull() | (F.col("month_start") < F.col("next_month"))
    )
    # Spark takes the months to be as few as the employees and would broadcast them all.
    return months.hint("merge").join(versions_by_month(staging), "employee_id").where(current).select("employee_id", "month_start", "branch_id", "salary")


def cost_per_hour_at_the_time(staff: DataFrame, employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """The mart with each month's own branches and salaries, which later raises and transfers don't change.

    ``staff`` comes from :func:`staff_at_the_time`. Timesheets are summed per employee and
    month before they meet it, so an employee with many of them is a few rows by then.
    """
    employees = employees.where(F.col("employee_id").isNotNull())
    worked = valid_timesheets(employees, timesheets.select("employee_id", "date", "checkin", "checkout"))
    worked = worked.groupBy("employee_id", month_start("date").alias("month_start")).agg(F.sum(worked_minutes()).alias("minutes"))
    by_branch = staff.where(F.col("branch_id").isNotNull()).join(worked, ["employee_id", "month_start"], "left").groupBy(
        "branch_id", F.year("month_start").alias("year"), F.month("month_start").alias("month")
    ).agg(
        F.coalesce(F.sum("salary"), F.lit(0)).cast("bigint").alias("total_salary_per_month"),
        F.sum("minutes").alias("minutes"),
    )
    return hourly_cost(by_branch.where(F.col("minutes").isNotNull()))


EFFECTS = ("joined", "left", "transfer", "raise")


def salary_moves(staff: DataFrame) -> DataFrame:
    """Why each branch's payroll differs from the month before: (branch_id, month_start) and a sum for each of EFFECTS.

    ``staff`` has the branch and salary of each employee for every month they are paid for,
    without gaps. Who moves between branches counts in both; a NULL branch is another branch.
    """
    months = Window.partitionBy("employee_id").orderBy("month_start")
    now, before = F.coalesce("salary", F.lit(0)), F.lag(F.coalesce("salary", F.lit(0))).over(months)
    rows = staff.select(
        "month_start", "branch_id", now.alias("now"), before.alias("before"),
        F.lag("branch_id").over(months).alias("old_branch"), F.lead("month_start").over(months).isNull().alias("last"),
    )
    stays = F.col("branch_id").eqNullSafe(F.col("old_branch"))

    def move(branch: str, month, effect, amount):
        return F.struct(F.col(branch).alias("branch_id"), month.alias("month_start"), effect.alias("effect"), amount.alias("amount"))

    month = F.col("month_start")
    came = F.when(F.col("before").isNull(), F.lit("joined")).when(stays, F.lit("raise")).otherwise(F.lit("transfer"))
    moves = F.array(
        move("branch_id", month, came, F.col("now") - F.when(stays, F.coalesce("before", F.lit(0))).otherwise(0)),
        move("old_branch", month, F.when(F.col("before").isNotNull() & ~stays, F.lit("transfer")), -F.col("before")),
        move("branch_id", F.add_months(month, 1), F.when(F.col("last"), F.lit("left")), -F.col("now")),
    )
    moved = rows.select(F.inline(moves)).where("branch_id IS NOT NULL AND effect IS NOT NULL")
    return moved.groupBy("branch_id", "month_start").agg(*(F.sum(F.when(F.col("effect") == e, F.col("amount")).otherwise(0)).alias(e) for e in EFFECTS))


def cost_change_drivers(mart: DataFrame, staff: DataFrame) -> DataFrame:
    """Split the change of each branch's cost per hour from one month to the next into five effects.

    ``hours_effect`` is what last month's payroll costs over this month's hours; the others
    are the salaries of those who joined, left, changed branch or got a raise, per hour of
    this month. A branch-month without one in the month before has no row.
    """
    month = F.make_date("year", "month", F.lit(1))
    hours = F.when(F.col("total_hours_per_branch") > 0, F.col("total_hours_per_branch")).otherwise(1.0)
    branch = Window.partitionBy("branch_id").orderBy("month_start")
    rows = mart.select(*MART_KEY, month.alias("month_start"), F.col("total_salary_per_month").alias("pay"), hours.alias("hours"), "cost_per_hour")
    rows = rows.withColumns({f"old_{c}": F.lag(c).over(branch) for c in ("month_start", "pay", "hours")})
    rows = rows.where(F.col("old_month_start") == F.add_months("month_start", -1))
    effects = [(F.coalesce(e, F.lit(0)) / F.col("hours")).alias(f"{e}_effect") for e in EFFECTS]
    before = F.col("old_pay") / F.col("old_hours")
    return rows.join(salary_moves(staff), ["branch_id", "month_start"], "left").select(
        *MART_KEY, before.alias("prev_cost"), (F.col("old_pay") / F.col("hours") - before).alias("hours_effect"), *effects, "cost_per_hour"
    )


def accrued_payroll(employees: DataFrame, bounds: DataFrame) -> DataFrame:
    """The payroll of each branch and month with the part accrued by the days employed.

    An employee accrues from the joining date up to the day before the resignation date,
    weekends included. NULL salaries add nothing. The full payroll stands beside it, since
    it also pays people in full who were employed for part of a month, or for none of it.
    """
    dates = employees.select("employee_id", "branch_id", "salary", "join_date", "resign_date")
    paid = active_months(dates, bounds, clip_to_calendar=True, carry=["join_date", "resign_date"])
    next_month = F.add_months("month_start", 1)
    first, end = F.greatest("join_date", "month_start"), F.least(F.coalesce("resign_date", next_month), next_month)
    # Whole numbers are summed; all rows of a group are of one month, so its length divides the sum.
    accrued = paid.groupBy("month_start", "branch_id").agg(F.sum(F.col("salary") * F.greatest(F.date_diff(end, first), F.lit(0))).alias("_days_pay"))
    accrued = accrued.select(
        F.year("month_start").alias("_year"), F.month("month_start").alias("_month"), F.col("branch_id").alias("_branch"),
        (F.col("_days_pay") / F.date_diff(next_month, "month_start")).alias("accrued_salary"),
    )
    payroll = branch_monthly_salary(employees, bounds)
    same = (F.col("year") == F.col("_year")) & (F.col("month") == F.col("_month")) & F.col("branch_id").eqNullSafe(F.col("_branch"))
    return payroll.join(accrued, same, "left").select(
        "year", "month", "branch_id", "total_salary_per_month", F.coalesce("accrued_salary", F.lit(0.0)).alias("accrued_salary")
    )


def hourly_pay_comparison(employees: DataFrame, timesheets: DataFrame, full_month_hours: float = FULL_MONTH_HOURS) -> DataFrame:
    """Each paid branch-month's payroll beside what the same people would get by worked hour.

    A worked hour costs the monthly salary divided by ``full_month_hours``. ``pay_ratio`` below 1
    means that paying by the hour would have been cheaper; it is NULL without a payroll.
    """
    shifts = timesheets.select("employee_id", "date", "checkin", "checkout")
    worked = valid_timesheets(employees, shifts).where(F.col("branch_id").isNotNull())
    by_hour = worked.groupBy("branch_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum(F.col("salary") * worked_minutes()).alias("_minutes_pay")
    )
    mart = cost_per_hour(employees, timesheets, MartRules(keep_idle_months=True))
    pay = F.coalesce(F.col("_minutes_pay") / 60 / F.lit(full_month_hours), F.lit(0.0))
    return mart.join(by_hour, MART_KEY, "left").select(
        *MART_KEY, "total_salary_per_month", pay.alias("hourly_pay"),
        F.when(F.col("total_salary_per_month") != 0, pay / F.col("total_salary_per_month")).alias("pay_ratio"),
    )
