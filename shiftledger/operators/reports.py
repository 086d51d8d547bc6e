"""Reports on top of the mart and the clean tables.

All of them are aggregations or windows over data that is already small (the
mart has one row per branch-month) or partitioned by a key whose group size
is bounded by the calendar (one employee's distinct work days), never by the
number of timesheet rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.periods import month_start, weekday_iso, within_period
from shiftledger.functions.punches import worked_minutes
from shiftledger.operators.hours import employee_daily_hours, employee_monthly_hours
from shiftledger.operators.joins import broadcast_if_small
from shiftledger.operators.mart import employee_day_minutes
from shiftledger.operators.periods import active_months, bound_values, date_bounds, valid_timesheets
from shiftledger.session import size_tasks_for_narrow_rows
from shiftledger.sources.tables import MART_COLUMNS, MART_KEY


def _month_col() -> F.Column:
    return F.make_date(F.col("year"), F.col("month"), F.lit(1))


def headcount_by_branch_month(employees: DataFrame, bounds: DataFrame) -> DataFrame:
    """Paid headcount, joiners and leavers per branch and month (NULL branch is a group)."""
    emp = employees.select("employee_id", "branch_id", "salary", "join_date", "resign_date")
    act = active_months(emp, bounds).join(
        emp.select("employee_id", "join_date", "resign_date").where(F.col("employee_id").isNotNull()),
        "employee_id",
        "left",
    )
    m = F.col("month_start")
    return act.groupBy("branch_id", F.year(m).alias("year"), F.month(m).alias("month")).agg(
        F.countDistinct("employee_id").alias("headcount"),
        F.countDistinct(F.when(month_start("join_date") == m, F.col("employee_id"))).alias("joiners"),
        F.countDistinct(F.when(month_start("resign_date") == m, F.col("employee_id"))).alias("leavers"),
    )


def branch_cost_trend(mart: DataFrame) -> DataFrame:
    """Each mart row with the same branch's cost in the calendar month before and the change in %."""
    prev = mart.select(
        "branch_id",
        F.add_months(_month_col(), 1).alias("_m"),
        F.col("cost_per_hour").alias("prev_cost"),
    )
    cur = mart.select("branch_id", "year", "month", "cost_per_hour", _month_col().alias("_m"))
    joined = cur.join(prev, ["branch_id", "_m"], "left")
    pct = F.when(
        F.col("prev_cost").isNotNull() & (F.col("prev_cost") != 0),
        F.lit(100.0) * (F.col("cost_per_hour") - F.col("prev_cost")) / F.col("prev_cost"),
    )
    return joined.select("branch_id", "year", "month", "cost_per_hour", "prev_cost", pct.alias("change_pct"))


def branch_cost_rank(mart: DataFrame) -> DataFrame:
    """Rank of each branch by cost per hour within its month, most expensive first; ties share a rank."""
    w = Window.partitionBy("year", "month")
    return mart.select(
        "branch_id",
        "year",
        "month",
        "cost_per_hour",
        F.rank().over(w.orderBy(F.desc("cost_per_hour"))).cast("int").alias("cost_rank"),
        F.count(F.lit(1)).over(w).alias("branches"),
    )


def top_cost_branch_months(mart: DataFrame, k: int = 10) -> DataFrame:
    """Mart rows whose cost is among the ``k`` highest, ties at the k-th value included.

    A distributed top-k (each partition keeps its own ``k`` best rows) yields
    the ``k`` highest costs; only those ``k`` values reach the driver. Every row
    with a strictly higher cost than a kept row is itself among them, so each
    kept row's position (1 + rows with a strictly higher cost) follows from the
    ``k`` values alone.
    """
    top = [r[0] for r in mart.select("cost_per_hour").orderBy(F.desc("cost_per_hour")).limit(k).collect()]
    if not top:
        return mart.select(*MART_COLUMNS, F.lit(None).cast("int").alias("position")).limit(0)
    threshold = min(top)
    position = None
    for value in sorted(set(top), reverse=True):
        rank = 1 + sum(1 for v in top if v > value)
        position = (F.when if position is None else position.when)(F.col("cost_per_hour") == F.lit(value), F.lit(rank))
    kept = mart.where(F.col("cost_per_hour") >= F.lit(threshold))
    return kept.select(*MART_COLUMNS, position.cast("int").alias("position"))


def cost_rollup(mart: DataFrame) -> DataFrame:
    """Payroll, hours and cost per hour by branch-year, by year and for the whole company."""
    g = mart.rollup("year", "branch_id").agg(
        F.sum("total_salary_per_month").cast("bigint").alias("salary"),
        F.sum("total_hours_per_branch").alias("hours"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "branch_year").when(F.col("_gid") == 1, "year").otherwise("total")
    cost = F.when(F.col("hours") > 0, F.col("salary") / F.col("hours")).otherwise(F.col("salary").cast("double"))
    return g.select(level.alias("level"), "branch_id", "year", "salary", "hours", cost.alias("cost_per_hour"))


def employee_cost_per_hour(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Cost per worked hour of each employee in each paid month within the calendar."""
    bounds = date_bounds(timesheets.select("date"))
    start_date, end_date = bound_values(bounds)
    months = (
        active_months(employees, bounds)
        .where(F.col("month_start").between(start_date, end_date))
        .select("employee_id", "branch_id", "salary", F.year("month_start").alias("year"), F.month("month_start").alias("month"))
    )
    hours = (
        employee_monthly_hours(employees, timesheets)
        .where(F.col("year").isNotNull())
        .groupBy("employee_id", "year", "month")
        .agg(F.sum("total_hours_per_month").alias("hours"))
    )
    out = months.join(hours, ["employee_id", "year", "month"], "left").withColumn(
        "hours", F.coalesce(F.col("hours"), F.lit(0.0))
    )
    cost = F.when(F.col("hours") > 0, F.col("salary") / F.col("hours")).otherwise(F.col("salary").cast("double"))
    return out.select("employee_id", "branch_id", "year", "month", "salary", "hours", cost.alias("cost_per_hour"))


def weekend_work(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Share of valid timesheets and minutes on Saturday or Sunday per branch-month."""
    v = valid_timesheets(employees, timesheets).where(F.col("branch_id").isNotNull())
    weekend = F.dayofweek("date").isin(1, 7)
    mins = worked_minutes().cast("bigint")
    g = v.groupBy("branch_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("timesheets"),
        F.count(F.when(weekend, 1)).alias("weekend_timesheets"),
        F.sum(F.when(weekend, mins).otherwise(F.lit(0).cast("bigint"))).alias("weekend_minutes"),
    )
    return g.withColumn("weekend_share", F.col("weekend_timesheets") / F.col("timesheets"))


def checkin_hour_profile(timesheets: DataFrame) -> DataFrame:
    """Timesheets and distinct employees by weekday (1 = Monday) and check-in hour."""
    t = timesheets.where(F.col("checkin").isNotNull())
    return t.groupBy(
        weekday_iso("date").alias("weekday"), F.floor(F.col("checkin") / 3600).cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("timesheets"), F.countDistinct("employee_id").alias("employees"))


def work_streaks(timesheets: DataFrame) -> DataFrame:
    """Per employee: distinct work days and the longest run of consecutive days; rows without a date don't count.

    Gaps and islands: over an employee's distinct dates in order, ``date -
    row_number`` is constant within a run. The window holds one employee's
    distinct dates, which the calendar bounds, however many rows they have.
    """
    size_tasks_for_narrow_rows(timesheets.sparkSession)
    days = timesheets.where("employee_id IS NOT NULL AND date IS NOT NULL").select("employee_id", "date").distinct()
    w = Window.partitionBy("employee_id").orderBy("date")
    islands = days.withColumn("_island", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    runs = islands.groupBy("employee_id", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("date").alias("_start")
    )
    best = runs.groupBy("employee_id").agg(
        F.sum("_len").alias("work_days"),
        F.max(F.struct(F.col("_len"), F.negative(F.datediff(F.col("_start"), F.lit("1970-01-01").cast("date"))).alias("_neg"), F.col("_start"))).alias("_best"),
    )
    return best.select(
        "employee_id",
        F.col("work_days").cast("bigint").alias("work_days"),
        F.col("_best._len").cast("int").alias("longest_streak"),
        F.col("_best._start").alias("streak_start"),
    )


def absence_gaps(employees: DataFrame, timesheets: DataFrame, min_days: int = 30) -> DataFrame:
    """Runs of at least ``min_days`` days without a valid timesheet between two work days."""
    days = valid_timesheets(employees, timesheets).select("employee_id", "date").distinct()
    w = Window.partitionBy("employee_id").orderBy("date")
    g = days.withColumn("_prev", F.lag("date").over(w)).where(F.col("_prev").isNotNull())
    gap_days = (F.datediff(F.col("date"), F.col("_prev")) - 1).cast("int")
    return g.where(gap_days >= min_days).select(
        "employee_id",
        F.date_add(F.col("_prev"), 1).alias("gap_start"),
        F.date_sub(F.col("date"), 1).alias("gap_end"),
        gap_days.alias("gap_days"),
    )


def branch_hours_per_head(mart: DataFrame, headcount: DataFrame) -> DataFrame:
    """Hours and salary per paid employee beside each mart row."""
    j = mart.join(headcount.select(*MART_KEY, "headcount"), MART_KEY, "left")
    return j.select(
        *MART_KEY,
        "headcount",
        (F.col("total_hours_per_branch") / F.col("headcount")).alias("hours_per_head"),
        (F.col("total_salary_per_month") / F.col("headcount")).alias("salary_per_head"),
    )


def approx_distinct_workers(timesheets: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct employees punching per month.

    With ``rsd`` set, a HyperLogLog++ estimate with that relative standard
    deviation. By default the exact count: a sketch can be off by one worker
    in a month with a handful of them, which is a large relative error there,
    and the exact count stays cheap because partial aggregation reduces each
    map task to its distinct (month, employee) pairs, a set bounded by
    employees times months rather than by timesheet rows.
    """
    t = timesheets.where(F.col("employee_id").isNotNull())
    workers = F.countDistinct("employee_id") if rsd is None else F.approx_count_distinct("employee_id", rsd)
    return t.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(workers.alias("workers"))


def approx_shift_quantiles(timesheets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of worked minutes per year.

    ``percentile_approx`` keeps a mergeable sketch per partition; the rank
    error is at most 1 / ``accuracy`` of the year's rows.
    """
    q = F.percentile_approx(worked_minutes(), [0.5, 0.9, 0.99], accuracy)
    return timesheets.groupBy(F.year("date").alias("year")).agg(q.alias("_q")).select(
        "year",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def frequent_badges(timesheets: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Employee ids holding at least ``min_share`` of all rows, with their exact share.

    One scan: counts per id are combined on every map task before the shuffle,
    and the total comes from summing those counts, not from a second scan.
    """
    counts = timesheets.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return (
        counts.select("employee_id", (F.col("_n") / total).alias("share"))
        .where(F.col("employee_id").isNotNull() & (F.col("share") >= min_share))
    )


def sample_rows(df: DataFrame, key_columns: list[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash.

    The decision depends only on the seed and the row's key, so the same seed
    and input give the same sample however the input is partitioned.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_columns])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(u < fraction)


def orphan_timesheets(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Timesheets of employee ids the employees table lacks, summarised per id (NULL is an id)."""
    known = broadcast_if_small(employees.select("employee_id").where(F.col("employee_id").isNotNull()).distinct())
    orphans = timesheets.join(known, "employee_id", "left_anti")
    return orphans.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("timesheets"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def employee_period_anomalies(employees: DataFrame, bounds: DataFrame) -> DataFrame:
    """Employees whose period cannot be paid normally, with the first anomaly that applies."""
    _, end_date = bound_values(bounds)
    anomaly = (
        F.when(F.col("join_date").isNull(), "no_join_date")
        .when(F.col("resign_date") < F.col("join_date"), "resign_before_join")
        .when(F.col("resign_date") == F.col("join_date"), "resign_on_join")
        .when(month_start("join_date") > end_date, "joins_after_calendar")
    )
    return employees.select("employee_id", anomaly.alias("anomaly")).where(F.col("anomaly").isNotNull())


def overtime_minutes(timesheets: DataFrame, daily_minutes: int = 480) -> DataFrame:
    """Days and minutes worked beyond ``daily_minutes`` per employee and month."""
    d = employee_daily_hours(timesheets).withColumn(
        "_excess", F.greatest(F.col("worked_minutes") - daily_minutes, F.lit(0).cast("bigint"))
    ).where(F.col("_excess") > 0)
    return d.groupBy("employee_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("overtime_days"), F.sum("_excess").cast("bigint").alias("overtime_minutes")
    )


def punch_overlap_minutes(timesheets: DataFrame) -> DataFrame:
    """Per employee-day, minutes counted more than once by overlapping timesheets.

    Each interval ``[a, b)`` of punch minutes becomes two events, +1 at ``a``
    and -1 at ``b``. Events are summed per (employee, day, minute) on every map
    task before the shuffle, so an employee-day with many timesheets reaches
    the sweep as at most 1,441 points; the running sum of the events says how
    many intervals cover each stretch, and the union is the length covered by
    at least one.
    """
    a = F.floor(F.col("checkin") / 60)
    b = F.floor(F.col("checkout") / 60)
    iv = timesheets.where(F.col("checkin").isNotNull() & F.col("checkout").isNotNull()).select(
        "employee_id", "date", a.alias("_a"), b.alias("_b")
    ).where(F.col("_a") < F.col("_b"))
    summed = iv.groupBy("employee_id", "date").agg(F.sum(F.col("_b") - F.col("_a")).cast("bigint").alias("summed_minutes"))
    events = iv.select(
        "employee_id", "date", F.explode(F.array(F.struct(F.col("_a").alias("m"), F.lit(1).alias("d")), F.struct(F.col("_b").alias("m"), F.lit(-1).alias("d")))).alias("_e")
    ).groupBy("employee_id", "date", F.col("_e.m").alias("m")).agg(F.sum("_e.d").alias("d"))
    w = Window.partitionBy("employee_id", "date").orderBy("m")
    swept = events.select(
        "employee_id",
        "date",
        "m",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cover"),
        F.lead("m").over(w).alias("_next"),
    )
    union = swept.groupBy("employee_id", "date").agg(
        F.sum(F.when(F.col("_cover") > 0, F.col("_next") - F.col("m")).otherwise(0)).cast("bigint").alias("union_minutes")
    )
    # NULL ids and days are groups too, so the two halves are matched null-safely.
    u = union.select(F.col("employee_id").alias("_e"), F.col("date").alias("_d"), "union_minutes")
    g = summed.join(u, summed["employee_id"].eqNullSafe(u["_e"]) & summed["date"].eqNullSafe(u["_d"]))
    return g.where(F.col("summed_minutes") > F.col("union_minutes")).select(
        "employee_id", "date", "summed_minutes", "union_minutes"
    )


# Data-quality problems of a stored timesheet, in the order they are checked.
TIMESHEET_ISSUES = [
    "unknown_employee",
    "no_join_date",
    "before_join",
    "on_or_after_resign",
    "missing_punch",
    "inverted",
    "same_minute",
    "over_12h",
]


def timesheet_validation(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Each timesheet with its first data-quality issue, NULL when it has none."""
    emp = employees.where(F.col("employee_id").isNotNull()).select(
        "employee_id", F.col("join_date").alias("_join"), F.col("resign_date").alias("_resign"), F.lit(True).alias("_known")
    )
    t = timesheets.join(broadcast_if_small(emp), "employee_id", "left")
    a = F.floor(F.col("checkin") / 60)
    b = F.floor(F.col("checkout") / 60)
    issue = (
        F.when(F.col("_known").isNull(), "unknown_employee")
        .when(F.col("_join").isNull(), "no_join_date")
        .when(F.col("date") < F.col("_join"), "before_join")
        .when(F.col("_resign").isNotNull() & (F.col("date") >= F.col("_resign")), "on_or_after_resign")
        .when(F.col("checkin").isNull() | F.col("checkout").isNull(), "missing_punch")
        .when(a > b, "inverted")
        .when(a == b, "same_minute")
        .when(b - a > 720, "over_12h")
    )
    return t.select("timesheet_id", "employee_id", "date", issue.alias("issue"))


def unpaid_work_days(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Valid work of employees whose salary is NULL, per branch and month.

    The mart counts their hours but adds nothing to payroll, which makes the
    branch look cheaper than it is; this lists where that happens.
    """
    unpaid = employees.where(F.col("salary").isNull())
    v = valid_timesheets(unpaid, timesheets)
    return v.groupBy("branch_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.countDistinct("employee_id").alias("employees"),
        F.countDistinct("employee_id", "date").alias("work_days"),
        F.sum(worked_minutes()).cast("bigint").alias("worked_minutes"),
    )


def mart_rule_effects(variants: dict[str, DataFrame]) -> DataFrame:
    """Cost per hour of each branch-month under several counting rules, side by side.

    ``variants`` maps a rule name to its mart; a branch-month missing under a
    rule has NULL there.
    """
    out = None
    for name, mart in variants.items():
        part = mart.select(*MART_KEY, F.col("cost_per_hour").alias(f"cost_{name}"))
        out = part if out is None else out.join(part, MART_KEY, "full")
    return out


def branch_overtime_cost(employees: DataFrame, timesheets: DataFrame, mart: DataFrame, daily_minutes: int = 480) -> DataFrame:
    """Overtime of each mart branch-month: hours beyond ``daily_minutes`` per employee-day and their cost.

    Valid timesheets are summed per employee-day (map-side, before any
    shuffle), the excess over the daily norm is summed per branch-month, and
    priced at that branch-month's cost per hour.
    """
    dim = employees.where(F.col("employee_id").isNotNull() & F.col("branch_id").isNotNull()).select(
        "employee_id", "branch_id", F.col("join_date").alias("_join"), F.col("resign_date").alias("_resign")
    )
    days = employee_day_minutes(timesheets.where(F.col("employee_id").isNotNull()))
    valid = days.join(broadcast_if_small(dim), "employee_id").where(within_period("date", "_join", "_resign"))
    excess = F.greatest(F.col("minutes") - F.lit(daily_minutes), F.lit(0).cast("bigint"))
    g = valid.groupBy("branch_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum(excess).alias("_over"), F.sum("minutes").alias("_all")
    )
    j = mart.join(g, MART_KEY, "left")
    over_hours = F.coalesce(F.col("_over"), F.lit(0)).cast("double") / F.lit(60.0)
    share = F.when(F.col("_all") > 0, F.col("_over") / F.col("_all")).otherwise(F.lit(0.0))
    return j.select(
        *MART_KEY,
        over_hours.alias("overtime_hours"),
        share.alias("overtime_share"),
        (over_hours * F.col("cost_per_hour")).alias("overtime_cost"),
    )
