"""Books that are closed each month: what the month's loads add to each branch-month, or correct in it.

The books after a month are the mart with the salaries of the time, over the rows loaded
by its end. A timesheet, an employment period and a month's salary are each known from one
load month until another; where all of them overlap, their figures are in the books. The
running sums of what comes and goes are the books of every month, so all months are closed
in one pass over the loads.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftledger.functions.periods import month_sequence, month_start, within_period
from shiftledger.functions.punches import worked_minutes
from shiftledger.operators.dedup import keep_last
from shiftledger.operators.joins import join_dimension
from shiftledger.operators.mart_days import FIGURES, come_and_go
from shiftledger.operators.periods import bound_values, date_bounds
from shiftledger.sources.tables import ARRIVAL_ORDER, MART_KEY, TIMESHEET_COLUMNS

LEDGER_KEY = ["posted_year", "posted_month", *MART_KEY]


def known_spans(staging: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """What ``values`` of each key are known from the end of month ``since`` on, until month ``until``.

    Loads that leave them as they were begin no new span.
    """
    monthly = keep_last(staging.withColumn("since", month_start("load_date")), [key, "since"], ARRIVAL_ORDER, values)
    # One row per key and load month, so a key that is loaded very often has a small window too.
    months = Window.partitionBy(key).orderBy("since")
    state = F.struct(*values)
    changed = monthly.withColumn("_before", F.lag(state).over(months)).where(~state.eqNullSafe(F.col("_before"))).drop("_before")
    return changed.withColumn("until", F.lead("since").over(months))


def _overlap(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys`` where the spans of both sides overlap; ``since`` and ``until`` are those of the overlap.

    One side has a row for each month of an employee. Spark takes it to be as small as the
    employees and would broadcast it, so the join is told to shuffle.
    """
    both = left.withColumnsRenamed({"since": "_since", "until": "_until"}).join(right.hint("merge"), list(keys))
    since, until = F.greatest("_since", "since"), F.least("_until", "until")  # NULLs are skipped: still known
    return both.where(until.isNull() | (since < until)).withColumns({"since": since, "until": until}).drop("_since", "_until")


def _terms_by_month(staging: DataFrame, bounds: DataFrame) -> DataFrame:
    """Branch and salary of each employee in each calendar month, as known from ``since`` until ``until``.

    Once a month is over, what was loaded by its end stays. Months before an employee's first
    load have the very first version.
    """
    start, end = bound_values(bounds)
    spans = known_spans(staging, "employee_id", ["branch_id", "salary"])
    later = spans.withColumn("month_start", F.explode(month_sequence(F.greatest("since", start), end)))
    later = later.withColumn("until", F.when(F.col("until") <= F.col("month_start"), F.col("until")))
    first = staging.groupBy("employee_id").agg(F.min(F.struct(*ARRIVAL_ORDER, "branch_id", "salary")).alias("first"))
    first = first.select("employee_id", "first.branch_id", "first.salary", month_start("first.load_date").alias("since"), F.lit(None).cast("date").alias("until"))
    earlier = first.withColumn("month_start", F.explode(month_sequence(start, F.least(F.add_months("since", -1), end))))
    return later.unionByName(earlier)


def book_changes(employee_staging: DataFrame, timesheet_staging: DataFrame) -> DataFrame:
    """What the loads of each month change in the books: (load_date, branch_id, year, month) with FIGURES.

    ``load_date`` is the first day of the month of the loads.
    """
    staging = employee_staging.where(F.col("employee_id").isNotNull())
    bounds = date_bounds(timesheet_staging)
    start, end = bound_values(bounds)
    terms = _terms_by_month(staging, bounds)
    periods = known_spans(staging, "employee_id", ["join_date", "resign_date"]).where(F.col("join_date").isNotNull())

    last = F.least(F.coalesce(month_start("resign_date"), end), end)
    months = periods.select("employee_id", "since", "until", F.explode(month_sequence(F.greatest(month_start("join_date"), start), last)).alias("month_start"))
    paid = _overlap(months, terms, ["employee_id", "month_start"])

    shifts = known_spans(timesheet_staging, "timesheet_id", TIMESHEET_COLUMNS[1:]).where("employee_id IS NOT NULL AND date IS NOT NULL")
    shifts = shifts.withColumnsRenamed({"since": "_since", "until": "_until"})
    valid = join_dimension(shifts, periods, ["employee_id"]).where(within_period("date", "join_date", "resign_date"))
    since, until = F.greatest("_since", "since"), F.least("_until", "until")
    # Timesheets are summed per employee and month before they meet the branches.
    worked = valid.where(until.isNull() | (since < until)).groupBy(
        "employee_id", month_start("date").alias("month_start"), since.alias("since"), until.alias("until")
    ).agg(F.sum(worked_minutes()).alias("minutes"), F.count("*").alias("timesheets"))
    worked = _overlap(worked, terms, ["employee_id", "month_start"])

    def booked(rows: DataFrame, **figures) -> DataFrame:
        rows = rows.where(F.col("branch_id").isNotNull()).withColumns({"year": F.year("month_start"), "month": F.month("month_start")})
        return come_and_go(rows, F.col("since"), F.col("until"), **figures)

    changes = booked(worked, minutes=F.col("minutes"), timesheets=F.col("timesheets")).unionByName(booked(paid, salary=F.coalesce("salary", F.lit(0))))
    return changes.groupBy("load_date", *MART_KEY).agg(*(F.sum(c).alias(c) for c in FIGURES))


def postings(changes: DataFrame, first_open: date | None, ledger: DataFrame | None = None) -> DataFrame:
    """What each month from ``first_open`` on posts to each branch-month: its books less those before.

    ``ledger`` holds the postings of the closed months. Whatever they lack of the books, such
    as rows that came in after the close, is posted in the first open month. A branch-month
    without a valid timesheet isn't in the books.
    """
    opened = F.lit(first_open).cast("date")
    posted = ("posted_salary", "posted_minutes")
    rows = changes.withColumns({"load_date": F.greatest("load_date", opened), **{c: F.lit(0).cast("bigint") for c in posted}})
    if ledger is not None:
        minutes = F.round(F.col("hours_posted") * 60).cast("bigint")
        rows = rows.unionByName(ledger.select(
            opened.alias("load_date"), *MART_KEY, *(F.lit(0).cast("bigint").alias(c) for c in FIGURES),
            F.col("salary_posted").alias("posted_salary"), minutes.alias("posted_minutes"),
        ))
    rows = rows.groupBy("load_date", *MART_KEY).agg(*(F.sum(c).alias(c) for c in (*FIGURES, *posted)))
    # A branch-month has at most one row per month of loads.
    months = Window.partitionBy(*MART_KEY).orderBy("load_date")
    so_far = months.rowsBetween(Window.unboundedPreceding, 0)
    in_books = F.sum("timesheets").over(so_far) > 0
    books = rows.select(
        "load_date", *MART_KEY, *posted, *(F.when(in_books, F.sum(c).over(so_far)).otherwise(0).alias(c) for c in ("salary", "minutes"))
    )
    new = books.select(
        F.year("load_date").alias("posted_year"), F.month("load_date").alias("posted_month"), *MART_KEY,
        (F.col("salary") - F.coalesce(F.lag("salary").over(months), "posted_salary")).alias("salary_posted"),
        (F.col("minutes") - F.coalesce(F.lag("minutes").over(months), "posted_minutes")).alias("minutes"),
    )
    return new.where("salary_posted <> 0 OR minutes <> 0").select(*LEDGER_KEY, "salary_posted", (F.col("minutes") / 60).alias("hours_posted"))
