"""Close the books each month, and take back a faulty day of loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.periods import month_start
from shiftledger.operators.books import book_changes, postings
from shiftledger.operators.dedup import keep_last
from shiftledger.operators.joins import broadcast_if_small
from shiftledger.operators.mart import ordered_mart
from shiftledger.operators.mart_refresh import paid_months_within, refresh_mart_months
from shiftledger.operators.periods import date_bounds
from shiftledger.plans.daily import CLUSTER_BY, EMPLOYEES, MART, TIMESHEETS, month_part
from shiftledger.plans.snapshot_jobs import full_snapshot_into
from shiftledger.session import new_run_folder
from shiftledger.sources.store import TableStore
from shiftledger.sources.tables import ARRIVAL_ORDER, read_table

POSTINGS = "month_end_postings"
WITHDRAWN = {EMPLOYEES: "withdrawn_employees", TIMESHEETS: "withdrawn_timesheets"}


def close_months(store: TableStore, employee_staging: DataFrame, timesheet_staging: DataFrame) -> DataFrame:
    """Post every month of loads that the stored ledger doesn't have yet; return the ledger.

    Closed months keep their files. The new months appear together, so a run that stopped
    is made good by the next one, and a run without new loads posts nothing. Call it once
    the last month's loads are complete.
    """
    loaded = employee_staging.select("load_date").union(timesheet_staging.select("load_date"))
    # One value per month of loads.
    months = sorted(r[0] for r in loaded.select(month_start("load_date")).distinct().collect())
    ledger = store.table(POSTINGS) if store.exists(POSTINGS) else None
    if ledger is not None:
        closed = ledger.agg(F.max(F.make_date("posted_year", "posted_month", F.lit(1)))).first()[0]
        months = [m for m in months if closed is None or m > closed]
        if not months:
            return ledger
    new = postings(book_changes(employee_staging, timesheet_staging), min(months, default=None), ledger)
    part = F.format_string("%04d-%02d", "posted_year", "posted_month")
    return store.replace_parts(POSTINGS, new, part, None if ledger is None else [f"{m:%Y-%m}" for m in months])


def month_end_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each month's loads add to or correct in each branch-month, so published figures are never rewritten."""
    store = TableStore(spark, new_run_folder(spark, "postings"))
    return close_months(store, read_table(spark, tables_dir, "employee_staging"), read_table(spark, tables_dir, "timesheet_staging"))


def _without(rows: DataFrame, keys: DataFrame, key: str, how: str = "left_anti") -> DataFrame:
    """Rows whose key isn't in ``keys`` (or is, as a left semi join); NULL is a key like any other."""
    keys = keys.select(F.col(key).alias("_key"))
    return rows.join(keys, rows[key].eqNullSafe(keys["_key"]), how)


def withdraw_load_day(store: TableStore, employee_staging: DataFrame, timesheet_staging: DataFrame, day: date) -> DataFrame:
    """Put the stored tables and the mart into the state they would have without the loads of ``day``; return the mart.

    Only keys loaded on that day are looked up in the loads, only the months they touch are
    restated, and of timesheets stored by month only those months are written. The withdrawn rows
    are kept in tables of their own, by day, and later withdrawals leave them out too.
    Every step gives the same when repeated, so a run that stopped is simply run again.
    """
    staged = {EMPLOYEES: employee_staging, TIMESHEETS: timesheet_staging}
    withdrawn = {day}
    for name, rows in staged.items():
        kept = WITHDRAWN[name]
        store.replace_parts(
            kept, rows.where(F.col("load_date") == F.lit(day)), F.date_format("load_date", "yyyy-MM-dd"), [f"{day}"] if store.exists(kept) else None
        )
        withdrawn |= {r.load_date for r in store.table(kept).select("load_date").distinct().collect()}

    restored, removed = {}, {}
    for name, rows in staged.items():
        columns = store.table(name).columns
        removed[name] = store.table(WITHDRAWN[name]).where(F.col("load_date") == F.lit(day)).select(*columns)
        keys = broadcast_if_small(removed[name].select(columns[0]).distinct())
        left = _without(rows.where(~F.col("load_date").isin(*withdrawn)), keys, columns[0], "left_semi")
        last = keep_last(left, columns[:1], ARRIVAL_ORDER, columns[1:]).select(*columns)
        restored[name] = store.materialise(f"restored_{name}", last)
        stored, months = store.table(name), None
        if store.in_parts(name):
            # One value per month of the calendar.
            months = sorted(r[0] for r in removed[name].union(restored[name]).select(month_part()).distinct().collect())
            stored = store.parts(name, months)
        after = _without(stored, keys, columns[0]).unionByName(restored[name])
        if months is None:
            store.replace(name, after, CLUSTER_BY.get(name))
        elif months:
            store.replace_parts(name, after, month_part(), months, CLUSTER_BY.get(name, ()))

    # The calendar of before and after: only the withdrawn rows can have reached beyond the present one.
    span = date_bounds(store.table(TIMESHEETS).select("date").union(removed[TIMESHEETS].select("date")))
    months = paid_months_within(removed[EMPLOYEES].union(restored[EMPLOYEES]), span).union(
        removed[TIMESHEETS].union(restored[TIMESHEETS]).select(month_start("date"))
    )
    months = store.materialise("restated_months", months.where("month_start IS NOT NULL").distinct())
    return store.replace(MART, ordered_mart(refresh_mart_months(store.table(MART), store.table(EMPLOYEES), store.table(TIMESHEETS), months)))


def withdrawn_day_mart(spark: SparkSession, tables_dir: str, day: date = date(2024, 1, 5)) -> DataFrame:
    """The mart after one faulty day of loads is taken back from a full snapshot."""
    store = TableStore(spark, new_run_folder(spark, "withdrawal"))
    staging = [read_table(spark, tables_dir, name) for name in ("employee_staging", "timesheet_staging")]
    full_snapshot_into(store, *staging)
    return withdraw_load_day(store, *staging, day)
