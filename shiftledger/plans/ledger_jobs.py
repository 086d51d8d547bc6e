"""Keep a stored ledger of worked minutes up to date, and restate the mart from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.operators.changes import UNCHANGED, classify_changes, stored_rows_of
from shiftledger.operators.ledger import booked_days, bookings, ledger_of, mart_from_ledger
from shiftledger.operators.mart import ordered_mart
from shiftledger.plans.change_jobs import employee_batch, seeded_store, timesheet_batch
from shiftledger.plans.daily import EMPLOYEES, TIMESHEETS, month_part, upsert_table
from shiftledger.sources.store import TableStore

LEDGER = "worked_minutes_ledger"


def open_ledger(store: TableStore, timesheets: str = TIMESHEETS) -> DataFrame:
    """Store the ledger of a timesheets table, by month."""
    return store.replace_parts(LEDGER, ledger_of(bookings(store.table(timesheets))), month_part("month_start"))


def book_timesheets(store: TableStore, batch: DataFrame, timesheets: str = TIMESHEETS) -> None:
    """Upsert a batch of timesheets, and book the differences in the months that it touches."""
    existing = store.table(timesheets)
    changes = classify_changes(existing, store.materialise("ledger_batch", batch), "timesheet_id").where(F.col("change_type") != UNCHANGED)
    changes = store.materialise("ledger_changes", changes)
    replaced = bookings(stored_rows_of(existing, changes, "timesheet_id"), -1)
    booked = store.materialise("ledger_bookings", replaced.unionByName(bookings(changes)))
    # One value per month of the calendar.
    months = sorted(r.part for r in booked.select(month_part().alias("part")).distinct().collect())
    if months:
        after = ledger_of(booked_days(store.parts(LEDGER, months)).unionByName(booked))
        store.replace_parts(LEDGER, after, month_part("month_start"), months)
    upsert_table(store, timesheets, batch, "timesheet_id")


def ledger_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart after the daily batches, from the ledger: the timesheets' differences are booked, then both batches count."""
    store = seeded_store(spark, tables_dir, "ledger")
    open_ledger(store)
    book_timesheets(store, timesheet_batch(spark, tables_dir))
    upsert_table(store, EMPLOYEES, employee_batch(spark, tables_dir), "employee_id")
    return ordered_mart(mart_from_ledger(store.table(EMPLOYEES), store.table(LEDGER)))
