"""The daily run from landed files: employees and timesheets are upserted, then the mart is refreshed.

One run takes the lines of one day's files of both kinds. Lines that don't parse
go to a quarantine table of their kind. Of each key only the day's last valid
line (by file name, then line number) counts; it replaces all stored values,
also with NULL. Running the same day again changes no table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.operators.changes import latest_batch
from shiftledger.operators.joins import broadcast_if_small
from shiftledger.plans.change_jobs import seeded_store
from shiftledger.plans.daily import (
    EMPLOYEE_TABLE,
    MART,
    TIMESHEET_TABLE,
    KeyedTable,
    RefreshResult,
    daily_refresh,
    store_by_month,
)
from shiftledger.sources import landed
from shiftledger.sources.store import TableStore
from shiftledger.sources.tables import read_table


@dataclass(frozen=True)
class FileFeed:
    """Landed files that feed a stored table: how their names begin and what their columns are."""

    table: KeyedTable
    prefix: str
    fields: list[landed.Field]


EMPLOYEE_FEED = FileFeed(EMPLOYEE_TABLE, landed.EMPLOYEE_PREFIX, landed.EMPLOYEE_FIELDS)
TIMESHEET_FEED = FileFeed(TIMESHEET_TABLE, landed.TIMESHEET_PREFIX, landed.TIMESHEET_FIELDS)


def quarantine_of(feed: FileFeed) -> str:
    """Name of the table that holds the feed's rejected lines."""
    return f"{feed.table.name}_quarantine"


def file_batch(store: TableStore, lines: DataFrame, feed: FileFeed) -> DataFrame:
    """The last valid row of each key among ``lines``; rejected lines are quarantined once."""
    own = lines.where(F.col("file_name").startswith(feed.prefix))
    parsed = store.materialise(f"{feed.table.name}_parsed", landed.parse_landed(own, feed.fields))
    rejected = landed.rejected_rows(parsed)
    quarantine = quarantine_of(feed)
    if store.exists(quarantine):
        line = ["file_name", "line_no"]
        rejected = rejected.join(broadcast_if_small(store.table(quarantine).select(*line)), line, "left_anti")
    store.append(quarantine, rejected)
    valid = landed.valid_rows(parsed, feed.fields)
    return latest_batch(valid, feed.table.key, [f.name for f in feed.fields], order_by=["file_name", "line_no"])


def run_day(
    store: TableStore,
    lines: DataFrame,
    run_key: str,
    employees: FileFeed = EMPLOYEE_FEED,
    timesheets: FileFeed = TIMESHEET_FEED,
    mart: str = MART,
) -> RefreshResult:
    """Upsert one day's landed ``lines`` and rebuild table ``mart`` if that changed a row."""
    return daily_refresh(
        store,
        file_batch(store, lines, employees),
        file_batch(store, lines, timesheets),
        run_key,
        employees=employees.table,
        timesheets=timesheets.table,
        mart=mart,
    )


def daily_run_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart after every day's landed files of both kinds were upserted, day by day."""
    store = seeded_store(spark, tables_dir, "daily-files", with_mart=True)
    store_by_month(store)
    lines = read_table(spark, tables_dir, "landed_lines")
    days = [r.load_date for r in lines.select("load_date").distinct().orderBy("load_date").collect()]
    for day in days:
        run_day(store, lines.where(F.col("load_date") == F.lit(day)), f"files of {day}")
    return store.table(MART)
