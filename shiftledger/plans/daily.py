"""The daily run: upsert the day's batches into the stored tables, then refresh the mart.

Steps of :func:`daily_refresh`, each safe to repeat:

1. record that the run for ``run_key`` started;
2. upsert employees, then timesheets: the change set is written once, counted,
   updated rows replace their stored versions and new keys are appended;
3. rebuild and write the mart when a table changed, when the mart does not
   exist yet, or when an earlier attempt of the same run stopped before
   finishing (its upserts may already be in place, so this attempt sees no
   change, but the mart is stale);
4. record the run as complete, only after the mart is written.

A rerun after a stop at any step therefore ends in the same tables, and a
rerun of a completed run changes nothing and leaves the mart untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.operators.changes import (
    INSERT,
    UNCHANGED,
    UPDATE,
    apply_changes,
    change_counts,
    classify_changes,
    stored_rows_of,
)
from shiftledger.operators.mart import DEFAULT_RULES, MartRules, cost_per_hour
from shiftledger.sources.store import TableStore
from shiftledger.sources.tables import MART_KEY

EMPLOYEES = "employees"
TIMESHEETS = "timesheets"
MART = "hourly_branch_salaries"
RUN_LOG = "refresh_runs"


@dataclass(frozen=True)
class KeyedTable:
    """A stored table and the column that tells its rows apart."""

    name: str
    key: str


EMPLOYEE_TABLE = KeyedTable(EMPLOYEES, "employee_id")
TIMESHEET_TABLE = KeyedTable(TIMESHEETS, "timesheet_id")

# Builds the mart from the clean employees and timesheets.
MartBuilder = Callable[[DataFrame, DataFrame], DataFrame]


def mart_from_sql(spark: SparkSession, text: str) -> MartBuilder:
    """A mart builder from SQL text that reads ``{employees}`` and ``{timesheets}``.

    This is the extension point for teams that keep the mart's definition as
    SQL: the two clean tables are bound as DataFrames, not pasted in as names.
    """
    return lambda employees, timesheets: spark.sql(text, employees=employees, timesheets=timesheets)


@dataclass
class UpsertReport:
    """What an upsert did: counts plus the inserted and updated rows."""

    table_name: str
    inserts: int
    updates: int
    unchanged: int
    inserted: DataFrame
    updated: DataFrame

    @property
    def moved(self) -> int:
        return self.inserts + self.updates


# Stored tables are written sorted by these columns inside each file.
CLUSTER_BY = {TIMESHEETS: ["date"]}


def month_part(day: str = "date") -> Column:
    """The part that a row is in when its table is stored by month."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))


def store_by_month(store: TableStore, name: str = TIMESHEETS) -> DataFrame:
    """Store a table of dated rows by month, so that later upserts write only the months they touch."""
    return store.replace_parts(name, store.pinned(name), month_part(), cluster_by=CLUSTER_BY.get(name, ()))


def _update_months(store: TableStore, name: str, existing: DataFrame, moved: DataFrame, key: str) -> None:
    """Apply inserts and updates to a table stored by month. An update can take a row to another month."""
    before = stored_rows_of(existing, moved, key).select(month_part().alias("part"))
    # One value per month of the calendar.
    months = sorted(r.part for r in before.union(moved.select(month_part())).distinct().collect())
    store.replace_parts(name, apply_changes(store.parts(name, months), moved, key), month_part(), months, CLUSTER_BY.get(name, ()))


def upsert_table(store: TableStore, name: str, batch: DataFrame, key: str) -> UpsertReport:
    """Insert-or-update ``batch`` into stored table ``name`` on ``key``; nothing is deleted.

    The change set is written once (cutting its lineage), so the counts, the
    update and the append all see the same rows even though the stored table
    changes in between. Of a table stored by month only the months of inserted rows and
    the old and new months of updated ones are written; any other table is rewritten
    when a row is updated.
    """
    existing = store.table(name)
    # Written once: the size check for the broadcast and the diff read the same rows.
    batch = store.materialise(f"{name}_batch", batch)
    changes = store.materialise(f"{name}_changes", classify_changes(existing, batch, key))
    c = change_counts(changes, name).collect()[0]
    inserted = changes.where(F.col("change_type") == INSERT).drop("change_type")
    updated = changes.where(F.col("change_type") == UPDATE).drop("change_type")
    if store.in_parts(name):
        if c.updates or c.inserts:
            _update_months(store, name, existing, changes.where(F.col("change_type") != UNCHANGED), key)
        return UpsertReport(name, c.inserts, c.updates, c.unchanged, inserted, updated)
    if c.updates:
        store.replace(
            name, apply_changes(existing, changes.where(F.col("change_type") == UPDATE), key), CLUSTER_BY.get(name)
        )
    if c.inserts:
        store.append(name, inserted)
    return UpsertReport(name, c.inserts, c.updates, c.unchanged, inserted, updated)


def _log(store: TableStore, mart: str, run_keys: Iterable[str], status: str) -> None:
    rows = store.spark.createDataFrame([(mart, key, status) for key in run_keys], "mart string, run_key string, status string")
    store.append(RUN_LOG, rows.withColumn("logged_at", F.current_timestamp()))


def _unfinished(store: TableStore, mart: str) -> set[str]:
    """Runs that started but didn't bring ``mart`` up to date with the rows they stored."""
    if not store.exists(RUN_LOG):
        return set()
    runs = store.table(RUN_LOG).where(F.col("mart") == mart).groupBy("run_key").agg(F.max_by("status", "logged_at").alias("last"))
    return {r.run_key for r in runs.where("last = 'started'").collect()}


@dataclass
class RefreshResult:
    reports: list[UpsertReport]
    rebuilt: bool

    def summary_rows(self) -> list[tuple]:
        return [(r.table_name, r.inserts, r.updates, r.unchanged) for r in self.reports]


def daily_refresh(
    store: TableStore,
    employee_batch: DataFrame,
    timesheet_batch: DataFrame,
    run_key: str,
    rules: MartRules = DEFAULT_RULES,
    build_mart: MartBuilder | None = None,
    employees: KeyedTable = EMPLOYEE_TABLE,
    timesheets: KeyedTable = TIMESHEET_TABLE,
    mart: str = MART,
) -> RefreshResult:
    """Upsert both batches, then rebuild the mart only if something changed.

    A run that stopped earlier, of whatever key, may have changed the stored tables
    without the mart. The next run then rebuilds the mart and closes the stopped ones.

    ``build_mart`` replaces the built-in mart (for example :func:`mart_from_sql`);
    by default it is :func:`cost_per_hour` under ``rules``. The other parameters
    name the stored tables, their keys and the table that holds the mart.
    """
    if build_mart is None:

        def build_mart(staff: DataFrame, shifts: DataFrame) -> DataFrame:
            return cost_per_hour(staff, shifts, rules)

    stopped = _unfinished(store, mart)
    _log(store, mart, [run_key], "started")
    reports = [
        upsert_table(store, employees.name, employee_batch, employees.key),
        upsert_table(store, timesheets.name, timesheet_batch, timesheets.key),
    ]
    rebuild = bool(stopped) or not store.exists(mart) or any(r.moved for r in reports)
    if rebuild:
        built = build_mart(store.table(employees.name), store.table(timesheets.name))
        if all(c in built.columns for c in MART_KEY):
            built = built.orderBy(*MART_KEY)
        store.replace(mart, built)
    _log(store, mart, stopped | {run_key}, "complete")
    return RefreshResult(reports, rebuild)
