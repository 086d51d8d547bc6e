"""Jobs over the staging history: keep-last cleaning, the full snapshot and replays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.operators.dedup import keep_last
from shiftledger.operators.mart import cost_per_hour as mart_of
from shiftledger.operators.mart import ordered_mart
from shiftledger.plans.daily import EMPLOYEES, MART, TIMESHEETS
from shiftledger.session import new_run_folder
from shiftledger.sources.store import TableStore
from shiftledger.sources.tables import (
    ARRIVAL_ORDER,
    EMPLOYEE_COLUMNS,
    MART_KEY,
    TIMESHEET_COLUMNS,
    read_employees,
    read_table,
    read_timesheets,
)

# Raw staged employee loads are kept by load day so any day can be replayed.
RAW_EMPLOYEES = "raw_employees"


def clean_employees(staging: DataFrame) -> DataFrame:
    """Latest loaded version of each employee (NULL key kept as one group)."""
    return keep_last(staging, ["employee_id"], ARRIVAL_ORDER, EMPLOYEE_COLUMNS[1:]).select(*EMPLOYEE_COLUMNS)


def clean_timesheets(staging: DataFrame) -> DataFrame:
    """Latest loaded version of each timesheet (NULL key kept as one group)."""
    return keep_last(staging, ["timesheet_id"], ARRIVAL_ORDER, TIMESHEET_COLUMNS[1:]).select(*TIMESHEET_COLUMNS)


def dedup_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the latest loaded version of each employee from the staging history."""
    return clean_employees(read_table(spark, tables_dir, "employee_staging"))


def dedup_timesheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the latest loaded version of each timesheet from the staging history."""
    return clean_timesheets(read_table(spark, tables_dir, "timesheet_staging"))


def full_snapshot_into(store: TableStore, employee_staging: DataFrame, timesheet_staging: DataFrame) -> DataFrame:
    """Rebuild clean employees, clean timesheets and the mart in ``store``; return the mart.

    Each layer replaces its previous content atomically, so running the
    snapshot twice on the same input leaves the same three tables.
    """
    emp = store.replace(EMPLOYEES, clean_employees(employee_staging))
    ts = store.replace(TIMESHEETS, clean_timesheets(timesheet_staging))
    return store.replace(MART, ordered_mart(mart_of(emp, ts)))


def full_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full rebuild of the three tables from the whole staging history."""
    store = TableStore(spark, new_run_folder(spark, "snapshot"))
    return full_snapshot_into(
        store,
        read_table(spark, tables_dir, "employee_staging"),
        read_table(spark, tables_dir, "timesheet_staging"),
    )


def table_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored employees table with the deduplicated staging history."""
    store = TableStore(spark, new_run_folder(spark, "replace"))
    store.replace(EMPLOYEES, read_employees(spark, tables_dir))
    return store.replace(EMPLOYEES, dedup_employees(spark, tables_dir))


def land_raw_by_day(store: TableStore, staging: DataFrame) -> str:
    """Write staged rows once as a raw layer partitioned by ``load_date``; return its folder."""
    folder = f"{store.root}/{RAW_EMPLOYEES}"
    staging.write.mode("errorifexists").partitionBy("load_date").parquet(folder)
    return folder


def _loads(spark: SparkSession, raw_folder: str, after: date | None, until: date) -> DataFrame:
    """Raw loads of days after ``after`` and up to ``until``; other days' partitions are not read."""
    raw = spark.read.parquet(raw_folder).where((F.col("load_date") <= F.lit(until)) & F.col("employee_id").isNotNull())
    return raw if after is None else raw.where(F.col("load_date") > F.lit(after))


def _state_after(spark: SparkSession, raw_folder: str, saved: dict[date, str], as_of: date) -> DataFrame:
    """The last version of each employee on load day ``as_of``, from the latest saved state and the loads after it."""
    start = max((day for day in saved if day <= as_of), default=None)
    rows = _loads(spark, raw_folder, start, as_of).select(*EMPLOYEE_COLUMNS, *ARRIVAL_ORDER)
    if start is not None:
        rows = rows.unionByName(spark.read.parquet(saved[start]))
    values = [*EMPLOYEE_COLUMNS[1:], *ARRIVAL_ORDER]
    return keep_last(rows, ["employee_id"], ARRIVAL_ORDER, values)


def save_states(spark: SparkSession, raw_folder: str, every: int = 90) -> dict[date, str]:
    """Save the state of the employees after every ``every`` load days; the folder of each day's state.

    Each state builds on the one before, so the raw loads are read once in all.
    """
    days = [r.load_date for r in spark.read.parquet(raw_folder).select("load_date").distinct().orderBy("load_date").collect()]
    root, saved = new_run_folder(spark, "employee-states"), {}
    for day in days[every - 1 :: every]:
        folder = f"{root}/{day}"
        _state_after(spark, raw_folder, saved, day).write.parquet(folder)
        saved[day] = folder
    return saved


def replay_as_of(spark: SparkSession, raw_folder: str, as_of: str, saved: dict[date, str] | None = None) -> DataFrame:
    """Employees as of load day ``as_of``: keep-last over the raw loads up to that day.

    With ``saved`` states (:func:`save_states`), only the loads after the latest usable one are read.
    """
    return _state_after(spark, raw_folder, saved or {}, date.fromisoformat(as_of)).select(*EMPLOYEE_COLUMNS)


def raw_landing_replay(spark: SparkSession, tables_dir: str, as_of: str = "2020-06-30") -> DataFrame:
    """Recover the employees table as of a past load day from the dated raw layer."""
    store = TableStore(spark, new_run_folder(spark, "raw"))
    folder = land_raw_by_day(store, read_table(spark, tables_dir, "employee_staging"))
    return replay_as_of(spark, folder, as_of)


def snapshot_vs_stored_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch-months where the snapshot mart and the stored-table mart disagree."""
    snap = mart_of(
        clean_employees(read_table(spark, tables_dir, "employee_staging")),
        clean_timesheets(read_table(spark, tables_dir, "timesheet_staging")),
    ).select(*MART_KEY, F.col("total_salary_per_month").alias("snapshot_salary"), F.col("total_hours_per_branch").alias("snapshot_hours"), F.lit(True).alias("_a"))
    stored = mart_of(read_employees(spark, tables_dir), read_timesheets(spark, tables_dir)).select(
        *MART_KEY, F.col("total_salary_per_month").alias("stored_salary"), F.col("total_hours_per_branch").alias("stored_hours"), F.lit(True).alias("_b")
    )
    both = snap.join(stored, MART_KEY, "full")
    differ = (
        F.col("_a").isNull()
        | F.col("_b").isNull()
        | ~F.col("snapshot_salary").eqNullSafe(F.col("stored_salary"))
        | ~F.col("snapshot_hours").eqNullSafe(F.col("stored_hours"))
    )
    return both.where(differ).select(*MART_KEY, "snapshot_salary", "snapshot_hours", "stored_salary", "stored_hours")
