"""Jobs of the daily batch: change detection, upserts, the refresh and what it restated.

The daily batch is the staged rows loaded after the day the stored tables
reflect (``STORED_AS_OF``): per key, the row last in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.compare import differs
from shiftledger.operators import changes as change_ops
from shiftledger.operators.mart import cost_per_hour as mart_of
from shiftledger.operators.mart_refresh import affected_months, refresh_mart_months
from shiftledger.operators.periods import active_months, date_bounds
from shiftledger.plans.daily import CLUSTER_BY, EMPLOYEES, MART, TIMESHEETS, daily_refresh, upsert_table
from shiftledger.session import new_run_folder
from shiftledger.sources.store import TableStore
from shiftledger.sources.tables import (
    EMPLOYEE_COLUMNS,
    MART_KEY,
    TIMESHEET_COLUMNS,
    read_employees,
    read_table,
    read_timesheets,
    table_path,
)

# The last load day the stored tables already contain.
STORED_AS_OF = "2023-12-31"


def employee_batch(spark: SparkSession, tables_dir: str, loaded_after: str = STORED_AS_OF) -> DataFrame:
    """Employees loaded after ``loaded_after``: the last arrival of each key."""
    staging = read_table(spark, tables_dir, "employee_staging")
    return change_ops.latest_batch(staging, "employee_id", EMPLOYEE_COLUMNS, loaded_after)


def timesheet_batch(spark: SparkSession, tables_dir: str, loaded_after: str = STORED_AS_OF) -> DataFrame:
    """Timesheets loaded after ``loaded_after``: the last arrival of each key."""
    staging = read_table(spark, tables_dir, "timesheet_staging")
    return change_ops.latest_batch(staging, "timesheet_id", TIMESHEET_COLUMNS, loaded_after)


def classify_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key of the employee batch labelled insert, update or unchanged."""
    changes = change_ops.classify_changes(
        read_employees(spark, tables_dir), employee_batch(spark, tables_dir), "employee_id"
    )
    return changes.select("employee_id", "change_type")


def new_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timesheet batch rows whose key is not stored yet."""
    return change_ops.new_records(read_timesheets(spark, tables_dir), timesheet_batch(spark, tables_dir), "timesheet_id")


def changed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timesheet batch rows that change a stored row."""
    return change_ops.changed_records(
        read_timesheets(spark, tables_dir), timesheet_batch(spark, tables_dir), "timesheet_id"
    )


def change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, updates and unchanged keys per table, and whether the mart must be rebuilt."""
    return change_ops.change_summary(
        {
            "employees": change_ops.classify_changes(
                read_employees(spark, tables_dir), employee_batch(spark, tables_dir), "employee_id"
            ),
            "timesheets": change_ops.classify_changes(
                read_timesheets(spark, tables_dir), timesheet_batch(spark, tables_dir), "timesheet_id"
            ),
        }
    )


def seeded_store(spark: SparkSession, tables_dir: str, purpose: str, with_mart: bool = False) -> TableStore:
    """A new store whose employees and timesheets are the given tables, attached without copying.

    The first change to a table moves it into the store's own folder; the
    given files are only ever read. With ``with_mart`` the mart over them is
    built too.
    """
    store = TableStore(spark, new_run_folder(spark, purpose))
    emp = store.attach(EMPLOYEES, table_path(tables_dir, "employee_current")).select(*EMPLOYEE_COLUMNS)
    ts = store.attach(TIMESHEETS, table_path(tables_dir, "timesheet_current")).select(*TIMESHEET_COLUMNS)
    if with_mart:
        store.replace(MART, mart_of(emp, ts).orderBy(*MART_KEY))
    return store


def keyed_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored employees with every updated key's columns set from the batch."""
    store = seeded_store(spark, tables_dir, "keyed-update")
    existing = store.table(EMPLOYEES)
    changes = store.materialise(
        "employee_changes", change_ops.classify_changes(existing, employee_batch(spark, tables_dir), "employee_id")
    )
    updates = changes.where(F.col("change_type") == change_ops.UPDATE)
    return store.replace(EMPLOYEES, change_ops.apply_changes(existing, updates, "employee_id"))


def table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored timesheets followed by the batch's new keys; no write when there are none."""
    store = seeded_store(spark, tables_dir, "append")
    existing = store.table(TIMESHEETS)
    fresh = store.materialise(
        "new_timesheets", change_ops.new_records(existing, timesheet_batch(spark, tables_dir), "timesheet_id")
    )
    if fresh.limit(1).count():
        store.append(TIMESHEETS, fresh)
    return store.table(TIMESHEETS)


def upsert_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-or-update the employee batch into the stored employees."""
    store = seeded_store(spark, tables_dir, "upsert-employees")
    upsert_table(store, EMPLOYEES, employee_batch(spark, tables_dir), "employee_id")
    return store.table(EMPLOYEES)


def upsert_timesheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-or-update the timesheet batch into the stored timesheets."""
    store = seeded_store(spark, tables_dir, "upsert-timesheets")
    upsert_table(store, TIMESHEETS, timesheet_batch(spark, tables_dir), "timesheet_id")
    return store.table(TIMESHEETS)


def _refresh(spark: SparkSession, tables_dir: str, store: TableStore):
    return daily_refresh(
        store,
        employee_batch(spark, tables_dir),
        timesheet_batch(spark, tables_dir),
        run_key=f"loads after {STORED_AS_OF}",
    )


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run: upsert both batches, rebuild the mart only when something changed."""
    store = seeded_store(spark, tables_dir, "refresh", with_mart=True)
    _refresh(spark, tables_dir, store)
    return store.table(MART)


def incremental_noop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily refresh twice with the same batches; report the second run's counts."""
    store = seeded_store(spark, tables_dir, "noop", with_mart=True)
    _refresh(spark, tables_dir, store)
    mart_before = store.location(MART)
    second = _refresh(spark, tables_dir, store)
    if second.rebuilt or store.location(MART) != mart_before:
        raise RuntimeError("a repeated daily run must not rewrite the mart")
    return spark.createDataFrame(
        second.summary_rows(), "table_name string, inserts bigint, updates bigint, unchanged bigint"
    )


def mart_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows the daily batch added, removed or restated."""
    old = mart_of(read_employees(spark, tables_dir), read_timesheets(spark, tables_dir))
    new = incremental_refresh(spark, tables_dir)
    o = old.select(*MART_KEY, *[F.col(c).alias(f"o_{c}") for c in ("total_salary_per_month", "total_hours_per_branch", "cost_per_hour")], F.lit(True).alias("_o"))
    n = new.select(*MART_KEY, *[F.col(c).alias(f"n_{c}") for c in ("total_salary_per_month", "total_hours_per_branch", "cost_per_hour")], F.lit(True).alias("_n"))
    both = o.join(n, MART_KEY, "full")
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(
            differs(F.col("o_total_salary_per_month"), F.col("n_total_salary_per_month"))
            | differs(F.col("o_total_hours_per_branch"), F.col("n_total_hours_per_branch"))
            | differs(F.col("o_cost_per_hour"), F.col("n_cost_per_hour")),
            F.lit("changed"),
        )
    )
    return both.select(
        *MART_KEY, change.alias("change"), F.col("o_cost_per_hour").alias("old_cost"), F.col("n_cost_per_hour").alias("new_cost")
    ).where(F.col("change").isNotNull())


def retroactive_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updated employees with the columns that changed and their paid months before and after."""
    existing = read_employees(spark, tables_dir)
    batch = employee_batch(spark, tables_dir)
    updates = change_ops.changed_records(existing, batch, "employee_id")
    old = change_ops.stored_rows_of(existing, updates, "employee_id")
    values = EMPLOYEE_COLUMNS[1:]
    paired = updates.join(old.select("employee_id", *[F.col(c).alias(f"old_{c}") for c in values]), "employee_id")
    changed_cols = F.concat_ws(
        ",", *[F.when(differs(F.col(f"old_{c}"), F.col(c)), F.lit(c)) for c in values]
    )
    bounds = date_bounds(read_timesheets(spark, tables_dir).select("date"))
    old_months = active_months(old, bounds).groupBy("employee_id").agg(F.count(F.lit(1)).alias("old_months"))
    new_months = active_months(updates, bounds).groupBy("employee_id").agg(F.count(F.lit(1)).alias("new_months"))
    return (
        paired.select("employee_id", changed_cols.alias("changed_columns"))
        .join(old_months, "employee_id", "left")
        .join(new_months, "employee_id", "left")
        .select(
            "employee_id",
            "changed_columns",
            F.coalesce("old_months", F.lit(0)).cast("bigint").alias("old_months"),
            F.coalesce("new_months", F.lit(0)).cast("bigint").alias("new_months"),
        )
    )


def refresh_affected_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the batches, then recompute only the mart months the changes touched."""
    store = seeded_store(spark, tables_dir, "affected", with_mart=True)
    # The versions before the batch stay readable after the upserts replace them.
    old_emp, old_ts = store.pinned(EMPLOYEES), store.pinned(TIMESHEETS)
    old_ts_bounds = date_bounds(old_ts.select("date"))
    emp_changes = store.materialise(
        "employee_changes", change_ops.classify_changes(old_emp, employee_batch(spark, tables_dir), "employee_id")
    )
    ts_changes = store.materialise(
        "timesheet_changes", change_ops.classify_changes(old_ts, timesheet_batch(spark, tables_dir), "timesheet_id")
    )
    new_emp = store.replace(EMPLOYEES, change_ops.apply_changes(old_emp, emp_changes, "employee_id"))
    new_ts = store.replace(TIMESHEETS, change_ops.apply_changes(old_ts, ts_changes, "timesheet_id"), CLUSTER_BY[TIMESHEETS])
    new_bounds = date_bounds(new_ts.select("date"))
    months = store.materialise(
        "affected_months", affected_months(old_emp, old_ts, emp_changes, ts_changes, old_ts_bounds, new_bounds)
    )
    return store.replace(MART, refresh_mart_months(store.table(MART), new_emp, new_ts, months).orderBy(*MART_KEY))
