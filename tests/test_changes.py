"""Upserts: the hand-worked change cases, idempotence and recovery of the daily run."""

import pytest
from pyspark.sql import functions as F

from shiftledger.operators.changes import apply_changes, classify_changes, latest_batch
from shiftledger.plans.daily import EMPLOYEES, MART, RUN_LOG, TIMESHEETS, daily_refresh, upsert_table, _log
from shiftledger.sources.store import TableStore
from tests.helpers import assert_same_rows, employees_df, timesheets_df

SCHEMA = "id BIGINT, name STRING, amount BIGINT"
STORED = [(1, "a", 10), (2, "b", 20), (3, "c", 30), (4, "d", None), (5, "e", None), (6, "f", 60), (7, "g", 70), (8, "h", 80)]
# Incoming rows in arrival order; key 9 arrives twice and the later row wins.
INCOMING = [
    (1, "a", 10),
    (2, "b", 25),
    (3, "c", None),
    (4, "d", 40),
    (5, "e", None),
    (6, " f ", 60),
    (7, " g ", 75),
    (9, "i", 90),
    (9, "i", 95),
    (None, "j", 100),
]


@pytest.fixture()
def frames(spark):
    stored = spark.createDataFrame(STORED, SCHEMA)
    rows = [(*r, "2024-01-01", "f.csv", i) for i, r in enumerate(INCOMING, start=2)]
    staged = spark.createDataFrame(rows, SCHEMA + ", load_date STRING, file_name STRING, line_no BIGINT").withColumn(
        "load_date", F.col("load_date").cast("date")
    )
    batch = latest_batch(staged, "id", ["id", "name", "amount"])
    return stored, batch


def test_change_types(frames):
    stored, batch = frames
    got = {r.id: r.change_type for r in classify_changes(stored, batch, "id").collect()}
    assert got == {1: "unchanged", 2: "update", 3: "update", 4: "update", 5: "unchanged", 6: "unchanged", 7: "update", 9: "insert"}


def test_next_state(frames):
    stored, batch = frames
    nxt = apply_changes(stored, classify_changes(stored, batch, "id"), "id")
    assert_same_rows(
        nxt,
        [(1, "a", 10), (2, "b", 25), (3, "c", None), (4, "d", 40), (5, "e", None), (6, "f", 60), (7, " g ", 75), (8, "h", 80), (9, "i", 95)],
    )
    again = classify_changes(nxt, batch, "id").where("change_type != 'unchanged'")
    assert again.count() == 0


def test_upsert_table_reports_and_is_idempotent(spark, frames, scratch):
    stored, batch = frames
    store = TableStore(spark, scratch)
    store.replace("things", stored)
    first = upsert_table(store, "things", batch, "id")
    assert (first.inserts, first.updates, first.unchanged) == (1, 4, 3)
    location = store.location("things")
    second = upsert_table(store, "things", batch, "id")
    assert (second.inserts, second.updates) == (0, 0)
    assert store.location("things") == location
    assert store.table("things").count() == 9


def _tables(spark):
    emp = employees_df(spark, [(1, 10, 1000, "2020-01-01", None), (2, 20, 2000, "2020-01-01", None)])
    ts = timesheets_df(spark, [(1, 1, "2020-01-06", "09:00:00", "17:00:00"), (2, 2, "2020-01-06", "09:00:00", "13:00:00")])
    emp_batch = employees_df(spark, [(2, 20, 3000, "2020-01-01", None)])
    ts_batch = timesheets_df(spark, [(3, 1, "2020-02-03", "09:00:00", "10:00:00")])
    return emp, ts, emp_batch, ts_batch


def test_daily_refresh_rebuilds_once(spark, scratch):
    emp, ts, emp_batch, ts_batch = _tables(spark)
    store = TableStore(spark, scratch)
    store.replace(EMPLOYEES, emp)
    store.replace(TIMESHEETS, ts)
    first = daily_refresh(store, emp_batch, ts_batch, "day-1")
    assert first.rebuilt
    assert_same_rows(
        store.table(MART),
        [(10, 2020, 1, 1000, 8.0, 125.0), (10, 2020, 2, 1000, 1.0, 1000.0), (20, 2020, 1, 3000, 4.0, 750.0)],
    )
    mart_location = store.location(MART)
    second = daily_refresh(store, emp_batch, ts_batch, "day-1")
    assert not second.rebuilt and second.summary_rows() == [("employees", 0, 0, 1), ("timesheets", 0, 0, 1)]
    assert store.location(MART) == mart_location


def test_daily_refresh_recovers_after_a_stop(spark, scratch):
    emp, ts, emp_batch, ts_batch = _tables(spark)
    store = TableStore(spark, scratch)
    store.replace(EMPLOYEES, emp)
    store.replace(TIMESHEETS, ts)
    store.replace(MART, spark.createDataFrame([], "branch_id bigint, year int, month int, total_salary_per_month bigint, total_hours_per_branch double, cost_per_hour double"))
    # A run that stopped after both upserts, before the mart was written.
    _log(store, MART, ["day-1"], "started")
    upsert_table(store, EMPLOYEES, emp_batch, "employee_id")
    upsert_table(store, TIMESHEETS, ts_batch, "timesheet_id")
    rerun = daily_refresh(store, emp_batch, ts_batch, "day-1")
    assert rerun.rebuilt
    assert store.table(MART).count() == 3
    assert store.table(RUN_LOG).where("status = 'complete'").count() == 1


def test_daily_refresh_with_a_sql_mart(spark, scratch):
    from shiftledger.plans.daily import mart_from_sql

    emp, ts, emp_batch, ts_batch = _tables(spark)
    store = TableStore(spark, scratch)
    store.replace(EMPLOYEES, emp)
    store.replace(TIMESHEETS, ts)
    text = (
        "SELECT e.branch_id, count(*) AS timesheets FROM {timesheets} t "
        "JOIN {employees} e ON e.employee_id = t.employee_id GROUP BY e.branch_id"
    )
    daily_refresh(store, emp_batch, ts_batch, "day-1", build_mart=mart_from_sql(spark, text))
    assert sorted(tuple(r) for r in store.table(MART).collect()) == [(10, 2), (20, 1)]
