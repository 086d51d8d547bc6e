"""The table store: replacing moves the table atomically, pinned readers keep their version."""

import datetime as dt
import subprocess
import sys
from pathlib import Path

import pytest

from shiftledger.plans.daily import EMPLOYEES, MART, TIMESHEETS, _log, daily_refresh, store_by_month, upsert_table
from shiftledger.sources.store import TableStore


def test_replace_append_and_pinned_reads(spark, scratch):
    store = TableStore(spark, scratch)
    assert not store.exists("t")
    store.replace("t", spark.range(3))
    pinned = store.pinned("t")
    first_location = store.location("t")
    store.replace("t", spark.range(10, 15))
    assert store.location("t") != first_location
    assert sorted(r.id for r in pinned.collect()) == [0, 1, 2]
    assert sorted(r.id for r in store.table("t").collect()) == [10, 11, 12, 13, 14]
    store.append("t", spark.range(20, 22))
    assert store.table("t").count() == 7
    store.append("u", spark.range(2))
    assert store.exists("u") and store.table("u").count() == 2


def test_two_stores_do_not_share_tables(spark, scratch):
    a = TableStore(spark, f"{scratch}/a")
    b = TableStore(spark, f"{scratch}/b")
    a.replace("t", spark.range(1))
    assert a.database != b.database and not b.exists("t")


def test_attached_source_is_never_written(spark, scratch):
    import os

    source = f"{scratch}/source"
    spark.range(3).write.parquet(source)
    before = sorted(os.listdir(source))
    store = TableStore(spark, f"{scratch}/store")
    store.attach("t", source)
    assert store.is_attached("t") and store.table("t").count() == 3
    store.append("t", spark.range(5, 7))
    assert not store.is_attached("t") and store.table("t").count() == 5
    assert sorted(os.listdir(source)) == before
    store.append("t", spark.range(9, 10))
    assert store.table("t").count() == 6


CONTINUE = """
import sys
from shiftledger.session import build_session
from shiftledger.sources.store import TableStore
root = sys.argv[1]
spark = build_session("local[1]", conf={"spark.sql.warehouse.dir": root + "-warehouse"})
store = TableStore(spark, root + "/store")
assert sorted(r.id for r in store.table("t").collect()) == [5, 6, 7]
assert store.is_attached("given") and store.table("given").count() == 3
store.append("t", spark.range(8, 9))
store.replace("new", spark.range(2))
"""


def test_a_later_process_finds_the_tables_and_goes_on(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/given")
    store = TableStore(spark, f"{scratch}/store")
    store.attach("given", f"{scratch}/given")
    store.replace("t", spark.range(2))
    store.replace("t", spark.range(5, 8))
    subprocess.run([sys.executable, "-c", CONTINUE, scratch], cwd=Path(__file__).parents[1], check=True, timeout=120)
    again = TableStore(spark, f"{scratch}/store")
    assert sorted(r.id for r in again.table("t").collect()) == [5, 6, 7, 8]
    assert again.table("new").count() == 2


def test_only_the_first_rerun_after_a_stop_rebuilds(spark, scratch):
    store = TableStore(spark, scratch)
    employees = spark.sql("SELECT 1L employee_id, 1L branch_id, 100L salary, DATE'2023-01-01' join_date, CAST(NULL AS DATE) resign_date")
    timesheets = spark.sql("SELECT 1L timesheet_id, 1L employee_id, DATE'2023-01-02' date, 28800L checkin, 57600L checkout")
    store.replace(EMPLOYEES, employees)
    store.replace(TIMESHEETS, timesheets)
    assert daily_refresh(store, employees, timesheets, "day").rebuilt
    _log(store, MART, ["day"], "started")  # a run that stopped before its end
    assert [daily_refresh(store, employees, timesheets, "day").rebuilt for _ in range(2)] == [True, False]


def files_of(store, name):
    return set(store.table(name).inputFiles())


def shifts(spark, *rows):
    return spark.createDataFrame([(i, 1, dt.date.fromisoformat(day), 0, 3600 * h) for i, day, h in rows], "timesheet_id long, employee_id long, date date, checkin long, checkout long")


def content(store):
    return sorted((r.timesheet_id, str(r.date), r.checkout // 3600) for r in store.table(TIMESHEETS).collect())


def test_an_upsert_writes_only_the_months_it_touches(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(TIMESHEETS, shifts(spark, (1, "2023-01-02", 1), (2, "2023-02-02", 2), (3, "2023-03-02", 3), (4, "2023-03-03", 4)))
    store_by_month(store)
    pinned, before = store.pinned(TIMESHEETS), files_of(store, TIMESHEETS)
    # One correction within January, one that moves a row from March to May, and a new row.
    report = upsert_table(store, TIMESHEETS, shifts(spark, (1, "2023-01-02", 9), (3, "2023-05-02", 3), (5, "2023-05-03", 5)), "timesheet_id")
    assert (report.inserts, report.updates) == (1, 2)
    assert content(store) == [(1, "2023-01-02", 9), (2, "2023-02-02", 2), (3, "2023-05-02", 3), (4, "2023-03-03", 4), (5, "2023-05-03", 5)]
    kept = before & files_of(store, TIMESHEETS)
    assert kept and all("_part=2023-02" in name for name in kept)
    assert pinned.count() == 4

    # The only row of February moves away: the part is empty.
    upsert_table(store, TIMESHEETS, shifts(spark, (2, "2023-01-09", 2)), "timesheet_id")
    assert content(store)[1] == (2, "2023-01-09", 2) and store.parts(TIMESHEETS, ["2023-02"]).count() == 0
    store.replace(TIMESHEETS, shifts(spark, (7, "2023-01-02", 7)))
    assert not store.in_parts(TIMESHEETS) and content(store) == [(7, "2023-01-02", 7)]
    store_by_month(store)
    assert content(store) == [(7, "2023-01-02", 7)]


def test_a_stop_between_two_months_is_made_good(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    store.replace(TIMESHEETS, shifts(spark, (1, "2023-01-02", 1), (2, "2023-02-02", 2), (3, "2023-03-02", 3)))
    store_by_month(store)
    run, altered = spark.sql, []

    def stop_at_the_second(text, *args, **kwargs):
        altered.extend([text] if text.startswith("ALTER TABLE") else [])
        if len(altered) == 2:
            raise KeyboardInterrupt
        return run(text, *args, **kwargs)

    batch = shifts(spark, (1, "2023-02-02", 8), (2, "2023-03-02", 8))
    monkeypatch.setattr(spark, "sql", stop_at_the_second)
    with pytest.raises(KeyboardInterrupt):
        upsert_table(store, TIMESHEETS, batch, "timesheet_id")
    monkeypatch.undo()
    again = TableStore(spark, scratch)
    assert content(again) == [(1, "2023-02-02", 8), (2, "2023-03-02", 8), (3, "2023-03-02", 3)]
    assert upsert_table(again, TIMESHEETS, batch, "timesheet_id").moved == 0


def test_a_later_run_rebuilds_the_mart_that_a_stopped_one_left_behind(spark, scratch):
    store = TableStore(spark, scratch)
    employees = "SELECT 1L employee_id, 1L branch_id, {}L salary, DATE'2023-01-01' join_date, CAST(NULL AS DATE) resign_date"
    store.replace(EMPLOYEES, spark.sql(employees.format(100)))
    timesheets = shifts(spark, (1, "2023-01-02", 1))
    store.replace(TIMESHEETS, timesheets)
    assert daily_refresh(store, spark.sql(employees.format(1000)), timesheets, "day 1").rebuilt

    def stopped(*tables):
        raise KeyboardInterrupt

    raised = spark.sql(employees.format(2000))
    with pytest.raises(KeyboardInterrupt):
        daily_refresh(store, raised, timesheets, "day 2", build_mart=stopped)
    assert daily_refresh(store, raised, timesheets, "day 3").rebuilt
    assert [r.total_salary_per_month for r in store.table(MART).collect()] == [2000]
    assert not daily_refresh(store, raised, timesheets, "day 4").rebuilt
