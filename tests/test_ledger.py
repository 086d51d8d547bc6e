"""The mart from the ledger of worked minutes, and replays from saved states; all rows are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shiftledger.operators.ledger import mart_from_ledger
from shiftledger.operators.mart import cost_per_hour
from shiftledger.plans import ledger_jobs, snapshot_jobs
from shiftledger.plans.daily import EMPLOYEES, TIMESHEETS
from shiftledger.sources.store import TableStore
from tests.helpers import assert_same_rows


def rows_of_staff(rng):
    return [(i, rng.choice([None, 1, 2]), rng.choice([None, 100, 200]), dt.date(2023, 1, rng.randrange(1, 29)), rng.choice([None, dt.date(2023, 3, rng.randrange(1, 29))])) for i in range(12)]


def rows_of_shifts(rng, ids):
    return [(i, rng.choice([None, *range(14)]), rng.choice([None, dt.date(2023, rng.randrange(1, 5), rng.randrange(1, 29))]), rng.choice([None, 28800]), 3600 * rng.randrange(7, 18)) for i in ids]


STAFF = "employee_id long, branch_id long, salary long, join_date date, resign_date date"
SHIFTS = "timesheet_id long, employee_id long, date date, checkin long, checkout long"


def test_ledger_follows_timesheets_and_serves_employee_changes_alone(spark, scratch):
    rng = random.Random(21)
    store = TableStore(spark, scratch)
    store.replace(EMPLOYEES, spark.createDataFrame(rows_of_staff(rng), STAFF))
    store.replace(TIMESHEETS, spark.createDataFrame(rows_of_shifts(rng, range(200)), SHIFTS))
    ledger_jobs.open_ledger(store)
    for ids in (range(150, 260), range(40, 60), range(40, 60)):
        ledger_jobs.book_timesheets(store, spark.createDataFrame(rows_of_shifts(rng, ids), SHIFTS))
        assert_same_rows(mart_from_ledger(store.table(EMPLOYEES), store.table(ledger_jobs.LEDGER)), cost_per_hour(store.table(EMPLOYEES), store.table(TIMESHEETS)).collect())

    moved = spark.createDataFrame(rows_of_staff(rng), STAFF)
    restated = mart_from_ledger(moved, store.table(ledger_jobs.LEDGER))
    assert_same_rows(restated, cost_per_hour(moved, store.table(TIMESHEETS)).collect())
    assert not any(f"/{TIMESHEETS}/" in name for name in restated.inputFiles())


def test_a_replay_starts_from_the_latest_saved_state(spark, scratch):
    rng = random.Random(22)
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(10)]
    rows = [(rng.choice([None, *range(6)]), rng.randrange(3), rng.choice([None, 1, 2]), None, None, day, f"{day}.csv", n) for day in days for n in range(4)]
    staged = spark.createDataFrame(rows, f"{STAFF}, load_date date, file_name string, line_no long")
    folder = snapshot_jobs.land_raw_by_day(TableStore(spark, scratch), staged)
    saved = snapshot_jobs.save_states(spark, folder, every=4)
    assert sorted(saved) == [days[3], days[7]]
    for day in days:
        want = snapshot_jobs.clean_employees(staged.where((F.col("load_date") <= F.lit(day)) & F.col("employee_id").isNotNull()))
        assert_same_rows(snapshot_jobs.replay_as_of(spark, folder, str(day), saved), want.collect())
    plan = snapshot_jobs.replay_as_of(spark, folder, str(days[9]), saved)._jdf.queryExecution().executedPlan().toString()
    assert "> 2023-01-08" in plan.split("PartitionFilters: ", 1)[1].split("]", 1)[0]
