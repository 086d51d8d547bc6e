"""Plan-level properties: results do not depend on join strategy or partitioning, and no Python runs in the mart."""

from pyspark.sql import functions as F

from shiftledger.operators.dedup import keep_last
from shiftledger.operators.mart import ALL_RULES, DEFAULT_RULES, branch_month_minutes, cost_per_hour
from shiftledger.sources.tables import read_employees, read_table, read_timesheets
from shiftledger.plans.snapshot_jobs import clean_timesheets
from tests.helpers import assert_same_rows


def test_shuffle_fallback_equals_broadcast(spark, sf001):
    e, t = read_employees(spark, sf001), read_timesheets(spark, sf001)
    for rules in (DEFAULT_RULES, ALL_RULES):
        broadcast = branch_month_minutes(e, t, rules)
        shuffled = branch_month_minutes(e, t, rules, max_broadcast_rows=0)
        assert_same_rows(shuffled, broadcast.collect())


def test_keep_last_ignores_partitioning(spark, sf001):
    staging = read_table(spark, sf001, "timesheet_staging")
    one = clean_timesheets(staging.coalesce(1))
    many = clean_timesheets(staging.repartition(13, F.rand(seed=5)))
    assert_same_rows(many, one.collect())


def test_keep_last_takes_the_whole_last_row(spark):
    rows = [(1, "a", 10, 1), (1, None, None, 2), (2, "b", 5, 1), (None, "n", 1, 1), (None, "m", 2, 2)]
    df = spark.createDataFrame(rows, "k bigint, s string, v bigint, seq bigint")
    out = keep_last(df, ["k"], ["seq"])
    assert_same_rows(out, [(1, None, None), (2, "b", 5), (None, "m", 2)])


def test_mart_plan_has_no_python_and_prunes_columns(spark, sf001, capsys):
    e, t = read_employees(spark, sf001), read_timesheets(spark, sf001)
    cost_per_hour(e, t).explain("formatted")
    plan = capsys.readouterr().out
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<employee_id:bigint,date:date,checkin:bigint,checkout:bigint>" in plan
    assert "BroadcastHashJoin Inner BuildRight" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_change_detection_streams_the_stored_table(spark, sf001, capsys):
    from shiftledger.operators.changes import classify_changes, latest_batch
    from shiftledger.sources.tables import TIMESHEET_COLUMNS

    stored = read_timesheets(spark, sf001)
    batch = latest_batch(read_table(spark, sf001, "timesheet_staging"), "timesheet_id", TIMESHEET_COLUMNS, "2023-12-31")
    classify_changes(stored, batch, "timesheet_id").explain("formatted")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin LeftSemi BuildRight" in plan
    assert "GreaterThan(load_date,2023-12-31)" in plan


def test_rows_per_month_are_not_broadcast(spark, capsys):
    from shiftledger.operators.books import _overlap
    from shiftledger.operators.payroll import staff_at_the_time

    columns = "employee_id bigint, branch_id bigint, salary bigint, join_date date, resign_date date"
    staging = spark.createDataFrame([], f"{columns}, load_date date, file_name string, line_no bigint")
    bounds = spark.createDataFrame([], "start_date date, end_date date")
    spans = spark.createDataFrame([], "employee_id bigint, month_start date, since date, until date")
    for joined in (_overlap(spans, spans, ["employee_id", "month_start"]), staff_at_the_time(staging, staging.select("employee_id", "branch_id", "salary", "join_date", "resign_date"), bounds)):
        joined.explain("extended")
        plan = capsys.readouterr().out
        assert "strategy=merge" in plan
