"""Queries without exact SQL: checked against brute force, bounds or held-out accuracy."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from shiftledger.operators.forecast import forecast_branch_cost
from shiftledger.operators.imputation import holdout_errors
from shiftledger.plans import report_jobs
from shiftledger.sources.tables import read_timesheets

W = (
    "CASE WHEN checkin IS NULL OR checkout IS NULL THEN 480 WHEN checkin // 60 >= checkout // 60 THEN 0 "
    "ELSE checkout // 60 - checkin // 60 END"
)


def test_imputation_beats_employee_median_on_held_out_rows(spark, sf01):
    r = holdout_errors(read_timesheets(spark, sf01)).collect()[0]
    assert r.checkin_known_mae <= r.baseline_mae
    assert r.checkout_known_mae <= r.baseline_mae


def test_imputation_covers_one_missing_punch_rows(spark, sf01):
    out = report_jobs.missing_punch_imputation(spark, sf01)
    expected = duckdb.sql(
        f"SELECT count(*) FROM '{sf01}/timesheet_current.parquet' WHERE (checkin IS NULL) <> (checkout IS NULL)"
    ).fetchall()[0][0]
    assert out.count() == expected == out.select("timesheet_id").distinct().count()
    bad = out.where((F.col("imputed_minutes") < 0) | (F.col("imputed_minutes") > 1440)).count()
    assert bad == 0


def test_sample_is_seeded_and_within_bounds(spark, sf01):
    a = report_jobs.timesheet_sample(spark, sf01, seed=3)
    b = report_jobs.timesheet_sample(spark, sf01, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    kept = {y: n for y, n in a.groupBy(F.year("date")).count().collect()}
    totals = duckdb.sql(f"SELECT year(date), count(*) FROM '{sf01}/timesheet_current.parquet' GROUP BY ALL").fetchall()
    for year, n in totals:
        k = kept.get(year, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    full = read_timesheets(spark, sf01)
    assert a.exceptAll(full).count() == 0


def test_quantile_ranks_within_one_percent(spark, sf01):
    got = {r.year: r for r in report_jobs.approx_shift_quantiles(spark, sf01).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW m AS SELECT year(date) AS y, {W} AS wm FROM '{sf01}/timesheet_current.parquet'")
    for (year,) in con.sql("SELECT DISTINCT y FROM m").fetchall():
        n = con.sql(f"SELECT count(*) FROM m WHERE y = {year}").fetchall()[0][0]
        for q, v in ((0.5, got[year].p50), (0.9, got[year].p90), (0.99, got[year].p99)):
            le = con.sql(f"SELECT count(*) FROM m WHERE y = {year} AND wm <= {v}").fetchall()[0][0]
            lt = con.sql(f"SELECT count(*) FROM m WHERE y = {year} AND wm < {v}").fetchall()[0][0]
            # v is a valid answer when some rank fraction it covers lies within 0.01 of q.
            assert lt / n - 0.01 <= q <= le / n + 0.01, (year, q, v, lt / n, le / n)


def test_frequent_badges_against_exact_shares(spark, sf01):
    got = {r.employee_id: r.share for r in report_jobs.frequent_badges(spark, sf01).collect()}
    exact = duckdb.sql(
        f"SELECT employee_id, count(*) / (SELECT count(*) FROM '{sf01}/timesheet_staging.parquet') "
        f"FROM '{sf01}/timesheet_staging.parquet' WHERE employee_id IS NOT NULL GROUP BY ALL"
    ).fetchall()
    for emp, share in exact:
        if share >= 0.01:
            assert emp in got and abs(got[emp] - share) <= 0.001
        if share < 0.005:
            assert emp not in got
    assert 7 in got


def test_forecast_extends_a_straight_line(spark):
    rows = [(1, 2020, m, 0, 0.0, 100.0 + 10 * m) for m in range(1, 13)]
    mart = spark.createDataFrame(
        rows, "branch_id bigint, year int, month int, total_salary_per_month bigint, total_hours_per_branch double, cost_per_hour double"
    )
    out = sorted(forecast_branch_cost(mart).collect(), key=lambda r: r.horizon)
    assert [(r.year, r.month) for r in out] == [(2021, 1), (2021, 2), (2021, 3)]
    assert [round(r.forecast_cost_per_hour, 6) for r in out] == [230.0, 240.0, 250.0]


def test_rule_effects_default_column_is_the_mart(spark, sf001):
    eff = report_jobs.mart_rule_effects(spark, sf001).where("cost_default is not null")
    mart = report_jobs._mart(spark, sf001)
    joined = eff.join(mart, ["branch_id", "year", "month"])
    assert joined.count() == mart.count() == eff.count()
    assert joined.where(F.abs(F.col("cost_default") - F.col("cost_per_hour")) > 1e-6).count() == 0


@pytest.mark.parametrize("name", ["work_streaks", "punch_overlap_minutes"])
def test_window_reports_hold_on_repeated_rows(spark, data_root, name):
    # The odd tables repeat rows and keys; results must not depend on the repeats' order.
    odd = f"{data_root}/odd"
    a = getattr(report_jobs, name)(spark, odd)
    b = getattr(report_jobs, name)(spark, odd)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_top_cost_includes_ties_at_the_tenth_value(spark):
    from shiftledger.operators.reports import top_cost_branch_months

    costs = [100.0, 90.0, 90.0, 80.0, 70.0, 60.0, 50.0, 40.0, 30.0, 20.0, 20.0, 20.0, 10.0]
    rows = [(b, 2024, 1, 0, 1.0, c) for b, c in enumerate(costs)]
    mart = spark.createDataFrame(
        rows, "branch_id bigint, year int, month int, total_salary_per_month bigint, total_hours_per_branch double, cost_per_hour double"
    )
    got = sorted((r.cost_per_hour, r.position) for r in top_cost_branch_months(mart, 10).collect())
    assert got == sorted([(100.0, 1), (90.0, 2), (90.0, 2), (80.0, 4), (70.0, 5), (60.0, 6), (50.0, 7), (40.0, 8), (30.0, 9), (20.0, 10), (20.0, 10), (20.0, 10)])
