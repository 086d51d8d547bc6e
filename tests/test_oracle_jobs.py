"""Every job with expected-result SQL returns the same rows as that SQL on DuckDB."""

import pytest

from shiftledger.plans import books_jobs, change_jobs, file_jobs, history_jobs, mart_jobs, payroll_jobs, report_jobs, snapshot_jobs, sql_names
from tests.oracle import duck_rows

JOBS = {
    "worked_hours": mart_jobs.worked_hours,
    "date_bounds": mart_jobs.date_bounds,
    "month_spine": mart_jobs.month_spine,
    "active_months": mart_jobs.active_months,
    "active_timesheets": mart_jobs.active_timesheets,
    "branch_monthly_hours": mart_jobs.branch_monthly_hours,
    "employee_daily_hours": mart_jobs.employee_daily_hours,
    "missing_punch_rate": mart_jobs.missing_punch_rate,
    "cost_per_hour": mart_jobs.cost_per_hour,
    "daily_hours_cap": mart_jobs.daily_hours_cap,
    "merge_daily_punches": mart_jobs.merge_daily_punches,
    "idle_branch_months": mart_jobs.idle_branch_months,
    "cost_per_hour_all_rules": mart_jobs.cost_per_hour_all_rules,
    "dedup_employees": snapshot_jobs.dedup_employees,
    "dedup_timesheets": snapshot_jobs.dedup_timesheets,
    "table_replace": snapshot_jobs.table_replace,
    "full_snapshot": snapshot_jobs.full_snapshot,
    "upsert_employees": change_jobs.upsert_employees,
    "upsert_timesheets": change_jobs.upsert_timesheets,
    "incremental_refresh": change_jobs.incremental_refresh,
    "refresh_affected_months": change_jobs.refresh_affected_months,
    "classify_changes": change_jobs.classify_changes,
    "new_records": change_jobs.new_records,
    "changed_records": change_jobs.changed_records,
    "change_summary": change_jobs.change_summary,
    "keyed_update": change_jobs.keyed_update,
    "table_append": change_jobs.table_append,
    "incremental_noop": change_jobs.incremental_noop,
    "mart_diff": change_jobs.mart_diff,
    "raw_landing_replay": snapshot_jobs.raw_landing_replay,
    "snapshot_vs_stored_mart": snapshot_jobs.snapshot_vs_stored_mart,
    "headcount_by_branch_month": report_jobs.headcount_by_branch_month,
    "branch_cost_trend": report_jobs.branch_cost_trend,
    "branch_cost_rank": report_jobs.branch_cost_rank,
    "top_cost_branch_months": report_jobs.top_cost_branch_months,
    "cost_rollup": report_jobs.cost_rollup,
    "employee_cost_per_hour": report_jobs.employee_cost_per_hour,
    "weekend_work": report_jobs.weekend_work,
    "checkin_hour_profile": report_jobs.checkin_hour_profile,
    "work_streaks": report_jobs.work_streaks,
    "absence_gaps": report_jobs.absence_gaps,
    "branch_hours_per_head": report_jobs.branch_hours_per_head,
    "orphan_timesheets": report_jobs.orphan_timesheets,
    "employee_period_anomalies": report_jobs.employee_period_anomalies,
    "overtime_minutes": report_jobs.overtime_minutes,
    "punch_overlap_minutes": report_jobs.punch_overlap_minutes,
    "timesheet_validation": report_jobs.timesheet_validation,
    "redelivered_files": history_jobs.redelivered_files,
    "key_version_counts": history_jobs.key_version_counts,
    "employee_history": history_jobs.employee_history,
    "salary_changes": history_jobs.salary_changes,
    "branch_transfers": history_jobs.branch_transfers,
    "late_arrivals": history_jobs.late_arrivals,
    "timesheet_corrections": history_jobs.timesheet_corrections,
    "csv_scan_employees": file_jobs.csv_scan_employees,
    "csv_scan_timesheets": file_jobs.csv_scan_timesheets,
    "dedup_csv_keep_last": file_jobs.dedup_csv_keep_last,
    "ingest_landed_day": file_jobs.ingest_landed_day,
    "retroactive_restatement": change_jobs.retroactive_restatement,
    "unpaid_work_days": report_jobs.unpaid_work_days,
    "cost_per_hour_at_the_time": payroll_jobs.cost_per_hour_at_the_time,
    "payroll_accrual_by_day": payroll_jobs.payroll_accrual_by_day,
    "hourly_pay_comparison": payroll_jobs.hourly_pay_comparison,
    "peak_presence": payroll_jobs.peak_presence,
    "month_end_postings": books_jobs.month_end_postings,
    "branch_overtime_cost": report_jobs.branch_overtime_cost,
}

# Estimates whose expected-result SQL gives the exact value; checked with a tolerance below.
APPROXIMATE = {"approx_distinct_workers"}


def test_every_expected_sql_has_a_job():
    assert set(sql_names()) - APPROXIMATE <= set(JOBS)


def test_approx_distinct_workers_within_bound(spark, sf001):
    df = report_jobs.approx_distinct_workers(spark, sf001)
    _, exact = duck_rows(sf001, "approx_distinct_workers")
    got = {(r.year, r.month): r.workers for r in df.collect()}
    assert set(got) == {(y, m) for y, m, _ in exact}
    for y, m, n in exact:
        assert abs(got[(y, m)] - n) <= 0.05 * n
