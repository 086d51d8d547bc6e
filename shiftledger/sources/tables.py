"""Schemas of the workforce tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EMPLOYEE_KEY = "employee_id"
TIMESHEET_KEY = "timesheet_id"

EMPLOYEE_COLUMNS = ["employee_id", "branch_id", "salary", "join_date", "resign_date"]
TIMESHEET_COLUMNS = ["timesheet_id", "employee_id", "date", "checkin", "checkout"]

# Arrival order of staged rows: the last arrival of a key is its current version.
ARRIVAL_ORDER = ["load_date", "file_name", "line_no"]

EMPLOYEE_SCHEMA = (
    "employee_id BIGINT, branch_id BIGINT, salary BIGINT, join_date DATE, resign_date DATE"
)
TIMESHEET_SCHEMA = (
    "timesheet_id BIGINT, employee_id BIGINT, date DATE, checkin BIGINT, checkout BIGINT"
)
MART_SCHEMA = (
    "branch_id BIGINT, year INT, month INT, total_salary_per_month BIGINT, "
    "total_hours_per_branch DOUBLE, cost_per_hour DOUBLE"
)
MART_KEY = ["branch_id", "year", "month"]
MART_COLUMNS = [
    "branch_id",
    "year",
    "month",
    "total_salary_per_month",
    "total_hours_per_branch",
    "cost_per_hour",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Later ``select`` and ``where`` calls are pushed into the Parquet scan, so a
    job only reads the columns and row groups it needs.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def read_employees(spark: SparkSession, tables_dir: str, name: str = "employee_current") -> DataFrame:
    return read_table(spark, tables_dir, name).select(*EMPLOYEE_COLUMNS)


def read_timesheets(spark: SparkSession, tables_dir: str, name: str = "timesheet_current") -> DataFrame:
    return read_table(spark, tables_dir, name).select(*TIMESHEET_COLUMNS)
