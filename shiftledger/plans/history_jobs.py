"""Jobs over the staging history: versions, changes, redeliveries and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators import history as history_ops
from shiftledger.sources.tables import read_table


def _staging(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files that were loaded more than once."""
    return history_ops.redelivered_files(
        {
            "employees": _staging(spark, tables_dir, "employee_staging").select("file_name", "line_no"),
            "timesheets": _staging(spark, tables_dir, "timesheet_staging").select("file_name", "line_no"),
        }
    )


def key_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct versions and load span of each staged employee."""
    return history_ops.key_version_counts(_staging(spark, tables_dir, "employee_staging"))


def employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of employees across the staged loads."""
    return history_ops.employee_history(_staging(spark, tables_dir, "employee_staging"))


def salary_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every salary change across the staged loads."""
    return history_ops.salary_changes(_staging(spark, tables_dir, "employee_staging"))


def branch_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between branches per year and pair of branches."""
    return history_ops.branch_transfers(_staging(spark, tables_dir, "employee_staging"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged timesheet rows by load month and delay bucket."""
    return history_ops.late_arrivals(_staging(spark, tables_dir, "timesheet_staging"))


def timesheet_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timesheets reloaded with different punches."""
    return history_ops.timesheet_corrections(_staging(spark, tables_dir, "timesheet_staging"))
