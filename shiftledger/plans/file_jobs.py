"""Jobs over landed CSV files: typed scans with quarantine, keep-last and the daily file upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.operators.changes import latest_batch
from shiftledger.operators.dedup import keep_last
from shiftledger.plans.daily import TIMESHEETS, upsert_table
from shiftledger.session import new_run_folder
from shiftledger.sources import landed
from shiftledger.sources.store import TableStore
from shiftledger.sources.tables import TIMESHEET_COLUMNS, read_table, table_path


def scan_landed(
    store: TableStore, lines: DataFrame, fields: list[landed.Field], quarantine: str
) -> DataFrame:
    """Typed valid rows of landed lines; rejected lines are written to table ``quarantine``."""
    parsed = store.materialise(f"{quarantine}_parsed", landed.parse_landed(lines, fields))
    store.replace(quarantine, landed.rejected_rows(parsed))
    return landed.valid_rows(parsed, fields)


def csv_scan_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the landed employee files, typed by the schema."""
    store = TableStore(spark, new_run_folder(spark, "scan-employees"))
    lines = landed.employee_lines(read_table(spark, tables_dir, "landed_lines"))
    return scan_landed(store, lines, landed.EMPLOYEE_FIELDS, "employee_quarantine")


def csv_scan_timesheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the landed timesheet files, punches parsed to seconds."""
    store = TableStore(spark, new_run_folder(spark, "scan-timesheets"))
    lines = landed.timesheet_lines(read_table(spark, tables_dir, "landed_lines"))
    return scan_landed(store, lines, landed.TIMESHEET_FIELDS, "timesheet_quarantine")


def keep_last_per_file(rows: DataFrame) -> DataFrame:
    """Per file and timesheet id, the line with the largest line number."""
    values = ["line_no", "employee_id", "date", "checkin", "checkout"]
    return keep_last(rows, ["file_name", "timesheet_id"], ["line_no"], values)


def dedup_csv_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each landed timesheet file, the last line of each key."""
    lines = landed.timesheet_lines(read_table(spark, tables_dir, "landed_lines"))
    rows = landed.valid_rows(landed.parse_landed(lines, landed.TIMESHEET_FIELDS), landed.TIMESHEET_FIELDS)
    return keep_last_per_file(rows)


def landed_day_batch(valid: DataFrame, day: str) -> DataFrame:
    """One day's valid timesheet rows, the largest line number winning per key."""
    rows = valid.where(F.col("load_date") == F.lit(day).cast("date"))
    return latest_batch(rows, "timesheet_id", TIMESHEET_COLUMNS, order_by=["line_no", "file_name"])


def ingest_landed_day(spark: SparkSession, tables_dir: str, day: str = "2024-01-08") -> DataFrame:
    """Upsert one day's landed timesheet file into the stored timesheets."""
    store = TableStore(spark, new_run_folder(spark, "ingest-day"))
    store.attach(TIMESHEETS, table_path(tables_dir, "timesheet_current"))
    lines = landed.timesheet_lines(read_table(spark, tables_dir, "landed_lines")).where(
        F.col("load_date") == F.lit(day).cast("date")
    )
    valid = scan_landed(store, lines, landed.TIMESHEET_FIELDS, "timesheet_quarantine")
    upsert_table(store, TIMESHEETS, landed_day_batch(valid, day), "timesheet_id")
    return store.table(TIMESHEETS)
