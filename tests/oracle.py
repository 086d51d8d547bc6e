"""Run the expected-result SQL beside the jobs on DuckDB."""

from __future__ import annotations

import os

import duckdb

from shiftledger.plans import sql_text

TABLES = [
    "employee_staging",
    "employee_current",
    "timesheet_staging",
    "timesheet_current",
    "landed_lines",
]


def duck_rows(tables_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql_text(name))
    cols = rel.columns
    rows = rel.fetchall()
    con.close()
    return cols, rows
