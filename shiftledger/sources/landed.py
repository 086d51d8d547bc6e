"""Landed CSV files: parse raw lines with a fixed schema and quarantine what does not parse.

Input is one row per raw line: ``file_name``, ``line_no`` (from 1), ``line``
and ``load_date``. Line 1 of a file is its header; its names bind the fields
of the other lines by name, in whatever order the file lists them. Types come
from the schema below, never from inference.

Field rules: a line is split on commas; each field loses leading and trailing
white space of any kind (also no-break space and carriage return) and double
quotes; an empty field or ``NA`` is NULL. A line is valid when it has exactly
as many fields as the schema has columns and every field parses as its type.
Lines repeated exactly (a file delivered twice) count once.

Headers are one row per file, so joining them back to the lines is a
broadcast when the number of files is proven small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftledger.functions.punches import parse_punch
from shiftledger.operators.joins import broadcast_if_small

EMPLOYEE_PREFIX = "hr/employees/"
TIMESHEET_PREFIX = "ops/timesheets/"

INTEGER = r"^[+-]?[0-9]+$"
WHOLE_DECIMAL = r"^[+-]?[0-9]+(\.0+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


@dataclass(frozen=True)
class Field:
    """One schema column: its name, its kind of text and whether it may be NULL."""

    name: str
    kind: str  # "integer", "whole_decimal", "date" or "punch"
    nullable: bool = True


EMPLOYEE_FIELDS = [
    Field("employee_id", "integer", nullable=False),
    Field("branch_id", "integer"),
    Field("salary", "whole_decimal"),
    Field("join_date", "date"),
    Field("resign_date", "date"),
]
TIMESHEET_FIELDS = [
    Field("timesheet_id", "integer", nullable=False),
    Field("employee_id", "integer"),
    Field("date", "date"),
    Field("checkin", "punch"),
    Field("checkout", "punch"),
]


def clean_fields(line: Column) -> Column:
    """Split a line on commas and strip every field of white space and double quotes."""
    return F.transform(F.split(line, ","), lambda x: F.regexp_replace(x, r'(?U)^[\s"]+|[\s"]+$', ""))


def _null_if_empty(x: Column) -> Column:
    return F.when((x != "") & (x != "NA"), x)


def _typed(text: Column, kind: str) -> tuple[Column, Column]:
    """(value, ok) for one field's text; ``ok`` is FALSE when a non-NULL text does not parse."""
    if kind == "integer":
        ok = text.rlike(INTEGER)
        value = F.when(ok, text.try_cast("bigint"))
        ok = ok & value.isNotNull()
    elif kind == "whole_decimal":
        ok = text.rlike(WHOLE_DECIMAL)
        value = F.when(ok, text.try_cast("decimal(38,18)").try_cast("bigint"))
        ok = ok & value.isNotNull()
    elif kind == "date":
        value = F.when(text.rlike(ISO_DATE), text.try_cast("date"))
        ok = value.isNotNull()
    elif kind == "punch":
        value = parse_punch(text)
        ok = value.isNotNull()
    else:
        raise ValueError(kind)
    return value, F.when(text.isNull(), F.lit(True)).otherwise(ok)


def parse_landed(lines: DataFrame, fields: list[Field]) -> DataFrame:
    """Every data line (not headers) with typed values, ``_ok`` and ``_reason`` (NULL when valid).

    Columns: file_name, line_no, load_date, line, the schema's columns, _ok, _reason.
    """
    lines = lines.dropDuplicates(["file_name", "line_no"])
    headers = lines.where(F.col("line_no") == 1).select("file_name", clean_fields(F.col("line")).alias("_header"))
    body = lines.where(F.col("line_no") > 1).withColumn("_fields", clean_fields(F.col("line")))
    body = body.join(broadcast_if_small(headers), "file_name", "left")
    n = len(fields)
    width_ok = (F.size("_fields") == n) & (F.size("_header") == n)
    values, checks = [], []
    for f in fields:
        pos = F.array_position(F.col("_header"), f.name).cast("int")
        raw = F.when(width_ok & (pos > 0), F.element_at(F.col("_fields"), F.greatest(pos, F.lit(1))))
        text = _null_if_empty(raw)
        value, ok = _typed(text, f.kind)
        if not f.nullable:
            ok = ok & text.isNotNull()
        values.append(value.alias(f.name))
        checks.append((f.name, (pos > 0) & ok))
    reason = F.when(F.col("_header").isNull(), F.lit("no_header")).when(~width_ok, F.lit("field_count"))
    for name, ok in checks:
        reason = reason.when(~ok, F.lit(f"bad_{name}"))
    parsed = body.select("file_name", "line_no", "load_date", "line", *values, reason.alias("_reason"))
    return parsed.withColumn("_ok", F.col("_reason").isNull())


def valid_rows(parsed: DataFrame, fields: list[Field]) -> DataFrame:
    return parsed.where("_ok").select("file_name", "line_no", "load_date", *[f.name for f in fields])


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: file_name, line_no, text and the reason the line was rejected."""
    return parsed.where(~F.col("_ok")).select("file_name", "line_no", F.col("line").alias("text"), F.col("_reason").alias("reason"))


def numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines of text files as ``_path``, ``line_no`` (from 1) and ``line``, also of files read in several splits.

    A task numbers its rows in order. The first number and the rows of each split make a
    small table, whose running sum over a file's splits says how many lines come before.
    """
    rows = spark.read.option("recursiveFileLookup", "true").text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    splits = rows.groupBy("_path", "_split").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("_path", "_split", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    line_no = F.col("_row") - F.col("_first") + F.col("_before") + 1
    return rows.join(broadcast_if_small(before), ["_path", "_split"]).select("_path", line_no.alias("line_no"), "line")


def read_landed_files(spark: SparkSession, paths: str | list[str], load_date: str | None = None) -> DataFrame:
    """Raw landed CSV files as lines: ``file_name``, ``line_no`` (from 1), ``line``, ``load_date``.

    Large files are read by several tasks. ``load_date`` is taken from the
    argument, or else from the last ``YYYYMMDD`` in the file's path.
    ``file_name`` is the path relative to the folder holding the landing area
    (from ``hr/`` or ``ops/`` on), as in the landed-lines table.
    """
    lines = numbered_lines(spark, paths)
    name = F.regexp_extract("_path", r"(?:^|/)((?:hr|ops)/.*)$", 1)
    if load_date is not None:
        day = F.lit(load_date).cast("date")
    else:
        day = F.to_date(F.regexp_extract("_path", r".*([0-9]{8})", 1), "yyyyMMdd")
    return lines.select(
        F.when(name != "", name).otherwise(F.col("_path")).alias("file_name"),
        "line_no",
        "line",
        day.alias("load_date"),
    )


def employee_lines(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("file_name").startswith(EMPLOYEE_PREFIX))


def timesheet_lines(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("file_name").startswith(TIMESHEET_PREFIX))
