"""Reports over the staging history: versions, changes, transfers, redeliveries and lateness.

Staged rows that share ``(file_name, line_no)`` are copies of one line (a file
loaded twice), so "exact repeats once" means one row per ``(file_name,
line_no)``.

Neighbouring rows in arrival order come from :func:`with_neighbour`, whose
windows hold one key's rows of one load day, so a key with a large share of
the rows is never sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.compare import any_differs
from shiftledger.functions.punches import worked_minutes
from shiftledger.operators.dedup import drop_exact_repeats
from shiftledger.operators.sequence import with_neighbour
from shiftledger.sources.tables import ARRIVAL_ORDER

LINE_IDENTITY = ["file_name", "line_no"]
EMPLOYEE_VALUES = ["branch_id", "salary", "join_date", "resign_date"]
TIMESHEET_VALUES = ["employee_id", "date", "checkin", "checkout"]


def redelivered_files(sources: dict[str, DataFrame]) -> DataFrame:
    """Staged files with a line loaded more than once, per source name."""
    parts = []
    for name, df in sources.items():
        g = df.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("_rows"), F.countDistinct("line_no").alias("lines")
        )
        parts.append(
            g.where(F.col("_rows") > F.col("lines")).select(
                F.lit(name).alias("source"), "file_name", "lines", (F.col("_rows") - F.col("lines")).alias("extra_rows")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_version_counts(staging: DataFrame) -> DataFrame:
    """Rows, distinct value combinations (NULL equal to NULL) and first and last load per employee."""
    s = staging.where(F.col("employee_id").isNotNull())
    return s.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct(*EMPLOYEE_VALUES)).alias("versions"),
        F.min("load_date").alias("first_load"),
        F.max("load_date").alias("last_load"),
    )


def employee_history(staging: DataFrame) -> DataFrame:
    """Type-2 history: each version of an employee with the load days it was current."""
    s = drop_exact_repeats(staging.where(F.col("employee_id").isNotNull()), LINE_IDENTITY).withColumn(
        "_row", F.lit(True)
    )
    s = with_neighbour(s, "employee_id", ARRIVAL_ORDER, [*EMPLOYEE_VALUES, "_row"])
    first = F.col("prev__row").isNull()
    starts = s.where(first | any_differs([(F.col(f"prev_{c}"), F.col(c)) for c in EMPLOYEE_VALUES])).select(
        "employee_id", *ARRIVAL_ORDER, *EMPLOYEE_VALUES, "_row"
    )
    versions = with_neighbour(starts, "employee_id", ARRIVAL_ORDER, ["load_date", "_row"], "next", "next_")
    return versions.select(
        "employee_id",
        F.col("load_date").alias("valid_from"),
        F.col("next_load_date").alias("valid_to"),
        *EMPLOYEE_VALUES,
        F.col("next__row").isNull().alias("is_current"),
    )


def salary_changes(staging: DataFrame) -> DataFrame:
    """Every change of an employee's salary in arrival order, with the percentage."""
    s = drop_exact_repeats(
        staging.where(F.col("employee_id").isNotNull() & F.col("salary").isNotNull()), LINE_IDENTITY
    )
    c = with_neighbour(s, "employee_id", ARRIVAL_ORDER, ["salary"]).where(
        F.col("prev_salary").isNotNull() & (F.col("prev_salary") != F.col("salary"))
    )
    return c.select(
        "employee_id",
        "load_date",
        F.col("prev_salary").alias("old_salary"),
        F.col("salary").alias("new_salary"),
        F.try_divide(F.lit(100.0) * (F.col("salary") - F.col("prev_salary")), F.col("prev_salary")).alias("change_pct"),
    )


def branch_transfers(staging: DataFrame) -> DataFrame:
    """Moves between branches per year of load and pair of branches."""
    s = staging.where(F.col("employee_id").isNotNull() & F.col("branch_id").isNotNull())
    moves = with_neighbour(s, "employee_id", ARRIVAL_ORDER, ["branch_id"]).where(
        F.col("prev_branch_id").isNotNull() & (F.col("prev_branch_id") != F.col("branch_id"))
    )
    return moves.groupBy(
        F.year("load_date").alias("year"), F.col("prev_branch_id").alias("from_branch"), F.col("branch_id").alias("to_branch")
    ).agg(F.count(F.lit(1)).alias("transfers"), F.countDistinct("employee_id").alias("employees"))


def late_arrivals(staging: DataFrame) -> DataFrame:
    """Rows and the largest delay per load month and delay bucket (days from work day to load)."""
    delay = F.datediff(F.col("load_date"), F.col("date"))
    bucket = (
        F.when(delay < 0, "negative")
        .when(delay <= 1, "0-1")
        .when(delay <= 7, "2-7")
        .when(delay <= 30, "8-30")
        .when(delay <= 365, "31-365")
        .when(delay > 365, "over_365")
    )
    s = staging.select(delay.alias("_delay"), bucket.alias("bucket"), "load_date")
    return s.groupBy(
        F.year("load_date").alias("load_year"), F.month("load_date").alias("load_month"), "bucket"
    ).agg(F.count(F.lit(1)).alias("rows"), F.max("_delay").cast("int").alias("max_delay"))


def timesheet_corrections(staging: DataFrame) -> DataFrame:
    """Timesheets reloaded with different values, with the minutes of the first and last version.

    Aggregates only: the first and last rows come from ``min`` and ``max`` over
    structs that lead with the arrival order. Exact repeats are copies, which
    change neither a distinct count nor a minimum or maximum, so they need no
    separate removal (and no shuffle for it).
    """
    s = staging.where(F.col("timesheet_id").isNotNull())
    order = [F.col(c) for c in ARRIVAL_ORDER]
    g = s.groupBy("timesheet_id").agg(
        F.countDistinct(F.struct(*TIMESHEET_VALUES)).alias("versions"),
        F.min(F.struct(*order, "checkin", "checkout")).alias("_first"),
        F.max(F.struct(*order, "checkin", "checkout")).alias("_last"),
    )
    return g.where(F.col("versions") > 1).select(
        "timesheet_id",
        "versions",
        worked_minutes(F.col("_first.checkin"), F.col("_first.checkout")).alias("first_minutes"),
        worked_minutes(F.col("_last.checkin"), F.col("_last.checkout")).alias("last_minutes"),
    )


def load_novelty(staging: DataFrame) -> DataFrame:
    """Per load day: distinct rows, keys never seen on an earlier day and keys seen before."""
    s = staging.where(F.col("timesheet_id").isNotNull())
    first_seen = s.groupBy("timesheet_id").agg(F.min("load_date").alias("_first"))
    per_day = s.select("load_date", "timesheet_id").distinct().join(first_seen, "timesheet_id")
    keys = per_day.groupBy("load_date").agg(
        F.count(F.when(F.col("load_date") == F.col("_first"), 1)).alias("new_keys"),
        F.count(F.when(F.col("load_date") > F.col("_first"), 1)).alias("restated_keys"),
    )
    rows = s.select("load_date", *LINE_IDENTITY).distinct().groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(keys, "load_date").select("load_date", "rows", "new_keys", "restated_keys")
