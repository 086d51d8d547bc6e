"""Column expressions: punch arithmetic and parsing, weekdays, null-aware comparison and stripping."""

import datetime as dt

from pyspark.sql import functions as F

from shiftledger.functions.compare import differs, strip_text
from shiftledger.functions.periods import month_sequence, weekday_iso, within_period
from shiftledger.functions.punches import parse_punch, worked_minutes


def test_worked_minutes_rules(spark):
    rows = [(None, 100, 480), (100, None, 480), (None, None, 480), (32459, 32460, 1), (32405, 32455, 0), (79200, 21600, 0), (0, 86399, 1439)]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "checkin bigint, checkout bigint")
    got = [r.m for r in df.select(worked_minutes().alias("m")).collect()]
    assert got == [m for _, _, m in rows]


def test_parse_punch(spark):
    cases = {"08:30:00": 30600, "8:05:00": 29100, "23:59:59": 86399, "00:00:00": 0, "24:00:00": None, "25:10:00": None, "08:3": None, "8h30": None, "08:60:00": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.s for r in df.select("t", parse_punch(F.col("t")).alias("s")).collect()}
    assert got == cases


def test_weekday_and_period(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 8),), (dt.date(2024, 1, 14),)], "d date")
    assert [r.w for r in df.select(weekday_iso("d").alias("w")).collect()] == [1, 7]
    p = spark.createDataFrame(
        [(dt.date(2024, 1, 1), dt.date(2024, 1, 1), None), (dt.date(2024, 1, 5), dt.date(2024, 1, 1), dt.date(2024, 1, 5)), (dt.date(2024, 1, 1), None, None)],
        "d date, j date, r date",
    )
    assert [r.ok for r in p.select(within_period("d", "j", "r").alias("ok")).collect()] == [True, False, None]


def test_month_sequence_guards(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1), dt.date(2024, 1, 1)), (None, dt.date(2024, 1, 1))], "a date, b date")
    assert [r.s for r in df.select(month_sequence(F.col("a"), F.col("b")).alias("s")).collect()] == [None, None]


def test_differs_and_strip(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (None, 1), (None, None)], "a bigint, b bigint")
    assert [r.x for r in df.select(differs(F.col("a"), F.col("b")).alias("x")).collect()] == [False, True, True, False]
    # Made-up padded text: tabs, a no-break space and a carriage return around the value.
    t = spark.createDataFrame([("\t\u00a0f \r",)], "s string")
    assert t.select(strip_text(F.col("s")).alias("x")).collect()[0].x == "f"


def test_tasks_are_sized_for_narrow_rows(spark):
    from shiftledger.operators.dedup import keep_last
    from shiftledger.operators.reports import work_streaks

    size, table = "spark.sql.files.maxPartitionBytes", "employee_id bigint, date date"
    for job in (lambda df: keep_last(df, ["employee_id"], ["date"]), work_streaks):
        fresh, own = spark.newSession(), spark.newSession()
        own.conf.set(size, "5m")
        for session, expected in ((fresh, "16m"), (own, "5m")):
            job(session.createDataFrame([], table))
            assert session.conf.get(size) == expected
