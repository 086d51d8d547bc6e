"""Landed CSV lines: binding by header, typing, quarantine of malformed lines."""

import datetime as dt

from pyspark.sql import functions as F

from shiftledger.sources import landed

# Made-up landed lines for the test, with the kinds of damage real files carry.
LINES = [
    ("ops/timesheets/landing/a.csv", 1, '"checkout","timesheet_id","employee_id","date","checkin"'),
    ("ops/timesheets/landing/a.csv", 2, "17:00:00,1,7,2024-01-08,08:30:00"),
    ("ops/timesheets/landing/a.csv", 3, ' 17:00:00 ,"2", 7 ,2024-01-08,8:05:00\r'),
    ("ops/timesheets/landing/a.csv", 4, "NA,3,7,2024-01-08,"),
    ("ops/timesheets/landing/a.csv", 5, "25:10:00,4,7,2024-01-08,08:00:00"),
    ("ops/timesheets/landing/a.csv", 6, "08:3,5,7,2024-01-08,08:00:00"),
    ("ops/timesheets/landing/a.csv", 7, "8h30,6,7,2024-01-08,08:00:00"),
    ("ops/timesheets/landing/a.csv", 8, "17:00:00,7,7,2024-01-08"),
    ("ops/timesheets/landing/a.csv", 9, "17:00:00,,7,2024-01-08,08:00:00"),
    ("ops/timesheets/landing/a.csv", 10, "17:00:00,8,7,2024-02-30,08:00:00"),
    ("ops/timesheets/landing/a.csv", 11, "x" * 3000),
    ("ops/timesheets/landing/a.csv", 2, "17:00:00,1,7,2024-01-08,08:30:00"),
    ("hr/employees/landing/b.csv", 1, "employee_id,branch_id,salary,join_date,resign_date"),
    ("hr/employees/landing/b.csv", 2, "10,3,8750000.0,2020-01-01,"),
    ("hr/employees/landing/b.csv", 3, "11,3,8750000.5,2020-01-01,"),
    ("hr/employees/landing/b.csv", 4, "NA,3,100,2020-01-01,"),
    ("hr/employees/landing/b.csv", 5, "12,NA, 900 ,2020-01-01,2020-03-01"),
]


def _lines(spark):
    return spark.createDataFrame(
        [(f, n, text, dt.date(2024, 1, 8)) for f, n, text in LINES], "file_name string, line_no bigint, line string, load_date date"
    )


def test_timesheet_lines(spark):
    parsed = landed.parse_landed(landed.timesheet_lines(_lines(spark)), landed.TIMESHEET_FIELDS)
    valid = {r.line_no: r for r in landed.valid_rows(parsed, landed.TIMESHEET_FIELDS).collect()}
    assert sorted(valid) == [2, 3, 4]
    assert (valid[2].timesheet_id, valid[2].checkin, valid[2].checkout) == (1, 30600, 61200)
    assert (valid[3].timesheet_id, valid[3].employee_id, valid[3].checkin) == (2, 7, 29100)
    assert (valid[4].checkin, valid[4].checkout) == (None, None)
    reasons = {r.line_no: r.reason for r in landed.rejected_rows(parsed).collect()}
    assert reasons == {
        5: "bad_checkout",
        6: "bad_checkout",
        7: "bad_checkout",
        8: "field_count",
        9: "bad_timesheet_id",
        10: "bad_date",
        11: "field_count",
    }


def test_employee_lines(spark):
    parsed = landed.parse_landed(landed.employee_lines(_lines(spark)), landed.EMPLOYEE_FIELDS)
    valid = {r.line_no: r for r in landed.valid_rows(parsed, landed.EMPLOYEE_FIELDS).collect()}
    assert sorted(valid) == [2, 5]
    assert valid[2].salary == 8750000 and valid[5].salary == 900 and valid[5].branch_id is None
    assert valid[5].resign_date == dt.date(2020, 3, 1)
    rejected = {r.line_no: r.reason for r in landed.rejected_rows(parsed).collect()}
    assert rejected == {3: "bad_salary", 4: "bad_employee_id"}
    assert parsed.where(F.col("line_no") == 1).count() == 0


def test_reading_landed_files_numbers_lines(spark, scratch):
    import os

    # Made-up landed file for the test; the second line ends with a carriage return.
    folder = os.path.join(scratch, "ops", "timesheets", "landing", "20240109")
    os.makedirs(folder)
    with open(os.path.join(folder, "timesheets_20240109_s00.csv"), "w", newline="") as fh:
        fh.write('"timesheet_id","employee_id","date","checkin","checkout"\n1,7,2024-01-09,08:00:00,17:00:00\r\n2,7,2024-01-09,,\n')
    lines = landed.read_landed_files(spark, os.path.join(scratch, "ops"), None)
    rows = sorted((r.line_no, r.file_name, r.load_date) for r in lines.collect())
    assert rows == [(n, "ops/timesheets/landing/20240109/timesheets_20240109_s00.csv", dt.date(2024, 1, 9)) for n in (1, 2, 3)]
    valid = landed.valid_rows(landed.parse_landed(lines, landed.TIMESHEET_FIELDS), landed.TIMESHEET_FIELDS)
    got = {r.timesheet_id: (r.checkin, r.checkout) for r in valid.collect()}
    assert got == {1: (28800, 61200), 2: (None, None)}


def test_line_numbers_do_not_depend_on_splits(spark, scratch):
    for name, rows in (("a.csv", 5000), ("b.csv", 1), ("c.csv", 700), ("empty.csv", 0)):
        with open(f"{scratch}/{name}", "w") as file:
            file.write("".join(f"{n}," + "x" * (n % 90) + "\n" for n in range(1, rows + 1)))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        for limit in (before, "10k", "999b"):
            spark.conf.set(size, limit)
            lines = landed.numbered_lines(spark, scratch)
            assert limit == before or lines.rdd.getNumPartitions() > 20
            assert lines.count() == 5701
            assert lines.where("line_no <> CAST(split(line, ',')[0] AS BIGINT)").count() == 0
    finally:
        spark.conf.set(size, before)
