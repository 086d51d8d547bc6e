"""How many people are at work at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftledger.functions.punches import punch_minute
from shiftledger.operators.periods import valid_timesheets


def _running(events: DataFrame, keys: list[str]) -> DataFrame:
    """The sum of ``change`` up to each minute (``level``), the level before it, and the next minute with a change.

    Changes are summed per minute before the shuffle, so that a day has at most 1,441 rows.
    """
    minutes = events.groupBy(*keys, "minute").agg(F.sum("change").alias("change"))
    day = Window.partitionBy(*keys).orderBy("minute")
    level = F.sum("change").over(day.rowsBetween(Window.unboundedPreceding, 0))
    return minutes.select(*keys, "minute", level.alias("level"), (level - F.col("change")).alias("before"), F.lead("minute").over(day).alias("next"))


def _event(minute: str, change: int):
    return F.struct(F.col(minute).alias("minute"), F.lit(change).alias("change"))


def peak_presence(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """The most employees at work in the same minute, per branch and day.

    ``peak_start`` is the first such minute of the day and ``peak_minutes`` their number.
    Valid timesheets with both punches count, from the check-in minute up to but not
    including the check-out minute. Overlapping timesheets of an employee are first joined
    into the union of their intervals, so everyone counts once.
    """
    shifts = valid_timesheets(employees, timesheets.select("employee_id", "date", "checkin", "checkout"))
    shifts = shifts.select("branch_id", "employee_id", "date", punch_minute("checkin").alias("begin"), punch_minute("checkout").alias("end"))
    shifts = shifts.where(F.col("branch_id").isNotNull() & (F.col("begin") < F.col("end")))
    own = shifts.select("branch_id", "employee_id", "date", F.inline(F.array(_event("begin", 1), _event("end", -1))))
    covered = _running(own, ["branch_id", "employee_id", "date"])
    came, left = (F.col("before") == 0) & (F.col("level") > 0), (F.col("before") > 0) & (F.col("level") == 0)
    people = covered.where(came | left).select("branch_id", "date", "minute", F.when(came, 1).otherwise(-1).alias("change"))

    stretches = _running(people, ["branch_id", "date"]).where(F.col("next").isNotNull())
    levels = stretches.groupBy("branch_id", "date", "level").agg(F.min("minute").alias("start"), F.sum(F.col("next") - F.col("minute")).alias("minutes"))
    peak = levels.groupBy("branch_id", "date").agg(F.max(F.struct("level", "start", "minutes")).alias("peak"))
    return peak.select(
        "branch_id", "date", F.col("peak.level").alias("peak_employees"),
        F.col("peak.start").cast("int").alias("peak_start"), F.col("peak.minutes").cast("int").alias("peak_minutes"),
    )
