"""Estimate worked minutes for timesheets with one missing punch.

The flat 8 hours a missing punch counts in the mart ignores how long each
person usually works, and when. The present punch carries most of the
signal: a late check-in is usually a night shift, which counts 0 minutes
because punches do not wrap past midnight. The model predicts, for a
timesheet with only its check-in (or only its check-out):

* the median minutes of the employee's complete timesheets whose check-in
  (or check-out) falls in the same hour of the day, when there are at least
  ``min_rows`` of them;
* else the employee's median over all complete timesheets;
* else 480 minutes.

Medians come from ``percentile_approx``, a mergeable sketch, so an employee
holding a large share of the rows is summarised on every map task before the
shuffle instead of being gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.punches import MISSING_PUNCH_MINUTES, worked_minutes

MEDIAN_ACCURACY = 10000
CHECKIN, CHECKOUT = "checkin", "checkout"


def _hour(c: str) -> F.Column:
    return F.floor(F.col(c) / 3600).cast("int")


def _complete(timesheets: DataFrame) -> DataFrame:
    return timesheets.where(F.col("checkin").isNotNull() & F.col("checkout").isNotNull()).select(
        "timesheet_id",
        "employee_id",
        _hour("checkin").alias("in_hour"),
        _hour("checkout").alias("out_hour"),
        worked_minutes().alias("minutes"),
    )


def fit_medians(training: DataFrame) -> dict[str, DataFrame]:
    """Median training minutes per employee, and per employee and hour of each punch."""
    med = F.percentile_approx("minutes", 0.5, MEDIAN_ACCURACY)
    model = {"employee": training.groupBy("employee_id").agg(med.alias("_emp_median"))}
    for side, hour in ((CHECKIN, "in_hour"), (CHECKOUT, "out_hour")):
        model[side] = training.groupBy("employee_id", F.col(hour).alias("hour")).agg(
            med.alias("_hour_median"), F.count(F.lit(1)).alias("_hour_rows")
        )
    return model


def predict(rows: DataFrame, model: dict[str, DataFrame], present: str, min_rows: int = 5) -> DataFrame:
    """``rows`` (timesheet_id, employee_id, hour of the present punch) with ``imputed_minutes``."""
    j = rows.join(model["employee"], "employee_id", "left").join(model[present], ["employee_id", "hour"], "left")
    guess = F.coalesce(
        F.when(F.col("_hour_rows") >= min_rows, F.col("_hour_median")),
        F.col("_emp_median"),
        F.lit(MISSING_PUNCH_MINUTES),
    )
    return j.select("timesheet_id", F.least(F.greatest(guess, F.lit(0)), F.lit(1440)).cast("int").alias("imputed_minutes"))


def impute_missing_minutes(employees: DataFrame, timesheets: DataFrame, min_rows: int = 5) -> DataFrame:
    """One row per timesheet with exactly one missing punch: ``timesheet_id``, ``imputed_minutes``.

    ``employees`` is accepted so callers can pass the clean pair of tables; the
    model itself uses only the timesheets.
    """
    model = fit_medians(_complete(timesheets))
    only_in = timesheets.where(F.col("checkin").isNotNull() & F.col("checkout").isNull()).select(
        "timesheet_id", "employee_id", _hour("checkin").alias("hour")
    )
    only_out = timesheets.where(F.col("checkin").isNull() & F.col("checkout").isNotNull()).select(
        "timesheet_id", "employee_id", _hour("checkout").alias("hour")
    )
    return predict(only_in, model, CHECKIN, min_rows).unionByName(predict(only_out, model, CHECKOUT, min_rows))


def holdout_errors(timesheets: DataFrame, min_rows: int = 5, folds: int = 10) -> DataFrame:
    """Mean absolute errors on held-out complete timesheets.

    Rows with ``timesheet_id % folds == 0`` are held out and the model is fitted
    on the rest. Each held-out row is predicted twice, once knowing only its
    check-in and once knowing only its check-out. One row: ``checkin_known_mae``,
    ``checkout_known_mae`` and ``baseline_mae`` (each employee's median).
    """
    rows = _complete(timesheets)
    held = rows.where(F.pmod(F.col("timesheet_id"), F.lit(folds)) == 0)
    model = fit_medians(rows.where(F.pmod(F.col("timesheet_id"), F.lit(folds)) != 0))
    by_in = predict(held.select("timesheet_id", "employee_id", F.col("in_hour").alias("hour")), model, CHECKIN, min_rows)
    by_out = predict(held.select("timesheet_id", "employee_id", F.col("out_hour").alias("hour")), model, CHECKOUT, min_rows)
    base = held.join(model["employee"], "employee_id", "left").select(
        "timesheet_id", F.coalesce(F.col("_emp_median"), F.lit(MISSING_PUNCH_MINUTES)).alias("_base")
    )
    scored = (
        held.select("timesheet_id", "minutes")
        .join(by_in.withColumnRenamed("imputed_minutes", "_in"), "timesheet_id")
        .join(by_out.withColumnRenamed("imputed_minutes", "_out"), "timesheet_id")
        .join(base, "timesheet_id")
    )
    return scored.agg(
        F.avg(F.abs(F.col("_in") - F.col("minutes"))).alias("checkin_known_mae"),
        F.avg(F.abs(F.col("_out") - F.col("minutes"))).alias("checkout_known_mae"),
        F.avg(F.abs(F.col("_base") - F.col("minutes"))).alias("baseline_mae"),
    )
