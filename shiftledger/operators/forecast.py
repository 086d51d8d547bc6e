"""Forecast each branch's cost per hour from the mart's recent history.

A least-squares line through the branch's last ``history`` mart months
(month index against cost per hour) is extended ``horizon`` months past the
branch's last month. The fit needs only five sums per branch, so it is one
aggregation; the window that picks the recent months holds one branch's
months, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forecast_branch_cost(mart: DataFrame, horizon: int = 3, history: int = 12) -> DataFrame:
    """Columns: branch_id, year, month, horizon, forecast_cost_per_hour, history_months."""
    x = (F.col("year") * 12 + F.col("month") - 1).cast("double")
    recent = mart.select("branch_id", x.alias("x"), F.col("cost_per_hour").alias("y")).withColumn(
        "_r", F.row_number().over(Window.partitionBy("branch_id").orderBy(F.desc("x")))
    ).where(F.col("_r") <= history)
    s = recent.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max("x").alias("last_x"),
    )
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fit = s.select(
        "branch_id", "n", "last_x", slope.alias("b"), ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("a")
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    fx = F.col("last_x") + F.col("horizon")
    return steps.select(
        "branch_id",
        F.floor(fx / 12).cast("int").alias("year"),
        (F.pmod(fx.cast("bigint"), F.lit(12)) + 1).cast("int").alias("month"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.col("a") + F.col("b") * fx, F.lit(0.0)).alias("forecast_cost_per_hour"),
        F.col("n").alias("history_months"),
    )
