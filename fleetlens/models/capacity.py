"""Least-squares models for server capacity planning, each fitted from a few aggregates per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numbers import snap_to_zero
from fleetlens.functions.text import fold
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.period import Period
from fleetlens.plans.lookups import build_policy_lookup
from fleetlens.sources.snapshot import Source, open_snapshot
from fleetlens.storage.scratch import materialize


def task_duration_model(spark: SparkSession, source: Source) -> DataFrame:
    """Fit each scheduled task's fixed cost and cost per row by linear regression.

    Both are null if the task has fewer than three runs or a constant output size. RMSE is computed in a second pass,
    because deriving it from the aggregates would give only floating-point noise for a good fit.
    """
    runs_df = (
        open_snapshot(spark, source)
        .table("task_executions")
        .dropna(subset=["task_name", "output_size", "duration_ms"])
        .select(fold("task_name").alias("task"), "output_size", "duration_ms")
    )
    can_fit = "count(*) >= 3 AND min(output_size) < max(output_size)"
    coefficients_df = runs_df.groupBy("task").agg(
        F.expr(
            f"if({can_fit}, regr_intercept(duration_ms, output_size), NULL) AS fixed_ms"
        ),
        F.expr(
            f"if({can_fit}, regr_slope(duration_ms, output_size), NULL) AS ms_per_row"
        ),
    )
    return (
        join_lookups(runs_df, Lookup(materialize(coefficients_df), "task"))
        .groupBy("task")
        .agg(
            F.expr("count(*) AS run_count"),
            F.expr("max(fixed_ms) AS fixed_ms"),
            F.expr("max(ms_per_row) AS ms_per_row"),
            F.expr(
                "sqrt(avg(pow(duration_ms - fixed_ms - ms_per_row * output_size, 2))) AS rmse_ms"
            ),
        )
        .withColumns(
            {
                name: snap_to_zero(name, 1e-6)
                for name in ("fixed_ms", "ms_per_row", "rmse_ms")
            }
        )
    )


def event_volume_forecast(
    spark: SparkSession, source: Source, *, weeks: int = 6, horizon_days: int = 14
) -> DataFrame:
    """Forecast each policy's daily event count from a level per weekday and a shared linear trend.

    Over whole weeks the fit has a closed form: a weekday's level is its mean, centered on the middle of the history,
    and the trend comes from the slope of the weekly totals. Days without events therefore need no zero-filled rows.
    """
    if weeks < 2 or horizon_days < 1:
        raise ValueError(
            "a forecast needs two weeks of history and a horizon of at least a day"
        )
    snapshot = open_snapshot(spark, source)
    history = Period.whole_days(snapshot.as_of, 7 * weeks)
    first_day = F.lit(history.start.date())
    middle_week = (weeks - 1) / 2
    week_sum_of_squares = sum((week - middle_week) ** 2 for week in range(weeks))
    weeks_from_middle = F.expr("day_no div 7") - middle_week

    daily_counts_df = (
        snapshot.received(history)
        .groupBy(
            "host_id", F.datediff(F.to_date("date_created"), first_day).alias("day_no")
        )
        .count()
    )
    coefficients_df = (
        daily_counts_df.join(build_policy_lookup(snapshot).frame, "host_id", "left")
        .groupBy("policy")
        .agg(
            F.array(
                *(
                    F.expr(f"sum(if(day_no % 7 = {day}, count, 0)) / {weeks}")
                    for day in range(7)
                )
            ).alias("levels"),
            (
                F.sum(F.col("count") * weeks_from_middle)
                / (7 * 7 * week_sum_of_squares)
            ).alias("daily_trend"),
        )
    )
    forecast = (
        F.expr("levels[day_no % 7]") + F.col("daily_trend") * 7 * weeks_from_middle
    )
    return coefficients_df.selectExpr(
        "*", f"explode(sequence({7 * weeks}, {7 * weeks + horizon_days - 1})) AS day_no"
    ).select(
        "policy",
        F.date_add(first_day, "day_no").alias("day"),
        snap_to_zero(forecast, 1e-9).alias("forecast_events"),
        snap_to_zero("daily_trend", 1e-9).alias("daily_trend"),
    )
