"""Forecast weekly order lines per product using exponential smoothing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when

from ordermill.functions.times import SECONDS_PER_DAY, whole_periods_between
from ordermill.storage.scratch import materialize

# Candidate weekly decay factors, ranging from a nearly unweighted mean to a strong recency bias.
# The first is the default when there is too little history to backtest.
_DECAY_FACTORS = (0.85, 0.98, 0.95, 0.9, 0.8, 0.7, 0.5, 0.25)
_NUM_BACKTESTS = 4


def forecast_demand(
    orders_df: DataFrame, lines_df: DataFrame, cutoff: datetime, horizon: int = 4
) -> DataFrame:
    """Return forecast and actual weekly line counts for each product sold before the cutoff.

    The forecast covers ``horizon`` weeks, with week 1 starting at the cutoff. The decay factor is
    selected by rolling-origin backtesting across all products, since most have too few sales to
    tune individually.
    """
    week = whole_periods_between(lit(cutoff), "processed_at", 7 * SECONDS_PER_DAY) + 1
    weekly_df = materialize(
        lines_df.where("product_id IS NOT NULL")
        .groupBy("order_id", "product_id")
        .count()
        .join(orders_df.where("processed_at IS NOT NULL"), "order_id")
        .groupBy("product_id", week.alias("week"))
        .agg(F.sum("count").alias("lines"))
    )
    history_df = weekly_df.where("week <= 0")
    first_week = history_df.agg(F.min("week")).first()[0] or 0
    decay = _select_best_decay(history_df, first_week, horizon)

    lines_by_week = [expr(f"sum(IF(week = {i}, lines, 0))") for i in range(horizon + 1)]
    return (
        weekly_df.groupBy("product_id")
        .agg(
            array(*lines_by_week).alias("lines"),
            _smoothed_level(lit(decay), lit(0), first_week).alias("forecast_lines"),
        )
        .where("forecast_lines IS NOT NULL")
        .selectExpr("*", f"explode(sequence(1, {horizon})) AS week_no")
        .selectExpr(
            "product_id",
            "week_no",
            "lines[week_no] AS actual_lines",
            "lines[0] AS last_week_lines",
            "forecast_lines",
        )
    )


def evaluate_forecast(forecast_df: DataFrame) -> dict[str, float]:
    """Return the sum of squared errors for the forecast and for a naive last-week baseline."""
    return (
        forecast_df.selectExpr(
            "sum(pow(forecast_lines - actual_lines, 2)) AS squared_error",
            "sum(pow(last_week_lines - actual_lines, 2)) AS last_week_squared_error",
        )
        .first()
        .asDict()
    )


def _smoothed_level(decay: Column, origin: Column, first_week: int) -> Column:
    """Aggregate the exponentially weighted mean up to ``origin``, treating missing weeks as 0."""
    age = origin - col("week")
    total_weight = (1 - F.pow(decay, origin - first_week + 1)) / (1 - decay)
    return F.sum(when(age >= 0, col("lines") * F.pow(decay, age))) / total_weight


def _select_best_decay(history_df: DataFrame, first_week: int, horizon: int) -> float:
    origins = [
        -horizon * i for i in range(1, _NUM_BACKTESTS + 1) if -horizon * i > first_week
    ]
    if not origins:
        return _DECAY_FACTORS[0]
    actual = expr(
        f"IF(week - origin BETWEEN 1 AND {horizon}, CAST(lines AS double), 0)"
    )
    level = coalesce(_smoothed_level(col("decay"), col("origin"), first_week), lit(0.0))
    # Expand the sum of (actual - level)^2 so that weeks with no row also contribute to the error.
    squared_error = (
        F.sum(actual * actual) - 2 * level * F.sum(actual) + horizon * level * level
    )
    return (
        history_df.withColumn("origin", explode(lit(origins)))
        .withColumn("decay", explode(lit(list(_DECAY_FACTORS))))
        .groupBy("product_id", "origin", "decay")
        .agg(squared_error.alias("error"))
        .groupBy("decay")
        .agg(F.sum("error").alias("error"))
        .orderBy("error", "decay")
        .first()
        .decay
    )
