"""Forecast weekly posting counts per skill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.analytics.series import with_age_in_weeks

# Exponential decay factor: each week's weight relative to the following week.
DISCOUNT = 0.7

# Fraction of the trend carried into each successive forecast week.
DAMPING = 0.7

# Regularizes the trend of a short or noisy series, in units of squared weeks.
_TREND_PENALTY = 20.0


def forecast_demand(weekly_counts: DataFrame, horizon: int = 4) -> DataFrame:
    """Forecast the next ``horizon`` weeks and backtest on the last ``horizon`` weeks for each observed skill.

    The model is a discounted least-squares line with a damped trend. It needs only weighted sums,
    so both fits are computed in one aggregation. The backtest fit excludes the weeks it predicts.
    """
    age, count = F.col("age"), F.col("job_count")
    fits = (
        with_age_in_weeks(weekly_counts)
        .groupBy("skill")
        .agg(
            F.max("ingest_week").alias("last_week"),
            F.sum(count).alias("total"),
            F.map_from_entries(
                F.collect_list(F.when(age < horizon, F.struct(age, count)))
            ).alias("actual_by_age"),
            _fit_linear_trend(age - horizon, count).alias("backtest"),
            _fit_linear_trend(age, count).alias("future"),
        )
        .filter(F.col("total") > 0)
    )
    offset = F.col("offset")
    is_backtest = offset <= 0
    coefficients = F.when(is_backtest, F.col("backtest")).otherwise(F.col("future"))
    weeks_ahead = F.when(is_backtest, offset + horizon).otherwise(offset)
    forecast = coefficients.level + coefficients.trend * DAMPING * (
        1 - F.pow(F.lit(DAMPING), weeks_ahead)
    ) / (1 - DAMPING)
    return fits.withColumn(
        "offset", F.explode(F.sequence(F.lit(1 - horizon), F.lit(horizon)))
    ).select(
        "skill",
        F.date_add("last_week", 7 * offset).alias("ingest_week"),
        F.when(is_backtest, "backtest").otherwise("future").alias("kind"),
        F.when(
            is_backtest, F.coalesce(F.col("actual_by_age")[-offset], F.lit(0))
        ).alias("actual"),
        F.round(F.greatest(forecast, F.lit(0.0)), 6).alias("forecast"),
    )


def _fit_linear_trend(age: Column, count: Column) -> Column:
    """Estimate the ``level`` at age 0 and the weekly ``trend`` from weeks with a non-negative ``age``."""
    weight = F.when(age >= 0, F.pow(F.lit(DISCOUNT), age))
    total_weight = F.sum(weight)
    mean_age = F.sum(weight * age) / total_weight
    mean_count = F.sum(weight * count) / total_weight
    covariance = F.sum(weight * age * count) - total_weight * mean_age * mean_count
    variance = F.sum(weight * age * age) - total_weight * mean_age * mean_age
    trend = -covariance / (variance + _TREND_PENALTY)
    return F.struct(
        (mean_count + trend * mean_age).alias("level"), trend.alias("trend")
    )
