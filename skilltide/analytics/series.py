"""Weekly time series analysis: shares, streaks, spikes and growth.

Each analysis takes the output of :func:`skilltide.operators.trends.build_demand_calendar`, which has
one row per skill and week. Each skill's window partition is therefore bounded by the number of weeks.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skilltide.functions.dates import weeks_between


def skill_week_window() -> WindowSpec:
    """Return a window partitioned by skill and ordered by week, ascending."""
    return Window.partitionBy("skill").orderBy("ingest_week")


def with_age_in_weeks(calendar: DataFrame) -> DataFrame:
    """Add an ``age`` column with the number of weeks from each row to the calendar's latest week."""
    last_week = F.max("ingest_week").over(Window.partitionBy("skill"))
    return calendar.withColumn("age", weeks_between("ingest_week", last_week))


def compute_skill_shares(calendar: DataFrame) -> DataFrame:
    """Compute each skill's weekly and rolling four-week share of all postings, to normalize for feed volume."""
    rolling_window = skill_week_window().rowsBetween(-3, 0)
    return calendar.withColumns(
        {
            "share": F.try_divide("job_count", "n_postings"),
            "share_4w": F.try_divide(
                F.sum("job_count").over(rolling_window),
                F.sum("n_postings").over(rolling_window),
            ),
        }
    )


def find_significant_changes(
    calendar: DataFrame, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Find statistically significant week-over-week changes in skill share, using a two-proportion z-test.

    The largest raw deltas mostly reflect feed volume. ``expected_count`` is the count implied by
    the previous week's share. Testing every skill at a fixed significance level would produce false
    positives, so each week's two-sided p-values are adjusted with the Benjamini-Hochberg procedure.
    """
    count = F.col("job_count")
    total = F.col("n_postings")
    prev_count = F.col("prev_week_count")
    prev_total = F.col("total_before")
    lagged = calendar.withColumns(
        {
            "prev_week_count": F.lag(count).over(skill_week_window()),
            "total_before": F.lag(total).over(skill_week_window()),
        }
    ).filter((total > 0) & (prev_total > 0))

    pooled_share = (count + prev_count) / (total + prev_total)
    standard_error = F.sqrt(
        pooled_share * (1 - pooled_share) * (1 / total + 1 / prev_total)
    )
    scored = lagged.select(
        "ingest_week",
        "skill",
        count,
        prev_count,
        (prev_count / prev_total * total).alias("expected_count"),
        F.try_divide(count / total - prev_count / prev_total, standard_error).alias(
            "z_score"
        ),
    )
    tested = scored.filter(F.col("z_score").isNotNull()).withColumn(
        "p_value", _two_sided_p_value(F.col("z_score"))
    )
    week_window = Window.partitionBy("ingest_week")
    scaled_p_value = F.col("p_value") / F.cume_dist().over(
        week_window.orderBy("p_value")
    )
    adjusted_p_value = F.min("scaled").over(week_window.orderBy(F.desc("p_value")))
    changes = (
        tested.withColumn("scaled", scaled_p_value)
        .withColumn("adjusted_p_value", adjusted_p_value)
        .drop("scaled")
    )
    return changes.filter(F.col("adjusted_p_value") <= false_discovery_rate)


def _two_sided_p_value(z_score: Column) -> Column:
    """Approximate the two-sided normal p-value with Laplace's continued fraction, to nine digits for p < 0.05.

    Convergence is too slow near 0, so the absolute z-score is clamped to a minimum of 0.5.
    """
    z = F.greatest(F.abs(z_score), F.lit(0.5))
    fraction = F.aggregate(
        F.sequence(F.lit(40), F.lit(1)), z, lambda acc, k: z + k / acc
    )
    return math.sqrt(2 / math.pi) * F.exp(-z * z / 2) / fraction


def find_streaks(calendar: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Find runs of at least ``min_weeks`` consecutive weekly increases or decreases in a skill's count."""
    window = skill_week_window()
    change = F.col("change")
    direction = F.col("direction")
    deltas = calendar.withColumn(
        "change", F.col("job_count") - F.lag("job_count").over(window)
    )
    with_direction = deltas.withColumn(
        "direction", F.when(change > 0, "up").when(change < 0, "down")
    )
    with_boundaries = with_direction.withColumn(
        "turned", ~direction.eqNullSafe(F.lag(direction).over(window))
    )
    runs = with_boundaries.withColumn("run", F.count_if("turned").over(window)).filter(
        direction.isNotNull()
    )
    summary = runs.groupBy("skill", "run", "direction").agg(
        F.min("ingest_week").alias("first_week"),
        F.max("ingest_week").alias("last_week"),
        F.count("*").cast("int").alias("n_weeks"),
        F.sum(change).alias("total_change"),
    )
    return summary.filter(F.col("n_weeks") >= min_weeks).select(
        "skill", "first_week", "last_week", "direction", "n_weeks", "total_change"
    )


def detect_spikes(
    calendar: DataFrame, lookback: int = 8, threshold: float = 3
) -> DataFrame:
    """Find counts at least ``threshold`` standard deviations from the mean of the previous ``lookback`` weeks.

    The standard deviation has a floor of 1, so a single posting cannot trigger a spike in a flat
    series. The comparison uses integer arithmetic, so a week exactly on the threshold is reported.
    """
    lookback_window = skill_week_window().rowsBetween(-lookback, -1)
    count = F.col("job_count").cast("decimal(14,0)")
    history = calendar.withColumns(
        {
            "n_weeks": F.count("*").over(lookback_window),
            "total": F.sum(count).over(lookback_window).cast("decimal(16,0)"),
            "squares": F.sum(count * count).over(lookback_window).cast("decimal(32,0)"),
        }
    ).filter(F.col("n_weeks") == lookback)

    # With n weeks, the deviation from the mean is scaled by n and the variance by n(n - 1).
    total = F.col("total")
    scale = lookback * (lookback - 1)
    deviation = count * lookback - total
    variance = F.greatest(F.col("squares") * lookback - total * total, F.lit(scale))
    cutoff = Fraction(str(threshold)) ** 2 * Fraction(lookback, lookback - 1)
    z_score = (
        deviation.cast("double") / lookback / F.sqrt(variance.cast("double") / scale)
    )
    return history.filter(
        deviation * deviation * cutoff.denominator >= variance * cutoff.numerator
    ).select(
        "ingest_week",
        "skill",
        "job_count",
        (total.cast("double") / lookback).alias("baseline"),
        z_score.alias("z_score"),
    )


def rank_skills_by_growth(calendar: DataFrame, n_weeks: int = 12) -> DataFrame:
    """Rank the skills seen in the last ``n_weeks`` weeks by the least-squares slope of their counts."""
    # Offset from the midpoint of the period, doubled to keep the sum in integer arithmetic.
    centered_week = n_weeks - 1 - 2 * F.col("age")
    slope = F.sum(centered_week * F.col("job_count")) / (n_weeks * (n_weeks**2 - 1) / 6)
    fitted = (
        with_age_in_weeks(calendar)
        .filter(F.col("age") < n_weeks)
        .groupBy("skill")
        .agg(F.sum("job_count").alias("total"), F.round(slope, 6).alias("slope"))
    )
    # An unpartitioned window is safe here: there is one row per vocabulary term, regardless of posting volume.
    rank = F.row_number().over(Window.orderBy(F.desc("slope"), "skill"))
    return fitted.filter(F.col("total") > 0).withColumn("rank", rank)
