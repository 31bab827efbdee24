"""Queries on each skill's weekly time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skilltide.analytics import demand, series
from skilltide.operators import trends
from skilltide.operators.tagging import dated, with_labels, with_week
from skilltide.plans import views
from skilltide.sources.inputs import Inputs
from skilltide.vocabulary import ATTRIBUTES


def calendar_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each skill with the previous calendar week, zero-filling gaps so a skill that disappears trends down."""
    inputs = Inputs(spark, data_dir)
    return trends.calendar_trends(
        trends.compute_weekly_counts(dated(views.tagged(inputs))), inputs.skills
    )


def segment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week skill trends for each combination of seniority and work mode."""
    return trends.compute_skill_trends(
        dated(views.enriched_postings(Inputs(spark, data_dir))), ATTRIBUTES
    )


def skill_share_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's share of all postings, weekly and over a four-week window."""
    return series.compute_skill_shares(views.skill_calendar(Inputs(spark, data_dir)))


def significant_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statistically significant weekly changes in skill demand, controlling for feed volume."""
    return series.find_significant_changes(
        views.skill_calendar(Inputs(spark, data_dir))
    )


def skill_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive weekly increases or decreases for each skill."""
    return series.find_streaks(views.skill_calendar(Inputs(spark, data_dir)))


def skill_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weeks in which a skill is at least three standard deviations from its prior eight-week baseline."""
    return series.detect_spikes(views.skill_calendar(Inputs(spark, data_dir)))


def skill_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills by their linear trend over the last twelve weeks."""
    return series.rank_skills_by_growth(views.skill_calendar(Inputs(spark, data_dir)))


def weekly_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of postings by seniority and by work mode, in one wide row per week."""
    inputs = Inputs(spark, data_dir)
    return demand.compute_label_distribution(
        with_week(with_labels(views.latest_postings(inputs), inputs.rules))
    )
