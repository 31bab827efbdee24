"""Queries on the posting lifecycle: arrivals, updates, removals and reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skilltide.analytics import listings, reposts
from skilltide.jobs.archives import write_history
from skilltide.plans import views
from skilltide.sources.inputs import Inputs
from skilltide.sources.lake import Lake


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each posting with its validity period and changed fields (SCD Type 2)."""
    return write_history(
        Lake.scratch(spark), Inputs(spark, data_dir).read("raw_postings")
    )


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week listing churn: added, retained, relisted and removed."""
    return listings.compute_listing_churn(Inputs(spark, data_dir).read("raw_postings"))


def listing_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing duration by skill, as a proxy for how hard positions are to fill."""
    inputs = Inputs(spark, data_dir)
    return listings.compute_listing_durations(
        inputs.read("raw_postings"), inputs.skills
    )


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's survival curve: the share of postings still listed after N days, including open postings."""
    inputs = Inputs(spark, data_dir)
    return listings.compute_survival_curves(inputs.read("raw_postings"), inputs.skills)


def demand_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final skill counts for the last eight weeks, accounting for late-arriving postings."""
    inputs = Inputs(spark, data_dir)
    return listings.nowcast_skill_counts(inputs.read("raw_postings"), inputs.skills)


def arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delays and count the postings that miss their week's Monday report."""
    return listings.compute_arrival_delays(Inputs(spark, data_dir).read("raw_postings"))


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts as of each Monday report with counts restated for late-arriving and edited postings."""
    inputs = Inputs(spark, data_dir)
    return listings.compute_restatements(inputs.read("raw_postings"), inputs.skills)


def repost_adjusted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly skill counts with and without openings that a company reposted under a new id."""
    return reposts.compute_repost_adjusted_counts(views.tagged(Inputs(spark, data_dir)))


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reposts of the same opening, even when its text or title changes over time."""
    return reposts.find_repost_chains(views.latest_postings(Inputs(spark, data_dir)))
