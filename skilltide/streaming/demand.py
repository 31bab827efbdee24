"""Distinct posting counts per skill over sliding windows.

Stateful streaming deduplication would need one state row per posting, skill and window, or about
twenty per posting. Instead, the ``weekly_listings`` table stores one row per posting and fetch week,
and the counts are updated incrementally for only the postings in each micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.dates import week_start_sequence, utc_week
from skilltide.operators.dedupe import drop_null_ids
from skilltide.operators.tagging import explode_skills, with_skills
from skilltide.scratch import save_and_reload
from skilltide.sources.lake import Lake
from skilltide.sources.table import Table
from skilltide.streaming.runner import process_available_batches


def update_sliding_demand(
    lake: Lake, stream: DataFrame, skills: Sequence[str], n_weeks: int = 4
) -> Table:
    """Update ``n_listed`` per skill and ``n_weeks`` window from all landed records. A window starts every Monday."""
    listings = lake.table("weekly_listings", key=["id"])
    demand = lake.table(f"sliding_demand_{n_weeks}w")

    def process_batch(batch: DataFrame) -> None:
        weekly_skills = _collect_weekly_skills(
            with_skills(drop_null_ids(batch), skills).withColumn(
                "week", utc_week("fetched_at")
            )
        )
        if listings.exists():
            weekly_skills = save_and_reload(weekly_skills)
            weekly_skills = _collect_weekly_skills(
                weekly_skills.union(listings.lookup(weekly_skills))
            )
        listings.upsert(weekly_skills)

        changes = listings.unseen_by(demand)
        if changes is None:
            counts = _count_per_window(listings.read(), n_weeks)
        else:
            retractions = _count_per_window(changes.removed, n_weeks).withColumn(
                "n_listed", -F.col("n_listed")
            )
            signed_counts = (
                demand.read()
                .union(_count_per_window(changes.added, n_weeks))
                .union(retractions)
            )
            counts = signed_counts.groupBy("window_start", "skill").agg(
                F.sum("n_listed").alias("n_listed")
            )
        demand.overwrite(counts, basis=listings.latest().version)

    process_available_batches(stream, lake, f"sliding_demand_{n_weeks}w", process_batch)
    return demand


def _collect_weekly_skills(tagged: DataFrame) -> DataFrame:
    """Collect the distinct skills per posting and week. Text is matched map-side and never shuffled."""
    return (
        explode_skills(tagged)
        .groupBy("id", "week")
        .agg(F.sort_array(F.collect_set("skill")).alias("skills"))
    )


def _count_per_window(listings: DataFrame, n_weeks: int) -> DataFrame:
    """Count postings per window and skill. Each week skips windows covered by the id and skill's previous week."""
    week = F.col("week")
    previous_week = F.lag(week).over(Window.partitionBy("id", "skill").orderBy(week))
    first_start = F.greatest(
        F.date_sub(week, 7 * (n_weeks - 1)), F.date_add(previous_week, 7)
    )
    spans = (
        explode_skills(listings)
        .withColumn("first_start", first_start)
        .groupBy("skill", "first_start", week)
        .count()
    )
    windows = spans.withColumn(
        "window_start", F.explode(week_start_sequence("first_start", week))
    )
    return windows.groupBy("window_start", "skill").agg(
        F.sum("count").alias("n_listed")
    )
