"""Posting lifecycle reports across fetches: churn, listing duration and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.dates import (
    first_reported_week,
    parse_posting_date,
    utc_day,
    utc_week,
    week_of,
)
from skilltide.operators.calendar import fill_missing_weeks
from skilltide.operators.dedupe import (
    get_version_columns,
    deduplicate_with_stats,
    drop_null_ids,
)
from skilltide.operators.ranking import get_latest_per_key
from skilltide.operators.tagging import (
    dated,
    explode_skills,
    explode_skills_and_total,
    with_skills,
    with_week,
)
from skilltide.scratch import checkpoint


def compute_listing_churn(landed: DataFrame) -> DataFrame:
    """Count the posting ids that are listed, new, retained, returning and dropped in each fetch week."""
    week = F.col("fetch_week")
    previous_week = F.col("previous")
    weekly_ids = (
        drop_null_ids(landed)
        .select("id", utc_week("fetched_at").alias("fetch_week"))
        .distinct()
    )
    with_previous = weekly_ids.withColumn(
        "previous", F.lag(week).over(Window.partitionBy("id").orderBy(week))
    )
    weekly_counts = checkpoint(
        with_previous.groupBy(week).agg(
            F.count("*").alias("n_listed"),
            F.count_if(previous_week.isNull()).alias("n_new"),
            F.count_if(F.datediff(week, previous_week) == 7).alias("n_kept"),
            F.count_if(F.datediff(week, previous_week) > 7).alias("n_returned"),
        )
    )
    previous_counts = weekly_counts.select(
        F.date_add(week, 7).alias("fetch_week"), F.col("n_listed").alias("n_before")
    )
    return (
        fill_missing_weeks(weekly_counts, "fetch_week")
        .join(previous_counts, "fetch_week", "left")
        .withColumn("n_dropped", F.coalesce("n_before", F.lit(0)) - F.col("n_kept"))
        .drop("n_before")
    )


def compute_listing_durations(
    landed: DataFrame, skills: Sequence[str], closed_after_days: int = 14
) -> DataFrame:
    """Summarize listing duration in days per skill. Only closed postings have a known duration."""
    is_closed = F.col("closed")
    closed_days = F.when(is_closed, F.col("days"))
    return (
        _compute_days_listed(landed, skills, closed_after_days)
        .groupBy("skill")
        .agg(
            F.count_if(~is_closed).alias("n_open"),
            F.count_if(is_closed).alias("n_closed"),
            F.avg(closed_days).alias("mean_days"),
            F.max(closed_days).alias("max_days"),
        )
    )


def compute_survival_curves(
    landed: DataFrame, skills: Sequence[str], closed_after_days: int = 14
) -> DataFrame:
    """Compute a Kaplan-Meier survival curve per skill: the share of postings listed for longer than ``days``.

    Averaging only closed postings excludes the positions that are hardest to fill. Here, open
    postings are included as right-censored at their observed duration.
    """
    n_closed = F.col("n_closed")
    n_at_risk = F.col("n_at_risk")
    histogram = (
        _compute_days_listed(landed, skills, closed_after_days)
        .groupBy("skill", "days")
        .agg(F.count("*").alias("n"), F.count_if("closed").alias("n_closed"))
    )
    skill_window = Window.partitionBy("skill")
    risk_table = histogram.withColumn(
        "n_at_risk", F.sum("n").over(skill_window.orderBy(F.desc("days")))
    ).filter(n_closed > 0)
    survival_probability = F.product(1 - n_closed / n_at_risk).over(
        skill_window.orderBy("days")
    )
    return risk_table.select(
        "skill", "days", n_at_risk, n_closed, survival_probability.alias("still_listed")
    )


def nowcast_skill_counts(
    landed: DataFrame, skills: Sequence[str], settled_after_days: int = 56
) -> DataFrame:
    """Estimate the final skill counts of recent weeks, adjusting for late-arriving postings.

    Weeks that began at least ``settled_after_days`` before the latest landing provide the baseline: the
    share of a week's postings that has typically landed by a given day. This is a recent week's ``completeness``.
    """
    week = F.col("ingest_week")
    age = F.col("age")
    n = F.col("n")
    as_of_date = landed.agg(utc_day(F.max("landed_at"))).scalar()
    landed_at_age = F.datediff(utc_day("first_landed_at"), week)
    postings = dated(with_week(with_skills(deduplicate_with_stats(landed), skills)))
    arrivals = checkpoint(
        explode_skills_and_total(postings)
        .groupBy(
            week, "skill", F.greatest(landed_at_age, F.lit(0)).alias("landed_at_age")
        )
        .agg(F.count("*").alias("n"))
        .withColumn("age", F.datediff(as_of_date, week))
    )

    settled_arrivals = arrivals.filter(
        F.col("skill").isNull() & (age >= settled_after_days)
    )
    ages = F.explode(F.sequence(F.lit(0), F.lit(settled_after_days - 1))).alias("age")
    share_landed = F.sum(F.when(F.col("landed_at_age") <= age, n).otherwise(0)) / F.sum(
        n
    )
    completeness_curve = (
        settled_arrivals.select("landed_at_age", n, ages)
        .groupBy(age)
        .agg(share_landed.alias("completeness"))
    )

    counts = (
        arrivals.filter(F.col("skill").isNotNull())
        .groupBy(week, "skill", age)
        .agg(F.sum(n).alias("job_count"))
    )
    expected_count = F.try_divide("job_count", "completeness").alias("expected_count")
    return counts.join(completeness_curve, "age").select(
        week, "skill", "job_count", "completeness", expected_count
    )


def compute_arrival_delays(landed: DataFrame) -> DataFrame:
    """Summarize days from publication to first landing per week, and count postings that missed the week's report."""
    postings = deduplicate_with_stats(landed).withColumn(
        "day", parse_posting_date("date")
    )
    week = week_of("day")
    # Delays are whole days, so their histogram is small and gives exact percentiles.
    histogram = (
        postings.filter(F.col("day").isNotNull())
        .groupBy(
            week.alias("ingest_week"),
            F.datediff(utc_day("first_landed_at"), "day").alias("days"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if(first_reported_week("first_landed_at") > week).alias("n_missed"),
        )
    )
    week_window = Window.partitionBy("ingest_week")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("n").over(week_window.orderBy("days")),
            "total": F.sum("n").over(week_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("days"))
        )

    return cumulative_counts.groupBy("ingest_week").agg(
        F.sum("n").alias("n_postings"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.max("days").alias("max_days"),
        F.sum("n_missed").alias("n_missed_report"),
    )


def compute_restatements(landed: DataFrame, skills: Sequence[str]) -> DataFrame:
    """Compare the skill counts in each week's Monday report with the final counts after late arrivals and edits.

    Past reports are not replayed. Each record gets a validity interval covering the reports for which it
    was the latest landed version, and counts as reported if its own week falls within that interval.
    """
    version_columns = get_version_columns(landed)
    valid_from = F.col("since")
    valid_to = F.col("until")
    week = F.col("ingest_week")
    records = drop_null_ids(landed).withColumn(
        "since", first_reported_week("landed_at")
    )
    tagged = with_week(
        with_skills(
            get_latest_per_key(records, ["id", "since"], version_columns), skills
        )
    )

    # Only one record per id and report remains, so each window partition is bounded by the number of weeks.
    report_window = Window.partitionBy("id").orderBy(valid_from)
    version = F.struct(*version_columns)
    validity_intervals = (
        tagged.withColumn("newest", F.max(version).over(report_window))
        .filter(version == F.col("newest"))
        .withColumn("until", F.lead(valid_from).over(report_window))
    )
    counts = (
        explode_skills(dated(validity_intervals))
        .groupBy("ingest_week", "skill")
        .agg(
            F.count_if(
                (valid_from <= week) & (valid_to.isNull() | (week < valid_to))
            ).alias("reported_count"),
            F.count_if(valid_to.isNull()).alias("final_count"),
        )
    )
    reported_count = F.col("reported_count")
    final_count = F.col("final_count")
    return counts.filter(reported_count + final_count > 0).withColumn(
        "revision", final_count - reported_count
    )


def _compute_days_listed(
    landed: DataFrame, skills: Sequence[str], closed_after_days: int
) -> DataFrame:
    """Return ``(skill, days, closed)`` per posting and skill.

    A posting is closed if it has not been seen for more than ``closed_after_days`` days.
    """
    last_fetch_day = landed.agg(utc_day(F.max("fetched_at"))).scalar()
    last_seen_day = utc_day("fetched_at")
    postings = with_skills(deduplicate_with_stats(landed), skills).select(
        "skills",
        F.datediff(last_seen_day, utc_day("first_fetched_at")).alias("days"),
        (F.datediff(last_fetch_day, last_seen_day) > closed_after_days).alias("closed"),
    )
    return explode_skills(postings)
