"""Gold-layer weekly counts and week-over-week comparisons.

Counts use map-side aggregation, so a popular skill does not become a hot key. Downstream steps process
at most one row per week and skill, regardless of the number of postings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.dates import week_start_sequence, week_of
from skilltide.functions.text import string_array
from skilltide.operators.tagging import dated, explode_skills, explode_skills_and_total

GOLD_KEY = ("ingest_week", "skill")
GOLD_VALUE_COLUMNS = ("job_count", "prev_week_count", "delta", "status")


def compute_weekly_counts(
    tagged: DataFrame, segment_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``job_count`` per observed week, segment and skill. Undated postings are grouped under a null week."""
    return (
        explode_skills(tagged)
        .groupBy("ingest_week", *segment_cols, "skill")
        .agg(F.count("*").alias("job_count"))
    )


def compare_with_previous(
    counts: DataFrame, series_cols: Sequence[str] = ("skill",)
) -> DataFrame:
    """Add ``prev_week_count``, ``delta`` and ``status`` relative to the previous row of each series.

    The previous row may be many weeks earlier, and the null week sorts first. Apply
    :func:`fill_calendar` beforehand to compare with the previous calendar week instead.
    """
    week_window = Window.partitionBy(*series_cols).orderBy(
        F.col("ingest_week").asc_nulls_first()
    )
    prev_count = F.col("prev_week_count")
    delta = F.col("job_count") - F.coalesce(prev_count, F.lit(0))
    status = (
        F.when(prev_count.isNull(), "new")
        .when(delta > 0, "up")
        .when(delta < 0, "down")
        .otherwise("flat")
    )
    lagged = counts.withColumn("prev_week_count", F.lag("job_count").over(week_window))
    return lagged.withColumns({"delta": delta, "status": status})


def compute_skill_trends(
    tagged: DataFrame, segment_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute gold rows from ``tagged`` postings, optionally for each combination of ``segment_cols``."""
    return compare_with_previous(
        compute_weekly_counts(tagged, segment_cols), [*segment_cols, "skill"]
    )


def max_week(df: DataFrame) -> Column:
    """Return the latest week in ``df``, or null if there is none, as a scalar subquery."""
    return df.agg(F.max("ingest_week")).scalar()


def filter_latest_week(
    gold: DataFrame, as_of: dt.date | Column | None = None
) -> DataFrame:
    """Return the latest week's rows. If ``as_of`` is given, only consider weeks that ended before that date."""
    eligible = dated(gold)
    if as_of is not None:
        eligible = eligible.filter(F.col("ingest_week") < week_of(F.lit(as_of)))
    # A week has one row per skill, so collecting it into an array is safe and gold is scanned only once.
    weeks = eligible.groupBy("ingest_week").agg(
        F.collect_list(F.struct(*gold.columns)).alias("rows")
    )
    return weeks.orderBy(F.desc("ingest_week")).limit(1).select(F.inline("rows"))


def fill_calendar(counts: DataFrame, skills: Iterable[str]) -> DataFrame:
    """Return one row per skill and Monday from the first to the last week of ``counts``, filling gaps with 0.

    A row of ``counts`` with a null skill holds the weekly total, which is returned as ``n_postings``.
    """
    skill, count = F.col("skill"), F.col("job_count")
    weeks = (
        dated(counts)
        .groupBy("ingest_week")
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(skill.isNotNull(), F.struct(skill, count)))
            ).alias("counts"),
            F.max(F.when(skill.isNull(), count)).alias("n_postings"),
        )
    )
    observed = weeks.withColumn("skill", F.explode(string_array(skills))).select(
        F.col("ingest_week").alias("observed_week"),
        "skill",
        F.col("counts")[skill].alias("job_count"),
        "n_postings",
    )
    next_week = F.lead("observed_week").over(
        Window.partitionBy("skill").orderBy("observed_week")
    )
    spans = observed.withColumn(
        "until", F.coalesce(F.date_sub(next_week, 7), "observed_week")
    )
    filled = spans.withColumn(
        "ingest_week", F.explode(week_start_sequence("observed_week", "until"))
    )

    def zero_fill(name: str) -> Column:
        return F.coalesce(
            F.when(F.col("ingest_week") == F.col("observed_week"), F.col(name)),
            F.lit(0),
        ).alias(name)

    return filled.select(
        "ingest_week", "skill", zero_fill("job_count"), zero_fill("n_postings")
    )


def build_demand_calendar(tagged: DataFrame, skills: Iterable[str]) -> DataFrame:
    """Return ``job_count`` and ``n_postings`` for every skill and week from the first posting to the last."""
    mentions = explode_skills_and_total(dated(tagged))
    return fill_calendar(
        mentions.groupBy(*GOLD_KEY).agg(F.count("*").alias("job_count")), skills
    )


def calendar_trends(counts: DataFrame, skills: Iterable[str]) -> DataFrame:
    """Compute gold rows relative to the previous calendar week, so a skill that drops to zero is marked as down."""
    running_total = F.sum("job_count").over(
        Window.partitionBy("skill").orderBy("ingest_week")
    )
    filled = fill_calendar(counts, skills).withColumn("seen", running_total)
    return compare_with_previous(
        filled.filter(F.col("seen") > 0).select(*GOLD_KEY, "job_count")
    )


def adjust_counts(counts: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Incrementally update weekly counts with the ``added`` and ``removed`` tagged postings."""
    postings = added.select(
        "ingest_week", "skills", F.lit(1).alias("job_count")
    ).unionByName(removed.select("ingest_week", "skills", F.lit(-1).alias("job_count")))
    columns = (*GOLD_KEY, "job_count")
    signed_counts = counts.select(*columns).unionByName(
        explode_skills(postings).select(*columns)
    )
    return (
        signed_counts.groupBy(*GOLD_KEY)
        .agg(F.sum("job_count").alias("job_count"))
        .filter(F.col("job_count") > 0)
    )


def compute_gold_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the changed rows, with their new values and a ``change`` type of insert, update or delete."""
    values = F.struct(*GOLD_VALUE_COLUMNS)
    combined = before.select(*GOLD_KEY, values.alias("old")).unionByName(
        after.select(*GOLD_KEY, values.alias("new")), allowMissingColumns=True
    )
    paired = combined.groupBy(*GOLD_KEY).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return paired.filter(~old.eqNullSafe(new)).select(
        *GOLD_KEY, "new.*", change_type.alias("change")
    )


def apply_gold_changes(gold: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from :func:`compute_gold_changes` to ``gold``. This is idempotent."""
    join_condition = [
        F.col(f"gold.{name}").eqNullSafe(F.col(f"changes.{name}")) for name in GOLD_KEY
    ]
    unchanged = gold.alias("gold").join(
        changes.alias("changes"), join_condition, "left_anti"
    )
    return unchanged.unionByName(
        changes.filter(F.col("change") != "delete").drop("change")
    )
