from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skilltide.analytics import series
from skilltide.operators import trends
from skilltide.plans import views
from skilltide.sources.inputs import Inputs
from tests.support import assert_same_rows, day

FIRST = day("2026-08-03")
SECOND = day("2026-08-10")
THIRD = day("2026-08-17")
COUNTS_SCHEMA = "ingest_week date, skill string, job_count bigint"

GOLD = [
    (FIRST, "python", 3, None, 3, "new"),
    (SECOND, "python", 5, 3, 2, "up"),
    (THIRD, "python", 5, 5, 0, "flat"),
    (FIRST, "java", 4, None, 4, "new"),
    (THIRD, "java", 1, 4, -3, "down"),
    (None, "vue", 2, None, 2, "new"),
    (SECOND, "vue", 1, 2, -1, "down"),
    (THIRD, "rust", 2, None, 2, "new"),
]


@pytest.fixture(scope="module")
def counts(spark):
    return spark.createDataFrame([row[:3] for row in GOLD], COUNTS_SCHEMA)


def test_previous_week_comparison_skips_gaps_and_orders_nulls_first(counts):
    assert_same_rows(trends.compare_with_previous(counts), GOLD)


def test_calendar_trends_mark_skill_missing_from_week_as_down(counts):
    expected = [row for row in GOLD if row[1] in ("python", "rust")] + [
        (FIRST, "java", 4, None, 4, "new"),
        (SECOND, "java", 0, 4, -4, "down"),
        (THIRD, "java", 1, 0, 1, "up"),
        (SECOND, "vue", 1, None, 1, "new"),
        (THIRD, "vue", 0, 1, -1, "down"),
    ]
    assert_same_rows(
        trends.calendar_trends(counts, ["python", "java", "vue", "rust", "unseen"]),
        expected,
    )


@pytest.mark.parametrize(
    ("as_of", "week"),
    [
        (None, THIRD),
        (THIRD, SECOND),
        (day("2026-08-23"), SECOND),
        (day("2026-08-24"), THIRD),
    ],
)
def test_latest_week_is_selected_across_all_skills(counts, as_of, week):
    assert_same_rows(
        trends.filter_latest_week(trends.compare_with_previous(counts), as_of),
        [r for r in GOLD if r[0] == week],
    )


def test_latest_week_is_empty_without_eligible_non_null_week(counts):
    assert trends.filter_latest_week(
        counts.filter(F.col("ingest_week").isNull())
    ).isEmpty()
    assert trends.filter_latest_week(counts, as_of=FIRST).isEmpty()


def test_gold_counts_reconcile_with_skill_mentions(spark, awkward_dir):
    tagged_df = views.tagged(Inputs(spark, awkward_dir))
    gold_rows = trends.compute_skill_trends(tagged_df).orderBy("ingest_week").collect()
    assert (
        sum(row.job_count for row in gold_rows)
        == tagged_df.agg(F.sum(F.size("skills"))).first()[0]
    )
    assert set(
        Counter(row.skill for row in gold_rows if row.status == "new").values()
    ) == {1}
    for skill, last_count in {row.skill: row.job_count for row in gold_rows}.items():
        assert sum(row.delta for row in gold_rows if row.skill == skill) == last_count


def _create_weekly_counts(spark, **counts_by_skill):
    rows = [
        (FIRST + dt.timedelta(weeks=n), skill, c)
        for skill, weekly_counts in counts_by_skill.items()
        for n, c in enumerate(weekly_counts)
    ]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def test_detects_spike_at_exact_threshold_for_any_volume(spark):
    large_count = 10**12
    weekly_counts_df = _create_weekly_counts(
        spark,
        on=[5] * 8 + [8],
        below=[5] * 8 + [7],
        huge=[large_count] * 8 + [large_count - 3],
        early=[0] * 7 + [99],
    )
    assert_same_rows(
        series.detect_spikes(weekly_counts_df).select("skill", "z_score"),
        [("on", 3.0), ("huge", -3.0)],
    )


def test_flat_week_ends_streak(spark):
    streaks_df = series.find_streaks(
        _create_weekly_counts(spark, a=[1, 2, 3, 3, 4, 5, 6, 5, 4, 0])
    )
    assert_same_rows(
        streaks_df.select("direction", "n_weeks", "total_change"),
        [("up", 3, 3), ("down", 3, -6)],
    )


def test_growth_treats_weeks_before_first_observation_as_zero(spark):
    growth_df = series.rank_skills_by_growth(
        _create_weekly_counts(spark, rising=[0, 143], gone=[0, 0])
    )
    assert_same_rows(growth_df, [("rising", 143, 5.5, 1)])
