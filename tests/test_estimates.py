"""Test sketch estimates and samples against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from skilltide.analytics import employers, salaries, tags
from skilltide.jobs.archives import write_labelling_batch
from skilltide.operators.reviews import sample_for_review
from skilltide.plans import views
from skilltide.plans.market import queries
from skilltide.plans.quality.queries import review_sample
from skilltide.sources.inputs import Inputs
from tests.support import run_sql, assert_same_rows, connect_duckdb, day


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_hiring_companies_within_tolerance(spark, data_dir):
    exact = run_sql(
        connect_duckdb(data_dir),
        """
        SELECT ingest_week, skill, count(*), count(DISTINCT company),
            (SELECT count(DISTINCT company) FROM mentions WHERE skill = now.skill AND ingest_week <= now.ingest_week)
        FROM mentions AS now WHERE ingest_week IS NOT NULL AND company IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
        """,
    )
    estimates = sorted(queries.approx_hiring_companies(spark, data_dir).collect())
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for estimate, expected in zip(estimates, exact):
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.03)


def _generate_postings(spark, n_rows: int):
    week = F.date_add(F.lit(day("2026-01-05")), (7 * (F.col("id") % 2)).cast("int"))
    return spark.range(n_rows, numPartitions=8).select(
        "id", week.alias("ingest_week"), F.array(F.lit("go")).alias("skills")
    )


def test_approx_hiring_companies_at_high_cardinality(spark):
    tagged = _generate_postings(spark, 400_000).withColumn(
        "company", F.col("id").cast("string")
    )
    first_week, second_week = sorted(
        employers.estimate_weekly_hiring_companies(
            employers.company_sketches(tagged)
        ).collect()
    )
    assert (first_week.companies_week, second_week.companies_to_date) == pytest.approx(
        (200_000, 400_000), rel=0.03
    )


def test_approx_salary_quantiles_within_rank_error(spark, data_dir):
    sql = """
        SELECT ingest_week, skill, list(pay ORDER BY pay)
        FROM mentions WHERE pay > 0 AND ingest_week IS NOT NULL GROUP BY ALL
    """
    pay_by_group = {
        (week, skill): values
        for week, skill, values in run_sql(connect_duckdb(data_dir), sql)
    }
    estimates = queries.approx_salary_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_postings for row in estimates} == {
        group: len(values) for group, values in pay_by_group.items()
    }
    for row in estimates:
        values = pay_by_group[row[:2]]
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1


def test_approx_salary_quantiles_for_large_groups(spark):
    tagged = _generate_postings(spark, 200_000).withColumns(
        {"salary_min": F.col("id") + 1, "salary_max": F.col("id") + 1}
    )
    for row in salaries.approx_weekly_pay_percentiles(tagged).collect():
        assert row[3:] == pytest.approx((20_000, 100_000, 180_000), abs=400)


def _check_frequent_tags(estimates, exact_counts: dict[str, int], total: int) -> None:
    assert {tag for tag, n in exact_counts.items() if n >= 0.002 * total} <= {
        row.tag for row in estimates
    }
    assert len(estimates) == len({row.tag for row in estimates})
    for row in estimates:
        assert (
            exact_counts[row.tag] >= 0.001 * total
            and abs(row.est_postings - exact_counts[row.tag]) <= 0.0005 * total
        )


def test_approx_frequent_tags_within_error_bounds(spark, data_dir):
    sql = """
        SELECT tag, count(DISTINCT id)
        FROM (SELECT id, lower(trim(unnest(tags), ' ')) AS tag FROM postings) WHERE tag <> '' GROUP BY tag
    """
    estimates = queries.approx_frequent_tags(spark, data_dir).collect()
    exact_counts = dict(run_sql(connect_duckdb(data_dir), sql))
    _check_frequent_tags(estimates, exact_counts, sum(exact_counts.values()))
    skills = Inputs(spark, data_dir).skills
    assert all(row.known == (row.tag in skills) for row in estimates)


def test_approx_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    tag = (
        F.when(row_id % 3 == 0, F.floor(F.sqrt(row_id % 9_000)))
        .otherwise(-row_id)
        .cast("string")
    )
    postings = spark.range(900_000, numPartitions=8).select(F.array(tag).alias("tags"))
    repeated_tag_counts = dict(
        postings.groupBy(F.col("tags")[0]).count().filter("count > 1").collect()
    )
    estimates = tags.approx_frequent_tags(postings, []).collect()
    assert len(estimates) > 30
    _check_frequent_tags(estimates, repeated_tag_counts, total=900_000)


def test_review_sample_is_stratified_and_unbiased(spark, data_dir):
    sql = "SELECT ingest_week, list(id ORDER BY id) FROM postings ANTI JOIN posting_reviews USING (id) GROUP BY ALL"
    strata = dict(run_sql(connect_duckdb(data_dir), sql))
    sample = review_sample(spark, data_dir).collect()
    assert (
        len(sample)
        == len({row.id for row in sample})
        == sum(min(10, len(ids)) for ids in strata.values())
    )
    relative_ranks = []
    for row in sample:
        ids = strata[row.ingest_week]
        assert (row.stratum_size, row.weight) == (
            len(ids),
            len(ids) / min(10, len(ids)),
        )
        relative_ranks.append((ids.index(row.id) + 0.5) / len(ids))
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / len(relative_ranks) ** 0.5
    )


def test_review_sample_depends_on_seed_but_not_row_order(spark, lake, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    postings = views.latest_postings(inputs)
    reviews = inputs.read("posting_reviews")
    batch = write_labelling_batch(lake, postings, reviews, per_week=3)
    assert_same_rows(
        batch.drop("position", "description"),
        sample_for_review(postings.orderBy(F.rand(2)), reviews, 3),
    )
    reseeded_sample = sample_for_review(postings, reviews, 3, seed=1)
    assert set(batch.select("id").collect()) != set(
        reseeded_sample.select("id").collect()
    )
    text_columns = ["id", "position", "description"]
    assert batch.select(text_columns).exceptAll(postings.select(text_columns)).isEmpty()
