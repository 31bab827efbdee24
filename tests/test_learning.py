"""Tests for model accuracy on holdout data and on small cases with known results."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from skilltide import schemas
from skilltide.learning import forecast, labels, pay, related, roles, skills
from skilltide.plans import views
from skilltide.plans.models import queries
from skilltide.sources.inputs import Inputs
from tests.support import (
    run_sql,
    assert_same_rows,
    connect_duckdb,
    day,
    create_df,
    get_executed_plan,
    utc,
)

LATEST_REVIEWS_SQL = """
    SELECT * FROM posting_reviews
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reviewed_at DESC, review_id DESC) = 1
"""


def _get_reviewed_labels(db, attribute: str) -> dict[str, tuple]:
    """Return the dataset split and latest reviewed label for each posting ID."""
    split = f"CASE WHEN {attribute} IS NULL THEN 'unlabelled' WHEN holdout THEN 'holdout' ELSE 'train' END"
    rows = run_sql(
        db,
        f"SELECT id, {split}, {attribute} FROM postings LEFT JOIN ({LATEST_REVIEWS_SQL}) USING (id)",
    )
    return {row[0]: row[1:] for row in rows}


def _create_examples(spark, cases: list[tuple[str, dict | None]]):
    """Create postings and reviews DataFrames from (description, optional review) pairs."""
    postings = [
        {"id": str(n), "description": text} for n, (text, _) in enumerate(cases)
    ]
    reviews = [
        {
            "review_id": n,
            "id": str(n),
            "reviewed_at": utc("2026-01-01"),
            "holdout": False,
            **review,
        }
        for n, (_, review) in enumerate(cases)
        if review
    ]
    return create_df(spark, postings, schemas.POSTING), create_df(
        spark, reviews, schemas.REVIEW
    )


@pytest.mark.parametrize(
    ("query", "attribute"),
    [(queries.learn_seniority, "seniority"), (queries.learn_work_mode, "work_mode")],
)
def test_label_predictions_are_accurate_and_calibrated_on_holdout(
    spark, sample_dir, sample_db, query, attribute
):
    reviewed = _get_reviewed_labels(sample_db, attribute)
    rows = query(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, split) for key, (split, _) in reviewed.items()
    )
    holdout_rows = [row for row in rows if row.split == "holdout"]
    accuracy = mean(row.predicted == reviewed[row.id][1] for row in holdout_rows)
    assert accuracy >= 0.78
    assert mean(row.confidence for row in holdout_rows) == pytest.approx(
        accuracy, abs=0.15
    )


def test_label_predictions_ignore_holdout_reviews_and_match_for_identical_text(
    spark, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    postings_df = views.latest_postings(inputs)
    reviews_df = inputs.read("posting_reviews")
    altered_df = reviews_df.withColumn(
        "seniority", F.when(F.col("holdout"), "other").otherwise(F.col("seniority"))
    )
    predictions = (
        labels.predict_label(postings_df, reviews_df, "seniority")
        .drop("split")
        .collect()
    )
    assert_same_rows(
        labels.predict_label(postings_df, altered_df, "seniority").drop("split"),
        predictions,
    )

    texts = dict(run_sql(connect_duckdb(awkward_dir), "SELECT id, text FROM postings"))
    assert (
        len({(texts[row.id], *row[1:]) for row in predictions})
        == len(set(texts.values()))
        < len(texts)
    )


@pytest.mark.parametrize(
    ("review", "expected"), [({"holdout": True}, (None, None)), ({}, ("remote", 1.0))]
)
def test_label_prediction_handles_zero_or_one_training_class(spark, review, expected):
    postings_df, reviews_df = _create_examples(
        spark, [("anywhere", {"work_mode": "remote", **review}), (None, None)]
    )
    assert_same_rows(
        labels.predict_label(postings_df, reviews_df, "work_mode").drop("id", "split"),
        [expected] * 2,
    )


def test_skill_predictions_beat_substring_baseline_on_holdout(
    spark, sample_dir, sample_db
):
    reviewed = _get_reviewed_labels(sample_db, "skills")
    rows = queries.learn_skills(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, split) for key, (split, _) in reviewed.items()
    )

    def f1_score(predicted: dict[str, list[str]]) -> float:
        pairs = [
            (set(predicted[key]), set(actual))
            for key, (split, actual) in reviewed.items()
            if split == "holdout"
        ]
        return (
            2
            * sum(len(a & b) for a, b in pairs)
            / sum(len(a) + len(b) for a, b in pairs)
        )

    substring_baseline = dict(run_sql(sample_db, "SELECT id, skills FROM silver"))
    assert (
        f1_score({row.id: row.predicted for row in rows})
        >= f1_score(substring_baseline) + 0.07
    )


def test_skill_model_learns_aliases_and_negation_from_training_reviews_only(spark):
    cases = [
        *[
            (f"{n} wants k8s", {"skills": ["kubernetes", "cobol", None]})
            for n in range(4)
        ],
        *[(f"{n}: no java here", {"skills": []}) for n in range(4)],
        *[(f"{n} likes golang", {"skills": ["go"], "holdout": True}) for n in range(4)],
        ("K8s, CI/CD and no Go; golang", None),
        ("no java, but later java", None),
        (None, None),
    ]
    predictions_df = skills.predict_skills(
        *_create_examples(spark, cases), ["ci/cd", "go", "java", "kubernetes"]
    )
    unlabelled_df = predictions_df.filter("split = 'unlabelled'").select("predicted")
    assert_same_rows(unlabelled_df, [(["ci/cd", "kubernetes"],), (["java"],), ([],)])


def test_salary_estimates_beat_median_baseline_on_holdout(spark, sample_dir, sample_db):
    rows = queries.estimate_salary(spark, sample_dir).collect()
    sql = """
        SELECT id,
            CASE WHEN usable IS NULL THEN 'unlabelled' WHEN fetched_at < '2026-06-01' THEN 'train' ELSE 'holdout' END,
            usable
        FROM (SELECT *, CASE WHEN pay BETWEEN 10000 AND 1000000 THEN pay END AS usable FROM postings)
    """
    assert_same_rows([row[:3] for row in rows], run_sql(sample_db, sql))
    assert all(0 < row.estimate < math.inf for row in rows)
    median_pay = median(row.pay for row in rows if row.split == "train")
    holdout_rows = [row for row in rows if row.split == "holdout"]
    baseline_error = median(abs(median_pay / row.pay - 1) for row in holdout_rows)
    assert (
        median(abs(row.estimate / row.pay - 1) for row in holdout_rows)
        <= 0.6 * baseline_error
    )


def test_holdout_salaries_do_not_leak_into_estimates(spark, awkward_dir):
    postings_df = views.latest_postings(Inputs(spark, awkward_dir))
    is_holdout = F.col("fetched_at") >= F.lit(views.CUT_OFF)
    altered_df = postings_df.withColumns(
        {
            name: F.when(is_holdout, 500_000).otherwise(F.col(name))
            for name in ("salary_min", "salary_max")
        }
    )
    estimates_df = pay.estimate_pay(postings_df, views.CUT_OFF).select("id", "estimate")
    assert_same_rows(
        pay.estimate_pay(altered_df, views.CUT_OFF).select("id", "estimate"),
        estimates_df,
    )
    assert (
        pay.estimate_pay(postings_df, utc("2000-01-01"))
        .filter("estimate IS NOT NULL")
        .isEmpty()
    )


def test_single_training_salary_yields_constant_estimate(spark):
    rows = [{"id": "a", "salary_min": 40_000, "salary_max": 60_000}, {"id": "b"}]
    postings_df = create_df(
        spark, [{**row, "fetched_at": utc("2026-01-01")} for row in rows]
    )
    assert_same_rows(
        pay.estimate_pay(postings_df, views.CUT_OFF).select("estimate"),
        [(50_000.0,)] * 2,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_pay_premiums_match_exact_ridge_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = run_sql(
        connect_duckdb(data_dir),
        "SELECT skills, seniority, ln(pay) FROM silver WHERE pay BETWEEN 10000 AND 1000000",
    )
    terms = sorted({term for row in rows for term in row[0]})
    levels = sorted({row[1] for row in rows})
    design_matrix = np.array(
        [
            [*(t in row[0] for t in terms), *(level == row[1] for level in levels), 1]
            for row in rows
        ],
        float,
    )
    penalties = np.eye(design_matrix.shape[1])[:-1]
    targets = [row[2] for row in rows] + [0] * len(penalties)
    coefficients = np.linalg.lstsq(np.vstack([design_matrix, penalties]), targets)[0]
    expected = zip(
        terms,
        design_matrix.sum(axis=0).astype(int).tolist(),
        np.exp(coefficients).tolist(),
    )
    assert_same_rows(queries.skill_pay_premium(spark, data_dir), expected)


def test_forecast_error_is_within_tolerance_of_recent_mean_baseline(
    spark, sample_dir, sample_db
):
    rows = queries.forecast_skill_demand(spark, sample_dir).collect()
    counts = {
        (week, skill): n
        for week, skill, n in run_sql(
            sample_db, "SELECT * FROM counts WHERE ingest_week IS NOT NULL"
        )
    }
    ((last_week,),) = run_sql(sample_db, "SELECT max(ingest_week) FROM postings")
    weeks = {offset: last_week + dt.timedelta(weeks=offset) for offset in range(-7, 5)}
    expected = [
        (
            skill,
            weeks[n],
            *(
                ("backtest", counts.get((weeks[n], skill), 0))
                if n <= 0
                else ("future", None)
            ),
        )
        for skill in {skill for _, skill in counts}
        for n in range(-3, 5)
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    backtest = [row for row in rows if row.kind == "backtest"]
    recent_mean = {
        row.skill: mean(counts.get((weeks[n], row.skill), 0) for n in range(-7, -3))
        for row in backtest
    }
    baseline_error = sum(abs(recent_mean[row.skill] - row.actual) for row in backtest)
    assert (
        sum(abs(row.forecast - row.actual) for row in backtest) <= 1.1 * baseline_error
    )


def test_backtest_has_no_lookahead_and_forecasts_follow_trend(spark):
    series = {
        "level": [10] * 12,
        "surge": [10] * 8 + [40, 50, 60, 70],
        "ending": [90, 80, 70, 60, 50, 30, 10] + [0] * 5,
    }
    rows = [
        (day("2026-01-05") + dt.timedelta(weeks=n), skill, count)
        for skill, counts in series.items()
        for n, count in enumerate(counts)
    ]
    weekly_counts_df = spark.createDataFrame(
        rows, "ingest_week date, skill string, job_count long"
    )
    forecasts = (
        forecast.forecast_demand(weekly_counts_df).orderBy("ingest_week").collect()
    )
    level, surge, ending = (
        [row.forecast for row in forecasts if row.skill == skill] for skill in series
    )
    assert level == [10] * 8 and surge[:4] == level[:4]
    assert 50 < surge[4] < surge[5] < surge[6] < surge[7] and min(ending) >= 0

    short_history_df = forecast.forecast_demand(
        weekly_counts_df.filter("skill = 'level' AND ingest_week < '2026-01-19'")
    )
    assert [
        row.forecast for row in short_history_df.orderBy("ingest_week").collect()
    ] == [0] * 4 + [10] * 4


def test_role_clusters_are_compact_and_deterministic(spark, sample_dir, sample_db):
    skills_by_id = dict(
        run_sql(sample_db, "SELECT id, skills FROM silver WHERE len(skills) > 0")
    )
    rows = queries.role_clusters(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, len(skill_set)) for key, skill_set in skills_by_id.items()
    )
    assert_same_rows(queries.role_clusters(spark, sample_dir), rows)

    terms = sorted({term for skill_set in skills_by_id.values() for term in skill_set})
    vectors = np.array(
        [[term in skills_by_id[row.id] for term in terms] for row in rows], float
    )
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == set(range(8))
    distances = np.stack(
        [
            ((vectors - vectors[clusters == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(8)
        ],
        axis=1,
    )
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.99
    assert (
        assigned_distances.sum() <= 0.72 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("n_sets", [3, 9])
def test_clustering_uses_max_possible_clusters_for_few_skill_sets(spark, n_sets):
    terms = [f"t{n}" for n in range(n_sets)]
    skill_sets = [terms[: n + 1] for n in range(n_sets)] + [terms[:1]] * 500 + [[]]
    tagged_df = spark.createDataFrame(
        list(enumerate(skill_sets)), "id long, skills array<string>"
    )
    rows = roles.cluster_roles(tagged_df, terms).collect()
    assert len(rows) == len(skill_sets) - 1 and len({row[1:] for row in rows}) == n_sets
    assert {row.cluster for row in rows} == set(range(min(n_sets, 8)))


def test_empty_clusters_are_assigned_a_skill_set(spark):
    rows = [(["a"], 5, 0), (["b"], 1, 0), (["c"], 3, 0), (["d"], 1, 2)]
    assignments_df = spark.createDataFrame(
        rows, "items array<string>, weight long, cluster int"
    )
    assert_same_rows(
        roles.fill_empty_clusters(assignments_df, 4),
        [(["a"], 0), (["b"], 1), (["c"], 3), (["d"], 2)],
    )


def test_terms_with_shared_contexts_are_related(spark):
    templates = {
        "we deploy on {} daily": ["kubernetes", "k8s"],
        "<li>pipelines in {}</li> run nightly": ["ci/cd", "jenkins"],
    }
    texts = [
        template.format(term)
        for template, terms in templates.items()
        for term in terms
        for _ in range(5)
    ]
    postings_df, _ = _create_examples(
        spark,
        [(text, None) for text in [*texts, "we deploy on rareword daily", "", None]],
    )
    related_df = related.find_related_terms(
        postings_df, ["kubernetes", "ci/cd", "unseen"], k=1
    )
    assert_same_rows(
        related_df,
        [
            ("kubernetes", 1, "k8s", 1.0, 5, False),
            ("ci/cd", 1, "jenkins", 1.0, 5, False),
        ],
    )


def _random_texts(n_words: int) -> list[list[str]]:
    rng = random.Random(0)
    vocabulary = ["go", "sql", "vue", *(f"w{n}" for n in range(n_words))]
    return [
        rng.choices(
            vocabulary, [1 / (1 + rank) for rank in range(len(vocabulary))], k=8
        )
        for _ in range(150)
    ]


def test_skill_word_aggregation_needs_no_extra_shuffle(spark):
    postings_df, _ = _create_examples(
        spark, [(" ".join(text), None) for text in _random_texts(30)]
    )
    plan = get_executed_plan(related.find_related_terms(postings_df, ["go", "sql"]))
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == ["skill", "word"]
    assert not re.search(r"Exchange hashpartitioning\(skill#\d+, word", plan)


@pytest.mark.parametrize("n_broadcast", [0, 25, 10_000])
def test_similarities_are_exact_regardless_of_broadcast_limit_and_partitioning(
    spark, monkeypatch, n_broadcast
):
    monkeypatch.setattr(related, "MAX_BROADCAST_CONTEXTS", n_broadcast)
    monkeypatch.setattr(related, "TEXT_BYTES_PER_TASK", 300)
    monkeypatch.setattr(related, "PAIRS_PER_TASK", 5)
    texts = _random_texts(30)
    known_skills = ["go", "sql", "vue"]
    contexts = defaultdict(Counter)
    for text in texts:
        for prev_word, word, next_word in zip(["", *text], text, [*text[1:], ""]):
            cooccurrences = [
                ("with", skill)
                for skill in known_skills
                if skill in text and skill != word
            ]
            contexts[word].update(
                [("before", prev_word), ("after", next_word), *cooccurrences]
            )

    def similarity(left: Counter, right: Counter) -> float:
        return sum(
            math.sqrt(n * right[context] / left.total() / right.total())
            for context, n in left.items()
        )

    postings_df, _ = _create_examples(spark, [(" ".join(text), None) for text in texts])
    related_df = related.find_related_terms(
        postings_df, known_skills, k=100, min_uses=1
    )
    expected = [
        (a, b, similarity(contexts[a], contexts[b]))
        for a in known_skills
        for b in contexts
        if a != b
    ]
    assert_same_rows(
        related_df.select("skill", "term", "similarity"), expected, tolerance=1e-5
    )
    n_tasks = re.search(
        r"Exchange hashpartitioning\(word#\d+, (\d+)\), REPARTITION",
        get_executed_plan(related_df),
    )[1]
    assert int(n_tasks) > len(known_skills) * len(contexts) / 5


def test_related_terms_discover_aliases_without_supervision(spark, data_root):
    related_pairs = {
        row[:3:2]
        for row in queries.related_terms(spark, str(data_root / "sf0.1")).collect()
    }
    aliases = {
        ("kubernetes", "k8s"),
        ("go", "golang"),
        ("postgresql", "postgres"),
        ("node.js", "nodejs"),
    }
    assert len(related_pairs & aliases) >= 3


def test_label_model_supports_many_classes_and_logs_non_convergence(
    spark, caplog, monkeypatch
):
    monkeypatch.setattr(labels, "N_FEATURES", 2_048)
    postings_df = create_df(
        spark,
        [{"id": str(n), "position": f"word{n % 150}"} for n in range(450)],
        schemas.POSTING,
    )
    review_defaults = {"reviewed_at": utc("2026-01-05"), "holdout": False}
    reviews = [
        {
            "review_id": n,
            "id": str(n),
            "seniority": f"level{n % 150}",
            **review_defaults,
        }
        for n in range(450)
    ]
    result_df = labels.predict_label(
        postings_df,
        create_df(spark, reviews, schemas.REVIEW),
        "seniority",
        max_iterations=1,
    )
    assert result_df.select("predicted").distinct().count() > 100
    assert "has not converged" in caplog.text


def test_pay_premiums_match_between_dense_and_spark_solvers(spark, monkeypatch):
    rows = [
        (
            "senior" if n % 3 else "junior",
            ["go", "sql"][: n % 4],
            40_000 + 900 * n,
            60_000 + 700 * n,
        )
        for n in range(40)
    ]
    tagged_df = spark.createDataFrame(
        rows, "seniority string, skills array<string>, salary_min long, salary_max long"
    )
    dense_premiums = pay.estimate_skill_premiums(tagged_df).collect()
    monkeypatch.setattr(pay, "MAX_DENSE_TRAITS", 0)
    assert len(dense_premiums) == 2
    assert_same_rows(pay.estimate_skill_premiums(tagged_df), dense_premiums)
