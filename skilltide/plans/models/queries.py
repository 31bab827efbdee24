"""Queries that fit a model and apply it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skilltide.jobs import language_model
from skilltide.learning import forecast, labels, pay, related, roles, skills
from skilltide.plans import views
from skilltide.sources.inputs import Inputs
from skilltide.sources.lake import Lake


def learn_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the reviews and predict seniority for every posting, including those that match no rule."""
    inputs = Inputs(spark, data_dir)
    return labels.predict_label(
        views.latest_postings(inputs), inputs.read("posting_reviews"), "seniority"
    )


def learn_work_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the reviews and predict work mode for every posting, handling negation and indirect wording."""
    inputs = Inputs(spark, data_dir)
    return labels.predict_label(
        views.latest_postings(inputs), inputs.read("posting_reviews"), "work_mode"
    )


def learn_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the reviews and predict skills for every posting, recognizing aliases and filtering false positives."""
    inputs = Inputs(spark, data_dir)
    return skills.predict_skills(
        views.latest_postings(inputs), inputs.read("posting_reviews"), inputs.skills
    )


def estimate_salary(
    spark: SparkSession, data_dir: str, train_before: dt.datetime = views.CUT_OFF
) -> DataFrame:
    """Estimate a salary for every posting, including those with no stated salary."""
    return pay.estimate_pay(
        views.latest_postings(Inputs(spark, data_dir)), train_before
    )


def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each skill's salary multiplier, controlling for seniority and other skills."""
    return pay.estimate_skill_premiums(views.enriched_postings(Inputs(spark, data_dir)))


def forecast_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each skill's posting counts for the next four weeks, with a backtest on the last four."""
    return forecast.forecast_demand(views.skill_calendar(Inputs(spark, data_dir)))


def role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings into eight role types by their required skills."""
    inputs = Inputs(spark, data_dir)
    return roles.cluster_roles(views.tagged(inputs), inputs.skills)


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten words most similar in usage to each known skill, as candidate aliases and related skills."""
    inputs = Inputs(spark, data_dir)
    return related.find_related_terms(views.latest_postings(inputs), inputs.skills)


def model_skill_extraction(
    spark: SparkSession, data_dir: str, model: language_model.ModelFn | None = None
) -> DataFrame:
    """Extract skills from a limited batch of postings with ``model``. Requests stay pending if no model is given."""
    inputs = Inputs(spark, data_dir)
    return language_model.extract_skills(
        Lake.scratch(spark), views.latest_postings(inputs), inputs.skills, model
    )
