"""Queries for the weekly report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.functions.dates import utc_day
from skilltide.jobs import language_model
from skilltide.jobs.report import prepare_report, write_digests
from skilltide.operators import report
from skilltide.operators.trends import filter_latest_week
from skilltide.plans import views
from skilltide.sources.inputs import Inputs
from skilltide.sources.lake import Lake


def latest_week_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's trends, showing which skills rose, fell or first appeared."""
    return filter_latest_week(views.gold(Inputs(spark, data_dir)))


def last_complete_week(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Return gold rows for the latest week completed by ``as_of``, which defaults to the last fetch date."""
    inputs = Inputs(spark, data_dir)
    last_fetch_day = (
        inputs.read("raw_postings").agg(utc_day(F.max("fetched_at"))).scalar()
    )
    return filter_latest_week(views.gold(inputs), as_of or last_fetch_day)


def top_risers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five skills with the largest increase in each week."""
    return report.top_risers(views.dated_gold(Inputs(spark, data_dir)))


def top_fallers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five skills with the largest decrease in each week."""
    return report.get_top_fallers(views.dated_gold(Inputs(spark, data_dir)))


def new_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week in which each skill was first seen."""
    return report.new_skills(views.dated_gold(Inputs(spark, data_dir)))


def weekly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each week's digest of risers, fallers and new skills with a short summary, ready for delivery."""
    return write_digests(Lake.scratch(spark), views.dated_gold(Inputs(spark, data_dir)))


def weekly_prompts(
    spark: SparkSession, data_dir: str, template: str | None = None
) -> DataFrame:
    """Render ``template`` with each week's trends as JSON."""
    return report.build_prompts(views.gold(Inputs(spark, data_dir)), template)


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the latest week's report request from the gold table."""
    return prepare_report(_build_lake_with_gold(Inputs(spark, data_dir)))


def report_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report prompt for each precomputed trend file, using its own label and template."""
    return report.build_prompts_from_requests(
        Inputs(spark, data_dir).read("report_requests")
    )


def report_narrative(
    spark: SparkSession,
    data_dir: str,
    model: language_model.ModelFn | None = None,
    send: language_model.SendFn | None = None,
) -> DataFrame:
    """Generate and queue the latest week's report in Portuguese.

    Uses ``model``, falling back to a digest. Pending reports are delivered with ``send`` if it is given.
    """
    lake = _build_lake_with_gold(Inputs(spark, data_dir))
    narrative = language_model.write_narrative(lake, model)
    if send is not None:
        language_model.deliver_pending_reports(lake, send)
    return narrative


def _build_lake_with_gold(inputs: Inputs) -> Lake:
    lake = Lake.scratch(inputs.spark)
    lake.gold.overwrite(views.gold(inputs))
    return lake
