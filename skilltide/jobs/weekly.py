"""Scheduler entry point for the end-to-end weekly pipeline."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from skilltide.functions.keys import DEFAULT_PREFIX
from skilltide.jobs.ingest import land_fetches
from skilltide.jobs.layers import rebuild
from skilltide.jobs.report import prepare_report
from skilltide.operators.trends import filter_latest_week
from skilltide.sources.lake import Lake
from skilltide.vocabulary import Vocabulary


def run_weekly_pipeline(
    lake: Lake,
    fetches: DataFrame,
    vocabulary: Vocabulary = Vocabulary(),
    template: str | None = None,
    as_of: dt.date | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Land ``fetches``, rebuild all layers, write the report prompt and return the reported week's gold rows."""
    land_fetches(lake, fetches, prefix)
    rebuild(lake, vocabulary)
    prepare_report(lake, template, as_of)
    return filter_latest_week(lake.gold.read(), as_of)
