"""Build the tables used for report generation and delivery from the gold layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.functions.prompts import REPORT_TEMPLATE
from skilltide.operators import report
from skilltide.operators.trends import filter_latest_week
from skilltide.sources.files import StoragePath
from skilltide.sources.lake import Lake


def prepare_report(
    lake: Lake,
    template: str | None = None,
    as_of: dt.date | None = None,
    gold: DataFrame | None = None,
) -> DataFrame:
    """Write the prompt for the latest week in gold to the ``report_prompt`` table and return it.

    If ``as_of`` is given, a week still incomplete on that date is skipped. ``gold`` overrides the stored layer.
    """
    table = lake.table("report_prompt")
    gold = lake.gold.read() if gold is None else gold
    table.overwrite(
        report.build_prompts(
            filter_latest_week(gold, as_of), template or REPORT_TEMPLATE
        )
    )
    return table.read()


def write_digests(
    lake: Lake, gold: DataFrame, templates: report.DigestTemplates = report.ENGLISH
) -> DataFrame:
    """Write a digest for each week in ``gold`` to the ``digests`` table and return them."""
    table = lake.table("digests")
    table.overwrite(report.digests(gold, wording=templates))
    return table.read()


def build_prompt_from_file(
    spark: SparkSession, path: str, week: str | None = None, template: str | None = None
) -> DataFrame:
    """Build a prompt from a UTF-8 JSON file of trend rows (may be multiline). The prompt is null if there are no rows."""
    if not StoragePath(spark, path).is_file():
        raise FileNotFoundError(f"{path} is not a file.")
    # The reader skips empty files, so aggregate to always get one row.
    request = spark.read.text(path, wholetext=True).agg(
        F.first("value").alias("body"),
        F.lit(week).cast("string").alias("week_label"),
        F.lit(template).cast("string").alias("template"),
    )
    return report.build_prompts_from_requests(request, REPORT_TEMPLATE)
