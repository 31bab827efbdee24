"""Base views of the input tables, shared by most queries. All views are lazily evaluated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.operators.dedupe import current_postings
from skilltide.operators.tagging import dated, enrich, with_skills, with_week
from skilltide.operators.trends import build_demand_calendar, compute_skill_trends
from skilltide.sources.inputs import Inputs
from skilltide.sources.lake import Lake
from skilltide.vocabulary import Vocabulary

# Default cutoff for queries that split the input into historical and new data.
CUT_OFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def latest_postings(inputs: Inputs) -> DataFrame:
    """Return the latest record for each posting."""
    return current_postings(inputs.read("raw_postings"))


def tagged(inputs: Inputs) -> DataFrame:
    """Return the postings with their skills and week."""
    return with_week(with_skills(latest_postings(inputs), inputs.skills))


def enriched_postings(inputs: Inputs) -> DataFrame:
    """Return the postings with all silver columns."""
    return enrich(latest_postings(inputs), Vocabulary(inputs.skills, inputs.rules))


def gold(inputs: Inputs) -> DataFrame:
    """Return gold rows, with undated postings grouped under a null week that sorts first."""
    return compute_skill_trends(tagged(inputs))


def dated_gold(inputs: Inputs) -> DataFrame:
    """Return gold rows for dated postings only, so that a skill is marked new in its first non-null week."""
    return compute_skill_trends(dated(tagged(inputs)))


def skill_calendar(inputs: Inputs) -> DataFrame:
    """Return the posting count for every skill and calendar week."""
    return build_demand_calendar(tagged(inputs), inputs.skills)


def split_landed_at_cut_off(
    inputs: Inputs, cut_off: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Split records into those that landed before ``cut_off`` and those that landed at or after it."""
    landed = inputs.read("raw_postings")
    is_before_cut_off = F.col("landed_at") < F.lit(cut_off)
    return landed.filter(is_before_cut_off), landed.filter(~is_before_cut_off)


def restore_lake(inputs: Inputs) -> Lake:
    """Create a scratch lake and restore its raw zone from the ``raw_files`` archive."""
    lake = Lake.scratch(inputs.spark)
    lake.raw.write(inputs.read("raw_files"))
    return lake
