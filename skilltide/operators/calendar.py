"""Fill gaps in weekly reports with rows for weeks that had no activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import week_start_sequence


def fill_missing_weeks(weekly_df: DataFrame, week_col: str) -> DataFrame:
    """Add a zero-filled row for each missing Monday between the first and last weeks of ``weekly_df``.

    ``weekly_df`` has one row per week and is read twice, so it should be materialised or checkpointed.
    """
    date_range = weekly_df.agg(
        F.min(week_col).alias("first"), F.max(week_col).alias("last")
    )
    calendar = date_range.select(
        F.explode(week_start_sequence("first", "last")).alias(week_col)
    )
    return calendar.join(weekly_df, week_col, "left").fillna(0)
