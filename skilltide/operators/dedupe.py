"""Deduplicate landed records to one row per posting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.operators.ranking import get_latest_per_key

# Columns that order the versions of a posting, highest precedence first. Typed landed rows have a
# record_id; records read from the raw zone have a file path and a position within the file.
_PROVENANCE_COLUMNS = ("fetched_at", "record_id", "path", "place_in_file")

_MAX_LISTED_IDS = 5000


def get_version_columns(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that order a posting's versions by recency."""
    version_cols = [name for name in _PROVENANCE_COLUMNS if name in df.columns]
    if not version_cols:
        raise ValueError(
            f"Copies need one of the columns {_PROVENANCE_COLUMNS} to be ordered by."
        )
    return version_cols


def drop_null_ids(copies: DataFrame) -> DataFrame:
    """Drop rows with a null id. Ids are compared exactly, and the empty string is a valid id."""
    return copies.filter(F.col("id").isNotNull())


def current_postings(copies: DataFrame) -> DataFrame:
    """Return the latest version of each posting. Nulls are not filled from older versions."""
    return get_latest_per_key(
        drop_null_ids(copies), ["id"], get_version_columns(copies)
    ).drop("place_in_file", "landed_at")


def with_posting_text(selected_df: DataFrame, postings: DataFrame) -> DataFrame:
    """Join the title and description by id onto ``selected_df``, which is read twice and should be materialised."""
    ids = [row.id for row in selected_df.select("id").take(_MAX_LISTED_IDS + 1)]
    if len(ids) <= _MAX_LISTED_IDS:
        # Unlike a join, a filter is pushed down to the scan, which discards the other postings' text early.
        postings = postings.filter(F.col("id").isin(ids))
    return selected_df.join(postings.select("id", "position", "description"), "id")


def deduplicate_with_stats(landed_df: DataFrame) -> DataFrame:
    """Return :func:`current_postings` with ``n_copies``, ``first_fetched_at`` and ``first_landed_at`` added."""
    stats = (
        drop_null_ids(landed_df)
        .groupBy("id")
        .agg(
            F.count_distinct("record_id").alias("n_copies"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )
    return current_postings(landed_df).join(stats, "id")
