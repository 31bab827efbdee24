"""Shared helpers for handling postings that have expired from bronze and silver.

An expired posting leaves a stub in the ``expired`` table with its id, version, week and skills, but no
text. A stub counts in gold if and only if silver has no posting with that id. It can therefore be written
before the posting is deleted, and need not be removed when a newer version restores the posting, so no
multi-table transaction is required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.operators.dedupe import get_version_columns
from skilltide.scratch import save_and_reload
from skilltide.sources.lake import Lake
from skilltide.sources.table import ChangeSet

_COUNTED_COLUMNS = ("id", "ingest_week", "skills")


def to_expired_stubs(tagged: DataFrame) -> DataFrame:
    return tagged.select(*_COUNTED_COLUMNS, *get_version_columns(tagged))


def get_counted_postings(lake: Lake) -> DataFrame:
    """Return every posting counted in gold, with at least ``(id, ingest_week, skills, is_expired)``."""
    active = lake.silver.read().withColumn("is_expired", F.lit(False))
    if not lake.expired.exists():
        return active
    stubs = (
        lake.expired.read()
        .join(active, "id", "left_anti")
        .select(*_COUNTED_COLUMNS, F.lit(True).alias("is_expired"))
    )
    return active.select(*stubs.columns).unionByName(stubs)


def get_counted_changes(
    lake: Lake, silver_changes: ChangeSet
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to add to and subtract from gold, including stubs that ``silver_changes`` masks or unmasks."""
    if not lake.expired.exists():
        return silver_changes.added, silver_changes.removed
    added = silver_changes.added.select(*_COUNTED_COLUMNS)
    removed = save_and_reload(silver_changes.removed.select(*_COUNTED_COLUMNS))
    # Without deletes, every id in the change set is still present in silver.
    is_upsert_only = silver_changes.deleted is None
    stubs = save_and_reload(
        lake.expired.lookup(
            added if is_upsert_only else added.unionByName(removed)
        ).select(*_COUNTED_COLUMNS)
    )

    def with_stubs(active: DataFrame) -> DataFrame:
        return active.unionByName(stubs.join(active, "id", "left_anti"))

    return added if is_upsert_only else with_stubs(added), with_stubs(removed)


def with_is_outdated(
    lake: Lake, postings: DataFrame, stored_ids: DataFrame | None = None
) -> DataFrame:
    """Add ``is_outdated``, which flags rows that must not be written because the same or a newer version has expired.

    The postings are materialized for the id lookup, unless ``stored_ids`` already provides their ids.
    """
    if not lake.expired.exists():
        return postings.withColumn("is_outdated", F.lit(False))
    if stored_ids is None:
        postings = stored_ids = save_and_reload(postings)
    stubs = lake.expired.lookup(stored_ids, for_join=True)
    version = F.struct(*get_version_columns(postings))
    joined = postings.join(stubs.select("id", version.alias("expired")), "id", "left")
    return joined.withColumn(
        "is_outdated", F.coalesce(version <= F.col("expired"), F.lit(False))
    ).drop("expired")
