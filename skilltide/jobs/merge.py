"""Incrementally merge a batch of newly ingested records into the stored layers.

Only the pages containing the batch's keys are read, only inserted or updated postings are tagged, and
gold is adjusted by the added and removed rows instead of being recomputed. Every step is idempotent:
a replayed record is not newer than the stored version, so it is a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.jobs.expired import (
    get_counted_changes,
    get_counted_postings,
    with_is_outdated,
)
from skilltide.jobs.layers import build_silver
from skilltide.operators import trends
from skilltide.operators.dedupe import get_version_columns, current_postings
from skilltide.operators.tagging import enrich
from skilltide.scratch import checkpoint, save_and_reload
from skilltide.sources.lake import Lake
from skilltide.sources.table import Table
from skilltide.vocabulary import Vocabulary

INSERTED = "inserted"
UPDATED = "updated"
STALE = "stale"


def with_upsert_action(
    batch: DataFrame,
    table: Table,
    version_columns: Sequence[str],
    is_stored: bool = False,
) -> DataFrame:
    """Add the ``action`` for upserting each row of ``batch`` into ``table``. The batch must have one row per key.

    The action is ``inserted`` for a new key, ``updated`` if the row's ``version_columns`` are greater than
    the existing row's, and ``stale`` otherwise. The batch is materialized first unless ``is_stored`` is set.
    """
    if not table.exists():
        return batch.withColumn("action", F.lit(INSERTED))
    # Once the batch size is known, Spark can filter the table by the batch's keys and avoid shuffling the rest.
    batch = batch if is_stored else save_and_reload(batch)
    existing = table.lookup(batch, for_join=True)
    joined = batch.join(
        existing.select(*table.key, F.struct(*version_columns).alias("stored")),
        table.key,
        "left",
    )
    action = (
        F.when(F.col("stored").isNull(), INSERTED)
        .when(F.struct(*version_columns) > F.col("stored"), UPDATED)
        .otherwise(STALE)
    )
    return joined.withColumn("action", action).drop("stored")


def winners(upsert_plan: DataFrame) -> DataFrame:
    """Filter the output of :func:`with_upsert_action` to the rows to insert or update."""
    return upsert_plan.filter(F.col("action") != STALE).drop("action")


def merge_bronze(lake: Lake, copies: DataFrame) -> DataFrame:
    """Upsert ``copies`` into bronze, skipping stale versions, and return the ``action`` for each ``id``."""
    latest = current_postings(copies)
    if lake.bronze.exists() or lake.expired.exists():
        latest = save_and_reload(latest)
    upsert_plan = with_upsert_action(
        latest, lake.bronze, get_version_columns(latest), is_stored=True
    )
    upsert_plan = with_is_outdated(lake, upsert_plan, stored_ids=latest)
    action = F.when(F.col("is_outdated"), STALE).otherwise(F.col("action"))
    upsert_plan = upsert_plan.withColumn("action", action).drop("is_outdated")
    lake.bronze.upsert(winners(upsert_plan))
    return upsert_plan.select("id", "action")


def merge_silver(lake: Lake, vocabulary: Vocabulary = Vocabulary()) -> None:
    """Tag and upsert changed bronze postings and propagate deletes. Rebuild silver if the vocabulary has changed."""
    bronze_changes = lake.bronze.unseen_by(
        lake.silver, vocabulary.digest(), with_removed=False
    )
    if bronze_changes is None:
        build_silver(lake, vocabulary)
        lake.silver.compact_if_due()
    else:
        tagged = enrich(bronze_changes.added, vocabulary, one_pass=True)
        lake.silver.upsert(
            tagged,
            lake.bronze.latest().version,
            vocabulary.digest(),
            delete=bronze_changes.deleted,
        )


def merge_gold(lake: Lake) -> DataFrame:
    """Bring gold up to date with silver and return the applied inserts, updates and deletes."""
    silver_changes = lake.silver.unseen_by(lake.gold)
    if silver_changes is None:
        target = trends.compute_skill_trends(get_counted_postings(lake))
    else:
        counts = trends.adjust_counts(
            lake.gold.read(), *get_counted_changes(lake, silver_changes)
        )
        target = trends.compare_with_previous(counts)
    existing = lake.gold.read() if lake.gold.exists() else target.limit(0)
    gold_changes = checkpoint(trends.compute_gold_changes(existing, target))
    lake.gold.overwrite(
        trends.apply_gold_changes(existing, gold_changes),
        basis=lake.silver.latest().version,
    )
    return gold_changes


def merge_layers(
    lake: Lake, copies: DataFrame, vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Merge ``copies`` into bronze, silver and gold, and return the changes to gold."""
    merge_bronze(lake, copies)
    merge_silver(lake, vocabulary)
    return merge_gold(lake)
