"""Incremental updates to the raw zone and the bronze, silver and gold layers.

A newer record must be able to replace an older one however late either arrives, which streaming
deduplication cannot do. Instead, the persisted tables hold the state and each micro-batch is merged in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skilltide.functions.keys import DEFAULT_PREFIX
from skilltide.jobs import ingest, merge
from skilltide.operators import feed
from skilltide.scratch import checkpoint
from skilltide.sources.lake import Lake
from skilltide.sources.table import Table
from skilltide.streaming.runner import process_available_batches
from skilltide.vocabulary import Vocabulary


def land_fetches(lake: Lake, fetches: DataFrame, prefix: str = DEFAULT_PREFIX) -> Table:
    """Ingest a stream of feed responses and return the manifest table that maps each snapshot to its fetch."""
    manifest = lake.table("snapshots", key=["raw_key"])

    def process_batch(batch: DataFrame) -> None:
        validated = checkpoint(feed.validate_fetches(batch))
        updates = merge.winners(
            merge.with_upsert_action(
                feed.snapshots(validated, prefix), manifest, feed.FETCH_ORDER
            )
        )
        ingest.quarantine_rejected(lake, validated)
        # Write the files before the manifest: if interrupted in between, the batch is replayed and rewrites them.
        ingest.write_snapshots(lake, updates)
        manifest.upsert(updates.drop("body"))

    process_available_batches(fetches, lake, "land_fetches", process_batch)
    return manifest


def upsert_silver(
    lake: Lake, stream: DataFrame, vocabulary: Vocabulary = Vocabulary()
) -> None:
    """Upsert a stream of landed records into bronze and silver, keeping one row per posting."""

    def process_batch(batch: DataFrame) -> None:
        merge.merge_bronze(lake, batch)
        merge.merge_silver(lake, vocabulary)

    process_available_batches(stream, lake, "upsert_silver", process_batch)


def refresh(
    lake: Lake, stream: DataFrame, vocabulary: Vocabulary = Vocabulary()
) -> None:
    """Merge a stream of landed records into all three layers, with the same result as a full rebuild."""
    process_available_batches(
        stream,
        lake,
        "refresh",
        lambda batch: merge.merge_layers(lake, batch, vocabulary),
    )
