"""Helpers for running streaming queries with ``foreachBatch`` and the available-now trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from skilltide.sources.lake import Lake


def process_available_batches_with_id(
    stream: DataFrame,
    lake: Lake,
    name: str,
    handler: Callable[[DataFrame, int], object],
) -> None:
    """Call ``handler`` with each micro-batch since the last run and its batch ID, and wait for termination.

    After an interruption, the last batch may be replayed with the same ID, so ``handler`` must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", lake.checkpoint(name)
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_available_batches(
    stream: DataFrame, lake: Lake, name: str, handler: Callable[[DataFrame], object]
) -> None:
    """Run :func:`process_available_batches_with_id` with a ``handler`` that does not need the batch ID."""
    process_available_batches_with_id(
        stream, lake, name, lambda batch, _: handler(batch)
    )
