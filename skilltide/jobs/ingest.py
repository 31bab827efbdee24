"""Ingest feed responses into the raw zone as snapshots."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.keys import DEFAULT_PREFIX, raw_key
from skilltide.operators import feed
from skilltide.scratch import checkpoint, save_and_reload
from skilltide.sources.lake import Lake

logger = logging.getLogger(__name__)


def land_fetches(
    lake: Lake, fetches: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Write the postings of each valid response under its timestamped key and return each fetch's outcome.

    Snapshots under other keys are preserved. The ``outcome`` is ``landed``, ``rejected``, or ``replaced``
    (by a later fetch in the same second), and is also written to the ``ingest_log`` table.
    """
    validated = checkpoint(feed.validate_fetches(fetches))
    write_snapshots(lake, feed.snapshots(validated, prefix))

    n_kept = feed.n_postings().cast("bigint")
    fetch_stats = checkpoint(
        validated.select(
            *feed.FETCH_ORDER,
            raw_key("fetched_at", prefix).alias("raw_key"),
            "problem",
            n_kept.alias("n_kept"),
            (F.array_size("elements") - n_kept).alias("n_dropped"),
        ).distinct()
    )
    landed = feed.get_latest_fetches(fetch_stats).select(
        "fetch_id", F.lit("landed").alias("outcome")
    )
    fallback_outcome = F.when(F.col("problem").isNull(), "replaced").otherwise(
        "rejected"
    )
    log_table = lake.table("ingest_log")
    log_table.overwrite(
        fetch_stats.join(landed, "fetch_id", "left").withColumn(
            "outcome", F.coalesce("outcome", fallback_outcome)
        )
    )
    return log_table.read()


def write_snapshots(lake: Lake, snapshots: DataFrame) -> None:
    """Write the output of :func:`skilltide.operators.feed.snapshots` to the raw zone."""
    lake.raw.write(snapshots.select(F.col("raw_key").alias("path"), "body"))


def quarantine_rejected(lake: Lake, validated: DataFrame) -> None:
    """Upsert rejected responses into the ``rejected_fetches`` table and log their count, if any."""
    rejected = save_and_reload(feed.rejected_fetches(validated))
    table = lake.table("rejected_fetches", key=["fetch_id"])
    n_rejected = rejected.count()
    if n_rejected or not table.exists():
        table.upsert(rejected)
    if n_rejected:
        logger.warning(
            "%d feed responses were rejected; see %s", n_rejected, table.path
        )


def split_payloads_into_records(lake: Lake, fetches: DataFrame) -> DataFrame:
    """Quarantine rejected responses and return one record per posting in ``fetches``."""
    quarantine_rejected(lake, feed.validate_fetches(fetches))
    return feed.split_payloads(fetches)
