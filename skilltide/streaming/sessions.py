"""Incrementally sessionize out-of-order sightings into periods of continuous listing.

Spark's session windows either require a watermark or emit every session in every batch. Instead, the
``sightings`` table deduplicates sightings, and each micro-batch merges the new ones into the existing
sessions for their ids. Sightings are pre-aggregated into time buckets as long as the session gap. A bucket
never spans two sessions, so a frequently seen id contributes only a few rows to its window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.dates import SECONDS_PER_HOUR
from skilltide.operators.dedupe import drop_null_ids
from skilltide.scratch import save_and_reload
from skilltide.sources.lake import Lake
from skilltide.sources.table import Table
from skilltide.streaming.runner import process_available_batches


def listing_sessions(lake: Lake, stream: DataFrame, gap_hours: int = 240) -> Table:
    """Maintain one row per posting and session. A gap of more than ``gap_hours`` starts a new session."""
    gap_micros = gap_hours * SECONDS_PER_HOUR * 1_000_000
    sightings = lake.table("sightings", key=["id", "fetched_at"])
    sessions = lake.table("listing_sessions", key=["id"])

    def process_batch(batch: DataFrame) -> None:
        sightings.insert_missing(
            drop_null_ids(batch).select("id", "fetched_at").distinct()
        )
        changes = sightings.unseen_by(sessions)
        source_version = sightings.latest().version
        if changes is None:
            sessions.overwrite(
                _merge_sessions(_slots(sightings.read(), gap_micros), gap_micros),
                basis=source_version,
            )
            sessions.compact_if_due()
        else:
            slots = save_and_reload(_slots(changes.added, gap_micros))
            sessions.upsert(
                _merge_sessions(slots.union(sessions.lookup(slots)), gap_micros),
                basis=source_version,
            )

    process_available_batches(stream, lake, "listing_sessions", process_batch)
    return sessions


def _slots(sightings: DataFrame, gap_micros: int) -> DataFrame:
    fetched_micros = F.unix_micros("fetched_at")
    intervals = sightings.groupBy(
        "id", (fetched_micros - F.pmod(fetched_micros, F.lit(gap_micros))).alias("slot")
    ).agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("n_sightings"),
    )
    return intervals.drop("slot")


def _merge_sessions(intervals: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each id's intervals that overlap or are within ``gap_micros`` of each other."""
    window = Window.partitionBy("id").orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("first_seen") - F.unix_micros(previous_end)
    sessionized = intervals.withColumn("breaks", idle_micros > gap_micros).withColumn(
        "session", F.count_if("breaks").over(window)
    )
    sessions = sessionized.groupBy("id", "session").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_sightings").alias("n_sightings"),
    )
    return sessions.drop("session")
