"""Alerts and running counts over a stream of landed records. Every version of a posting counts, not just the latest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import SECONDS_PER_HOUR, utc_day
from skilltide.operators.dedupe import drop_null_ids
from skilltide.operators.tagging import explode_skills, with_skills
from skilltide.scratch import save_and_reload
from skilltide.sources.lake import Lake
from skilltide.sources.table import Table
from skilltide.streaming.runner import (
    process_available_batches,
    process_available_batches_with_id,
)

_COUNT_COLUMNS = ("n_rows", "n_records", "n_null_id", "n_late")


def skill_alerts(lake: Lake, stream: DataFrame, skills: Sequence[str]) -> DataFrame:
    """Append an alert to ``skill_alerts`` the first time a posting mentions a skill, and return all alerts so far."""
    alerts = lake.table("skill_alerts", key=["id", "skill"])

    def process_batch(batch: DataFrame) -> None:
        mentions = explode_skills(with_skills(drop_null_ids(batch), skills))
        alerts.insert_missing(
            mentions.groupBy("id", "skill").agg(F.min("record_id").alias("record_id"))
        )

    process_available_batches(stream, lake, "skill_alerts", process_batch)
    return alerts.read()


def landing_monitor(lake: Lake, stream: DataFrame, late_after_hours: int = 24) -> Table:
    """Count rows, distinct records, records with a null id and late-arriving records per fetch day.

    The ``landed_records`` table tracks each record's delivery count and latest batch ID. The daily
    metrics are updated incrementally from only the records in each micro-batch.
    """
    records = lake.table("landed_records", key=["record_id"])
    monitor = lake.table("landing_monitor")
    delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = batch.groupBy(
            "record_id",
            utc_day("fetched_at").alias("fetch_day"),
            F.col("id").isNull().alias("no_id"),
            (delay > late_after_hours * SECONDS_PER_HOUR * 1_000_000).alias("late"),
            "landed_at",
        ).agg(F.count("*").alias("n_rows"), F.lit(batch_id).cast("long").alias("batch"))
        if records.exists():
            updates = save_and_reload(updates)
            existing = records.lookup(updates).select(
                "record_id", F.struct("n_rows", "batch").alias("known")
            )
            unprocessed = updates.join(existing, "record_id", "left").filter(
                ~F.col("known.batch").eqNullSafe(batch_id)
            )
            total = F.col("n_rows") + F.coalesce("known.n_rows", F.lit(0))
            updates = unprocessed.withColumn("n_rows", total).drop("known")
        records.upsert(updates)

        changes = records.unseen_by(monitor)
        if changes is None:
            metrics = _compute_daily_deltas(records.read(), 1)
        else:
            metrics = monitor.read().union(_compute_daily_deltas(changes.added, 1))
            metrics = metrics.union(_compute_daily_deltas(changes.removed, -1))
        sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        daily_metrics = metrics.groupBy("fetch_day").agg(
            *sums, F.max("last_landed_at").alias("last_landed_at")
        )
        monitor.overwrite(daily_metrics, basis=records.latest().version)

    process_available_batches_with_id(stream, lake, "landing_monitor", process_batch)
    return monitor


def _compute_daily_deltas(records: DataFrame, sign: int) -> DataFrame:
    """Return each record's contribution to the daily metrics, or its retraction if ``sign`` is -1."""
    increments = (F.col("n_rows"), F.lit(1), F.col("no_id"), F.col("late"))
    deltas = [
        (sign * increment.cast("long")).alias(name)
        for name, increment in zip(_COUNT_COLUMNS, increments)
    ]
    return records.select(
        "fetch_day", *deltas, F.col("landed_at").alias("last_landed_at")
    )
