"""Posting version history with validity intervals (SCD Type 2).

A window partitioned only by id would be skewed: all snapshots of a posting that never leaves the feed
would go to one task. Instead, snapshots are range-partitioned by id and fetch time, which gives roughly
equal partitions regardless of skew. Changes are detected within each bucket (one id's rows in one
partition, identified by the ``stretch`` column). Only a one-row summary per bucket goes through the
per-id window, which links adjacent buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.text import fingerprint
from skilltide.operators.dedupe import drop_null_ids
from skilltide.operators.ranking import get_latest_per_key
from skilltide.schemas import POSTING_FIELDS
from skilltide.scratch import checkpoint

_TRACKED_FIELDS = [name for name in POSTING_FIELDS if name != "id"]


def build_posting_versions(landed: DataFrame) -> DataFrame:
    """Return one row per id and version. A new version starts when any field changes between snapshots."""
    runs = checkpoint(_find_runs_per_bucket(landed))
    buckets = _link_adjacent_buckets(runs)

    # A bucket's first run continues the previous version if the content is unchanged.
    is_first_run = F.col("run") == 1
    bucket_window = Window.partitionBy("id", "stretch").orderBy("run")
    run_start = _run_start(F.struct("fetched_at", "place"))
    versioned_runs = runs.join(buckets, ["id", "stretch"]).withColumns(
        {
            "previous": F.when(is_first_run, F.col("stretch_before")).otherwise(
                F.lag("content").over(bucket_window)
            ),
            "next_start": F.coalesce(
                F.lead(run_start).over(bucket_window), "later_start"
            ),
            "version_no": (
                F.col("versions_before") + F.col("run") - F.col("continues").cast("int")
            ).cast("int"),
        }
    )
    end_ordinal = F.coalesce(F.col("next_start.ordinal"), F.col("n_total") + 1)
    return versioned_runs.filter(~(is_first_run & F.col("continues"))).select(
        "id",
        "version_no",
        "record_id",
        F.col("fetched_at").alias("valid_from"),
        F.col("next_start.fetched_at").alias("valid_to"),
        (end_ordinal - run_start.ordinal).alias("n_sightings"),
        _changed_fields(F.col("previous"), F.col("content")).alias("changed_fields"),
    )


def _find_runs_per_bucket(landed: DataFrame) -> DataFrame:
    """Return the first snapshot of each run of consecutive identical snapshots in a bucket.

    ``run`` is the run number and ``place`` is the snapshot's row number, both within the bucket.
    """
    fields = [
        fingerprint(name).alias(name) if name == "description" else name
        for name in _TRACKED_FIELDS
    ]
    records = drop_null_ids(landed).select(
        "id", "fetched_at", "record_id", F.struct(*fields).alias("content")
    )
    # Range boundaries are sampled once, so a retried task gets the same rows and partition id.
    partitioned = get_latest_per_key(
        records, ["id", "fetched_at"], ["record_id"]
    ).repartitionByRange("id", "fetched_at")
    snapshots = partitioned.withColumn("stretch", F.spark_partition_id())

    bucket_window = Window.partitionBy("id", "stretch")
    ordered_window = bucket_window.orderBy("fetched_at")
    numbered = snapshots.withColumns(
        {
            "place": F.row_number().over(ordered_window),
            "n_in_stretch": F.count("*").over(bucket_window),
            "repeats": F.col("content").eqNullSafe(
                F.lag("content").over(ordered_window)
            ),
        }
    )
    return (
        numbered.filter(~F.col("repeats"))
        .drop("repeats")
        .withColumn("run", F.row_number().over(ordered_window))
    )


def _link_adjacent_buckets(runs: DataFrame) -> DataFrame:
    """Return each bucket's preceding content, snapshot and version offsets, and the next version start after it."""
    run_start = F.struct("fetched_at", "place")
    buckets = runs.groupBy("id", "stretch").agg(
        F.max("n_in_stretch").alias("n"),
        F.count("*").alias("n_runs"),
        F.min_by("content", "run").alias("first_content"),
        F.max_by("content", "run").alias("last_content"),
        F.min(run_start).alias("first_run"),
        F.min(F.when(F.col("run") == 2, run_start)).alias("second_run"),
    )
    id_window = Window.partitionBy("id")
    ordered_window = id_window.orderBy("stretch")
    linked_buckets = buckets.withColumns(
        {
            "stretch_before": F.lag("last_content").over(ordered_window),
            "sightings_before": F.sum("n").over(ordered_window) - F.col("n"),
            "n_total": F.sum("n").over(id_window),
        }
    ).withColumn(
        "continues", F.col("first_content").eqNullSafe(F.col("stretch_before"))
    )

    n_versions = F.col("n_runs") - F.col("continues").cast("int")
    first_new_run = F.when(F.col("continues"), F.col("second_run")).otherwise(
        F.col("first_run")
    )
    first_version_start = F.when(first_new_run.isNotNull(), _run_start(first_new_run))
    later_buckets_window = id_window.orderBy(F.desc("stretch")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return linked_buckets.select(
        "id",
        "stretch",
        "stretch_before",
        "continues",
        "sightings_before",
        "n_total",
        (F.sum(n_versions).over(ordered_window) - n_versions).alias("versions_before"),
        F.min(first_version_start).over(later_buckets_window).alias("later_start"),
    )


def _run_start(run: Column) -> Column:
    """Return a struct of the run's start time and the ordinal of that snapshot among all snapshots of its id."""
    return F.struct(
        run.fetched_at.alias("fetched_at"),
        (F.col("sightings_before") + run.place).alias("ordinal"),
    )


def _changed_fields(previous: Column, current: Column) -> Column:
    changed = [
        F.when(previous.isNotNull() & ~previous[name].eqNullSafe(current[name]), name)
        for name in _TRACKED_FIELDS
    ]
    return F.array_compact(F.array(*changed))
