"""Queries over feed responses and raw files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skilltide.jobs import compaction, ingest, layers, recovery
from skilltide.plans import views
from skilltide.sources.inputs import Inputs
from skilltide.sources.lake import Lake


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each valid feed response as a dated snapshot and return the outcome of every fetch."""
    fetch_log = ingest.land_fetches(
        Lake.scratch(spark), Inputs(spark, data_dir).read("feed_fetches")
    )
    return fetch_log.select("fetch_id", "raw_key", "outcome", "n_kept", "n_dropped")


def payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split stored responses into one record per posting, keeping all fields. Invalid responses are quarantined."""
    return ingest.split_payloads_into_records(
        Lake.scratch(spark), Inputs(spark, data_dir).read("feed_fetches")
    )


def raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw records using the declared schema, with their source file and fetch metadata."""
    return layers.read_raw_records(views.restore_lake(Inputs(spark, data_dir))).drop(
        "place_in_file"
    )


def raw_week_scan(
    spark: SparkSession, data_dir: str, week_start: dt.date = views.CUT_OFF.date()
) -> DataFrame:
    """Read records from one fetch week and from files with no timestamp, without scanning the rest of the raw zone."""
    lake = views.restore_lake(Inputs(spark, data_dir))
    return layers.read_records_fetched_between(
        lake, week_start, week_start + dt.timedelta(days=6)
    ).drop("place_in_file")


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small raw files into weekly partitions and return the counts for each week."""
    return compaction.compact_raw_zone(views.restore_lake(Inputs(spark, data_dir)))


def salvage_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover postings from truncated or pretty-printed raw files and re-land them for the bronze stage."""
    return recovery.salvage_files(views.restore_lake(Inputs(spark, data_dir)))
