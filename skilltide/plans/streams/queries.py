"""Queries that read an input table as a stream and return the sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skilltide.sources.inputs import Inputs
from skilltide.sources.lake import Lake
from skilltide.streaming import demand, layers, monitors, sessions
from skilltide.vocabulary import Vocabulary


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed responses as they arrive, and return the manifest mapping each snapshot to its fetch."""
    manifest = layers.land_fetches(
        Lake.scratch(spark), Inputs(spark, data_dir).stream("feed_fetches")
    )
    return manifest.read().select("raw_key", "fetch_id", "n_kept")


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming records into silver, keeping one tagged row per posting."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    layers.upsert_silver(
        lake, inputs.stream("raw_postings"), Vocabulary(inputs.skills, inputs.rules)
    )
    return lake.silver.read().select(
        "id", "record_id", "skills", "seniority", "work_mode", "ingest_week"
    )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming records into the layers and return gold. The result matches a full rebuild."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    layers.refresh(lake, inputs.stream("raw_postings"), Vocabulary(inputs.skills))
    return lake.gold.read()


def stream_skill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per posting and skill, including skills added by an edit."""
    inputs = Inputs(spark, data_dir)
    return monitors.skill_alerts(
        Lake.scratch(spark), inputs.stream("raw_postings"), inputs.skills
    )


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct postings per skill over a four-week sliding window."""
    inputs = Inputs(spark, data_dir)
    return demand.update_sliding_demand(
        Lake.scratch(spark), inputs.stream("raw_postings"), inputs.skills
    ).read()


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor daily volume, redeliveries, missing ids and late-arriving records."""
    return monitors.landing_monitor(
        Lake.scratch(spark), Inputs(spark, data_dir).stream("raw_postings")
    ).read()


def stream_listing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each posting's records, closing a listing session after a gap of more than ten days."""
    return sessions.listing_sessions(
        Lake.scratch(spark), Inputs(spark, data_dir).stream("raw_postings")
    ).read()
