"""Queries that build or update the medallion layers."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.analytics.extraction import compare_skill_counts
from skilltide.functions.keys import raw_key
from skilltide.jobs import (
    evolution,
    exchange,
    ingest,
    layers,
    merge,
    publishing,
    recovery,
    refresh,
    retention,
    weekly,
)
from skilltide.operators import feed
from skilltide.operators.dedupe import deduplicate_with_stats
from skilltide.operators.ranking import top_k_per_group
from skilltide.operators.tagging import enrich
from skilltide.plans import views
from skilltide.schemas import POSTING_FIELDS
from skilltide.scratch import new_scratch_path, save_and_reload
from skilltide.sources.inputs import Inputs
from skilltide.sources.lake import DisposableLake, Lake
from skilltide.vocabulary import Vocabulary

# Newer feed fields that are not part of the declared schema.
ADDED_FIELDS_SCHEMA = "url string, verified boolean, benefits array<string>, pay struct<currency: string, period: string>"
TAKEDOWN_COMPANY = "quorvanta talent bureau"


def dedupe_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each posting, with its record count and first fetch time."""
    postings = deduplicate_with_stats(Inputs(spark, data_dir).read("raw_postings"))
    return postings.select(
        *POSTING_FIELDS, "record_id", "fetched_at", "n_copies", "first_fetched_at"
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze from the raw files: one typed row per posting id."""
    lake = views.restore_lake(Inputs(spark, data_dir))
    layers.build_bronze(lake)
    return lake.bronze.read().select(*POSTING_FIELDS, "fetched_at")


def silver_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the bronze table, enriching each posting with skills, seniority, work mode and week."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    layers.build_bronze(lake, inputs.read("raw_postings"))
    layers.build_silver(lake, Vocabulary(inputs.skills, inputs.rules))
    return lake.silver.read().select(
        *POSTING_FIELDS, "skills", "seniority", "work_mode", "ingest_week"
    )


def gold_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the silver table: posting counts by week and skill, compared with the previous count."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.silver.overwrite(
        enrich(views.latest_postings(inputs), Vocabulary(inputs.skills))
    )
    layers.build_gold(lake)
    return lake.gold.read()


def medallion_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all three layers from the raw files, and return gold."""
    inputs = Inputs(spark, data_dir)
    lake = views.restore_lake(inputs)
    layers.rebuild(lake, Vocabulary(inputs.skills))
    return lake.gold.read()


def weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly pipeline from feed responses to the report prompt, and return the latest week's gold rows."""
    inputs = Inputs(spark, data_dir)
    return weekly.run_weekly_pipeline(
        Lake.scratch(spark), inputs.read("feed_fetches"), Vocabulary(inputs.skills)
    )


def bronze_upsert(
    spark: SparkSession, data_dir: str, cut_off: dt.datetime = views.CUT_OFF
) -> DataFrame:
    """Build bronze as of ``cut_off``, upsert the remaining records, and return each posting with its merge action."""
    initial_records, batch = views.split_landed_at_cut_off(
        Inputs(spark, data_dir), cut_off
    )
    lake = Lake.scratch(spark)
    layers.build_bronze(lake, initial_records)
    actions = merge.merge_bronze(lake, batch)
    merged = lake.bronze.read().join(actions, "id", "left")
    return merged.select(
        *POSTING_FIELDS,
        "record_id",
        "fetched_at",
        F.coalesce("action", F.lit("untouched")).alias("action"),
    )


def gold_merge(
    spark: SparkSession, data_dir: str, cut_off: dt.datetime = views.CUT_OFF
) -> DataFrame:
    """Build gold as of ``cut_off``, then apply and return the inserts, updates and deletes that bring it up to date."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    initial_records, batch = views.split_landed_at_cut_off(inputs, cut_off)
    vocabulary = Vocabulary(inputs.skills)
    layers.rebuild(lake, vocabulary, copies=initial_records, in_key_order=True)
    return merge.merge_layers(lake, batch, vocabulary)


def reextract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from bronze with whole-token matching, and compare counts with substring matching."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    vocabulary = Vocabulary(inputs.skills)
    layers.rebuild(lake, vocabulary, copies=inputs.read("raw_postings"))
    substring_gold = lake.gold.read()
    layers.rebuild(lake, replace(vocabulary, whole_tokens=True), start="silver")
    return compare_skill_counts(substring_gold, lake.gold.read())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers and reconcile their row counts with the landed records, failing on a mismatch."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    landed = inputs.read("raw_postings")
    layers.rebuild(lake, Vocabulary(inputs.skills), copies=landed)
    return layers.reconcile_layers(lake, landed)


def recovered_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the increase in each weekly skill count after imputing a week for undated postings."""
    inputs = Inputs(spark, data_dir)
    return recovery.recover_weeks(
        Lake.scratch(spark), inputs.read("raw_postings"), inputs.skills
    )


def export_layers(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = ("parquet", "orc")
) -> DataFrame:
    """Export the three layers as plain tables in each format, and compute control totals from the exports."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    root = new_scratch_path(spark, "export")
    layers.rebuild(lake, Vocabulary(inputs.skills), copies=inputs.read("raw_postings"))

    def export_and_compute_totals(fmt: str, layer: str) -> DataFrame:
        exported = spark.read.format(fmt).load(
            exchange.export_layer(lake, layer, root, fmt)
        )
        return exchange.compute_control_totals(exported).select(
            F.lit(fmt).alias("format"), F.lit(layer).alias("layer"), "*"
        )

    return reduce(
        DataFrame.union,
        [
            export_and_compute_totals(fmt, layer)
            for fmt in formats
            for layer in layers.STAGES
        ],
    )


def publish_layers(
    spark: SparkSession, data_dir: str, cut_off: dt.datetime = views.CUT_OFF
) -> DataFrame:
    """Publish the layers as of ``cut_off``, republish with all rows under the same table names, and read back each run."""
    inputs = Inputs(spark, data_dir)
    suffix = uuid.uuid4().hex
    table_names = {layer: f"{layer}_{suffix}" for layer in layers.STAGES}

    def publish_and_read(run: int, records: DataFrame) -> DataFrame:
        lake = Lake.scratch(spark)
        layers.rebuild(lake, Vocabulary(inputs.skills), copies=records)
        publishing.publish_layers(lake, table_names)
        row_counts = {
            f"{layer}_rows": F.lit(spark.table(table_names[layer]).count())
            for layer in ("bronze", "silver")
        }
        gold = spark.table(table_names["gold"]).select(F.lit(run).alias("run"), "*")
        return save_and_reload(
            gold.withColumns(
                {name: count.cast("long") for name, count in row_counts.items()}
            )
        )

    initial_records, _ = views.split_landed_at_cut_off(inputs, cut_off)
    return publish_and_read(1, initial_records).union(
        publish_and_read(2, inputs.read("raw_postings"))
    )


def refresh_replaced_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gold counts before and after the last valid fetch in each second overwrites the first one's snapshot."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)

    def ingest_and_refresh_gold(fetches: DataFrame) -> DataFrame:
        ingest.write_snapshots(lake, feed.snapshots(fetches))
        refresh.refresh_from_raw_zone(lake, Vocabulary(inputs.skills))
        return lake.gold.read()

    valid_fetches = save_and_reload(
        feed.validate_fetches(inputs.read("feed_fetches")).filter(
            F.col("problem").isNull()
        )
    )
    fetch_keys = valid_fetches.select(
        *feed.FETCH_ORDER, raw_key("fetched_at").alias("raw_key")
    )
    first_fetch_ids = save_and_reload(
        top_k_per_group(fetch_keys, ["raw_key"], feed.FETCH_ORDER, 1).select("fetch_id")
    )
    gold_before = ingest_and_refresh_gold(
        valid_fetches.join(first_fetch_ids, "fetch_id", "left_semi")
    )
    gold_after = ingest_and_refresh_gold(
        valid_fetches.join(first_fetch_ids, "fetch_id", "left_anti")
    )
    return (
        compare_skill_counts(gold_before, gold_after)
        .drop("removed")
        .withColumnRenamed("new_count", "job_count")
    )


def evolve_layer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze and silver with the declared schema, then backfill the newer fields in both from the raw zone."""
    inputs = Inputs(spark, data_dir)
    lake = views.restore_lake(inputs)
    layers.build_bronze(lake)
    layers.build_silver(lake, Vocabulary(inputs.skills))
    evolution.add_fields(lake, ADDED_FIELDS_SCHEMA)
    pay_columns = [
        F.col("pay")[name].alias(f"pay_{name}") for name in ("currency", "period")
    ]
    return lake.silver.read().select(
        "id", "skills", "url", "verified", "benefits", *pay_columns
    )


def erase_company(
    spark: SparkSession, data_dir: str, company: str = TAKEDOWN_COMPANY
) -> DataFrame:
    """Erase a company's postings from the landed table and all layers, and return gold with the erased counts."""
    inputs = Inputs(spark, data_dir)
    lake = DisposableLake(spark)
    vocabulary = Vocabulary(inputs.skills)
    lake.landed.overwrite(inputs.read("raw_postings"))
    layers.rebuild(lake, vocabulary, copies=lake.landed.read(), in_key_order=True)
    gold_before = save_and_reload(lake.gold.read())
    retention.erase_company(lake, company, vocabulary)
    lake.delete_earlier_versions()
    return retention.with_erased_counts(lake.gold.read(), gold_before)


def expire_postings(
    spark: SparkSession,
    data_dir: str,
    cut_off: dt.datetime = views.CUT_OFF,
    keep_days: int = retention.RETENTION_DAYS,
) -> DataFrame:
    """Expire postings past retention at ``cut_off``, merge later records, and split gold counts by retention status."""
    inputs = Inputs(spark, data_dir)
    lake = DisposableLake(spark)
    initial_records, batch = views.split_landed_at_cut_off(inputs, cut_off)
    vocabulary = Vocabulary(inputs.skills)
    layers.rebuild(lake, vocabulary, copies=initial_records)
    retention.expire_postings(lake, cut_off, keep_days, vocabulary)
    lake.delete_earlier_versions()
    merge.merge_layers(lake, batch, vocabulary)
    return retention.split_gold_by_retention(lake)
