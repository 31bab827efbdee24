"""Tests for the physical plan properties that jobs need to scale on a cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skilltide import scratch
from skilltide.jobs import layers
from skilltide.operators import late_fetch
from skilltide.operators.dedupe import current_postings, with_posting_text
from skilltide.operators.tagging import enrich
from skilltide.operators.trends import compute_skill_trends
from skilltide.plans import discover_queries, views
from skilltide.sources.inputs import Inputs
from tests.support import assert_same_rows, get_executed_plan, settings

SINGLE_PASS_QUERIES = """
    latest_week_trends top_risers weekly_prompts calendar_trends segment_trends skill_share_trends skill_streaks
    skill_spikes skill_growth demand_breakdown top_employers company_skill_adoption
    approx_salary_quantiles gold_restatements token_skills tag_agreement substring_false_hits forecast_skill_demand
""".split()


@pytest.fixture(scope="module")
def inputs(spark, sample_dir) -> Inputs:
    return Inputs(spark, sample_dir)


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_text_is_scanned_and_matched_once_in_jvm(spark, sample_dir, name):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_executed_plan(discover_queries()[name](spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert sum("THEN tensorflow" in line for line in plan.splitlines()) == 1
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


def test_tagging_needs_no_shuffle(inputs):
    assert "Exchange" not in get_executed_plan(enrich(inputs.read("raw_postings")))


def test_silver_build_matches_all_terms_in_single_pass(lake, inputs, monkeypatch):
    layers.build_bronze(lake, inputs.read("raw_postings"))
    written_dfs = []
    monkeypatch.setattr(
        lake.silver, "overwrite", lambda df, **_: written_dfs.append(df)
    )
    layers.build_silver(lake)
    plan = get_executed_plan(written_dfs[0])
    assert plan.count("ArrowEvalPython") == 1 and not re.search(
        "(?i)contains|Exchange", plan
    )
    assert_same_rows(written_dfs[0], enrich(lake.bronze.read()))


def test_deduplication_runs_partially_before_shuffle_and_prunes_columns(inputs):
    plan = get_executed_plan(views.gold(inputs))
    assert re.search(
        r"Exchange hashpartitioning\(id[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial",
        plan,
    )
    assert "PushedFilters: [IsNotNull(id)]" in plan
    assert re.findall(r"(\w+)#", plan.split("FileScan parquet [")[1].split("]")[0]) == (
        "record_id fetched_at id position description date".split()
    )


@pytest.mark.parametrize(
    "condition", ["true", "record_id % 3 > 0", "record_id < -1000"]
)
def test_late_materialization_returns_same_postings_without_shuffle(
    spark, awkward_dir, monkeypatch, condition
):
    monkeypatch.setattr(late_fetch, "STRETCH_BITS", 6)
    landed_df = Inputs(spark, awkward_dir).read("raw_postings")
    duplicated_df = scratch.save_and_reload(
        landed_df.union(landed_df.orderBy("id"))
    ).filter(condition)
    postings_df = late_fetch.current_postings_in_place(duplicated_df)
    assert postings_df.dtypes == current_postings(
        duplicated_df
    ).dtypes and "Exchange" not in get_executed_plan(postings_df)
    assert_same_rows(postings_df, current_postings(duplicated_df))


def test_gold_reads_two_columns_of_silver(lake, inputs):
    layers.rebuild(lake, copies=inputs.read("raw_postings"))
    assert (
        "ReadSchema: struct<skills:array<string>,ingest_week:date>"
        in get_executed_plan(compute_skill_trends(lake.silver.read()))
    )


def test_posting_text_lookup_pushes_down_id_filter(spark, inputs):
    selected_ids_df = scratch.save_and_reload(
        spark.range(3).select(F.col("id").cast("string"))
    )
    plan = get_executed_plan(
        with_posting_text(
            selected_ids_df, current_postings(inputs.read("raw_postings"))
        )
    )
    assert re.search(r"PushedFilters: \[.*In\(id, ", plan)


def test_join_broadcasts_small_materialized_side_and_handles_skew_otherwise(spark):
    id_col = F.col("id")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        F.when(id_col % 3 < 2, 0).otherwise(id_col).alias("key"),
        F.md5(id_col.cast("string")),
    )
    key_counts_df = scratch.save_and_reload(skewed_df.groupBy("key").count())
    assert re.search(
        "BroadcastHashJoin.*BuildRight",
        get_executed_plan(skewed_df.join(key_counts_df, "key")),
    )

    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, skew_join_conf):
        joined_df = skewed_df.join(key_counts_df, "key")
        joined_df.collect()
        assert "skew=true" in get_executed_plan(joined_df)


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.save_and_reload(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_rejects_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
