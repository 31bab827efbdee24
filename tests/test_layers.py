from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skilltide import schemas
from skilltide.jobs import layers, merge, weekly
from skilltide.operators.dedupe import current_postings
from skilltide.operators.tagging import enrich
from skilltide.operators.trends import apply_gold_changes, compute_skill_trends
from skilltide.plans.layers.queries import gold_merge
from skilltide.sources import table as table_module
from skilltide.sources.inputs import Inputs
from skilltide.vocabulary import Vocabulary
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    landed_row,
    utc,
    write_parquet,
    written_plans,
)


@pytest.fixture(scope="module")
def landed(spark, awkward_dir):
    return Inputs(spark, awkward_dir).read("raw_postings")


def test_deduplication_keeps_entire_latest_record(spark):
    raw_rows = [
        landed_row(9, "a", "2026-01-01", company="older, with a greater record"),
        landed_row(1, "a", "2026-01-02", company="tied"),
        landed_row(2, "a", "2026-01-02", company=None),
        landed_row(3, "", company="empty id"),
        landed_row(4, None, company="no id"),
    ]
    assert_same_rows(
        current_postings(create_df(spark, raw_rows * 2)).select("id", "company"),
        [("a", None), ("", "empty id")],
    )


def test_deduplication_is_order_independent_and_idempotent(landed):
    deduplicated_df = current_postings(landed)
    assert_same_rows(
        current_postings(landed.union(landed).orderBy(F.rand(1))), deduplicated_df
    )
    assert_same_rows(current_postings(deduplicated_df), deduplicated_df)


def test_rebuild_from_later_stage_leaves_bronze_unchanged(lake, landed):
    layers.build_bronze(lake, landed)
    with pytest.raises(FileNotFoundError):
        layers.rebuild(lake, start="gold")
    vocabulary = Vocabulary(("go", "sql"), whole_tokens=True)
    layers.rebuild(lake, vocabulary, start="silver")
    assert lake.bronze.latest().version == 1
    assert_same_rows(
        lake.gold.read(),
        compute_skill_trends(enrich(current_postings(landed), vocabulary)),
    )


def test_weekly_pipeline_is_idempotent(spark, lake, awkward_dir):
    fetches_df = Inputs(spark, awkward_dir).read("feed_fetches")
    tables = [lake.bronze, lake.silver, lake.gold, lake.table("report_prompt")]
    latest_week_rows = weekly.run_weekly_pipeline(lake, fetches_df).collect()
    first_run = [table.read().collect() for table in tables]
    assert (
        all(first_run)
        and str(latest_week_rows[0].ingest_week) == first_run[-1][0].week_label
    )

    assert_same_rows(weekly.run_weekly_pipeline(lake, fetches_df), latest_week_rows)
    for table, rows in zip(tables, first_run):
        assert_same_rows(table.read(), rows)


def test_reconciliation_raises_on_layer_mismatch(lake, landed):
    layers.rebuild(lake, copies=landed)
    lake.silver.overwrite(lake.silver.read().filter(F.size("skills") != 1))
    with pytest.raises(
        layers.LayerMismatchError, match="bronze and silver; silver and gold"
    ):
        layers.reconcile_layers(lake, landed)


def test_late_arriving_record_does_not_overwrite_newer_record(spark, lake):
    existing_rows = [
        landed_row(1, "edited"),
        landed_row(2, "late", "2026-01-09"),
        landed_row(3, "left alone"),
    ]
    batch_df = create_df(
        spark,
        [
            landed_row(4, "edited", "2026-01-06"),
            landed_row(5, "late", "2026-01-08"),
            landed_row(6, "new"),
        ],
    )
    layers.build_bronze(lake, create_df(spark, existing_rows))
    expected = [("edited", 4), ("late", 2), ("left alone", 3), ("new", 6)]

    assert_same_rows(
        merge.merge_bronze(lake, batch_df),
        [("edited", "updated"), ("late", "stale"), ("new", "inserted")],
    )
    assert_same_rows(lake.bronze.read().select("id", "record_id"), expected)
    assert {row.action for row in merge.merge_bronze(lake, batch_df).collect()} == {
        "stale"
    }
    assert_same_rows(lake.bronze.read().select("id", "record_id"), expected)


def test_merging_an_update_adjusts_gold_counts_and_is_idempotent(spark, lake):
    raw_rows = [
        landed_row(1, "a", description="vue", date="2026-01-05"),
        landed_row(2, "b", description="vue", date=None),
    ]
    layers.rebuild(lake, copies=create_df(spark, raw_rows))
    update_df = create_df(
        spark, [landed_row(3, "b", "2026-01-06", description="rust", date="2026-01-12")]
    )

    changes_df = merge.merge_layers(lake, update_df)
    assert_same_rows(
        changes_df,
        [
            (None, "vue", None, None, None, None, "delete"),
            (day("2026-01-05"), "vue", 1, None, 1, "new", "update"),
            (day("2026-01-12"), "rust", 1, None, 1, "new", "insert"),
        ],
    )
    gold_df = lake.gold.read()
    assert_same_rows(gold_df, compute_skill_trends(lake.silver.read()))
    assert_same_rows(apply_gold_changes(gold_df, changes_df), gold_df)
    assert merge.merge_layers(lake, update_df).isEmpty()
    assert_same_rows(lake.gold.read(), gold_df)


def test_gold_catches_up_after_multiple_merges_and_silver_rebuild(lake, landed):
    batches = [
        landed.filter(F.pmod("record_id", F.lit(3)) == bucket) for bucket in range(3)
    ]
    layers.rebuild(lake, copies=batches[0])
    for batch_df in batches[1:]:
        merge.merge_bronze(lake, batch_df)
        merge.merge_silver(lake)
    merge.merge_gold(lake)
    assert_same_rows(
        lake.gold.read(), compute_skill_trends(enrich(current_postings(landed)))
    )

    layers.build_silver(lake, Vocabulary(("sql",)))
    merge.merge_gold(lake)
    assert_same_rows(
        lake.gold.read(),
        compute_skill_trends(enrich(current_postings(landed), Vocabulary(("sql",)))),
    )


def test_merge_into_large_layers_sorts_by_id_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "SORT_AT_BYTES", 1)
    initial_rows = [landed_row(n, str(n), position="vue") for n in range(5_000)]
    incremental_rows = [
        *[landed_row(5_000, "1", "2026-02-02", position="rust")] * 2,
        landed_row(5_001, "2", "2026-02-02"),
        landed_row(5_002, None, "2026-02-02", position="rust"),
        landed_row(5_003, "", "2026-02-02", position="rust"),
        landed_row(
            5_004, "3", "2026-01-01", position="rust", landed_at=utc("2026-02-02")
        ),
    ]
    write_parquet(
        tmp_path / "raw_postings.parquet",
        initial_rows * 2 + incremental_rows,
        schemas.LANDED_POSTING,
    )
    write_parquet(
        tmp_path / "known_skills.parquet",
        [{"term": "rust"}, {"term": "vue"}],
        schemas.KNOWN_SKILL,
    )

    with written_plans(spark) as plans:
        changes_df = gold_merge(spark, str(tmp_path), utc("2026-02-01"))
    assert_same_rows(
        changes_df,
        [
            (None, "vue", 4_998, None, 4_998, "new", "update"),
            (None, "rust", 2, None, 2, "new", "insert"),
        ],
    )
    assert [
        folder for folder, plan in plans.items() if "rangepartitioning" in plan
    ] == ["bronze/00000001-snapshot"]


@pytest.mark.parametrize("is_earlier", ["record_id % 9 > 0", "true", "false"])
def test_merge_into_key_sorted_layers_matches_full_rebuild(
    lake, landed, monkeypatch, is_earlier
):
    monkeypatch.setattr(table_module, "SORT_AT_BYTES", 1)
    layers.rebuild(lake, copies=landed.filter(is_earlier), in_key_order=True)
    merge.merge_layers(lake, landed.filter(f"NOT ({is_earlier})"))
    expected_silver_df = enrich(current_postings(landed))
    assert_same_rows(lake.silver.read(), expected_silver_df)
    assert_same_rows(lake.gold.read(), compute_skill_trends(expected_silver_df))


def test_silver_merge_avoids_bronze_lookup(spark, lake, monkeypatch):
    layers.rebuild(lake, copies=create_df(spark, [landed_row(1, "a", position="vue")]))
    merge.merge_bronze(lake, create_df(spark, [landed_row(2, "a", position="rust")]))
    monkeypatch.setattr(
        lake.bronze, "lookup", lambda *_: pytest.fail("Bronze was searched.")
    )
    merge.merge_silver(lake)
    assert_same_rows(lake.silver.read().select("id", "skills"), [("a", ["rust"])])
