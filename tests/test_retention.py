"""Tests for posting expiry and company erasure. All companies and postings are synthetic."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skilltide.cli import main
from skilltide.jobs import layers, merge, retention
from skilltide.jobs.expired import get_counted_changes
from skilltide.jobs.refresh import refresh_from_raw_zone
from skilltide.operators.dedupe import current_postings
from skilltide.operators.tagging import enrich
from skilltide.operators.trends import compute_skill_trends
from skilltide.scratch import save_and_reload
from skilltide.sources import table as table_module
from skilltide.sources.key_order import PAGE_ROWS
from skilltide.sources.lake import DisposableLake, Lake
from skilltide.vocabulary import Vocabulary
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    write_raw_files,
    landed_row,
    get_executed_plan,
    count_scanned_rows,
    settings,
    snapshot_key,
    get_scanned_tables,
    utc,
    written_plans,
)

SKILLS = Vocabulary(("java", "rust"))
NOW = utc("2026-02-22")
AGED_ROWS = [
    landed_row(1, "stays old", "2026-01-10", position="bygone rust", date="2026-01-05"),
    landed_row(2, "revived", "2026-01-10", position="bygone rust", date="2026-01-05"),
    landed_row(3, "undated", "2026-01-31T23:59:59", position="bygone java"),
    landed_row(4, "on the edge", "2026-02-01", position="rust", date="2026-01-05"),
]
LATER_ROWS = [
    AGED_ROWS[2],
    landed_row(5, "stays old", "2026-01-09", position="bygone java", date="2026-01-05"),
    landed_row(6, "revived", "2026-01-10", position="java", date="2026-01-12"),
]
ERASED_ROWS = [
    landed_row(
        1, "renamed", "2026-01-05", company=" GONE Ltd ", position="bygone rust"
    ),
    landed_row(
        2,
        "renamed",
        "2026-01-06",
        company="Other",
        position="bygone rust",
        date="2026-01-05",
    ),
    landed_row(3, None, company="gone ltd", position="bygone java"),
    landed_row(
        4,
        "alone",
        "2026-02-10",
        company="Gone ltd",
        position="bygone java",
        date="2026-01-05",
    ),
]
RETAINED_ROWS = [
    landed_row(5, None, position="java"),
    landed_row(6, "tab", company="gone ltd\t", position="rust", date="2026-01-05"),
    *[landed_row(7, "twice", position="java", date="2026-01-12")] * 2,
]


def built(lake: Lake, rows: list[dict], keep_landed: bool = False) -> Lake:
    if keep_landed:
        lake.landed.overwrite(create_df(lake.spark, rows))
    layers.rebuild(lake, SKILLS, copies=create_df(lake.spark, rows))
    return lake


def find_folders_containing(lake: Lake, word: str) -> set[Path]:
    files = Path(lake.root.removeprefix("file:")).rglob("*.parquet")
    return {
        file.parent for file in files if word in str(pq.read_table(file).to_pylist())
    }


def get_table_versions(lake: Lake) -> list[int]:
    return [table.latest().version for table in lake.posting_tables()]


def assert_gold_matches(lake: Lake, rows: list[dict]) -> None:
    assert_same_rows(
        lake.gold.read(),
        compute_skill_trends(
            enrich(current_postings(create_df(lake.spark, rows)), SKILLS)
        ),
    )


def with_unwritable_table(lake: Lake, table_name: str) -> Lake:
    """Return a Lake at the same root whose commits to the given table raise OSError."""

    def fail_commit(*_, **__):
        raise OSError("stopped")

    failing_lake = Lake(lake.spark, lake.root)
    getattr(failing_lake, table_name)._commit = fail_commit
    return failing_lake


def test_expired_postings_stay_counted_until_replaced_by_newer_record(spark):
    lake = built(DisposableLake(spark), AGED_ROWS)
    retention.expire_postings(lake, NOW)
    lake.delete_earlier_versions()
    assert not find_folders_containing(lake, "bygone")
    assert_gold_matches(lake, AGED_ROWS)

    merge.merge_layers(lake, create_df(spark, LATER_ROWS), SKILLS)
    assert lake.silver.latest().kind == "changes" and not find_folders_containing(
        lake, "bygone"
    )
    assert_same_rows(lake.silver.read().select("id"), [("on the edge",), ("revived",)])
    expected = [
        (None, "java", 1, 1, 0),
        (day("2026-01-05"), "rust", 2, 1, 1),
        (day("2026-01-12"), "java", 1, 0, 1),
    ]
    assert_same_rows(retention.split_gold_by_retention(lake), expected)

    updated_row = landed_row(
        7, "revived", "2026-01-11", position="java and rust", date="2026-01-19"
    )
    merge.merge_layers(lake, create_df(spark, [updated_row]), SKILLS)
    assert_gold_matches(lake, [*AGED_ROWS, updated_row])
    retention.expire_postings(lake, NOW)
    assert_same_rows(lake.bronze.read().select("id"), [("on the edge",)])
    assert_gold_matches(lake, [*AGED_ROWS, updated_row])


def test_older_raw_file_does_not_reactivate_expired_posting(lake):
    write_raw_files(
        lake,
        {
            snapshot_key(10): [
                {"id": "a", "position": "rust"},
                {"id": "b", "position": "rust"},
            ]
        },
    )
    refresh_from_raw_zone(lake, SKILLS)
    retention.expire_postings(lake, NOW)
    write_raw_files(
        lake,
        {
            snapshot_key(n): [{"id": posting_id, "position": "java"}]
            for n, posting_id in ((9, "a"), (11, "b"))
        },
    )
    refresh_from_raw_zone(lake, SKILLS)
    assert_same_rows(
        retention.split_gold_by_retention(lake),
        [(None, "rust", 1, 1, 0), (None, "java", 1, 0, 1)],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_only_merge_scans_expired_stubs_and_batch_is_materialized_once(
    spark, lake, broadcast_limit
):
    incomplete_rows = [
        landed_row(8, None, "2026-01-10", position="rust"),
        landed_row(9, "no text", "2026-01-10"),
    ]
    built(lake, [*AGED_ROWS, *incomplete_rows] * 2)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ), written_plans(spark) as plans:
        retention.expire_postings(lake, NOW)
        assert get_scanned_tables(*plans.values()) == [
            "bronze",
            "gold",
            "silver",
            "silver",
        ]

        plans.clear()
        merge.merge_bronze(lake, create_df(spark, [*LATER_ROWS, *incomplete_rows] * 2))
        assert len(plans) == 2 and get_scanned_tables(*plans.values()) == [
            "bronze",
            "expired",
        ]
        assert ("LeftSemi" in plans["bronze/00000003-changes"]) == (
            broadcast_limit != "-1"
        )

        plans.clear()
        merge.merge_silver(lake, SKILLS)
        assert get_scanned_tables(*plans.values()) == ["bronze"]

        added_df, removed_df = get_counted_changes(
            lake, lake.silver.unseen_by(lake.gold)
        )
        assert (
            get_scanned_tables(
                *plans.values(),
                get_executed_plan(added_df),
                get_executed_plan(removed_df),
            ).count("expired")
            == 1
        )

        merge.merge_gold(lake)
        split_df = retention.split_gold_by_retention(lake)
        assert set(get_scanned_tables(get_executed_plan(split_df))) == {
            "gold",
            "silver",
        }
    expected = [
        (None, "java", 1, 1, 0),
        (day("2026-01-05"), "rust", 2, 1, 1),
        (day("2026-01-12"), "java", 1, 0, 1),
    ]
    assert_same_rows(split_df, expected)


def test_retention_split_is_correct_after_empty_batch_and_with_stale_gold(spark, lake):
    null_timestamp_row = {
        **landed_row(8, "no time", position="java"),
        "fetched_at": None,
    }
    built(
        lake,
        [
            *AGED_ROWS,
            null_timestamp_row,
            landed_row(9, None, position="java"),
            landed_row(10, "no text"),
        ]
        * 2,
    )
    retention.expire_postings(lake, NOW)
    expected = [(None, "java", 2, 1, 1), (day("2026-01-05"), "rust", 3, 2, 1)]
    assert merge.merge_layers(lake, create_df(spark, []), SKILLS).isEmpty()
    assert_same_rows(retention.split_gold_by_retention(lake), expected)

    merge.merge_bronze(
        lake, create_df(spark, [landed_row(11, "not counted yet", position="java")])
    )
    merge.merge_silver(lake, SKILLS)
    assert_same_rows(retention.split_gold_by_retention(lake), expected)


def test_deleting_reactivated_posting_falls_back_to_expired_stub(lake):
    write_raw_files(
        lake,
        {
            snapshot_key(10): [
                {"id": "a", "position": "rust"},
                {"id": "b", "position": "rust"},
            ]
        },
    )
    refresh_from_raw_zone(lake, SKILLS)
    retention.expire_postings(lake, NOW)
    for posting_ids in ("ab", "b"):
        write_raw_files(
            lake,
            {
                snapshot_key(11): [
                    {"id": posting_id, "position": "java"} for posting_id in posting_ids
                ]
            },
        )
        refresh_from_raw_zone(lake, SKILLS)
    assert_same_rows(
        retention.split_gold_by_retention(lake),
        [(None, "rust", 1, 1, 0), (None, "java", 1, 0, 1)],
    )


def test_expiry_completes_on_retry_after_any_table_commit_fails(spark):
    def fail_and_retry(table_name: str) -> None:
        lake = built(DisposableLake(spark), AGED_ROWS)
        with pytest.raises(OSError, match="stopped"):
            retention.expire_postings(
                with_unwritable_table(lake, table_name), NOW, vocabulary=SKILLS
            )
        retention.expire_postings(lake, NOW, vocabulary=SKILLS)
        lake.delete_earlier_versions()
        assert not find_folders_containing(lake, "bygone")
        assert_gold_matches(lake, AGED_ROWS)
        final_versions = get_table_versions(lake)
        assert (
            retention.expire_postings(lake, NOW) == []
            and get_table_versions(lake) == final_versions
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(fail_and_retry, ("expired", "bronze", "silver", "gold")))


def test_erasure_completes_on_retry_after_any_table_commit_fails(spark):
    def fail_and_retry(table_name: str) -> None:
        lake = built(
            DisposableLake(spark), ERASED_ROWS + RETAINED_ROWS, keep_landed=True
        )
        with pytest.raises(OSError, match="stopped"):
            retention.erase_company(
                with_unwritable_table(lake, table_name), "Gone Ltd", SKILLS
            )
        retention.erase_company(lake, "Gone Ltd", SKILLS)
        lake.delete_earlier_versions()
        assert not find_folders_containing(lake, "bygone")
        assert_same_rows(lake.landed.read(), create_df(spark, RETAINED_ROWS))
        assert_same_rows(
            lake.silver.read(),
            enrich(current_postings(create_df(spark, RETAINED_ROWS)), SKILLS),
        )
        assert_gold_matches(lake, RETAINED_ROWS)
        final_versions = get_table_versions(lake)
        assert (
            retention.erase_company(lake, "Gone Ltd") == []
            and get_table_versions(lake) == final_versions
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(fail_and_retry, ("bronze", "silver", "gold", "landed")))


def test_erasure_rewrites_each_table_in_one_scan_and_preserves_key_order(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(table_module, "SORT_AT_BYTES", 1)
    bulk_rows = [
        landed_row(i, str(i), company=("Gone Ltd", "Other")[i % 2])
        for i in range(10, 8_000)
    ]
    lake.landed.overwrite(create_df(spark, ERASED_ROWS + RETAINED_ROWS + bulk_rows))
    layers.rebuild(lake, SKILLS, copies=lake.landed.read(), in_key_order=True)

    # Set the threshold too low to broadcast all of the company's posting IDs.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}), written_plans(
        spark
    ) as plans:
        retention.erase_company(lake, "Gone Ltd", SKILLS)
    for table_name in ("bronze", "silver", "landed"):
        (plan,) = [
            plan for folder, plan in plans.items() if folder.startswith(table_name)
        ]
        assert get_scanned_tables(plan) == [table_name] and "partitioning" not in plan
    assert_same_rows(
        lake.landed.read(), create_df(spark, RETAINED_ROWS + bulk_rows[1::2])
    )

    keys_df = save_and_reload(create_df(spark, bulk_rows[4_000:4_002]))
    for layer in (lake.bronze, lake.silver):
        result_df = layer.lookup(keys_df)
        assert [row.id for row in result_df.collect()] == ["4011"]
        assert 0 < count_scanned_rows(result_df, layer.path) <= 4 * PAGE_ROWS


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_erasure_handles_missing_companies_missing_ids_and_duplicates(
    spark, lake, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(table_module, "SORT_AT_BYTES", 1)
    null_company_row = landed_row(8, "alone", "2026-02-11", position="bygone rust")
    built(
        lake,
        [
            *ERASED_ROWS,
            *ERASED_ROWS,
            null_company_row,
            landed_row(9, "", company="gone ltd"),
            *RETAINED_ROWS,
        ],
        keep_landed=True,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        retention.erase_company(lake, "Gone Ltd", SKILLS)
    assert_same_rows(lake.landed.read(), create_df(spark, RETAINED_ROWS))
    assert_same_rows(
        lake.bronze.read(), current_postings(create_df(spark, RETAINED_ROWS))
    )
    assert_same_rows(
        lake.silver.read(),
        enrich(current_postings(create_df(spark, RETAINED_ROWS)), SKILLS),
    )
    assert_gold_matches(lake, RETAINED_ROWS)
    assert lake.bronze.latest().kind == lake.silver.latest().kind == "compacted"


def test_cli_lists_folders_with_removed_postings_without_deleting_them(
    spark, lake, capsys
):
    original_folders = find_folders_containing(
        built(lake, ERASED_ROWS + RETAINED_ROWS, keep_landed=True), "bygone"
    )
    main(["expire", "2026-02-22", "--lake", lake.root], spark)
    main(["erase", "gone ltd", "--lake", lake.root], spark)
    reported_folders = {
        Path(line.removeprefix("file:"))
        for line in capsys.readouterr().out.splitlines()
    }
    assert (
        original_folders
        <= find_folders_containing(lake, "bygone")
        | find_folders_containing(lake, "renamed")
        <= reported_folders
    )
    assert_gold_matches(lake, RETAINED_ROWS)


def test_rejects_invalid_retention_requests(lake):
    write_raw_files(lake, {snapshot_key(10): [{"id": "a", "company": "Gone Ltd"}]})
    layers.build_bronze(lake)
    with pytest.raises(ValueError, match="raw files"):
        retention.erase_company(lake, "Gone Ltd")
    with pytest.raises(ValueError, match="Name the company"):
        retention.erase_company(lake, " ")
    with pytest.raises(ValueError, match="negative"):
        retention.expire_postings(lake, NOW, keep_days=-1)
