"""Tests for incremental refresh as raw files are added, modified and deleted, using synthetic postings."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest

from skilltide import cli
from skilltide.jobs import layers
from skilltide.jobs.refresh import refresh_from_raw_zone
from skilltide.operators.dedupe import current_postings
from skilltide.operators.tagging import enrich
from skilltide.operators.trends import compute_skill_trends
from skilltide.plans.layers.queries import medallion_rebuild
from skilltide.plans.statements import get_sql_statement
from skilltide.sources.inputs import Inputs
from skilltide.sources.lake import Lake
from skilltide.sources.raw_zone import RawZone
from skilltide.sources.table import Table
from skilltide.vocabulary import Vocabulary
from tests.awkward import SKILLS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    write_raw_files,
    snapshot_key,
)

VOCABULARY = Vocabulary(tuple(SKILLS), rules=())


def posting(posting_id: str | None, position: str, date: str = "2026-01-05") -> dict:
    return {"id": posting_id, "position": position, "date": date}


def get_positions_by_id(lake: Lake) -> dict[str, str]:
    return dict(lake.silver.read().select("id", "position").collect())


def assert_matches_full_rebuild(lake: Lake) -> None:
    expected_silver_df = enrich(
        current_postings(layers.read_raw_records(lake)), VOCABULARY
    )
    assert_same_rows(
        lake.bronze.read(), expected_silver_df.select(lake.bronze.read().columns)
    )
    assert_same_rows(lake.silver.read(), expected_silver_df)
    assert_same_rows(lake.gold.read(), compute_skill_trends(expected_silver_df))


def remove(lake: Lake, key: str) -> None:
    (Path(lake.raw.root.removeprefix("file:")) / key).unlink()


@pytest.fixture
def refreshed(lake) -> Lake:
    files = {
        "manual.json": [posting("uploaded", "sql")],
        snapshot_key(1): [posting("falls back", "go"), posting("untouched", "go")],
        snapshot_key(2): [
            posting("falls back", "java"),
            posting("falls back", "rust", "2026-02-02"),
        ],
        snapshot_key(3): [
            posting(name, "c++")
            for name in ("falls back", "vanishes", "edited", "uploaded", "newer")
        ],
        snapshot_key(4): [posting("newer", "go")],
    }
    write_raw_files(lake, files)
    refresh_from_raw_zone(lake, VOCABULARY)
    write_raw_files(
        lake,
        {
            snapshot_key(3): [
                posting(name, "rust") for name in ("edited", "newer", "added", None)
            ]
        },
    )
    return lake


def test_refresh_retracts_records_of_replaced_file_and_reads_only_required_files(
    refreshed, monkeypatch
):
    opened_files = set()
    original_lines = RawZone.lines

    def lines_spy(zone, files=None):
        lines_df = original_lines(zone, files)
        opened_files.update(
            path.partition("/landing/")[2] for path in lines_df.inputFiles()
        )
        return lines_df

    with monkeypatch.context() as patch:
        patch.setattr(RawZone, "lines", lines_spy)
        refresh_from_raw_zone(refreshed, VOCABULARY)
    upserted_positions = {
        "falls back": "rust",
        "edited": "rust",
        "added": "rust",
        "uploaded": "sql",
    }
    assert get_positions_by_id(refreshed) == {
        "untouched": "go",
        "newer": "go",
        **upserted_positions,
    }
    assert opened_files == {"manual.json", snapshot_key(2), snapshot_key(3)}
    written_df = refreshed.spark.read.parquet(str(refreshed.silver.latest().folder))
    assert {row.id for row in written_df.collect()} == {*upserted_positions, "vanishes"}
    assert_matches_full_rebuild(refreshed)

    paths_before = sorted(Path(refreshed.root).rglob("*"))
    refresh_from_raw_zone(refreshed, VOCABULARY)
    assert sorted(Path(refreshed.root).rglob("*")) == paths_before


@pytest.mark.parametrize(
    "fail_after", ["raw_manifest", "raw_contents", "bronze", "silver"]
)
def test_interrupted_refresh_recovers_even_if_file_changes_again(
    refreshed, monkeypatch, fail_after
):
    original_commit = Table._commit

    def commit_and_fail(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        if table.path.endswith(fail_after):
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(Table, "_commit", commit_and_fail)
        refresh_from_raw_zone(refreshed, VOCABULARY)
    write_raw_files(refreshed, {snapshot_key(3): [posting("vanishes", "java")]})
    refresh_from_raw_zone(refreshed, VOCABULARY)
    assert_matches_full_rebuild(refreshed)


def test_refresh_matches_full_rebuild_after_random_file_changes(lake):
    rng, existing_keys = random.Random(0), set()
    keys = [
        *map(snapshot_key, range(1, 7)),
        f"copy/{snapshot_key(6)}",
        "a [b]*.json",
        "c.json",
    ]
    for _ in range(5):
        for key in rng.sample(sorted(existing_keys), min(len(existing_keys), 2)):
            existing_keys.remove(key)
            remove(lake, key.replace(" [b]*", "%20%5Bb%5D%2A"))
        files = {
            key: [
                posting(rng.choice("abcdefgh"), rng.choice(SKILLS))
                for _ in range(rng.randrange(5))
            ]
            for key in rng.sample(keys, 4)
        }
        write_raw_files(lake, files)
        existing_keys.update(files)
        refresh_from_raw_zone(lake, VOCABULARY)
        assert_matches_full_rebuild(lake)


def test_refresh_detects_replacement_after_rebuild_and_clears_layers_when_zone_is_empty(
    refreshed,
):
    layers.rebuild(refreshed, VOCABULARY)
    write_raw_files(refreshed, {snapshot_key(3): []})
    cli.main(["refresh", "--lake", refreshed.root], refreshed.spark)
    assert "added" not in get_positions_by_id(refreshed)

    for key in ("manual.json", *map(snapshot_key, range(1, 5))):
        remove(refreshed, key)
    refresh_from_raw_zone(refreshed)
    assert refreshed.bronze.read().isEmpty() and refreshed.gold.read().isEmpty()


def test_refresh_handles_external_file_names_with_special_characters(spark, tmp_path):
    (tmp_path / "zone").mkdir()
    lake = Lake(spark, str(tmp_path / "lake"), raw_root=str(tmp_path / "zone"))
    for position in ("go", "rust"):
        (tmp_path / "zone" / "a {b}[c]* 100%é.json").write_text(
            json.dumps(posting("a", position))
        )
        refresh_from_raw_zone(lake, VOCABULARY)
        assert get_positions_by_id(lake) == {"a": position}


def test_gold_matches_full_rebuild_after_loading_edge_case_files_in_two_batches(
    spark, lake, awkward_dir
):
    files_df = Inputs(spark, awkward_dir).read("raw_files")
    for batch_filter in ("crc32(path) % 2 = 0", "crc32(path) % 2 = 1"):
        lake.raw.write(files_df.filter(batch_filter))
        refresh_from_raw_zone(lake, VOCABULARY)
    assert_same_rows(
        lake.gold.read(),
        connect_duckdb(awkward_dir)
        .sql(get_sql_statement(medallion_rebuild))
        .fetchall(),
    )
