"""Test schema evolution of the stored layers using synthetic postings, some with deliberate type mismatches."""

from __future__ import annotations

from pathlib import Path

import pytest

from skilltide import cli
from skilltide.jobs import layers
from skilltide.jobs.evolution import add_fields
from skilltide.jobs.refresh import refresh_from_raw_zone
from skilltide.sources.lake import Lake
from skilltide.sources.table import Table
from skilltide.vocabulary import Vocabulary
from tests.support import (
    assert_same_rows,
    read_files,
    create_df,
    write_raw_files,
    landed_row,
    snapshot_key,
)

NEW_FIELDS_SCHEMA = "url string, verified boolean, benefits array<string>, pay struct<currency: string, rate: double>"
NEW_FIELD_NAMES = ["url", "verified", "benefits", "pay"]
VOCABULARY = Vocabulary(("go",), rules=())
RAW_FILES = {
    snapshot_key(1): [{"id": "own record", "url": "older copy", "verified": True}],
    snapshot_key(2): [
        {"id": "own record", "url": "earlier in the file"},
        {"id": "own record", "position": "go"},
        {
            "id": "typed",
            "url": "u",
            "verified": False,
            "benefits": ["a", None],
            "pay": {"currency": "R$", "rate": 1.5},
        },
        {
            "pay": "much",
            "benefits": "a,b",
            "verified": "true",
            "url": {"a": [2.5]},
            "id": "mistyped",
        },
        {
            "pay": [{"currency": "R$"}],
            "benefits": {"a": []},
            "verified": 1,
            "url": 7,
            "id": "nested",
        },
        {
            "id": "numbers",
            "benefits": [1e100, True],
            "pay": {"rate": 0.25, "currency": 1e100},
        },
        {"pay": {"rate": "high", "currency": "R$"}, "id": "partly", "verified": True},
    ],
}
EXPECTED_EVOLVED_ROWS = [
    ("own record", None, None, None, None),
    ("typed", "u", False, ["a", None], ("R$", 1.5)),
    ("mistyped", '{"a":[2.5]}', None, None, None),
    ("nested", "7", None, None, None),
    ("numbers", None, None, ["1e+100", "true"], ("1e+100", 0.25)),
    ("partly", None, True, None, ("R$", None)),
]


@pytest.fixture
def built(lake) -> Lake:
    write_raw_files(lake, RAW_FILES)
    refresh_from_raw_zone(lake, VOCABULARY)
    return lake


def list_lake_paths(lake: Lake) -> list[Path]:
    return sorted(Path(lake.root).rglob("*"))


def test_add_fields_backfills_from_source_record_and_preserves_existing_data(built):
    # Edit silver manually to detect re-tagging, which would revert the edit.
    built.silver.overwrite(built.silver.read().replace("unspecified", "set by hand"))
    tables = (built.bronze, built.silver)
    dfs_before = [table.read() for table in tables]
    raw_files_before = read_files(built.raw.root)
    cli.main(["widen", NEW_FIELDS_SCHEMA, "--lake", built.root], built.spark)
    for table, df_before in zip(tables, dfs_before):
        assert table.read().columns == df_before.columns + NEW_FIELD_NAMES
        assert_same_rows(table.read().select(df_before.columns), df_before)
        assert_same_rows(
            table.read().select("id", *NEW_FIELD_NAMES), EXPECTED_EVOLVED_ROWS
        )
    assert read_files(built.raw.root) == raw_files_before

    paths_before = list_lake_paths(built)
    add_fields(built, f"{NEW_FIELDS_SCHEMA}, company string")
    assert list_lake_paths(built) == paths_before


def test_add_fields_rejects_schema_conflicts_before_writing(spark, built):
    add_fields(built, "url string")
    paths_before = list_lake_paths(built)
    for invalid_field in (
        "url long",
        "URL string",
        "tags string",
        "skills array<string>",
        "new string",
        "`a.b` string",
    ):
        with pytest.raises(ValueError, match="clashes|reserved"):
            add_fields(built, f"new string, {invalid_field}")
    assert list_lake_paths(built) == paths_before

    layers.build_bronze(built, create_df(spark, [landed_row(1, "a")]))
    with pytest.raises(ValueError, match="not built from the raw zone"):
        add_fields(built, NEW_FIELDS_SCHEMA)


def test_migration_resumes_after_failure_between_table_commits(built, monkeypatch):
    original_commit = Table._commit

    def commit_and_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(Table, "_commit", commit_and_fail)
        add_fields(built, NEW_FIELDS_SCHEMA)
    add_fields(built, NEW_FIELDS_SCHEMA)
    for table in (built.bronze, built.silver):
        assert_same_rows(
            table.read().select("id", *NEW_FIELD_NAMES), EXPECTED_EVOLVED_ROWS
        )


def test_refresh_and_rebuild_use_evolved_schema(built):
    write_raw_files(
        built,
        {
            snapshot_key(2): [
                {"id": "typed", "position": "replaced", "url": "of the replacement"}
            ]
        },
    )
    add_fields(built, "url string")
    assert {row.url for row in built.silver.read().collect()} == {None}

    expected = [("own record", "older copy"), ("typed", "of the replacement")]
    refresh_from_raw_zone(built, VOCABULARY)
    assert built.bronze.latest().kind == built.silver.latest().kind == "changes"
    assert_same_rows(built.silver.read().select("id", "url"), expected)
    layers.rebuild(built, VOCABULARY)
    assert_same_rows(built.silver.read().select("id", "url"), expected)
