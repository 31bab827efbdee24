"""End-to-end CLI tests using synthetic feed responses."""

from __future__ import annotations

import json

import pytest

from skilltide import schemas
from skilltide.cli import main
from tests.support import assert_same_rows, fetch_row, landed_row, write_parquet


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv) -> str:
        main([str(arg) for arg in argv], spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def fetches(tmp_path):
    postings = [
        {"id": 1, "position": "Django developer", "date": "2026-08-04"},
        {"id": 2, "position": "Go developer", "date": "2026-08-11"},
    ]
    path = tmp_path / "fetches.parquet"
    write_parquet(
        path,
        [fetch_row(1, "2026-08-12", json.dumps([{"legal": "notice"}, *postings]))],
        schemas.FETCH,
    )
    return path


def test_each_stage_runs_as_separate_command(run, lake, fetches, tmp_path):
    assert "landed" in run("ingest", "--lake", lake.root, "--fetches", fetches)
    run("bronze", "--lake", lake.root)
    run("silver", "--lake", lake.root, "--whole-tokens")
    run("gold", "--lake", lake.root)
    assert '[{"skill":"go","job_count":1,"prev_week_count":null' in run(
        "report", "--lake", lake.root
    )

    (tmp_path / "template.txt").write_text("Semana {week}")
    as_of_report = run(
        "report",
        "--lake",
        lake.root,
        "--as-of",
        "2026-08-12",
        "--template",
        tmp_path / "template.txt",
    )
    assert as_of_report == "Semana 2026-08-03\n"
    assert "2026-08-10" in run("compact", "--lake", lake.root)


def test_weekly_and_narrate_commands(run, lake, fetches):
    assert "flat" in run("weekly", "--lake", lake.root, "--fetches", fetches)
    output = run(
        "narrate",
        "--lake",
        lake.root,
        "--model",
        "builtins:str.upper",
        "--send",
        "builtins:print",
    )
    assert output.count("WEEK OF 2026-08-10") == 2


def test_refresh_merges_new_records_after_rebuild(run, lake, tmp_path):
    landed_dir = tmp_path / "landed"
    terms_path = tmp_path / "terms.parquet"
    write_parquet(terms_path, [{"term": "zig"}], schemas.KNOWN_SKILL)
    write_parquet(
        landed_dir / "1.parquet",
        [landed_row(1, "a", position="Zig")],
        schemas.LANDED_POSTING,
    )
    run("rebuild", "--lake", lake.root, "--landed", landed_dir, "--skills", terms_path)
    write_parquet(
        landed_dir / "2.parquet",
        [landed_row(2, "b", position="zig")],
        schemas.LANDED_POSTING,
    )
    run("refresh", "--lake", lake.root, "--landed", landed_dir, "--skills", terms_path)
    assert_same_rows(lake.gold.read(), [(None, "zig", 2, None, 2, "new")])
    merged = lake.bronze.read()
    run("bronze", "--lake", lake.root, "--landed", landed_dir, "--late-text")
    assert_same_rows(lake.bronze.read(), merged)


def test_prompt_command_reads_file_and_rejects_malformed_json(run, tmp_path):
    path = tmp_path / "trends.json"
    path.write_text('[{"skill": "php"}]')
    assert "week of current" in run("prompt", path) and "week of w33" in run(
        "prompt", path, "w33"
    )
    path.write_text("[{")
    with pytest.raises(SystemExit, match="not one JSON array"):
        run("prompt", path)


def test_query_command_writes_result_to_parquet(spark, run, sample_dir, tmp_path):
    run("query", "new_skills", "--data", sample_dir, "--out", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 38
