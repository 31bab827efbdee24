"""Tests for raw zone commits and partition pruning, using synthetic postings and injected failures."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skilltide import cli
from skilltide.jobs import layers
from skilltide.sources import staging
from tests.support import day, read_files, write_raw_files


def read_raw_contents(lake) -> dict[str, str]:
    return dict(lake.raw.lines().select("path", "line").collect())


def test_failure_in_last_task_does_not_add_or_overwrite_snapshots(spark, lake):
    write_raw_files(lake, {"0.json": []})
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    body = (
        F.when(F.col("id") == n_tasks - 1, F.raise_error("lost"))
        .otherwise("[{}]")
        .alias("body")
    )
    files_df = spark.range(n_tasks, numPartitions=n_tasks).select(
        F.concat("id", F.lit(".json")).alias("path"), body
    )
    with pytest.raises(PySparkException, match="lost"):
        lake.raw.write(files_df)
    assert (
        read_raw_contents(lake) == {"0.json": "[]"} and lake.raw.listing().count() == 1
    )


@pytest.mark.parametrize("next_step", ["read", "write"])
def test_job_interrupted_after_commit_is_recovered_before_next_read_or_write(
    lake, monkeypatch, next_step
):
    write_raw_files(lake, {"a.json": [1]})
    root = Path(lake.raw.root.removeprefix("file:"))

    def publish_one_file_and_fail(spark, job_dir, target_dir):
        first_entry = spark.read.json(str(job_dir / "plan")).orderBy("name").first()
        Path(job_dir.arrow_uri(), "drafts", first_entry.draft).rename(
            root / first_entry.name
        )
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(staging, "_publish", publish_one_file_and_fail)
        write_raw_files(lake, {"a.json": [2], "b.json": [2], "c/d.json": [2]})
    if next_step == "read":
        assert read_raw_contents(lake) == dict.fromkeys(
            ("a.json", "b.json", "c/d.json"), "[2]"
        )
    write_raw_files(lake, {"b.json": [3]})
    assert read_raw_contents(lake) == {
        "a.json": "[2]",
        "b.json": "[3]",
        "c/d.json": "[2]",
    }


def test_successful_write_leaves_no_staging_files(lake):
    write_raw_files(lake, {"a/b.json": []})
    assert read_files(lake.raw.root) == {"a/b.json": "[]"}


def test_date_range_scan_reads_only_files_in_range_or_without_timestamp(lake, capsys):
    days = [
        dt.date(2025, 12, 20) + dt.timedelta(days=n)
        for n in (-400, -40, *range(20), 50, 400)
    ]
    keys = {
        f"{date:raw/jobs/%Y/%m/%d/jobs_%Y%m%d}T{time}Z.json": date
        for date in days
        for time in ("000000", "235959")
    }
    keys |= {f"salvaged/{key}": date for key, date in keys.items()}
    keys |= {
        "copy/jobs_20251229T120000Z.json": days[11],
        "copy/jobs_20251228T120000Z.json": days[10],
    }
    keys |= dict.fromkeys(
        ["raw/jobs/manual/1999/a.json", "raw/jobs/2026/b.json", "1234/c.json"]
    )
    write_raw_files(lake, {key: [{"id": key}] for key in keys})
    # These file names have no timestamp, so the files would be read if their directories were not pruned.
    write_raw_files(
        lake,
        {
            f"raw/jobs/{folder}/trap.json": [{"id": "trap"}]
            for folder in ("2024", "2025/11", "2026/01/05")
        },
    )

    start_date = day("2025-12-29")
    end_date = day("2026-01-04")
    expected = sorted(
        key
        for key, date in keys.items()
        if date is None or start_date <= date <= end_date
    )
    records_df = layers.read_records_fetched_between(lake, start_date, end_date)
    assert sorted(row.id for row in records_df.collect()) == expected
    assert (
        sorted(path.partition("/landing/")[2] for path in records_df.inputFiles())
        == expected
    )

    cli.main(["scan", "2030-01-01", "2030-01-07", "--lake", lake.root], lake.spark)
    stdout = capsys.readouterr().out
    assert "1234/c.json" in stdout and "Z.json" not in stdout
