"""Test raw zone writes and reads using synthetic feed responses, some deliberately malformed."""

from __future__ import annotations

import json
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from skilltide import schemas
from skilltide.jobs import compaction, ingest, layers
from skilltide.operators import feed
from skilltide.plans.ingestion.queries import payload_records
from skilltide.sources.inputs import Inputs
from skilltide.sources.lake import Lake
from tests.support import (
    assert_same_rows,
    fetch_row,
    read_files,
    create_df,
    parse_postings,
    settings,
    parse_strict_json,
)

NOTICE = {"legal": "notice text"}


def test_land_fetches_drops_legal_notice_and_preserves_all_fields(spark, lake):
    postings = [
        {"id": "123", "position": "Sênior", "undeclared": {"a": [1.5]}},
        {"id": None},
    ]
    fetches = create_df(
        spark,
        [fetch_row(1, "2026-08-15T12:30:00", json.dumps([NOTICE, *postings]))],
        schemas.FETCH,
    )
    ingest_log = ingest.land_fetches(lake, fetches).select(
        "outcome", "n_kept", "n_dropped"
    )
    assert_same_rows(ingest_log, [("landed", 2, 1)])
    raw_files = {
        key: json.loads(body) for key, body in read_files(lake.raw.root).items()
    }
    assert raw_files == {"raw/jobs/2026/08/15/jobs_20260815T123000Z.json": postings}


def test_land_fetches_keeps_latest_fetch_per_second_and_is_idempotent(
    spark, lake, awkward_dir
):
    fetches = Inputs(spark, awkward_dir).read("feed_fetches")
    expected = {}
    for fetch in fetches.orderBy("fetched_at", "fetch_id").collect():
        if parse_postings(fetch) is not None:
            key = f"{fetch.fetched_at:raw/jobs/%Y/%m/%d/jobs_%Y%m%dT%H%M%SZ.json}"
            expected[key] = list(parse_postings(fetch).values())

    ingest.land_fetches(lake, fetches)
    first_run_files = read_files(lake.raw.root)
    assert {key: json.loads(body) for key, body in first_run_files.items()} == expected
    ingest.land_fetches(lake, fetches)
    assert read_files(lake.raw.root) == first_run_files


def test_land_fetches_overwrites_matching_key_and_preserves_others(spark, lake):
    def land_and_read(*rows):
        ingest.land_fetches(lake, create_df(spark, rows, schemas.FETCH), prefix="feed")
        return read_files(lake.raw.root)

    land_and_read(
        fetch_row(1, "2026-01-01", '[{"id": 1}]'),
        fetch_row(2, "2026-01-02", '[{"id": 2}]'),
    )
    assert land_and_read(
        fetch_row(3, "2026-01-01", "[]"),
        fetch_row(4, "2026-01-02", "[]", http_status=500),
    ) == {
        "feed/2026/01/01/jobs_20260101T000000Z.json": "[]",
        "feed/2026/01/02/jobs_20260102T000000Z.json": '[{"id": 2}]',
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_payload_records_match_postings_in_each_response(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {
        (fetch.fetch_id, index): (
            None if posting["id"] is None else str(posting["id"]),
            len(posting),
            posting,
        )
        for fetch in Inputs(spark, data_dir).read("feed_fetches").collect()
        for index, posting in (parse_postings(fetch) or {}).items()
    }
    records = payload_records(spark, data_dir).collect()
    assert len(records) == len(expected)
    assert {
        (r.fetch_id, r.element_no): (r.id, r.n_fields, json.loads(r.record_json))
        for r in records
    } == expected


def test_rejected_responses_are_quarantined_and_strict_mode_raises(spark, lake, caplog):
    rows = [
        fetch_row(1, "2026-01-01", '[{"id": 1'),
        fetch_row(2, "2026-01-02", "[]", 503),
        fetch_row(3, "2026-01-03", "[]"),
    ]
    fetches = create_df(spark, rows * 2, schemas.FETCH)
    assert ingest.split_payloads_into_records(lake, fetches).isEmpty()
    rejected = (
        lake.table("rejected_fetches").read().select("fetch_id", "problem", "payload")
    )
    assert_same_rows(
        rejected, [(1, "unreadable", '[{"id": 1'), (2, "http_failed", "[]")]
    )
    assert "2 feed responses were rejected" in caplog.text
    with pytest.raises(PySparkException, match="fetch 1 is not one JSON array"):
        feed.split_payloads(fetches, strict=True).collect()


def test_arbitrary_keys_round_trip_and_stay_within_raw_zone(
    spark, tmp_path, awkward_dir
):
    lake = Lake(spark, str(tmp_path / "a lake é"))
    files = Inputs(spark, awkward_dir).read("raw_files")
    lake.raw.write(files)
    assert_same_rows(lake.raw.whole_files(), files)
    assert (
        len(read_files(lake.raw.root))
        == len(read_files(str(tmp_path)))
        == files.count()
    )


def test_hidden_files_are_ignored(spark, tmp_path):
    for name, body in {
        "a/1.json": "{}",
        "a/_SUCCESS": "",
        "a/.1.draft": "{}",
        "_temporary/2.json": "{}",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(body)
    assert_same_rows(
        Lake(spark, "unused", raw_root=str(tmp_path)).raw.whole_files(),
        [("a/1.json", "{}")],
    )


def test_deduplication_keeps_last_record_across_file_splits(spark, lake):
    lines = [
        json.dumps([{"id": n % 7, "salary_min": -1}, {"id": n % 7, "salary_min": n}])
        for n in range(2000)
    ]
    lake.raw.write(
        create_df(
            spark,
            [{"path": "big.json", "body": "\n".join(lines)}],
            schemas.ARCHIVED_FILE,
        )
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert lake.raw.lines().select("split_start").distinct().count() > 10
        layers.build_bronze(lake)
    assert_same_rows(
        lake.bronze.read().select("id", "salary_min"),
        [(str(n % 7), n) for n in range(1993, 2000)],
    )


def test_compaction_does_not_copy_large_line_per_record(spark, lake):
    body = json.dumps([{"id": n, "description": "x" * 200} for n in range(100_000)])
    lake.raw.write(
        create_df(
            spark, [{"path": "one_line.json", "body": body}], schemas.ARCHIVED_FILE
        )
    )
    start_time = time.monotonic()
    assert compaction.compact_raw_zone(lake).select("n_records", "n_ids").first() == (
        100_000,
        100_000,
    )
    assert time.monotonic() - start_time < 90


def test_multiline_option_reads_pretty_printed_files(spark, lake):
    bodies = {
        "pretty.json": json.dumps([{"id": 1}, {"id": 2}], indent=2),
        "lines.json": '{"id": 3}\n{"id": 4}\n{',
    }
    lake.raw.write(
        create_df(
            spark,
            [{"path": key, "body": body} for key, body in bodies.items()],
            schemas.ARCHIVED_FILE,
        )
    )

    def read_ids(multiline: bool) -> list[str]:
        return sorted(
            row.id
            for row in layers.read_raw_records(lake, multiline).collect()
            if row.id
        )

    assert (read_ids(False), read_ids(True)) == (["3", "4"], ["1", "2", "3", "4"])


def test_compaction_preserves_records_bad_lines_and_source_files(
    spark, lake, awkward_dir
):
    files = Inputs(spark, awkward_dir).read("raw_files")
    expected_records = Counter()
    expected_bad_lines = Counter()
    for path, body in files.collect():
        for line in filter(str.strip, body.splitlines()):
            value = parse_strict_json(line)
            objects = value if isinstance(value, list) else [value]
            if all(isinstance(item, dict) for item in objects):
                expected_records.update((path, json.dumps(item)) for item in objects)
            else:
                expected_bad_lines[path, line] += 1

    lake.raw.write(files)
    raw_files_before = read_files(lake.raw.root)
    summary = compaction.compact_raw_zone(lake).collect()
    assert_same_rows(compaction.compact_raw_zone(lake), summary)
    assert read_files(lake.raw.root) == raw_files_before

    table = lake.table("raw_compacted")
    rows = table.read().collect()
    actual_records = [
        (row.path, json.dumps(json.loads(row.record_json)))
        for row in rows
        if row.kind == "record"
    ]
    assert Counter(actual_records) == expected_records
    assert (
        Counter((row.path, row.bad_line) for row in rows if row.kind == "bad_line")
        == expected_bad_lines
    )
    partition_dir = (
        Path(str(table.latest().folder).removeprefix("file:"))
        / "kind=record"
        / "fetch_week=2026-03-02"
    )
    assert len(list(partition_dir.glob("*.parquet"))) == 1
