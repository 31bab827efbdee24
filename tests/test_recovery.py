"""Tests for recovering undated postings and corrupt files, using synthetic malformed input."""

from __future__ import annotations

from skilltide import schemas
from skilltide.jobs import layers, recovery
from tests.support import assert_same_rows, day, create_df, landed_row, utc


def test_week_recovery_uses_first_applicable_fallback(spark, lake):
    dates = {
        "iso": "2026-03-04",
        "epoch": "1767571199",
        "day": "06/01/2026 9h",
        "bad": "31/02/2026",
        "spaced": " 1767571199",
    }
    rows = [
        landed_row(n, name, "2026-02-10", date=date, position="go")
        for n, (name, date) in enumerate(dates.items())
    ]
    rows += [
        landed_row(8, "none", "2026-01-13", date="2020-01-01"),
        landed_row(9, "none", "2026-02-10"),
    ]
    recovery_counts_df = recovery.recover_weeks(lake, create_df(spark, rows), ["go"])
    assert_same_rows(
        lake.table("recovered_weeks").read().drop("skills"),
        [
            ("epoch", day("2025-12-29"), "epoch"),
            ("day", day("2026-01-05"), "day_first"),
            ("bad", day("2026-02-09"), "first_fetch"),
            ("spaced", day("2026-02-09"), "first_fetch"),
            ("none", day("2026-01-12"), "first_fetch"),
        ],
    )
    assert recovery_counts_df.groupBy().sum().first() == (1, 1, 1, 2, 4, 5)


def test_corrupt_file_recovery_is_idempotent_and_feeds_bronze_input(spark, lake):
    timestamped_path = "raw/jobs/2026/01/05/jobs_20260105T080000Z.json"
    bodies = {
        "good.json.gz": '{"id": "seen"}\n[{"id": "cut',
        timestamped_path: '[{"id": "seen", "x": "}]"} ,\r\n {"id": 1.50}, {"id": "never", "tags": [',
        "pretty": '{\n  "id": null,\n  "n": 1e400\n}\n',
        "no comma": '[\n{"id": "a"\n} {"id": "b"\n}]',
        "trailing": '{\n"id": "c"\n} x',
        "nan": '[\n{"id": NaN}]',
        "empty": "",
    }
    lake.raw.write(
        create_df(
            spark,
            [{"path": path, "body": body} for path, body in bodies.items()],
            schemas.ARCHIVED_FILE,
        )
    )
    expected = [
        (timestamped_path, 0, "seen", False, '{"id": "seen", "x": "}]"}'),
        (timestamped_path, 1, "1.50", True, '{"id": 1.50}'),
        ("pretty", 0, None, False, '{"id": null,"n": 1e400}'),
        ("no comma", 0, "a", True, '{"id": "a"}'),
    ]
    for _ in range(2):
        assert_same_rows(recovery.salvage_files(lake), expected)
    corrupt_files = [
        ("good.json.gz", 0),
        (timestamped_path, 2),
        ("no comma", 1),
        ("trailing", 0),
        ("nan", 0),
    ]
    assert_same_rows(lake.table("damaged_files").read(), corrupt_files)

    records_df = (
        layers.read_raw_records(lake)
        .filter("id IS NOT NULL")
        .select("id", "fetched_at")
    )
    fetched_at = utc("2026-01-05T08:00").replace(tzinfo=None)
    assert_same_rows(
        records_df,
        [("seen", None), ("seen", fetched_at), ("1.50", fetched_at), ("a", None)],
    )
