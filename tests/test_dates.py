from __future__ import annotations

from pyspark.sql import functions as F

from skilltide import schemas
from skilltide.functions.dates import first_reported_week, utc_day, week_label
from skilltide.functions.keys import parse_key_timestamp, raw_key
from skilltide.operators.tagging import with_week
from tests.support import day, fetch_row, create_df, utc


def test_with_week_derives_week_from_publication_date(spark):
    expected = {
        "2026-08-10T00:00:00+00:00": day("2026-08-10"),
        "2026-08-16T23:30:00-03:00": day("2026-08-10"),
        "2027-01-01": day("2026-12-28"),
        "2024-02-29 junk": day("2024-02-26"),
        **dict.fromkeys(
            [
                "2026-02-29",
                "0000-01-01",
                "2026",
                "2026-8-1",
                " 2026-08-10",
                "11/08/2026",
                "soon",
                "",
                None,
            ]
        ),
    }
    weeks = with_week(
        create_df(spark, [{"date": text} for text in expected], schemas.POSTING)
    )
    assert {row.date: row.ingest_week for row in weeks.collect()} == expected


def test_week_label_uses_monday_date(spark):
    assert (
        spark.range(1).select(week_label(F.lit(day("2026-08-11")))).first()[0]
        == "2026-08-10"
    )


def _evaluate_at_timestamps(spark, timestamps, *columns):
    df = create_df(
        spark,
        [fetch_row(n, timestamp, None) for n, timestamp in enumerate(timestamps)],
        schemas.FETCH,
    )
    return [tuple(row) for row in df.orderBy("fetch_id").select(*columns).collect()]


def test_raw_keys_use_utc_and_round_trip_at_second_precision(spark):
    # The second timestamp falls in a daylight saving gap in the session time zone.
    timestamps = [
        "2026-08-15T12:30:00.999999",
        "2018-11-04T00:30:00",
        "1969-12-31T23:59:59.5",
    ]
    key = raw_key("fetched_at")
    assert _evaluate_at_timestamps(
        spark, timestamps, key, parse_key_timestamp(key), utc_day("fetched_at")
    ) == [
        (
            "raw/jobs/2026/08/15/jobs_20260815T123000Z.json",
            utc("2026-08-15T12:30:00").replace(tzinfo=None),
            day("2026-08-15"),
        ),
        (
            "raw/jobs/2018/11/04/jobs_20181104T003000Z.json",
            utc("2018-11-04T00:30:00").replace(tzinfo=None),
            day("2018-11-04"),
        ),
        (
            "raw/jobs/1969/12/31/jobs_19691231T235959Z.json",
            utc("1969-12-31T23:59:59").replace(tzinfo=None),
            day("1969-12-31"),
        ),
    ]


def test_parse_key_timestamp_returns_null_for_invalid_keys(spark):
    keys = [
        "manual/upload.json",
        "jobs_20261301T000000Z.json",
        "jobs_20260101T250000Z.json",
        "2026-01-01",
    ]
    keys += ["jobs_20260101T000000Z.json.bak", "jobs_20260101T000000Z.json\n"]
    timestamps = (
        spark.range(1)
        .select(*(parse_key_timestamp(F.lit(key)) for key in keys))
        .first()
    )
    assert set(timestamps) == {None}


def test_report_cutoff_is_exclusive(spark):
    timestamps = ["2026-08-17T07:59:59.999999", "2026-08-17T08:00:00"]
    assert _evaluate_at_timestamps(
        spark, timestamps, first_reported_week("fetched_at")
    ) == [(day("2026-08-10"),), (day("2026-08-17"),)]
