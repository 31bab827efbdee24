from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from skilltide.jobs.report import build_prompt_from_file
from skilltide.operators import report
from skilltide.operators.trends import compare_with_previous
from skilltide.plans.reports import queries
from skilltide.sources.inputs import Inputs
from tests.support import run_sql, connect_duckdb, day, parse_strict_json

TRENDS = [
    {
        "skill": "python",
        "job_count": 42,
        "prev_week_count": 30,
        "delta": 12,
        "status": "up",
    },
    {
        "skill": "php",
        "job_count": 5,
        "prev_week_count": 15,
        "delta": -10,
        "status": "down",
    },
]


def _expected_request(request) -> tuple:
    week = "current" if request.week_label is None else request.week_label
    rows = parse_strict_json(request.body)
    if not isinstance(rows, list) or not all(isinstance(row, dict) for row in rows):
        return week, None, None, None
    schema = {key: type(value) for key, value in TRENDS[0].items()}
    typed_rows = [
        {
            key: row[key] if type(row.get(key)) is dtype else None
            for key, dtype in schema.items()
        }
        for row in rows
    ]
    replacements = {
        "{week}": week,
        "{trends_json}": json.dumps(
            typed_rows, ensure_ascii=False, separators=(",", ":")
        ),
    }
    template = request.template or "Trends for {week}: {trends_json}"
    prompt = re.sub(
        r"\{week\}|\{trends_json\}", lambda match: replacements[match[0]], template
    )
    return week, len(rows), replacements["{trends_json}"], prompt


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_builds_prompts_from_precomputed_trend_files(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {
        row.request_id: _expected_request(row)
        for row in Inputs(spark, data_dir).read("report_requests").collect()
    }
    assert {
        row[0]: row[1:] for row in queries.report_from_file(spark, data_dir).collect()
    } == expected


def test_builds_prompt_from_multiline_json(spark, tmp_path):
    path = tmp_path / "trends.json"
    path.write_text(json.dumps(TRENDS, indent=2))
    prompt_row = build_prompt_from_file(spark, str(path), "2026-08-11").first()
    assert json.loads(prompt_row.trends_json) == TRENDS
    assert (
        "2026-08-11" in prompt_row.prompt
        and prompt_row.trends_json in prompt_row.prompt
    )
    assert (
        build_prompt_from_file(spark, str(path), template="{week}").first().prompt
        == "current"
    )

    path.write_text("")
    assert build_prompt_from_file(spark, str(path)).first().prompt is None


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_weekly_report_prompt_covers_latest_week(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    gold_rows = run_sql(
        connect_duckdb(data_dir),
        "SELECT * FROM gold WHERE ingest_week = (SELECT max(ingest_week) FROM gold) ORDER BY skill",
    )
    (row,) = queries.weekly_report(spark, data_dir).collect()
    assert row.week_label == str(gold_rows[0][0])
    assert json.loads(row.trends_json) == [
        dict(zip(TRENDS[0], values[1:])) for values in gold_rows
    ]
    assert all(
        part in row.prompt
        for part in (
            row.week_label,
            row.trends_json,
            "Portuguese",
            "200 words",
            "takeaway",
        )
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_weekly_digests_list_rising_falling_and_new_skills(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(
        connect_duckdb(data_dir),
        """
        SELECT ingest_week,
            coalesce((list(skill ORDER BY delta DESC, skill) FILTER (delta > 0))[:5], []),
            coalesce((list(skill ORDER BY delta, skill) FILTER (delta < 0))[:5], []),
            coalesce(list(skill ORDER BY job_count DESC, skill) FILTER (delta IS NULL), [])
        FROM dated_changes GROUP BY ingest_week ORDER BY ingest_week
        """,
    )
    digests = sorted(queries.weekly_digest(spark, data_dir).collect())
    assert [row[:4] for row in digests] == expected
    for row in digests:
        assert all(
            name in row.digest
            for name in [
                str(row.ingest_week),
                *row.risers,
                *row.fallers,
                *row.newcomers,
            ]
        )
        assert len(row.digest.split()) <= 200 and row.digest.splitlines()[
            -1
        ].startswith("Takeaway")


def test_digest_truncates_new_skills_to_stay_within_word_limit(spark):
    counts_df = spark.range(500).select(
        F.lit(day("2026-08-10")).alias("ingest_week"),
        F.format_string("tool %d", "id").alias("skill"),
        F.lit(1).alias("job_count"),
    )
    row = report.digests(
        compare_with_previous(counts_df), wording=report.PORTUGUESE
    ).first()
    assert (
        len(row.newcomers) == 500
        and "e mais 460" in row.digest
        and len(row.digest.split()) <= 200
    )
