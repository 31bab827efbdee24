"""Tests for the LLM and chat delivery steps, using stubs with synthetic responses."""

from __future__ import annotations

import uuid

import pytest

from skilltide import schemas
from skilltide.jobs import language_model, layers
from skilltide.plans.reports.queries import report_narrative
from tests.support import run_sql, assert_same_rows, create_df, landed_row


@pytest.fixture
def lake_with_gold(spark, lake):
    raw_rows = [
        landed_row(n, str(n), description="rust", date=date)
        for n, date in enumerate(["2026-08-03", *["2026-08-10"] * 3])
    ]
    layers.rebuild(lake, copies=create_df(spark, raw_rows))
    return lake


def test_narrative_generation_and_delivery_are_idempotent(lake_with_gold, tmp_path):
    def stub_model(prompt: str) -> str:
        (tmp_path / f"call-{uuid.uuid4().hex}").write_text(prompt)
        return "Relatório inventado."

    sent_messages = []
    for _ in range(2):
        narrative_df = language_model.write_narrative(lake_with_gold, stub_model)
        assert_same_rows(
            narrative_df, [("2026-08-10", "model", "Relatório inventado.")]
        )
        language_model.deliver_pending_reports(lake_with_gold, sent_messages.append)
    (prompt_file,) = tmp_path.glob("call-*")
    assert (
        "2026-08-10" in prompt_file.read_text()
        and '"delta":2' in prompt_file.read_text()
    )
    assert sent_messages == ["Relatório inventado."]


def test_model_failure_falls_back_to_digest_and_failed_delivery_is_retried(
    lake_with_gold,
):
    def raise_connection_error(_: str) -> str:
        raise ConnectionError("made-up outage")

    (narrative,) = language_model.write_narrative(
        lake_with_gold, raise_connection_error
    ).collect()
    assert narrative.writer == "digest" and "Em alta: rust (+2)." in narrative.text

    with pytest.raises(ConnectionError):
        language_model.deliver_pending_reports(lake_with_gold, raise_connection_error)
    assert (
        language_model.deliver_pending_reports(lake_with_gold, lambda text: None) == 1
    )


def test_report_narrative_generates_and_sends_latest_week(spark, sample_dir, sample_db):
    sent_messages = []
    (narrative,) = report_narrative(
        spark, sample_dir, send=sent_messages.append
    ).collect()
    ((last_week,),) = run_sql(sample_db, "SELECT max(ingest_week) FROM gold")
    assert (
        sent_messages == [narrative.text]
        and narrative.week_label == str(last_week)
        and narrative.writer == "digest"
    )


def test_extraction_budget_prioritizes_postings_with_fewest_vocabulary_matches(
    spark, lake
):
    texts = {
        "tagged": "go and sql",
        "alias": "k8s and golang",
        "chatty": "elixir",
        "blank": " ",
        "none": None,
    }
    postings_df = create_df(
        spark,
        [{"id": key, "description": text} for key, text in texts.items()],
        schemas.POSTING,
    )

    def stub_model(prompt: str) -> str:
        return (
            'Sure:\n```json\n["Kubernetes", " Go ", "go"]\n```'
            if "k8s" in prompt
            else "I cannot tell."
        )

    def run_extraction(model):
        extracted_df = language_model.extract_skills(
            lake, postings_df, ["go", "sql"], model, budget=2
        )
        return extracted_df.select(
            "id", "status", "matched_skills", "model_skills", "new_terms"
        )

    assert {row.status for row in run_extraction(None).collect()} == {"pending"}
    expected = [
        ("alias", "answered", ["go"], ["go", "kubernetes"], ["kubernetes"]),
        ("chatty", "unreadable", [], None, None),
    ]
    assert_same_rows(run_extraction(stub_model), expected)
    assert [row.id for row in run_extraction(stub_model).collect()] == ["tagged"]
    assert run_extraction(stub_model).collect() == []
    assert lake.table("model_skills", key=["id"]).read().count() == 3
