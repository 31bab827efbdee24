"""Test layer exports, running stages from external tables, and merges after a vocabulary change."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skilltide import cli
from skilltide.jobs import exchange, layers, merge
from skilltide.operators.trends import filter_latest_week
from skilltide.sources.inputs import Inputs
from skilltide.sources.lake import Lake
from skilltide.vocabulary import Vocabulary
from tests.support import assert_same_rows, create_df, landed_row


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("built")))
    layers.rebuild(lake, copies=Inputs(spark, awkward_dir).read("raw_postings"))
    return lake


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_export_matches_layer_before_and_after_merge(spark, lake, tmp_path, fmt):
    def export_and_verify() -> str:
        path = exchange.export_layer(lake, "bronze", str(tmp_path / "out"), fmt)
        exported_df = spark.read.format(fmt).load(path)
        assert exported_df.dtypes == lake.bronze.read().dtypes
        assert_same_rows(exported_df, lake.bronze.read())
        return path

    layers.build_bronze(lake, create_df(spark, []))
    empty_export_path = export_and_verify()
    merge.merge_bronze(
        lake,
        create_df(spark, [landed_row(1, "a", tags=["x", None]), landed_row(2, "b")]),
    )
    assert export_and_verify() == export_and_verify() != empty_export_path


@pytest.mark.parametrize(
    ("stage", "layer"), [("silver", "bronze"), ("gold", "silver"), ("report", "gold")]
)
def test_each_stage_runs_from_external_table(built, lake, tmp_path, stage, layer):
    df = getattr(built, layer).read()
    if "ingest_week" in df.columns:
        df = df.withColumn(
            "ingest_week",
            F.timestamp_seconds(F.unix_date("ingest_week").cast("long") * 86_400),
        )
    df.write.orc(str(tmp_path / "own"))
    gold = exchange.run_from_table(lake, stage, str(tmp_path / "own"), "orc")
    assert_same_rows(
        gold,
        (
            filter_latest_week(built.gold.read())
            if stage == "report"
            else built.gold.read()
        ),
    )
    assert lake.table("report_prompt").read().count() == 1 and not lake.bronze.exists()


def test_table_missing_required_column_is_rejected_before_writing(
    spark, built, lake, tmp_path, capsys
):
    cli.main(["export", "bronze", str(tmp_path / "out"), "--lake", built.root], spark)
    with pytest.raises(ValueError, match="skills"):
        cli.main(
            ["start", "gold", capsys.readouterr().out.strip(), "--lake", lake.root],
            spark,
        )
    assert not Path(lake.root).exists()


def test_merge_with_changed_vocabulary_matches_rebuild(spark, lake):
    first_batch, second_batch = (
        [landed_row(n, str(n), position="django", date="2026-01-05")] for n in (1, 2)
    )
    layers.rebuild(
        lake, Vocabulary(("django", "go")), copies=create_df(spark, first_batch)
    )
    merge.merge_layers(
        lake,
        create_df(spark, second_batch),
        Vocabulary(("django", "go"), whole_tokens=True),
    )
    assert_same_rows(lake.gold.read().select("skill", "job_count"), [("django", 2)])
