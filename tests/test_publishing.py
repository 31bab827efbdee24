"""Tests for publishing layers as views with stable names, using synthetic postings."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import DataFrameWriter

from skilltide import cli
from skilltide.jobs import exchange, layers, merge
from skilltide.jobs.publishing import publish_layers
from skilltide.sources.lake import Lake
from tests.support import assert_same_rows, create_df, landed_row


@pytest.fixture
def name(spark):
    view_name = f"published_{uuid.uuid4().hex}"
    yield view_name
    for suffix in ("", *layers.STAGES):
        spark.sql(f"DROP VIEW IF EXISTS {view_name}{suffix}")


def create_lake(spark, lake_dir, n_postings: int) -> Lake:
    lake = Lake(spark, str(lake_dir))
    layers.build_bronze(
        lake,
        create_df(
            spark, [landed_row(n, str(n), position="go") for n in range(n_postings)]
        ),
    )
    return lake


def test_exports_from_two_lakes_to_same_root_do_not_collide(spark, tmp_path):
    lakes = [
        create_lake(spark, tmp_path / str(n_postings), n_postings)
        for n_postings in (3, 10)
    ]
    paths = [
        exchange.export_layer(lake, "bronze", str(tmp_path / "out")) for lake in lakes
    ]
    assert [spark.read.parquet(path).count() for path in paths] == [3, 10]


@pytest.mark.parametrize(("root", "fmt"), [(None, "parquet"), ("an `export` é", "orc")])
def test_published_view_is_current_in_another_session_after_each_rebuild(
    spark, tmp_path, name, root, fmt
):
    reader_session = spark.newSession()
    for n_postings in (3, 10, 0):
        lake = create_lake(spark, tmp_path / str(n_postings), n_postings)
        for _ in range(2):
            publish_layers(
                lake, {"bronze": f"default.{name}"}, root and str(tmp_path / root), fmt
            )
            assert reader_session.table(name).dtypes == lake.bronze.read().dtypes
            assert_same_rows(
                reader_session.sql(f"SELECT * FROM {name}"), lake.bronze.read()
            )


def test_merged_rows_and_new_columns_are_visible_after_publishing(
    spark, tmp_path, name
):
    lake = create_lake(spark, tmp_path, 2)
    publish_layers(lake, {"bronze": name})
    assert all(
        str(lake.bronze.latest().folder).partition(":")[2] in path
        for path in spark.table(name).inputFiles()
    )
    merge.merge_bronze(
        lake,
        create_df(spark, [landed_row(8, "1", position="rust"), landed_row(9, "new")]),
    )
    assert spark.table(name).count() == 2
    publish_layers(lake, {"bronze": name})
    assert_same_rows(spark.table(name), lake.bronze.read())

    lake.bronze.overwrite(lake.bronze.read().selectExpr("*", "7 AS added"))
    publish_layers(lake, {"bronze": name})
    assert spark.table(name).first().added == 7


def test_failed_write_leaves_all_views_unchanged(spark, tmp_path, name, monkeypatch):
    old_lake = create_lake(spark, tmp_path / "first", 1)
    new_lake = create_lake(spark, tmp_path / "second", 2)
    for lake in (old_lake, new_lake):
        layers.rebuild(lake, start="silver")
    cli.main(["publish", name, "--lake", old_lake.root], spark)
    original_save = DataFrameWriter.save

    def fail_on_gold(writer, path):
        if "/gold-" in path:
            raise OSError("made-up failure")
        original_save(writer, path)

    republish_args = [
        "publish",
        name,
        "--lake",
        new_lake.root,
        "--export-to",
        str(tmp_path / "out"),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(DataFrameWriter, "save", fail_on_gold)
        cli.main(republish_args, spark)
    assert (
        spark.table(f"{name}bronze").count()
        == spark.table(f"{name}gold").first().job_count
        == 1
    )
    cli.main(republish_args, spark)
    assert (
        spark.table(f"{name}silver").count()
        == spark.table(f"{name}gold").first().job_count
        == 2
    )


def test_rejects_invalid_view_name_or_missing_layer(lake, name):
    with pytest.raises(ValueError, match="not a name"):
        publish_layers(lake, {"gold": "a; DROP VIEW b"})
    with pytest.raises(FileNotFoundError, match="run the stage"):
        publish_layers(lake, {"gold": name})
