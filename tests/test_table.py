from __future__ import annotations

import json
import random
import shutil

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skilltide.scratch import save_and_reload
from skilltide.sources import key_order
from skilltide.sources import table as table_module
from skilltide.sources.table import Table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    count_scanned_rows,
    settings,
)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), key=["id"])


def rows(spark, ids, value):
    return spark.range(1).select(
        F.explode(F.lit(list(ids))).alias("id"), F.lit(value).alias("value")
    )


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="run the stage"):
        table.read()


def test_overwrite_can_read_same_table_and_preserves_previous_snapshot(spark, table):
    table.overwrite(rows(spark, [1, 2], "old"))
    previous_df = table.read()
    table.overwrite(previous_df.filter("id = 1").withColumn("value", F.lit("new")))
    assert_same_rows(table.read(), [(1, "new")])
    assert_same_rows(previous_df, [(1, "old"), (2, "old")])
    assert [folder.rpartition("/")[2] for folder in table.superseded()] == [
        "00000001-snapshot"
    ]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(rows(spark, [1], "kept"))
    failing_df = spark.range(8, numPartitions=4).select(
        "id", F.when(F.col("id") == 7, F.raise_error("lost")).otherwise("x")
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert_same_rows(table.read(), [(1, "kept")])
    table.overwrite(rows(spark, [2], "next"))
    assert_same_rows(table.read(), [(2, "next")])


def test_ignores_files_without_commit_marker(spark, table):
    rows(spark, [9], "unfinished").write.parquet(f"{table.path}/00000001-snapshot")
    assert not table.exists()


def test_empty_partitioned_table_preserves_schema(spark, table):
    empty_df = rows(spark, [1], "x").limit(0)
    table.overwrite(empty_df, partition_by=["id"])
    assert (table.read().dtypes, table.read().count()) == (empty_df.dtypes, 0)


def test_upsert_replaces_all_rows_for_key_across_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AT_SHARE", 100)
    monkeypatch.setattr(table_module, "COMPACT_AT_FOLDERS", 3)
    expected, commit_kinds = [], []
    for value, ids in enumerate([[1, 1, 2], [2, 3], [1, 2, 2], [4], [3]]):
        table.upsert(rows(spark, ids, value))
        expected = [row for row in expected if row[0] not in ids] + [
            (key, value) for key in ids
        ]
        commit_kinds.append(table.latest().kind)
        assert_same_rows(table.read(), expected)
    assert commit_kinds == ["snapshot", "changes", "changes", "compacted", "changes"]


def test_upsert_rejects_schema_mismatch(spark, table):
    table.upsert(rows(spark, [1], "x"))
    with pytest.raises(ValueError, match="columns"):
        table.upsert(rows(spark, [1], "x").drop("value"))


def test_unseen_by_returns_changes_since_derived_table_was_built(
    spark, table, tmp_path
):
    derived = Table(spark, str(tmp_path / "derived"))
    table.upsert(rows(spark, [1, 2], "first"))
    assert table.unseen_by(derived) is None

    derived.overwrite(table.read(), basis=table.latest().version)
    assert table.unseen_by(derived).added.isEmpty()
    table.upsert(rows(spark, [2, 3], "second"))
    table.upsert(rows(spark, [3], "third"))
    assert table.latest().kind == "compacted"
    added_df, removed_df, _ = table.unseen_by(derived)
    assert_same_rows(added_df, [(2, "second"), (3, "third")])
    assert_same_rows(removed_df, [(2, "first")])

    table.overwrite(rows(spark, [5], "fresh"))
    assert table.unseen_by(derived) is None


def test_superseded_folders_can_be_deleted(spark, table, tmp_path):
    derived = Table(spark, str(tmp_path / "derived"))
    table.upsert(rows(spark, [1], "first"))
    derived.overwrite(table.read(), basis=table.latest().version)
    table.upsert(rows(spark, [2], "second"))
    table.upsert(rows(spark, [3], "third"))
    for folder in table.superseded():
        shutil.rmtree(folder.removeprefix("file:"))
    assert_same_rows(table.read(), [(1, "first"), (2, "second"), (3, "third")])
    assert table.unseen_by(derived) is None


def test_deleted_keys_are_absent_until_reinserted(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AT_SHARE", 100)
    derived = Table(spark, str(tmp_path / "derived"))
    table.upsert(rows(spark, [1, 2, 2, 3, 4], "first"), delete=rows(spark, [1], ""))
    derived.overwrite(table.read(), basis=table.latest().version)
    table.upsert(rows(spark, [3], "second"), delete=rows(spark, [1, 2, 3, 9], ""))
    table.upsert(rows(spark, [1], "third"))
    for _ in range(2):
        assert_same_rows(table.read(), [(1, "third"), (3, "second"), (4, "first")])
        assert_same_rows(table.lookup(rows(spark, [1, 2], "")), [(1, "third")])
        added_df, removed_df, deleted_keys_df = table.unseen_by(derived)
        assert_same_rows(added_df, [(1, "third"), (3, "second")])
        assert_same_rows(removed_df, rows(spark, [1, 2, 2, 3], "first"))
        assert {row.id for row in deleted_keys_df.collect()} == {1, 2, 3, 9}
        table.compact()


def test_scans_for_deleted_keys_unless_commit_markers_report_no_deletes(
    spark, table, tmp_path
):
    derived = Table(spark, str(tmp_path / "derived"))
    table.upsert(rows(spark, [1, 2], "first"))
    derived.overwrite(table.read(), basis=table.latest().version)
    table.upsert(rows(spark, [2], "second"))
    assert table.unseen_by(derived).deleted is None

    marker = table.latest().folder / "_COMMIT.json"
    metadata = json.loads(marker.read_text())
    marker.remove()
    marker.create_text(
        json.dumps({name: metadata[name] for name in ("schema", "basis")})
    )
    assert "FileScan" in get_executed_plan(table.unseen_by(derived).deleted)


@pytest.fixture(scope="module")
def sorted_tables(spark, tmp_path_factory):
    """Yield sorted tables with even numbers as string or long keys, indexed by (key type, row count)."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table_module, "SORT_AT_BYTES", 100_000)
        tables = {}
        for key_type, n_rows in (
            ("string", 200_000),
            ("string", 2_000_000),
            ("long", 2_000_000),
        ):
            table = tables[key_type, n_rows] = Table(
                spark, str(tmp_path_factory.mktemp("sorted")), key=["id"]
            )
            table.upsert(
                spark.range(0, 2 * n_rows, 2).select(
                    F.col("id").cast(key_type), F.hash("id").alias("value")
                )
            )
            table.upsert(
                rows(spark, [0], 7).withColumn("id", F.col("id").cast(key_type))
            )
        yield tables


def count_lookup_rows_scanned(table: Table, keys) -> int:
    """Run a lookup, verify its result and return the number of rows scanned from the table's files."""
    keys_df = save_and_reload(
        table.spark.createDataFrame(pa.table({"id": [0, *keys, None]}))
    )
    result_df = table.lookup(keys_df)
    values = {int(row.id): row.value for row in result_df.collect()}
    assert (
        values.keys() == {0, *(key for key in keys if key % 2 == 0)} and values[0] == 7
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(result_df)
    return count_scanned_rows(result_df, table.path)


@pytest.mark.parametrize("list_length", ["10", "200"])
def test_lookup_scans_one_page_per_key_regardless_of_table_size(
    spark, sorted_tables, list_length
):
    with settings(spark, {key_order.IN_FILTER_THRESHOLD_SETTING: list_length}):
        for (_, n_rows), table in sorted_tables.items():
            n_read = count_lookup_rows_scanned(
                table, random.Random(0).sample(range(2 * n_rows), 1_000)
            )
            assert 0 < n_read <= 1_005 * key_order.PAGE_ROWS


@pytest.mark.parametrize("kind", ["string", "long"])
def test_large_lookup_scans_only_key_range_and_outlier_pages(
    spark, sorted_tables, kind, monkeypatch
):
    contiguous_keys = range(3_900_000, 3_950_000)
    outlier_keys = random.Random(0).sample(range(3_900_000), 300)
    with settings(spark, {key_order.IN_FILTER_THRESHOLD_SETTING: "10"}):
        assert (
            count_lookup_rows_scanned(
                sorted_tables[kind, 2_000_000], [*contiguous_keys, *outlier_keys]
            )
            < 80_000
        )
    monkeypatch.setattr(key_order, "MAX_KEYS", 100)
    assert (
        count_lookup_rows_scanned(sorted_tables[kind, 2_000_000], contiguous_keys)
        < 30_000
    )


def test_pushdown_filter_falls_back_to_range_for_many_scattered_keys(spark):
    keys_df = spark.range(1_000_000, 9_000_000, 97).select(F.col("id").cast("string"))
    filtered_df = keys_df.filter(key_order.build_pushdown_filter(keys_df, "id"))
    assert (
        " IN" not in get_executed_plan(filtered_df)
        and filtered_df.count() == keys_df.count()
    )


@pytest.mark.parametrize("n_keys", [1, 50, 100, 101, 400])
def test_pushdown_filter_matches_all_keys_and_reads_them_once(
    spark, monkeypatch, n_keys
):
    monkeypatch.setattr(key_order, "MAX_KEYS", 100)
    n_read = spark.sparkContext.accumulator(0)

    def track_read(key):
        n_read.add(1)
        return (key,)

    keys = [None, *range(n_keys)] * 2
    predicate = key_order.build_pushdown_filter(
        spark.sparkContext.parallelize(keys, 2).map(track_read).toDF("id long"), "id"
    )
    assert_same_rows(spark.range(-5, 500).filter(predicate), spark.range(n_keys))
    assert n_read.value == len(keys)


def test_filtered_lookup_handles_edge_case_string_keys(spark, table, monkeypatch):
    monkeypatch.setattr(table_module, "SORT_AT_BYTES", 1)
    keys = [
        "",
        " ",
        "it's",
        "a\\",
        "${spark.app.name}",
        "é",
        "\uffff",
        "🚀",
        "\0",
        "line\n",
        "x" * 5_000,
    ]
    table.upsert(rows(spark, keys, "stored"))
    with settings(spark, {key_order.IN_FILTER_THRESHOLD_SETTING: "2"}):
        for lookup_keys in (keys[:-1], keys[-2:]):
            assert_same_rows(
                table.lookup(rows(spark, lookup_keys, "")),
                rows(spark, lookup_keys, "stored"),
            )
    assert table.lookup(rows(spark, keys, "").limit(0)).isEmpty()


def test_insert_missing_preserves_existing_rows(spark, table):
    for ids, value in (([1, 2], "first"), ([2, 3], "second"), ([2, 3], "third")):
        table.insert_missing(rows(spark, ids, value))
    assert_same_rows(table.read(), [(1, "first"), (2, "first"), (3, "second")])
