"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

import skilltide.plans
from skilltide import schemas
from skilltide.sources.inputs import TABLE_SCHEMAS
from skilltide.sources.lake import Lake

_SHARED_SQL = (
    Path(skilltide.plans.__file__).with_name("shared.sql").read_text(encoding="utf-8")
)


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def landed_row(
    record_id: int, posting_id: str | None, fetch_time: str = "2026-01-05", **fields
) -> dict:
    """Build a landed posting row, with ``landed_at`` defaulting to the fetch time."""
    return {
        "record_id": record_id,
        "id": posting_id,
        "fetched_at": utc(fetch_time),
        "landed_at": utc(fetch_time),
        **fields,
    }


def fetch_row(
    fetch_id: int, fetch_time: str, payload: str | None, http_status: int | None = 200
) -> dict:
    return {
        "fetch_id": fetch_id,
        "fetched_at": utc(fetch_time),
        "http_status": http_status,
        "payload": payload,
    }


def arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)


def create_df(
    spark: SparkSession,
    rows: Iterable[dict],
    schema: StructType = schemas.LANDED_POSTING,
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def snapshot_key(day_of_january: int) -> str:
    return (
        f"{dt.date(2026, 1, day_of_january):raw/jobs/%Y/%m/%d/jobs_%Y%m%dT080000Z.json}"
    )


def write_raw_files(lake: Lake, files: dict[str, list]) -> None:
    """Write each list to the raw zone as JSON, under its key."""
    rows = [
        {"path": key, "body": json.dumps(elements)} for key, elements in files.items()
    ]
    lake.raw.write(create_df(lake.spark, rows, schemas.ARCHIVED_FILE))


def parse_strict_json(text: str | None):
    """Parse ``text``, returning None unless it is exactly one valid JSON value."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None


def parse_postings(fetch: Row) -> dict[int, dict] | None:
    """Return a response's postings keyed by payload index, or None if the response should be rejected."""
    elements = parse_strict_json(fetch.payload)
    if (
        fetch.http_status is None
        or fetch.http_status >= 400
        or not isinstance(elements, list)
    ):
        return None
    return {
        index: item
        for index, item in enumerate(elements)
        if isinstance(item, dict) and "id" in item
    }


def read_files(directory: str) -> dict[str, str]:
    root = Path(directory.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.read_bytes().decode()
        for path in root.rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark configuration values, restoring them on exit."""
    original_conf = spark.conf.getAll
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            spark.conf.unset(name)
            if name in original_conf:
                spark.conf.set(name, original_conf[name])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    db = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            db.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return db


def run_sql(db: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    """Run ``sql``, which may reference the definitions in ``shared.sql``."""
    return db.sql(f"{_SHARED_SQL} SELECT * FROM ({sql})").fetchall()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[dict[str, str]]:
    """The plan of each Parquet folder that is written meanwhile, by a name such as ``gold/00000001-snapshot``."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans["/".join(path.split("/")[-2:])] = get_executed_plan(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def get_scanned_tables(*plans: str) -> list[str]:
    """Return the sorted names of the lake tables scanned in ``plans``, one entry per scan."""
    return sorted(re.findall(r"Location: [^\]]*/(\w+)/\d{8}-\w+\]", "\n".join(plans)))


def count_scanned_rows(df: DataFrame, directory: str) -> int:
    """Sum the output rows of the file scans on ``directory``. ``df`` must already have been collected."""

    def count_in_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            scans_directory = (
                directory in node.relation().location().rootPaths().toString()
            )
            return scans_directory * node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return count_in_subtree(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        return sum(
            count_in_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same rows in any order, comparing floats within ``tolerance``."""
    actual_rows = _sorted(actual)
    expected_rows = _sorted(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            _close(a, b, tolerance) for a, b in zip(got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def _sorted(rows: DataFrame | Iterable) -> list[tuple]:
    row_tuples = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(
        row_tuples,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
    return a == b
