"""Compare each named query's result with its reference SQL statement run in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from skilltide.plans import discover_queries
from skilltide.plans.statements import get_sql_statement
from tests.awkward import write_empty_tables
from tests.support import assert_same_rows, connect_duckdb

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(
    name for name, query in QUERIES.items() if get_sql_statement(query)
)
# The sample's weekly counts are too small for statistically significant changes, and comparing empty results proves little.
SAMPLE_BY_QUERY = {"significant_movers": "large"}
CASES = [
    (name, tables)
    for name in QUERIES_WITH_SQL
    for tables in (SAMPLE_BY_QUERY.get(name, "sample"), "awkward", "empty")
]


@pytest.fixture(scope="module")
def folders(data_root, sample_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(empty_dir)
    return {
        "sample": sample_dir,
        "large": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def runs(spark, folders, request):
    """Yield futures for the selected queries, run concurrently because one small query leaves most cores idle."""

    def run_query(name: str, tables: str) -> tuple[list[str], list]:
        df = QUERIES[name](spark, folders[tables])
        return df.columns, df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(runs, folders, name, tables):
    expected = connect_duckdb(folders[tables]).sql(get_sql_statement(QUERIES[name]))
    columns, rows = runs[name, tables].result()
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
    assert rows or tables == "empty"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    runs, name, tables
):
    _, rows = runs[name, tables].result()
    assert rows == []
