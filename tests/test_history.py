"""Test version history using synthetic postings whose observations span multiple partitions."""

from __future__ import annotations

import random

import pytest

from skilltide import schemas
from skilltide.analytics import history
from skilltide.plans.listings.queries import posting_history
from skilltide.plans.statements import get_sql_statement
from skilltide.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    landed_row,
    settings,
    write_parquet,
)

N_SIGHTINGS, N_RANGES = 3_000, 16
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": str(N_RANGES),
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write skewed data: three ids with different change rates, each observed thousands of times in one second."""
    rng, rows = random.Random(0), []
    for posting_id, change_probability in (
        ("never", 0),
        ("seldom", 0.001),
        ("often", 0.5),
    ):
        salary = 0
        for microsecond in range(N_SIGHTINGS):
            salary ^= rng.random() < change_probability
            rows.append(
                landed_row(
                    len(rows),
                    posting_id,
                    f"2026-01-05T08:00:00.{microsecond:06d}",
                    salary_min=salary,
                )
            )
    data_dir = tmp_path_factory.mktemp("crowded")
    write_parquet(
        data_dir / "raw_postings.parquet", rows + rows[::7], schemas.LANDED_POSTING
    )
    return str(data_dir)


def test_versions_are_merged_across_range_boundaries(spark, crowded_dir):
    expected = (
        connect_duckdb(crowded_dir).sql(get_sql_statement(posting_history)).fetchall()
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        assert_same_rows(posting_history(spark, crowded_dir), expected)


def test_skewed_id_is_split_across_tasks(spark, crowded_dir):
    with settings(spark, MANY_PARTITIONS_CONF):
        runs = history._find_runs_per_bucket(
            Inputs(spark, crowded_dir).read("raw_postings")
        ).collect()
    assert max(run.n_in_stretch for run in runs) < N_SIGHTINGS / 3
