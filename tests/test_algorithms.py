"""Test the distributed algorithms against single-machine reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skilltide.analytics.combinations import find_frequent_skill_sets
from skilltide.operators import graph, linear
from skilltide.operators.catalog import catalog_mentions
from skilltide.operators.quantiles import exact_quantiles
from skilltide.plans import views
from skilltide.plans.catalog.queries import skill_centrality
from skilltide.sources.inputs import Inputs
from tests.support import run_sql, assert_same_rows, connect_duckdb, settings


@pytest.mark.parametrize("edges_per_chunk", [40, 1_000_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, edges_per_chunk
):
    monkeypatch.setattr(graph, "_CHUNK_ROWS", edges_per_chunk)
    rng = random.Random(3)
    path_edges = [(n, n + 1) for n in range(400)]
    star_edges = [(1500, leaf) for leaf in range(1000, 2000)]
    random_edges = [
        (rng.randrange(3000, 3600), rng.randrange(3000, 3600)) for _ in range(350)
    ]
    edges = path_edges + star_edges + random_edges + path_edges[:20]

    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        actual = graph.connected_components(
            spark.createDataFrame(edges, "a long, b long")
        )
    assert_same_rows(
        actual,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


def test_find_ancestors_handles_deep_chains_cycles_and_missing_parents(spark):
    parents = {
        **{n: n + 1 for n in range(40)},
        100: 101,
        101: 100,
        102: 100,
        200: 200,
        300: None,
    }
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor in parents and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]
    assert_same_rows(
        graph.find_ancestors(
            spark.createDataFrame(list(parents.items()), "node long, parent long")
        ),
        expected,
    )


def _pagerank(
    nodes: list[int], edges: list[tuple[int, int, int]]
) -> list[tuple[int, int, float]]:
    node_index = {node: index for index, node in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    degrees = (weights > 0).sum(axis=0)
    weights[:, degrees == 0] = 1
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * weights / weights.sum(axis=0), np.full(n, 0.15 / n)
    )
    return list(zip(nodes, degrees.tolist(), scores.tolist()))


def test_pagerank_handles_isolated_nodes_and_bipartite_component(spark):
    edges = [(0, 1, 1), (0, 2, 9), (3, 4, 2), (4, 5, 1), (3, 5, 7), (5, 6, 1)]
    nodes = spark.range(9).toDF("node")
    actual = graph.pagerank(
        nodes, spark.createDataFrame(edges, "a long, b long, weight long")
    )
    assert_same_rows(actual, _pagerank(list(range(9)), edges), tolerance=2e-8)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_skill_centrality_matches_reference_pagerank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    posting_skills = run_sql(
        connect_duckdb(data_dir),
        "SELECT list(skill_id ORDER BY skill_id) FROM catalog_mentions GROUP BY id",
    )
    pair_counts = Counter(
        pair for (skill_ids,) in posting_skills for pair in combinations(skill_ids, 2)
    )
    nodes = sorted(
        {skill_id for (skill_ids,) in posting_skills for skill_id in skill_ids}
    )
    expected = _pagerank(
        nodes, [(a, b, weight) for (a, b), weight in pair_counts.items()]
    )
    assert_same_rows(skill_centrality(spark, data_dir), expected, tolerance=2e-8)


def test_catalog_mentions_match_sql_above_broadcast_limit(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    actual = catalog_mentions(
        views.latest_postings(inputs), inputs.read("skill_catalog"), broadcast_limit=0
    )
    assert_same_rows(
        actual,
        run_sql(
            connect_duckdb(awkward_dir), "SELECT id, skill_id FROM catalog_mentions"
        ),
    )


def test_exact_quantiles(spark):
    rng = random.Random(4)
    groups = {
        "one": [7.5],
        "ties": [1.0] * 30 + [2.0] * 9,
        "close": [50_000 + n / 2 for n in range(500)],
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 9) for _ in range(501)]
        + [0.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"least": 0, "low": 0.25, "odd": 0.613, "greatest": 1}
    actual = exact_quantiles(
        spark.createDataFrame(rows, "name string, value double"),
        ["name"],
        "value",
        quantiles,
    )
    expected = [
        (name, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(actual, expected)


def test_frequent_skill_sets_use_inclusive_min_support_and_respect_max_size(spark):
    large_basket = [f"s{n:02d}" for n in range(24)]
    baskets = [large_basket] * 7 + [["a", "b", "c"]] * 6 + [[]] * 87
    tagged = spark.createDataFrame(
        [(basket,) for basket in baskets], "skills array<string>"
    )
    counts_by_size = (
        find_frequent_skill_sets(tagged, min_support=0.07)
        .groupBy("n_skills", "n_postings")
        .agg(F.count("*"))
    )
    assert_same_rows(counts_by_size, [(3, 7, 2024), (4, 7, 10626), (5, 7, 42504)])


@pytest.mark.parametrize(("off_diagonal", "max_steps"), [(1.0, 1), (float("nan"), 50)])
def test_solve_raises_on_non_convergence(spark, off_diagonal, max_steps):
    entries = [(0, 0, 4.0), (1, 1, 3.0), (0, 1, off_diagonal), (1, 0, off_diagonal)]
    matrix = spark.createDataFrame(entries, "a int, b int, value double")
    with pytest.raises(linear.ConvergenceError):
        linear.solve(
            matrix,
            spark.createDataFrame([(0, 1.0), (1, 2.0)], "a int, target double"),
            1e-9,
            max_steps,
        )
