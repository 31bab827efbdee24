from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skilltide.llm import prefix_forest, queries
from skilltide.llm.prefix_forest import PrefixForest, nearest_neighbours
from skilltide.llm.prefix_routing import choose_routing
from tests.llm.corpus import sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(neighbours: list, vectors: dict[int, list[float]]) -> float:
    """Return recall@10 against brute-force search, asserting that distances are exact and sorted by rank."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    hits = 0
    query_ids = {row[0] for row in neighbours}
    for query_id in query_ids:
        distances = dict(zip(ids, np.linalg.norm(matrix - vectors[query_id], axis=1)))
        top_k = sorted(row for row in map(tuple, neighbours) if row[0] == query_id)
        assert [row[1] for row in top_k] == list(range(1, 11))
        assert [row[3] for row in top_k] == pytest.approx(
            sorted(distances[row[2]] for row in top_k), rel=1e-12
        )
        hits += len(
            {row[2] for row in top_k}
            & set(sorted(distances.keys() - {query_id}, key=distances.get)[:10])
        )
    return hits / (10 * len(query_ids))


def test_recall_across_multiple_shards_and_blocks(spark):
    points = (
        (np.random.default_rng(0).normal(50, 3, (4_000, 24)))
        .astype(np.float32)
        .tolist()
    )
    vectors_df = spark.createDataFrame(list(enumerate(points)), VECTOR_SCHEMA)
    neighbours = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        shard_rows=1_500,
        block_rows=120,
    ).collect()
    assert (
        len(neighbours) == 2_000
        and compute_recall(neighbours, dict(enumerate(points))) >= 0.9
    )


def test_forest_needs_few_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(0, 1, (500, 32)), 20, axis=0) + rng.normal(
        0, 0.2, (10_000, 32)
    )
    ids = np.arange(len(points))
    assert (
        PrefixForest(ids, points, 32, 0).candidates_needed(
            ids[::200], points[::200], 10, 0.97
        )
        < len(points) / 10
    )


def test_routing_prunes_shards_for_clustered_vectors_and_widens_search_for_isolated_queries(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(0, 1, (400, 32)), 20, axis=0) + rng.normal(
        0, 0.03, (8_000, 32)
    )
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(points)), "embedding": list(points)})
    )
    query_df = vectors_df.filter("vec_id % 80 = 0")
    renamed_df = vectors_df.toDF("id", "vector")
    routing = choose_routing(
        renamed_df, query_df.toDF("id", "vector"), k=10, recall=0.97, max_bits=6, seed=0
    )
    prefixes = routing.prefixes(points)
    assert (
        routing.n_bits == 6
        and (prefixes[::80, None] == prefixes).sum(axis=2).mean() < 0.1
    )
    assert (
        compute_recall(
            nearest_neighbours(vectors_df, query_df, shard_rows=2_000).collect(),
            dict(enumerate(points)),
        )
        >= 0.9
    )

    monkeypatch.setattr(
        prefix_forest,
        "choose_routing",
        lambda *_: routing._replace(planes=routing.planes[:1, :, :3]),
    )
    isolated_df = vectors_df.filter("vec_id % 400 = 0")
    assert (
        nearest_neighbours(isolated_df, isolated_df)
        .groupBy("query_id")
        .count()
        .select("count")
        .collect()
        == [(10,)] * 20
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (9, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (4, [1.0, 2.0]),
        (4, [7.0, 7.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (10, None),
        (11, []),
        (12, [0.0, -0.0]),
        (13, [1.0, None]),
        (14, [1.0, math.nan]),
    ]
    rows += [(15, [1.0, -math.inf]), (16, [1.0, 0.0, 0.0])]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(
        dict.fromkeys(("id", "rank", "shard"), F.lit("extra"))
    )
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id >= 9"))
    assert sorted_rows(result_df.collect()) == [
        (9, 1, 3, 0.0),
        (9, 2, 5, 0.0),
        (9, 3, 4, 2.0),
    ]
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).collect() == []
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []


def test_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = dict(
        queries.read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    neighbours = queries.nearest_embeddings(spark, data_dir).collect()
    assert {row.query_id for row in neighbours} == {
        vec_id for vec_id in vectors if vec_id % 100 == 0
    }
    assert compute_recall(neighbours, vectors) >= 0.9
