from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skilltide.llm import queries, sketch_search
from skilltide.llm.sketch_search import TopKAccumulator, build_index, search
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    sorted_rows,
    generate_text,
    run_reference_sql,
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_scores(
    rows: list[tuple],
    query_texts: list[str | None],
    k1_tenths: int = 20,
    b_percent: int = 50,
) -> list[list[int]]:
    """Return the fixed-point BM25 score of every row for each query in ``query_texts``."""
    term_freqs = [Counter(tokenize(text)) for _, text in rows]
    n_documents = sum(map(bool, term_freqs))
    n_terms = sum(tf.total() for tf in term_freqs)
    doc_freqs = Counter(term for tf in term_freqs for term in tf)

    def score_document(tf: Counter, query_terms: set[str]) -> int:
        length_norm = 100 - b_percent + b_percent * tf.total() * n_documents // n_terms
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + k1_tenths * length_norm))
            for term in query_terms & tf.keys()
        )

    return [
        [score_document(tf, query_terms) for tf in term_freqs]
        for query_terms in (set(tokenize(text)) for text in query_texts)
    ]


def reference_top_k(
    rows: list[tuple], queries_by_id: dict, k: int, **bm25_params
) -> list[tuple]:
    hits = []
    for query_id, scores in zip(
        queries_by_id,
        reference_scores(rows, list(queries_by_id.values()), **bm25_params),
    ):
        ranked = sorted(
            (-score, row[0])
            for row, score in zip(rows, scores)
            if score and row[0] is not None
        )
        hits += [
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(ranked[:k], 1)
        ]
    return sorted_rows(hits)


ROWS = [
    *(
        (number, generate_text(number, 5 + number * 7 % 300, 2_000))
        for number in range(400)
    ),
    # A third of the rows share the same text, so their scores tie. They are listed in descending id order.
    *((2_000 - number, generate_text(-1, 30, 2_000)) for number in range(200)),
    *enumerate(EDGE_CASE_TEXTS, 3_000),
    (-5, "One, ONE;one_two ÜNÏ x²y"),
    (-5, "One, ONE;one_two ÜNÏ x²y"),
    (None, "one"),
    (4_000, f"{generate_text(-2, 60_000, 30_000)} lastword"),
]
QUERY_TEXTS = {
    **{number: generate_text(1_000 + number, 12, 2_000) for number in range(20)},
    **dict(enumerate(EDGE_CASE_TEXTS, 100)),
    200: generate_text(-1, 30, 2_000),
    201: "LastWord unknown",
    202: generate_text(-3, 20_000, 30_000),
    None: "two Ünï",
}


@pytest.fixture(scope="module")
def index(spark):
    return build_index(documents(spark, ROWS))


@pytest.mark.parametrize("k", [1, 7, 1_500])
def test_top_k_matches_exhaustive_scoring(spark, index, k):
    result_df = search(
        index, documents(spark, list(QUERY_TEXTS.items()) * 2), k, id_col="doc_id"
    )
    assert sorted_rows(result_df.collect()) == reference_top_k(ROWS, QUERY_TEXTS, k)


def test_sketch_collisions_and_small_blocks_do_not_affect_results(spark, monkeypatch):
    overrides = {
        "CELLS_PER_TERM": 0.1,
        "BLOCK_BYTES": 3_000,
        "_BATCH_TERMS": 40,
        "_BATCH_LOOKUPS": 2_000,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(sketch_search, name, value)
    queries_by_id = {query_id: QUERY_TEXTS[query_id] for query_id in (*range(20), 200)}
    bm25_params = {"k1_tenths": 12, "b_percent": 100}
    result_df = search(
        build_index(documents(spark, ROWS), **bm25_params),
        documents(spark, list(queries_by_id.items())),
        5,
        "doc_id",
    )
    assert sorted_rows(result_df.collect()) == reference_top_k(
        ROWS, queries_by_id, 5, **bm25_params
    )


def test_upper_bounds_never_underestimate_scores_and_prune_most_candidates(index):
    batch = index.documents.orderBy("doc_id").toArrow().combine_chunks().to_batches()[0]
    weights = dict(index.weights.collect())
    texts = [QUERY_TEXTS[query_id] for query_id in range(20)]
    entries = [
        [
            {"term": term, "weight": weights[term]}
            for term in weights.keys() & tokenize(text)
        ]
        for text in texts
    ]
    accumulator = TopKAccumulator(
        pa.table({"query_id": range(20), "entries": entries}), k=5
    )

    scores_per_query = [
        dict(zip((row[0] for row in ROWS), scores))
        for scores in reference_scores(ROWS, texts)
    ]
    exact_scores = np.array(
        [
            [scores[doc_id] for doc_id in batch["doc_id"].to_pylist()]
            for scores in scores_per_query
        ]
    )
    assert (accumulator.upper_bounds(batch["sketch"]) >= exact_scores).all()
    accumulator.offer(batch)
    assert 0 < accumulator.n_rescored < 0.15 * exact_scores.size


def test_rows_with_same_id_are_merged_into_one_query(spark, index):
    query_df = spark.createDataFrame(
        [("q", "one"), ("q", "two one"), ("q", None)], "query_id string, text string"
    )
    assert sorted_rows(search(index, query_df).collect()) == reference_top_k(
        ROWS, {"q": "one two"}, 10
    )


def test_empty_queries_or_index_return_no_rows(spark, index):
    assert search(index, documents(spark, []), id_col="doc_id").collect() == []
    for rows in ([], [(1, None), (2, "?!")]):
        assert search(
            build_index(documents(spark, rows)),
            documents(spark, [(1, "one")]),
            id_col="doc_id",
        ).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.benchmark_search(spark, sample_dir)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert (
        sorted_rows(result_df.collect())
        == run_reference_sql(queries.benchmark_search, sample_dir)
        != []
    )
