from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skilltide.llm import queries, substrings
from skilltide.llm.fm_index import FMIndex
from skilltide.llm.substrings import remove_duplicate_substrings
from skilltide.llm.texts import lengths_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    generate_text,
    tokenize_words,
)

small_texts = st.lists(st.lists(st.integers(1, 4), max_size=14), min_size=1, max_size=5)


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed = tokenize_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for n, w in enumerate(words) if n not in removed),
            )
        )
    return results


@settings(max_examples=200, deadline=None)
@given(
    small_texts,
    st.lists(st.lists(st.integers(1, 6), max_size=14), min_size=1, max_size=4),
    st.integers(2, 7),
)
def test_matching_statistics_equal_naive_search(indexed_texts, query_texts, depth):
    def pack_texts(texts):
        return np.array(sum(texts, []), np.int32), lengths_to_offsets(
            [len(text) for text in texts]
        )

    def find_texts_containing(ngram):
        return [
            text_id
            for text_id, text in enumerate(indexed_texts)
            if bytes(ngram) in bytes(text)
        ]

    lengths, first_text_ids = FMIndex(
        *pack_texts(indexed_texts), depth
    ).matching_statistics(*pack_texts(query_texts))
    ngrams = [
        text[start : start + depth]
        for text in query_texts
        for start in range(len(text))
    ]
    assert lengths.tolist() == [
        max(n for n in range(len(ngram) + 1) if find_texts_containing(ngram[:n]))
        for ngram in ngrams
    ]
    assert first_text_ids.tolist() == [
        min(find_texts_containing(ngram), default=-1) if len(ngram) == depth else -1
        for ngram in ngrams
    ]


@pytest.mark.parametrize(("window", "max_pieces"), [(20, 2_000), (20, 2), (4, 3)])
def test_removal_matches_brute_force_including_skewed_anchors(
    spark, window, max_pieces
):
    rng = random.Random(window)
    passage = generate_text(0, 60).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "spam " * 90,
        "a b c " * 40,
        generate_text(1, 30_000),
        generate_text(1, 500).replace(" ", "\n\t"),
    ]
    texts += [generate_text(seed, 150, n_distinct=2) for seed in range(6)]
    excerpts = [
        " ".join(passage[rng.randrange(30) :][: rng.randrange(15, 40)])
        for _ in range(40)
    ]
    texts += [
        f"{generate_text(seed, 9)} {excerpt} {seed}"
        for seed, excerpt in enumerate(excerpts)
    ]
    texts += [generate_text(2, 45)] * 12
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, " ".join(passage))]
    actual = remove_duplicate_substrings(
        documents(spark, rows), window, max_pieces
    ).collect()
    assert sorted_rows(
        (r.doc_id, r.n_words, r.n_removed, r.text) for r in actual
    ) == sorted_rows(brute_force(rows, window))
    assert all(
        sum(end - start for start, end in row.removed) == row.n_removed
        for row in actual
    )


def test_route_is_never_split_across_shards(monkeypatch):
    monkeypatch.setattr(substrings, "SHARD_BYTES", 1)
    rows = [(doc, 0, 0, f"{route} b c", route) for route in (1, 2) for doc in (5, 6, 7)]
    schema = pa.schema(
        {
            "doc": "int64",
            "variant": "int32",
            "start": "int32",
            "text": "string",
            "route": "int64",
        }
    )
    batches = [pa.record_batch([[value] for value in row], schema) for row in rows]
    assert [
        doc
        for batch in substrings._find_duplicate_ranges(batches, 3)
        for doc in batch["doc"].to_pylist()
    ] == [6, 7, 6, 7]


def test_duplicate_rows_count_as_one_document_and_empty_input_returns_no_rows(spark):
    text = generate_text(3, 30)
    result_df = remove_duplicate_substrings(
        documents(spark, [(1, text), (1, text), (2, f"new {text}")])
    )
    assert sorted_rows(result_df.select("doc_id", "n_removed").collect()) == [
        (1, 0),
        (1, 0),
        (2, 30),
    ]
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in brute_force(rows, 20)
    ]
    assert sorted_rows(
        queries.substring_dedup(spark, sample_dir).collect()
    ) == sorted_rows(expected)
