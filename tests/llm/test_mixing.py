from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from skilltide.llm import queries
from skilltide.llm.mixing import apply_mix_plan, plan_mix
from skilltide.llm.steps import with_global_position
from skilltide.llm.texts import word_count
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sorted_rows, tokenize_words


def totals_by_source(plan_df) -> dict:
    sampled_size = F.sum(F.col("size") * F.col("copies"))
    totals_df = plan_df.groupBy("row.source").agg(
        F.max("target"), sampled_size, F.max("size"), F.min("copies"), F.max("copies")
    )
    return {row[0]: tuple(row[1:]) for row in totals_df.collect()}


def test_caps_targets_at_3x_source_size_and_redistributes_excess(spark):
    sizes = {"B": 10, "a": 60, "c": 1_000, "é": 0, None: 430}
    rows = [
        (n, "w " * 10, source)
        for source, size in sizes.items()
        for n in range(size // 10)
    ] + [(0, None, "é")]
    actual = totals_by_source(
        plan_mix(documents(spark, rows), (5, 2, 1), word_count("text"))
    )
    # The weights are 5, 2, 1, 5, 2. The first two sources hit the cap, leaving 1,290 words to split 1:2.
    assert {source: row[0] for source, row in actual.items()} == pytest.approx(
        {"B": 30, "a": 180, "c": 430, "é": 0, None: 860}
    )
    assert actual["B"][1:] == (30, 10, 3, 3)


def test_sampling_error_per_source_is_less_than_max_document_size(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * int(rng.paretovariate(1.5) * 5), rng.choice("aaaaabbcde"))
        for n in range(3_000)
    ]
    docs_df = documents(spark, rows)
    weights = {"a": 1, "b": 2, "c": 1.5, "d": 9}
    plan_df = plan_mix(docs_df, weights, word_count("text"))
    for target, sampled_size, max_doc_size, min_copies, max_copies in totals_by_source(
        plan_df
    ).values():
        assert (
            abs(sampled_size - target) < max_doc_size
            and max_copies - min_copies <= 1
            and max_copies <= 3
        )
    assert totals_by_source(plan_df)["e"][:2] == (0, 0)
    repartitioned_plan_df = plan_mix(
        docs_df.repartition(7), weights, word_count("text")
    )
    assert sorted_rows(
        repartitioned_plan_df.select("row.doc_id", "copies").collect()
    ) == sorted_rows(plan_df.select("row.doc_id", "copies").collect())


def test_preserves_edge_case_and_duplicate_rows(spark):
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    )
    plan_df = plan_mix(docs_df, [1], word_count("text"), share=2.0)
    assert sorted_rows(apply_mix_plan(plan_df).collect()) == sorted_rows(
        docs_df.collect() * 2
    )
    assert all(
        row.size == len(tokenize_words(row.row.text)) for row in plan_df.collect()
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        apply_mix_plan(
            plan_mix(documents(spark, []), (5, 2, 1), word_count("text"))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="weight"):
        plan_mix(documents(spark, []), {"a": -1}, "n_chars")


def test_global_positions_are_contiguous_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        rows = with_global_position(
            spark.range(0, 1_000, 1, 5), [F.desc("id")]
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, rows)) == [(n, 999 - n) for n in range(1_000)]


def test_source_mix_query_matches_reference_systematic_sampling(spark, sample_dir):
    hash_cols = F.xxhash64("doc_id", F.lit(0)).alias("draw"), F.xxhash64(
        "source", F.lit(0)
    ).alias("offset")
    docs_by_source = {}
    for row in (
        queries.read_table(spark, sample_dir, "documents")
        .select("*", *hash_cols)
        .orderBy("source")
        .collect()
    ):
        docs_by_source.setdefault((row.source, row.offset), []).append(
            (len(tokenize_words(row.text)), row.draw, row.doc_id)
        )
    sizes = {
        source: sum(size for size, _, _ in docs)
        for source, docs in docs_by_source.items()
    }
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(docs_by_source)
    }
    targets = {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        targets |= {
            source: min(weights.pop(source) * words_per_weight, 3 * sizes[source])
            for source in capped_sources or list(weights)
        }

    actual = {
        row.doc_id: row for row in queries.source_mix(spark, sample_dir).collect()
    }
    for source, docs in docs_by_source.items():
        position = (source[1] % 2**64 >> 32) / 2**32
        for size, _, doc_id in sorted(docs):
            prev_position = position
            position = position + targets[source] / sizes[source]
            sampled_size = size * (math.floor(position) - math.floor(prev_position))
            assert actual.pop(doc_id)[1:5] == (
                size,
                sizes[source],
                pytest.approx(targets[source]),
                sampled_size,
            )
    assert not actual
