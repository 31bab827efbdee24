from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from skilltide.llm import paragraph_sketch as sketch
from skilltide.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import get_executed_plan


def lines(start: int, end: int) -> str:
    return "\n".join(f"paragraph {n}" for n in range(start, end))


def test_peeling_recovers_exact_diff_and_retries_for_large_diffs(spark):
    pairs = [
        (lines(0, n), lines(shift, n + shift))
        for n in (1, 5, 40, 5_000)
        for shift in (0, 1, 9, 33, 2_000)
    ]
    pairs += [(a, b) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS]
    fingerprints_df = spark.createDataFrame(pairs, "old string, new string").select(
        *(sketch.fingerprint(name).alias(name) for name in ("old", "new"))
    )
    old, new = F.col("old"), F.col("new")
    result_df = fingerprints_df.select(
        old.digests,
        new.digests,
        sketch.diff_fingerprints(old, new),
        sketch.jaccard_similarity(old, new),
    )
    for before, after, diff, similarity in result_df.collect():
        before, after = set(before), set(after)
        assert (sorted(diff.removed), sorted(diff.added)) == (
            sorted(before - after),
            sorted(after - before),
        )
        assert similarity == pytest.approx(
            len(before & after) / len(before | after) if before | after else 1
        )
        if len(before ^ after) <= 2:
            assert diff.table_cells == sketch.TABLE_CELLS
        if len(before ^ after) > sketch.N_TABLES * sketch.TABLE_CELLS:
            assert diff.table_cells > sketch.TABLE_CELLS
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)


def test_fingerprint_depends_on_paragraph_set_and_has_bounded_size(spark):
    texts = ["a\nb", " b\r\n\n\na\na", "a\nc", None, " \n", lines(0, 20_000)]
    serialized_sketch = sketch.serialize_sketch(sketch.fingerprint("text"))
    actual = dict(
        documents(spark, [*enumerate(texts), (0, texts[0])])
        .select("doc_id", serialized_sketch)
        .collect()
    )
    assert (
        actual[0] == actual[1] != actual[2]
        and actual[3] == actual[4]
        and len(actual[5]) < 4_000
    )
    assert documents(spark, []).select(serialized_sketch).collect() == []


def test_version_similarity_matches_paragraph_jaccard_similarity(spark, sample_dir):
    def compute_jaccard(*texts: str | None) -> float:
        a, b = (
            {line.strip(" \t\r\x0b\x0c") for line in (text or "").split("\n")} - {""}
            for text in texts
        )
        return len(a & b) / len(a | b) if a | b else 1.0

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            row.text
            for row in queries.read_table(spark, sample_dir, "documents").collect()
        ),
    ]
    rows = [
        (n, text, text and text[: len(text) * 3 // 4], texts[n - 1])
        for n, text in enumerate(texts)
    ]
    versions_df = spark.createDataFrame(
        rows, "doc_id long, text string, edited string, next_text string"
    )
    for actual, (doc_id, text, edited_text, other_text) in zip(
        sorted(queries.compute_version_similarity(versions_df).collect()), rows
    ):
        assert actual[:3] == (
            doc_id,
            len(text or ""),
            hashlib.sha256((edited_text or "").encode()).hexdigest(),
        )
        assert actual[5:] == pytest.approx(
            (compute_jaccard(text, edited_text), compute_jaccard(text, other_text))
        )
    assert actual.doc_id == len(rows) - 1
