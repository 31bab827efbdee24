from __future__ import annotations

import pytest

import corpus_pipeline
from skilltide.llm.steps import stored
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sorted_rows, generate_text
from tests.support import settings

# Synthetic insult and email address for the tests.
INSULT, ADDRESS = "grumblewit", "jo@example.org"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = [
        (n, f"{generate_text(n, 30)} {INSULT if n % 4 == 0 else ''}", "ab"[n % 3 == 0])
        for n in range(120)
    ]
    rows += [(200 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[1],
        (300, rows[2][1].upper(), "a"),
        (None, f"mail {ADDRESS} now", "b"),
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(120)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return documents(spark, rows), str(data_dir)


def test_each_stage_applies_its_transformation(spark, corpus):
    (docs_df, data_dir), stage_dfs = corpus, []
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            stored(stage(spark, stage_dfs[-1] if stage_dfs else docs_df, data_dir))
        )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    non_toxic, deduplicated, redacted, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    assert sorted_rows(non_toxic) == sorted_rows(
        row for row in docs_df.collect() if INSULT not in (row.text or "")
    )
    assert sorted_rows(deduplicated) == sorted_rows(
        {row for row in non_toxic if row.doc_id not in (201, 202, 300)}
    )
    assert [(row.text, row.n_chars) for row in set(redacted) - set(deduplicated)] == [
        ("mail <EMAIL> now", 16)
    ]
    assert (
        len(redacted) == len(deduplicated)
        and set(mixed) <= set(redacted)
        and len(set(mixed)) < len(mixed)
    )
    assert sorted_rows((row.doc_id,) for row in encoded) == sorted_rows(
        (row.doc_id,) for row in mixed
    )
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "50000000"}):
        assert sorted_rows(
            corpus_pipeline.run(spark, data_dir).collect()
        ) == sorted_rows(encoded)
        assert (
            spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "50000000"
        )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, corpus, stage):
    assert (
        dict(corpus_pipeline.STAGES)[stage](
            spark, documents(spark, []), corpus[1]
        ).collect()
        == []
    )
