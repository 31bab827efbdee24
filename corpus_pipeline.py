"""Training corpus pipeline: toxicity filtering, near-deduplication, PII redaction, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the columns of ``docs``, including any extra ones. Null and empty texts are processed
like any other, very long texts are not truncated or split, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.llm.mixing import apply_mix_plan, plan_mix
from skilltide.llm.pii import redact
from skilltide.llm.queries import (
    SOURCE_WEIGHTS,
    read_table,
    compute_token_digests,
    train_toxicity_model,
)
from skilltide.llm.simhash import drop_near_duplicates
from skilltide.llm.steps import stored
from skilltide.llm.texts import word_count
from skilltide.llm.toxicity import drop_toxic

ENCODER_BATCH_BYTES = 8 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table. Without labels, drop nothing."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster.

    Exact duplicate rows share a cluster, as do all texts that contain no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``, and update ``n_chars`` where the text changed."""
    redacted_docs = docs.select(
        F.struct("*").alias("row"), redact("text").alias("redacted")
    )
    is_changed = F.col("redacted") != F.col("row.text")
    row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_changed, F.length("redacted")).otherwise(F.col("row.n_chars")),
        )
    return redacted_docs.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source's share of words matches its weight. Ids are preserved."""
    return apply_mix_plan(plan_mix(docs, SOURCE_WEIGHTS, word_count("text")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the ids and the decoded text.

    Source mixing leaves long documents in adjacent rows, and the encoder needs memory for its cache, so
    this stage lowers the session's byte limit for Arrow batches sent to Python. The limit must stay
    in effect until the result is materialized, after which :func:`run` restores the original value.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, ENCODER_BATCH_BYTES)
    return compute_token_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    original_batch_bytes = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    try:
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir))
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, original_batch_bytes)
    return docs
