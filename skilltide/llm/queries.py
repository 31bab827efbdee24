"""Named queries for the corpus operators. Each takes ``(spark, data_dir)`` and runs over full tables.

A query reads its tables from ``data_dir``, applies an operator with its production settings, and
reports long outputs as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.llm import (
    bpe,
    chat,
    paragraph_sketch,
    pii,
    sketch_search,
    warc,
    whitening,
)
from skilltide.llm.language_model import fit_and_score
from skilltide.llm.mixing import plan_mix
from skilltide.llm.prefix_forest import nearest_neighbours
from skilltide.llm.simhash import find_near_duplicate_groups
from skilltide.llm.steps import stored
from skilltide.llm.substrings import remove_duplicate_substrings
from skilltide.llm.texts import word_count
from skilltide.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, toxicity
from skilltide.scratch import new_scratch_path

# Assigned round-robin to the sources, sorted by code point.
SOURCE_WEIGHTS = (5, 2, 1)
N_FOLDS = 5
# Scale factor and zero point for quantising embedding values to fixed point.
FIXED_POINT_STEPS = 1024
FIXED_POINT_ORIGIN = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``N_FOLDS``, equals ``fold``. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == fold, F.lit(False)
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity model on ``docs``, holding out the labels in fold 0."""
    return fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~in_fold(0)))


def compute_token_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and the decoded text."""
    encoded = docs.select("doc_id", bpe.round_trip("text").alias("coded"))
    return encoded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        F.col("coded.ids").alias("ids"),
    )


def compute_version_similarity(versions: DataFrame) -> DataFrame:
    """Return the sketch of ``text`` and its Jaccard similarity to ``edited`` and ``next_text``.

    Each ``(doc_id, text, edited, next_text)`` row is processed independently. Null texts are treated as
    empty, and other columns are ignored.
    """
    text, edited, next_text = map(F.col, text_cols := ("text", "edited", "next_text"))
    fingerprints = versions.select(
        "doc_id",
        F.length(F.coalesce(text, F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce(edited, F.lit("")), 256).alias("edited_sha256"),
        *(paragraph_sketch.fingerprint(name).alias(name) for name in text_cols),
    )
    return fingerprints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        paragraph_sketch.serialize_sketch(text).alias("fingerprint"),
        paragraph_sketch.serialize_sketch(edited).alias("edited_fingerprint"),
        paragraph_sketch.jaccard_similarity(text, edited).alias("near_edited"),
        paragraph_sketch.jaccard_similarity(text, next_text).alias("near_next"),
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as conversations and compute counts and digests from the output."""
    parsed = chat.format_trees(chat.to_reply_chains(turns)).select(
        F.col("tree_id").alias("conv_id"),
        chat.parse_conversation("text").alias("turns"),
        chat.extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the word-count and attention models. Fold 1 is held out."""
    model, scores = fit_and_score(read_table(spark, data_dir, "documents"), ~in_fold(1))
    return scores.select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_ids",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours by Euclidean distance for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and flagged sentences. Labels in fold 0 are held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id",
        toxicity("text", train_toxicity_model(spark, docs, data_dir)).alias("found"),
    )
    spans = F.transform(
        "found.sentences",
        lambda sentence: F.concat_ws(":", sentence["start"], sentence["end"]),
    )
    return scored.select(
        "doc_id",
        in_fold(0).alias("held_out"),
        F.col("found.score").alias("score"),
        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("offending_sentences"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, upsampling each source at most 3x."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        stored(docs.select("doc_id", "source", word_count("text").alias("size"))),
        SOURCE_WEIGHTS,
        "size",
    )
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "row.doc_id", "size", "source_size", "target", n_sampled_words, "copies"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen substrings of 20 or more words and summarise each document's remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHashes over 3-word shingles and group documents linked by a Hamming distance of at most 2."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document. The counts and digest cover only pattern-matched spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("found", lambda span: span.by_pattern)
    tagged_docs = read_table(spark, data_dir, "documents").select(
        "doc_id", pii.find_spans("text").alias("found")
    )
    return tagged_docs.select(
        "doc_id",
        *map(count_matches, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("found")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the default byte-level BPE vocabulary."""
    return compute_token_digests(read_table(spark, data_dir, "documents")).drop("ids")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 50 documents for each benchmark item using BM25 with k1 = 2 and b = 0.5."""
    index = sketch_search.build_index(
        read_table(spark, data_dir, "documents"), k1_tenths=20, b_percent=50
    )
    results = sketch_search.search(
        index, read_table(spark, data_dir, "benchmark"), k=50, id_col="item_id"
    )
    return results.withColumnRenamed("query_id", "item_id")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise valid embeddings to fixed point and project them onto the top 8 whitened components.

    Returns one row per embedding and component. ``deviation`` is exactly n squared times the vector's
    squared distance from the mean, or null on 64-bit overflow. A vector is invalid if any of its values
    is too large for fixed point.
    """

    def to_fixed_point(value: Column) -> Column:
        scaled = value.cast("double") * FIXED_POINT_STEPS
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + FIXED_POINT_ORIGIN)

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = stored(
        embeddings.select("vec_id", F.transform("embedding", to_fixed_point).alias("x"))
    )
    model = whitening.fit_whitening(vectors, n_components=8, vector_col="x")
    n = F.lit(model.n_vectors).cast("long")
    sums = F.lit([str(total) for total in model.sums]).try_cast("array<long>")
    diffs = F.zip_with(
        "x", sums, lambda value, total: F.try_subtract(F.try_multiply(n, value), total)
    )
    deviation = F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    whitened = stored(
        vectors.select(
            "vec_id",
            deviation.alias("deviation"),
            whitening.whiten("x", model).alias("white"),
        )
    )

    explained_variance_ratio = F.lit(
        (model.variances / model.total_variance).tolist()
    ).cast("array<double>")
    return whitened.select(
        "vec_id", "deviation", F.posexplode("white").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(explained_variance_ratio, "place").alias("explained"),
        F.lit(whitening.identity_error(whitened, "white")).alias("identity_error"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back.

    Revisit records report the payload size and digest of the response they refer to.
    """
    warc_dir = new_scratch_path(spark, "warc")
    warc.write_pages(
        read_table(spark, data_dir, "pages"), warc_dir, min_revisit_bytes=0
    )
    size = F.length("payload").cast("long").alias("payload_bytes")
    digest = warc.payload_digest("payload").alias("payload_digest")
    metadata = stored(
        warc.extract_record_metadata(warc.read_records(spark, warc_dir), size, digest)
    )
    return warc.resolve_revisits(
        metadata, ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == warc.REVISIT, F.col("original.page_id")).alias(
            "refers_to"
        ),
    )
