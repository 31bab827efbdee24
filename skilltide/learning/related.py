"""Find aliases and related terms for known skills by distributional similarity.

Each word is represented by its context distribution: the tokens immediately before and after it,
and the skills that co-occur in the same postings. Distributions are compared with the Bhattacharyya
coefficient, the cosine similarity of their square roots. Unlike a trained embedding, this uses only
aggregations and joins, is deterministic and never needs the full vocabulary on one node. Words are
compared only with skills, never with each other.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.text import WORD_CHARACTER, string_array, words
from skilltide.learning.features import TOKEN_PATTERN, strip_markup
from skilltide.operators.ranking import top_k_per_group
from skilltide.operators.tagging import with_text
from skilltide.scratch import save_and_reload

_BEFORE, _AFTER, _TOGETHER = 0, 1, 2
_CONTEXT_COLUMNS = ["side", "neighbour"]

# Each task holds an aggregation hash table, so the partition count scales with text size and skill-word pairs.
TEXT_BYTES_PER_TASK = 32 << 20
PAIRS_PER_TASK = 500_000
# Maximum number of skill context rows to broadcast.
MAX_BROADCAST_CONTEXTS = 200_000


def find_related_terms(
    postings: DataFrame, skills: Sequence[str], k: int = 10, min_uses: int = 5
) -> DataFrame:
    """Return each skill's ``k`` most similar words with at least ``min_uses`` occurrences, flagging ``known`` skills."""
    word, n = F.col("word"), F.col("n")
    counts = save_and_reload(_count_contexts(postings, skills))
    totals = counts.groupBy(word).agg(
        F.sum(n).alias("total"),
        F.sum(F.when(F.col("side") == _BEFORE, n)).alias("n_uses"),
    )
    frequent_words = save_and_reload(totals.filter(F.col("n_uses") >= min_uses))
    vectors = save_and_reload(
        counts.join(frequent_words, "word").select(
            word, "n_uses", *_CONTEXT_COLUMNS, F.sqrt(n / F.col("total")).alias("value")
        )
    )
    is_known = F.array_contains(string_array(skills), word)
    skill_vectors = vectors.filter(is_known).select(
        word.alias("skill"), *_CONTEXT_COLUMNS, F.col("value").alias("pull")
    )
    similarities = (
        _join_on_context(
            vectors,
            skill_vectors,
            _get_num_partitions(
                vectors, frequent_words.count() * len(skills), PAIRS_PER_TASK
            ),
        )
        .filter(word != F.col("skill"))
        .groupBy("skill", word, "n_uses")
        .agg(F.round(F.sum(F.col("value") * F.col("pull")), 6).alias("similarity"))
    )
    top_terms = top_k_per_group(
        similarities, ["skill"], [F.desc("similarity"), word], k
    )
    return top_terms.select(
        "skill",
        "rank",
        word.alias("term"),
        "similarity",
        "n_uses",
        is_known.alias("known"),
    )


def _join_on_context(
    vectors: DataFrame, skill_vectors: DataFrame, n_partitions: int
) -> DataFrame:
    """Join ``vectors`` to ``skill_vectors`` on context, partitioned by word into ``n_partitions``.

    The most common contexts produce most of the output rows. They are broadcast joined after the shuffle
    by word, so those rows are aggregated locally. The remaining contexts are joined before the shuffle.
    """
    n_words = F.col("n_words")
    skill_vectors = save_and_reload(
        skill_vectors.join(
            vectors.groupBy(*_CONTEXT_COLUMNS).agg(F.count("*").alias("n_words")),
            _CONTEXT_COLUMNS,
        )
    )
    cutoff_row = (
        skill_vectors.select(n_words)
        .orderBy(n_words.desc())
        .offset(MAX_BROADCAST_CONTEXTS)
        .first()
    )
    is_common = n_words > (cutoff_row.n_words if cutoff_row else 0)
    common_contexts = skill_vectors.filter(is_common).select(
        *_CONTEXT_COLUMNS, F.struct("skill", "pull").alias("common")
    )
    rows = vectors.withColumn(
        "rare", F.lit(None).cast(common_contexts.schema["common"].dataType)
    )
    if cutoff_row:
        rare_contexts = skill_vectors.filter(~is_common).select(
            *_CONTEXT_COLUMNS, F.struct("skill", "pull").alias("rare")
        )
        rows = rows.unionByName(
            vectors.join(rare_contexts, _CONTEXT_COLUMNS).drop(*_CONTEXT_COLUMNS),
            allowMissingColumns=True,
        )
    joined = rows.repartition(n_partitions, "word").join(
        F.broadcast(common_contexts), _CONTEXT_COLUMNS, "left"
    )
    skill_columns = {
        name: F.coalesce(f"common.{name}", f"rare.{name}") for name in ("skill", "pull")
    }
    return joined.withColumns(skill_columns).filter(F.col("skill").isNotNull())


def _get_num_partitions(
    rows: DataFrame, total_size: int, size_per_partition: int
) -> int:
    return max(
        1 + total_size // size_per_partition,
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def _count_contexts(postings: DataFrame, skills: Sequence[str]) -> DataFrame:
    """Return context counts as ``(word, side, neighbour, n)``. A text boundary counts as an empty neighbour."""
    # Match terms such as ci/cd explicitly, since the tokenizer would otherwise split them.
    compound_patterns = [
        f"{re.escape(term)}(?!{WORD_CHARACTER})"
        for term in skills
        if re.search(r"\w[^\w.+#]+\w", term)
    ]
    tokens = words(
        strip_markup(F.col("text")), "|".join([*compound_patterns, TOKEN_PATTERN])
    )
    texts = save_and_reload(
        with_text(postings).select(
            "text", F.monotonically_increasing_id().alias("number")
        )
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tokenized = texts.repartition(
        _get_num_partitions(texts, n_bytes, TEXT_BYTES_PER_TASK), "number"
    ).select(tokens.alias("tokens"))
    occurrences = tokenized.withColumn(
        "skills", F.array_intersect("tokens", string_array(skills))
    ).select("*", F.posexplode_outer("tokens").alias("place", "word"))
    adjacent_tokens = [
        F.coalesce(F.get("tokens", F.col("place") + offset), F.lit(""))
        for offset in (-1, 1)
    ]
    contexts = occurrences.select(
        "word",
        F.posexplode(F.concat(F.array(*adjacent_tokens), "skills")).alias(
            "slot", "neighbour"
        ),
    )
    contexts_with_side = contexts.withColumn("side", F.least("slot", F.lit(_TOGETHER)))
    return (
        contexts_with_side.filter(
            F.col("word").isNotNull()
            & ((F.col("side") <= _AFTER) | (F.col("neighbour") != F.col("word")))
        )
        .groupBy("word", "side", "neighbour")
        .agg(F.count("*").alias("n"))
    )
