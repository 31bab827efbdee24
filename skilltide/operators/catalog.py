"""Match postings against a skill catalog of any size, including aliases and multi-word phrases.

Scanning the text once per phrase does not scale to thousands of phrases. Instead, each phrase is
indexed by its longest word, which is the join key against the words of the postings. Only phrases
that contain more than that word are then verified against the full text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.text import find_terms, has_token, words
from skilltide.operators.tagging import with_text
from skilltide.scratch import BROADCAST_LIMIT_BYTES, fits_broadcast


def explode_catalog_phrases(catalog: DataFrame) -> DataFrame:
    """Return ``(skill_id, phrase)`` for every non-empty phrase, lowercased."""
    phrases = catalog.select("skill_id", F.explode("phrases").alias("phrase"))
    return phrases.filter(F.col("phrase") != "").withColumn("phrase", F.lower("phrase"))


def catalog_mentions(
    postings: DataFrame,
    catalog: DataFrame,
    keep: Sequence[str] = (),
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return distinct ``(id, *keep, skill_id)`` rows where a skill's phrase occurs in the posting as a whole token."""
    words_with_length = F.transform(
        words(F.col("phrase")),
        lambda word: F.struct(F.length(word), word.alias("word")),
    )
    index = explode_catalog_phrases(catalog).withColumn(
        "longest", F.array_max(words_with_length).word
    )
    # Symbol-only phrases are keyed by their first character. A posting gets that join key only if its text contains it.
    index = index.withColumn("word", F.coalesce("longest", F.substring("phrase", 1, 1)))
    symbols = [
        row.word
        for row in index.filter(F.col("longest").isNull())
        .select("word")
        .distinct()
        .collect()
    ]

    texts = with_text(postings).select("id", *keep, "text")
    join_keys = F.concat(
        F.array_distinct(words(F.col("text"))), find_terms(F.col("text"), symbols)
    )
    tokens = texts.withColumn("word", F.explode_outer(join_keys))
    if fits_broadcast(index, broadcast_limit):
        candidates = tokens.join(F.broadcast(index), "word")
    else:
        # Join the text back afterwards, so it is shuffled once per posting rather than once per word.
        candidates = tokens.select("id", "word").join(index, "word").join(texts, "id")
    is_match = F.col("phrase").eqNullSafe(F.col("longest")) | has_token(
        F.col("text"), F.col("phrase")
    )
    return candidates.filter(is_match).select("id", *keep, "skill_id").distinct()
