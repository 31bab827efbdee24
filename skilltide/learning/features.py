"""Unigram and bigram feature extraction, and training data preparation."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions.text import WORD_CHARACTER, words

logger = logging.getLogger(__name__)

# Matches one token, keeping names with dots or symbols intact, such as node.js, c# and c++20.
TOKEN_PATTERN = rf"{WORD_CHARACTER}++(?:\.{WORD_CHARACTER}++)*+[+#]*+{WORD_CHARACTER}*+"

# Each task sends a full gradient per iteration, so use larger partitions once there is enough parallelism.
_ROWS_PER_FIRST_TASKS = 8_000
_FIRST_TASKS = 64
_ROWS_PER_TASK = 200_000


def strip_markup(text: Column) -> Column:
    """Replace each HTML tag with a space. Expects lowercase ``text``."""
    return F.regexp_replace(text, r"</?[a-z][^<>]*>", " ")


def tokens(text: Column) -> Column:
    """Strip markup from lowercase ``text`` and return its tokens in order."""
    return words(strip_markup(text), TOKEN_PATTERN)


def bigrams(unigrams: Column) -> Column:
    """Return adjacent token pairs, which distinguish "no remote" from "fully remote"."""
    next_tokens = F.slice(unigrams, 2, F.size(unigrams))
    return F.zip_with(
        unigrams, next_tokens, lambda left, right: F.concat_ws(" ", left, right)
    )


def marked(prefix: str, terms: Column) -> Column:
    """Prefix ``terms`` so they are distinct features from the same words elsewhere in the posting."""
    return F.transform(terms, lambda term: F.concat(F.lit(f"{prefix}="), term))


def hash_features(df: DataFrame, n_features: int) -> DataFrame:
    """Replace the ``terms`` array with a binary ``features`` vector. Hashing avoids a pass to build a vocabulary."""
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    )
    return hasher.transform(df).drop("terms")


@contextmanager
def ready_to_fit(df: DataFrame, key: str, n_rows: int) -> Iterator[DataFrame]:
    """Cache the ``n_rows`` training rows, deterministically partitioned and sorted by their unique ``key``.

    Floating-point sums and random initialization both depend on row order, so the model would
    otherwise vary with the input partitioning. Lost partitions are recomputed.
    """
    n_partitions = 1 + max(
        min(n_rows // _ROWS_PER_FIRST_TASKS, _FIRST_TASKS), n_rows // _ROWS_PER_TASK
    )
    cached_df = df.repartition(n_partitions, key).sortWithinPartitions(key).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def warn_if_not_converged(
    model_name: str, n_iterations: int, max_iterations: int
) -> None:
    """Log a warning if training stopped at the iteration limit rather than by converging."""
    if n_iterations >= max_iterations:
        logger.warning(
            "The model of %s has not converged after %d iterations.",
            model_name,
            n_iterations,
        )
