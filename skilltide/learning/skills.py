"""Extract a posting's required skills using rules learned from reviewed postings.

The model consists of two human-readable, editable tables, both derived from counts:

* cues: unigrams or bigrams that indicate a skill, either its name or an alias such as "k8s";
* vetoes: adjacent words that mark a cue as a false positive, as in "no java" or "the rest of".

A posting is tagged with a skill if one of the skill's cues occurs in it at least once without a veto.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions.text import string_array, words
from skilltide.learning.features import TOKEN_PATTERN
from skilltide.operators.reviews import build_training_set, with_review
from skilltide.operators.tagging import with_text
from skilltide.scratch import checkpoint, save_and_reload
from skilltide.vocabulary import create_skills_df

# Pseudocount of counterexamples for each cue or veto, to avoid learning rules from noise.
_SMOOTHING_COUNT = 2
_MIN_ALIAS_PRECISION = 0.6


class SkillModel(NamedTuple):
    """Skill extraction rules: ``cues`` has columns ``(cue, skill)`` and ``vetoes`` has the column ``context``."""

    cues: DataFrame
    vetoes: DataFrame


def fit(postings: DataFrame, reviews: DataFrame, skills: Sequence[str]) -> SkillModel:
    """Fit the model on the training split of the reviews. Labels not in ``skills`` are ignored."""
    known_skills = string_array(skills)
    reviewed = _tokenize_postings(build_training_set(postings, reviews, "skills"))
    examples = checkpoint(
        reviewed.select(
            "id",
            "tokens",
            "gaps",
            F.array_intersect("label", known_skills).alias("label"),
        )
    )

    canonical_cues = create_skills_df(postings.sparkSession, skills).select(
        F.col("skill").alias("cue"), "skill"
    )
    cues = save_and_reload(canonical_cues.union(_learn_aliases(examples)).distinct())

    outcomes = _find_mentions(examples, cues).select(
        F.explode("contexts").alias("context"),
        F.array_contains("label", F.col("skill")).alias("right"),
    )
    context_counts = outcomes.groupBy("context").agg(
        F.count_if("right").alias("right"), F.count_if(~F.col("right")).alias("wrong")
    )
    return SkillModel(
        cues,
        save_and_reload(
            context_counts.filter(
                F.col("wrong") > F.col("right") + _SMOOTHING_COUNT
            ).select("context")
        ),
    )


def predict(postings: DataFrame, model: SkillModel) -> DataFrame:
    """Return ``(id, predicted)`` for postings with at least one predicted skill. Each skill array is sorted."""
    mentions = _find_mentions(_tokenize_postings(postings), model.cues).select(
        "id", "skill", "contexts"
    )
    for context_index in range(4):
        mentions = mentions.join(
            model.vetoes,
            F.col("contexts")[context_index] == F.col("context"),
            "left_anti",
        )
    return mentions.groupBy("id").agg(
        F.sort_array(F.collect_set("skill")).alias("predicted")
    )


def predict_skills(
    postings: DataFrame, reviews: DataFrame, skills: Sequence[str]
) -> DataFrame:
    """Fit the model and return ``(id, split, predicted)`` for every posting."""
    postings = save_and_reload(postings.select("id", "position", "description"))
    predictions = predict(postings, fit(postings, reviews, skills))
    all_postings = with_review(postings.select("id"), reviews, "skills").join(
        predictions, "id", "left"
    )
    return all_postings.select(
        "id", "split", F.coalesce("predicted", string_array([])).alias("predicted")
    )


def _tokenize_postings(postings: DataFrame) -> DataFrame:
    """Add the text's ``tokens`` and the separators (``gaps``) before, between and after them."""
    text = F.col("text")
    return with_text(postings).withColumns(
        {"tokens": words(text, TOKEN_PATTERN), "gaps": F.split(text, TOKEN_PATTERN)}
    )


def _extract_ngram_spans(tokenized: DataFrame) -> DataFrame:
    """Return one row per unigram and bigram, with its text as ``cue`` and its ``first`` and ``last`` token indices."""
    first, token = F.col("first"), F.col("token")
    bigram = F.concat(token, F.get("gaps", first + 1), F.get("tokens", first + 1))
    spans = tokenized.select(
        "*", F.posexplode_outer("tokens").alias("first", "token")
    ).select("*", F.posexplode(F.array(token, bigram)).alias("extra", "cue"))
    return spans.filter(F.col("cue").isNotNull()).withColumn(
        "last", first + F.col("extra")
    )


def _learn_aliases(examples: DataFrame) -> DataFrame:
    """Find cues that predict a skill with sufficient precision in postings that omit its canonical name."""
    posting_cues = (
        _extract_ngram_spans(examples)
        .groupBy("id", "label")
        .agg(F.collect_set("cue").alias("cues"))
    )
    unmentioned_skills = F.array_except("label", "cues")
    cue_skill_counts = (
        posting_cues.select("cues", "label", unmentioned_skills.alias("unnamed"))
        .select("label", "unnamed", F.explode("cues").alias("cue"))
        .select(
            "cue",
            "unnamed",
            F.explode(F.array_append("label", F.lit(None).cast("string"))).alias(
                "skill"
            ),
        )
        .groupBy("cue", "skill")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.array_contains("unnamed", F.col("skill"))).alias("gained"),
        )
    )
    cue_stats = cue_skill_counts.groupBy("cue").agg(
        F.max("n").alias("n_postings"),
        F.collect_list(
            F.when(F.col("gained") > _SMOOTHING_COUNT, F.struct("skill", "n", "gained"))
        ).alias("skills"),
    )
    new_true_positives = F.col("gained")
    false_positives = F.col("n_postings") - F.col("n")
    candidates = cue_stats.select("cue", "n_postings", F.inline("skills"))
    return candidates.filter(
        new_true_positives
        >= _MIN_ALIAS_PRECISION
        * (new_true_positives + false_positives + _SMOOTHING_COUNT)
    ).select("cue", "skill")


def _find_mentions(tokenized: DataFrame, cues: DataFrame) -> DataFrame:
    """Return each cue occurrence with four ``contexts``: the previous and next token, each with and without the cue."""
    first, last = F.col("first"), F.col("last")
    neighbours = {
        "before": F.concat_ws("", F.get("tokens", first - 1), F.get("gaps", first)),
        "after": F.concat_ws("", F.get("gaps", last + 1), F.get("tokens", last + 1)),
    }

    def build_contexts(cue: Column) -> list[Column]:
        bracketed_cue = F.concat(F.lit("["), cue, F.lit("]"))
        return [F.concat("before", bracketed_cue), F.concat(bracketed_cue, "after")]

    # Extract the adjacent tokens first so the full token arrays can be dropped before the join.
    spans = (
        _extract_ngram_spans(tokenized).withColumns(neighbours).drop("tokens", "gaps")
    )
    return spans.join(cues, "cue").withColumn(
        "contexts", F.array(*build_contexts(F.lit("")), *build_contexts(F.col("cue")))
    )
