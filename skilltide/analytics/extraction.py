"""Accuracy metrics and error analysis for skill matching and label rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.text import (
    enclosing_words,
    find_terms,
    find_substring_only_terms,
)
from skilltide.operators.reviews import get_latest_reviews
from skilltide.operators.tagging import explode_skills, with_labels, with_text
from skilltide.scratch import save_and_reload
from skilltide.sources.table import Table
from skilltide.vocabulary import ATTRIBUTES, LabelRule, create_rules_df


def substring_false_hits(postings: DataFrame, skills: Sequence[str]) -> DataFrame:
    """Find words that cause false positives, where a posting has a skill only as a substring (rust in "trust")."""
    text, skill = F.col("text"), F.col("skill")
    return (
        explode_skills(
            with_text(postings).withColumn(
                "skills", find_substring_only_terms(text, skills)
            )
        )
        .select("id", skill, F.explode(enclosing_words(text, skill)).alias("word"))
        .groupBy("skill", "word")
        .agg(F.count("*").alias("n_postings"), F.min("id").alias("example_id"))
    )


def compute_term_precision(postings: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Count the postings that contain each matched term, and the share in which it appears as a whole token.

    A term with a low share is not safe to match as a substring. Each text is scanned twice, regardless
    of the number of terms.
    """
    text, is_whole = F.col("text"), F.col("is_whole")
    terms_by_mode = F.create_map(
        F.lit(False),
        find_terms(text, terms),
        F.lit(True),
        find_terms(text, terms, True),
    )
    term_arrays = with_text(postings).select(
        F.explode(terms_by_mode).alias("is_whole", "found")
    )
    matches = term_arrays.select(F.explode("found").alias("term"), is_whole)
    counts = matches.groupBy("term").agg(
        F.count_if(~is_whole).alias("n_postings"), F.count_if(is_whole).alias("n_whole")
    )
    return counts.withColumn("share_whole", F.col("n_whole") / F.col("n_postings"))


def find_skill_mismatches(silver: Table, reviews: DataFrame) -> DataFrame:
    """Find postings whose stored skills differ from their latest review, listing ``missed`` and ``spurious`` skills.

    Reviewed postings are looked up by key, so a small batch of reviews reads only a small part of the silver table.
    """
    latest_reviews = get_latest_reviews(reviews).filter(F.col("skills").isNotNull())
    latest_reviews = save_and_reload(
        latest_reviews.select("id", F.array_compact("skills").alias("reviewed"))
    )
    reviewed_postings = silver.lookup(latest_reviews).join(latest_reviews, "id")
    missed = F.sort_array(F.array_except("reviewed", "skills"))
    spurious = F.array_except("skills", "reviewed")
    differences = reviewed_postings.select(
        "id", "ingest_week", missed.alias("missed"), spurious.alias("spurious")
    )
    return differences.filter(F.size("missed") + F.size("spurious") > 0)


def find_rule_conflicts(postings: DataFrame, rules: Sequence[LabelRule]) -> DataFrame:
    """Find conflicting labels that match the same posting and are resolved only by rule order."""
    matched_phrases = find_terms(
        F.col("text"), [rule.phrase for rule in rules], whole_tokens=True
    )
    matches = (
        with_text(postings)
        .select("id", F.explode(matched_phrases).alias("phrase"))
        .join(create_rules_df(postings.sparkSession, rules), "phrase")
        .groupBy("id", "attribute")
        .agg(
            F.min_by("label", "rule_no").alias("chosen"),
            F.collect_set("label").alias("labels"),
        )
    )
    return (
        matches.withColumn(
            "overruled", F.explode(F.array_remove("labels", F.col("chosen")))
        )
        .groupBy("attribute", "chosen", "overruled")
        .agg(F.count("*").alias("n_postings"), F.min("id").alias("example_id"))
    )


def build_rule_confusion_matrix(
    postings: DataFrame, reviews: DataFrame, rules: Sequence[LabelRule]
) -> DataFrame:
    """Build a confusion matrix of rule-assigned labels against each posting's latest review."""
    latest_reviews = get_latest_reviews(reviews).select(
        "id", F.struct(*ATTRIBUTES).alias("review")
    )
    labelled = with_labels(postings.join(latest_reviews, "id"), rules)
    label_pairs = [
        F.struct(
            F.lit(attribute).alias("attribute"),
            F.col("review")[attribute].alias("reviewed_label"),
            F.col(attribute).alias("rule_label"),
        )
        for attribute in ATTRIBUTES
    ]
    counts = (
        labelled.select(F.inline(F.array(*label_pairs)))
        .filter(F.col("reviewed_label").isNotNull())
        .groupBy("attribute", "reviewed_label", "rule_label")
        .agg(F.count("*").alias("n_postings"))
    )
    reviewed_label_total = F.sum("n_postings").over(
        Window.partitionBy("attribute", "reviewed_label")
    )
    return counts.withColumn("share", F.col("n_postings") / reviewed_label_total)


def compare_skill_counts(old_gold: DataFrame, new_gold: DataFrame) -> DataFrame:
    """Compare weekly skill counts under the old and new matching logic. ``removed`` is the old count minus the new."""
    zero = F.lit(0).cast("bigint")
    old_counts = old_gold.select(
        "ingest_week", "skill", F.col("job_count").alias("old"), zero.alias("new")
    )
    new_counts = new_gold.select("ingest_week", "skill", zero, "job_count")
    counts = (
        old_counts.union(new_counts)
        .groupBy("ingest_week", "skill")
        .agg(F.sum("old").alias("old_count"), F.sum("new").alias("new_count"))
    )
    return counts.withColumn("removed", F.col("old_count") - F.col("new_count"))
