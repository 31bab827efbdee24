"""Trends, hierarchy rollups and graph analysis for a large skill catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import weeks_between
from skilltide.functions.text import string_array, words
from skilltide.operators import graph
from skilltide.operators.catalog import catalog_mentions, explode_catalog_phrases
from skilltide.operators.itemsets import (
    build_weighted_baskets,
    count_cooccurrences,
    with_item_totals,
)
from skilltide.operators.ranking import top_k_overall, top_k_per_group
from skilltide.operators.tagging import dated, with_text, with_week
from skilltide.operators.trends import (
    GOLD_VALUE_COLUMNS,
    compare_with_previous,
    max_week,
)
from skilltide.scratch import save_and_reload


def compute_catalog_trends(postings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute week-over-week counts per catalog entry. A posting counts once even if it uses several aliases."""
    mentions = catalog_mentions(
        dated(with_week(postings)), catalog, keep=["ingest_week"]
    )
    counts = mentions.groupBy("ingest_week", "skill_id").agg(
        F.count("*").alias("job_count")
    )
    trends = compare_with_previous(counts, ["skill_id"]).join(
        catalog.select("skill_id", "name"), "skill_id"
    )
    return trends.select("ingest_week", "skill_id", "name", *GOLD_VALUE_COLUMNS)


def rollup_by_family(postings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the postings that mention each catalog entry directly, and those that mention it or any descendant."""
    ancestors = graph.find_ancestors(
        catalog.select("skill_id", "parent_id").toDF("node", "parent")
    ).toDF("member", "skill_id")
    family_mentions = (
        catalog_mentions(postings, catalog)
        .withColumnRenamed("skill_id", "member")
        .join(ancestors, "member")
        .groupBy("id", "skill_id")
        .agg(F.bool_or(F.col("member") == F.col("skill_id")).alias("own"))
    )
    posting_counts = family_mentions.groupBy("skill_id").agg(
        F.count_if("own").alias("own_postings"), F.count("*").alias("family_postings")
    )
    family_sizes = ancestors.groupBy("skill_id").agg(F.count("*").alias("n_members"))
    return (
        catalog.select("skill_id", "name")
        .join(family_sizes, "skill_id")
        .join(posting_counts, "skill_id", "left")
        .fillna(0)
    )


def compute_pagerank(postings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the PageRank ``score`` of each mentioned catalog entry, linking entries that co-occur in postings."""
    cooccurrences = _compute_entry_cooccurrence(postings, catalog)
    is_self_pair = F.col("a") == F.col("b")
    scores = graph.pagerank(
        cooccurrences.filter(is_self_pair).select(F.col("a").alias("node")),
        cooccurrences.filter(~is_self_pair),
    )
    return scores.toDF("skill_id", "n_partners", "score")


def cluster_tech_stacks(
    postings: DataFrame, catalog: DataFrame, min_cooccurrences: int = 2
) -> DataFrame:
    """Cluster the mentioned catalog entries into tech stacks.

    Each entry is linked to its nearest neighbor by Jaccard similarity, and each connected component is a stack.
    """
    cooccurrences = _compute_entry_cooccurrence(postings, catalog)
    n_shared = F.col("weight")
    similarity = n_shared / (F.col("total_a") + F.col("total_b") - n_shared)
    candidates = (
        with_item_totals(cooccurrences)
        .filter(n_shared >= min_cooccurrences)
        .select("a", "b", similarity.alias("similarity"))
    )
    nearest_neighbors = top_k_per_group(
        graph.symmetrize_edges(candidates), ["a"], [F.desc("similarity"), "b"], 1
    )
    edges = save_and_reload(nearest_neighbors.select("a", "b"))

    nodes = (
        cooccurrences.filter(F.col("a") == F.col("b"))
        .select("a")
        .join(edges, "a", "left")
    )
    return graph.with_components(nodes, edges, "a").toDF(
        "skill_id", "partner_id", "stack_id", "stack_size"
    )


def find_vocabulary_candidates(
    postings: DataFrame,
    catalog: DataFrame,
    skills: Sequence[str],
    k: int = 100,
    recent_weeks: int = 4,
    min_companies: int = 3,
) -> DataFrame:
    """Return the ``k`` out-of-vocabulary words whose usage grew most in the last ``recent_weeks`` weeks.

    The ``min_companies`` threshold filters out company names and jargon specific to a single employer.
    """
    dated_postings = dated(with_week(postings))
    is_recent, word = F.col("recent"), F.col("word")
    occurrences = (
        with_text(dated_postings)
        .withColumn(
            "recent",
            weeks_between("ingest_week", max_week(dated_postings)) < recent_weeks,
        )
        .select(
            is_recent,
            F.when(is_recent, F.col("company")).alias("company"),
            F.explode(F.array_distinct(words(F.col("text"), r"[\p{L}\p{N}]+"))).alias(
                "word"
            ),
        )
    )
    counts = occurrences.groupBy("word").agg(
        F.count_if(is_recent).alias("n_recent"),
        F.count_if(~is_recent).alias("n_earlier"),
        F.count_distinct("company").alias("n_companies"),
    )
    candidates = (
        counts.filter(
            (F.col("n_companies") >= min_companies)
            & ~F.array_contains(string_array(skills), word)
        )
        .join(
            explode_catalog_phrases(catalog).select(F.col("phrase").alias("word")),
            "word",
            "left_anti",
        )
        .withColumn("score", (F.col("n_recent") + 1) / (F.col("n_earlier") + 1))
    )
    top_candidates = top_k_overall(
        candidates, [F.desc("score"), F.desc("n_recent"), "word"], k
    )
    return top_candidates.select(
        "word", "rank", "n_recent", "n_earlier", "n_companies", "score"
    )


def _compute_entry_cooccurrence(postings: DataFrame, catalog: DataFrame) -> DataFrame:
    entries_per_posting = (
        catalog_mentions(postings, catalog)
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("skill_id")).alias("entries"))
    )
    return save_and_reload(
        count_cooccurrences(build_weighted_baskets(entries_per_posting, "entries"))
    )
