"""Queries that match postings against the skill catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skilltide.analytics import catalog, extraction
from skilltide.operators.catalog import explode_catalog_phrases
from skilltide.plans import views
from skilltide.sources.inputs import Inputs
from skilltide.vocabulary import load_skills


def catalog_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week trends for every catalog entry, across all its aliases."""
    inputs = Inputs(spark, data_dir)
    return catalog.compute_catalog_trends(
        views.latest_postings(inputs), inputs.read("skill_catalog")
    )


def skill_family_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up demand from add-ons to tools to families, counting each posting once at each level."""
    inputs = Inputs(spark, data_dir)
    return catalog.rollup_by_family(
        views.latest_postings(inputs), inputs.read("skill_catalog")
    )


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score catalog entries by PageRank in the skill co-occurrence graph."""
    inputs = Inputs(spark, data_dir)
    return catalog.compute_pagerank(
        views.latest_postings(inputs), inputs.read("skill_catalog")
    )


def skill_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entries into technology stacks by linking each to the entry it co-occurs with most often."""
    inputs = Inputs(spark, data_dir)
    return catalog.cluster_tech_stacks(
        views.latest_postings(inputs), inputs.read("skill_catalog")
    )


def vocabulary_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 fastest-growing words missing from both the vocabulary and the catalog."""
    inputs = Inputs(spark, data_dir)
    return catalog.find_vocabulary_candidates(
        views.latest_postings(inputs), inputs.read("skill_catalog"), inputs.skills
    )


def spelling_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare substring and whole-token match counts, using the catalog's spellings as the vocabulary."""
    inputs = Inputs(spark, data_dir)
    spellings = load_skills(
        explode_catalog_phrases(inputs.read("skill_catalog")).withColumnRenamed(
            "phrase", "term"
        )
    )
    return extraction.compute_term_precision(views.latest_postings(inputs), spellings)
