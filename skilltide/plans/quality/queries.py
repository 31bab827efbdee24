"""Data quality queries for the feed, landed records and extraction results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skilltide.analytics import employers, extraction, quality, tags
from skilltide.jobs.archives import write_labelling_batch
from skilltide.operators.tagging import explode_skills, with_skills, with_week
from skilltide.plans import views
from skilltide.sources.inputs import Inputs
from skilltide.sources.lake import Lake


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch activity, failure reasons and returned posting counts by week."""
    return quality.summarize_fetch_health(Inputs(spark, data_dir).read("feed_fetches"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in the feed, to show what the declared schema drops or nulls."""
    return quality.detect_schema_drift(Inputs(spark, data_dir).read("feed_fetches"))


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw files lost by a line-delimited read, and flag those that a whole-file read would recover."""
    return quality.audit_raw_files(
        views.restore_lake(Inputs(spark, data_dir)).raw.whole_files()
    )


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicates, missing ids and text, and invalid dates and salaries by fetch week."""
    return quality.profile_records(Inputs(spark, data_dir).read("raw_postings"))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of each company name and map them to the canonical spelling."""
    return employers.find_company_name_variants(
        views.latest_postings(Inputs(spark, data_dir))
    )


def token_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each posting's skills with whole-token matching, so that "go" does not match "django"."""
    inputs = Inputs(spark, data_dir)
    tagged = with_week(
        with_skills(views.latest_postings(inputs), inputs.skills, whole_tokens=True)
    )
    return explode_skills(tagged).select("id", "skill", "ingest_week")


def substring_false_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that cause false positive substring matches for each skill."""
    inputs = Inputs(spark, data_dir)
    return extraction.substring_false_hits(views.latest_postings(inputs), inputs.skills)


def tag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare skills extracted from the text with poster-supplied tags."""
    inputs = Inputs(spark, data_dir)
    return tags.tag_agreement(views.tagged(inputs), inputs.skills)


def rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts where a posting matches multiple labels and only rule precedence decides the result."""
    inputs = Inputs(spark, data_dir)
    return extraction.find_rule_conflicts(views.latest_postings(inputs), inputs.rules)


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix for the seniority and work-mode rules against human labels."""
    inputs = Inputs(spark, data_dir)
    return extraction.build_rule_confusion_matrix(
        views.latest_postings(inputs), inputs.read("posting_reviews"), inputs.rules
    )


def skill_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewed postings with false negative or false positive skills in the silver table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.silver.upsert(views.tagged(inputs))
    return extraction.find_skill_mismatches(lake.silver, inputs.read("posting_reviews"))


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Write a reproducible stratified sample of ten unreviewed postings per week as the next labelling batch."""
    inputs = Inputs(spark, data_dir)
    batch = write_labelling_batch(
        Lake.scratch(spark),
        views.latest_postings(inputs),
        inputs.read("posting_reviews"),
        seed=seed,
    )
    return batch.select("id", "ingest_week", "stratum_size", "weight")
