"""Queries on employers, locations, salaries, tags and skill combinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skilltide.analytics import combinations, demand, employers, salaries, tags
from skilltide.plans import views
from skilltide.sources.inputs import Inputs
from skilltide.sources.lake import Lake


def demand_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings and hiring companies by skill, seniority and work mode, with all subtotals."""
    return demand.build_demand_cube(views.enriched_postings(Inputs(spark, data_dir)))


def location_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's demand and concentration by location."""
    return demand.compute_demand_by_location(views.tagged(Inputs(spark, data_dir)))


def top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by posting count for each skill, with their share of its postings."""
    return employers.top_employers(views.tagged(Inputs(spark, data_dir)))


def company_skill_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each skill first and last appeared in each company's postings."""
    return employers.compute_skill_adoption(views.tagged(Inputs(spark, data_dir)))


def movement_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three companies that contributed most to each skill's weekly change in count."""
    return employers.get_top_movers(views.tagged(Inputs(spark, data_dir)))


def approx_hiring_companies(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Estimate weekly and cumulative distinct hiring companies per skill from the ``company_sketches`` table."""
    sketches = (lake or Lake.scratch(spark)).table("company_sketches")
    sketches.overwrite(
        employers.company_sketches(views.tagged(Inputs(spark, data_dir)))
    )
    return employers.estimate_weekly_hiring_companies(sketches.read())


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles by skill and seniority."""
    return salaries.compute_pay_quartiles(
        views.enriched_postings(Inputs(spark, data_dir))
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary percentiles by skill and week."""
    return salaries.approx_weekly_pay_percentiles(views.tagged(Inputs(spark, data_dir)))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent poster-supplied tags and flag those missing from the vocabulary."""
    inputs = Inputs(spark, data_dir)
    return tags.approx_frequent_tags(views.latest_postings(inputs), inputs.skills)


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs with their lift."""
    return combinations.compute_skill_pair_lift(views.tagged(Inputs(spark, data_dir)))


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of three to five skills with at least 1% support."""
    return combinations.find_frequent_skill_sets(views.tagged(Inputs(spark, data_dir)))


def study_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a study plan by greedily choosing the skill that covers the most additional postings."""
    return combinations.build_study_plan(views.tagged(Inputs(spark, data_dir)))
