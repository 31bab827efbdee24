"""Demand by seniority, work mode and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.text import normalized
from skilltide.operators.tagging import explode_skills_and_total
from skilltide.scratch import save_and_reload
from skilltide.vocabulary import UNSPECIFIED

_MIX_COLUMNS = {
    "n_junior": ("seniority", "junior"),
    "n_pleno": ("seniority", "pleno"),
    "n_senior": ("seniority", "senior"),
    "n_no_level": ("seniority", UNSPECIFIED),
    "n_remote": ("work_mode", "remote"),
    "n_hybrid": ("work_mode", "hybrid"),
    "n_onsite": ("work_mode", "onsite"),
    "n_no_mode": ("work_mode", UNSPECIFIED),
}


def compute_label_distribution(tagged: DataFrame) -> DataFrame:
    """Count each week's postings by seniority and work mode, with the remote share of those that specify a mode."""
    count_exprs = [
        F.count_if(F.col(attribute) == label).alias(name)
        for name, (attribute, label) in _MIX_COLUMNS.items()
    ]
    weekly_counts = tagged.groupBy("ingest_week").agg(
        F.count("*").alias("n_postings"), *count_exprs
    )
    return weekly_counts.withColumn(
        "remote_share",
        F.try_divide("n_remote", F.col("n_postings") - F.col("n_no_mode")),
    )


def build_demand_cube(tagged: DataFrame) -> DataFrame:
    """Count postings and companies for each combination of skill, seniority and work mode. Null marks a subtotal.

    Cubing on skill would count a posting once per skill in the subtotals, so "all skills"
    is emitted as a separate row and only seniority and work mode are cubed.
    """
    counts_by_company = (
        explode_skills_and_total(tagged)
        .groupBy("skill", "seniority", "work_mode", "company")
        .agg(F.count("*").alias("n"))
    )
    grouping_sets = [
        ["skill", "seniority", "work_mode"],
        ["skill", "seniority"],
        ["skill", "work_mode"],
        ["skill"],
    ]
    return counts_by_company.groupingSets(
        grouping_sets, "skill", "seniority", "work_mode"
    ).agg(
        F.sum("n").alias("n_postings"), F.count_distinct("company").alias("n_companies")
    )


def compute_demand_by_location(tagged: DataFrame) -> DataFrame:
    """Count postings per location and skill, with the location quotient (local share divided by market share)."""
    skill = F.col("skill")
    n_postings = F.col("n_postings")
    mentions = explode_skills_and_total(
        tagged.withColumn("place", normalized(F.col("location")))
    )
    counts = save_and_reload(
        mentions.groupBy("place", "skill").agg(F.count("*").alias("n_postings"))
    )

    total_postings = counts.filter(skill.isNull()).agg(F.sum(n_postings)).scalar()
    skill_totals = counts.groupBy("skill").agg(
        F.sum(n_postings).alias("skill_postings")
    )
    location_total = F.max(F.when(skill.isNull(), n_postings)).over(
        Window.partitionBy("place")
    )
    location_quotient = (
        n_postings
        / F.col("place_postings")
        / (F.col("skill_postings") / total_postings)
    )
    return (
        counts.withColumn("place_postings", location_total)
        .join(skill_totals, "skill")
        .select(
            "place",
            "skill",
            n_postings,
            "place_postings",
            location_quotient.alias("concentration"),
        )
    )
