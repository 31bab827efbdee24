"""Employer hiring reports. Company names are compared exactly, without normalization.

The data can be heavily skewed toward a single agency, so every report here aggregates by company and
skill before ranking or comparing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.dates import weeks_between
from skilltide.functions.text import normalized
from skilltide.operators.ranking import top_k_per_group
from skilltide.operators.tagging import dated, explode_skills, explode_skills_and_total
from skilltide.operators.trends import max_week
from skilltide.scratch import checkpoint


def top_employers(tagged: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` companies per skill by posting count, with their share of that skill's postings."""
    is_total = F.col("is_total")
    n_postings = F.col("n_postings")
    counts = (
        explode_skills(tagged)
        .rollup("skill", "company")
        .agg(
            F.count("*").alias("n_postings"),
            (F.grouping("company") == 1).alias("is_total"),
        )
        .filter(F.col("skill").isNotNull() & (is_total | (F.col("company") != "")))
    )
    # Keep each skill's total as an extra row, so it only has to be attached to that skill's top k companies.
    top_companies = top_k_per_group(
        counts, ["skill", "is_total"], [n_postings.desc(), "company"], k
    )
    skill_total = F.max(F.when(is_total, n_postings)).over(Window.partitionBy("skill"))
    return (
        top_companies.withColumn("share", n_postings / skill_total)
        .filter(~is_total)
        .select("skill", "rank", "company", n_postings, "share")
    )


def compute_skill_adoption(tagged: DataFrame) -> DataFrame:
    """Compare each company's first and last posting week per skill with its first and last posting week overall."""
    week_ranges = (
        explode_skills_and_total(dated(tagged).filter(F.col("company") != ""))
        .groupBy("company", "skill")
        .agg(
            F.count("*").alias("n_postings"),
            F.min("ingest_week").alias("first_week"),
            F.max("ingest_week").alias("last_week"),
        )
    )
    company_window = Window.partitionBy("company")
    week_offsets = {
        "weeks_before": weeks_between(
            F.min("first_week").over(company_window), "first_week"
        ),
        "weeks_after": weeks_between(
            "last_week", F.max("last_week").over(company_window)
        ),
    }
    return week_ranges.withColumns(week_offsets).filter(F.col("skill").isNotNull())


def get_top_movers(tagged: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` companies per week and skill whose posting count changed most from the previous calendar week."""
    week, delta = F.col("ingest_week"), F.col("delta")
    mentions = explode_skills_and_total(
        dated(tagged).filter(F.col("company").isNotNull())
    )

    # Emit each posting twice: once for its own week's count and once for the next week's previous count.
    week_contributions = F.array(
        F.struct(week, F.lit(True).alias("current")),
        F.struct(
            F.date_add(week, 7).alias("ingest_week"), F.lit(False).alias("current")
        ),
    )
    changes = (
        mentions.select("skill", "company", F.inline(week_contributions))
        .groupBy("ingest_week", "skill", "company")
        .agg(
            F.count_if("current").alias("job_count"),
            F.count_if(~F.col("current")).alias("prev_week_count"),
        )
        .withColumn("delta", F.col("job_count") - F.col("prev_week_count"))
    )
    movers = checkpoint(
        top_k_per_group(
            changes.filter(delta != 0),
            ["ingest_week", "skill"],
            [F.abs(delta).desc(), "company"],
            k,
        )
    )

    # Exclude boundary artifacts: every count rises in the first week and falls in the week after the last.
    is_interior_week = (week > movers.agg(F.min(week)).scalar()) & (
        week < max_week(movers)
    )
    return movers.filter(is_interior_week & F.col("skill").isNotNull()).select(
        "ingest_week",
        "skill",
        "rank",
        "company",
        "job_count",
        "prev_week_count",
        "delta",
    )


def find_company_name_variants(postings: DataFrame) -> DataFrame:
    """Find company name variants that differ from the most frequent spelling only in case or whitespace.

    The other reports treat each variant as a separate company. Use this mapping table to merge them.
    """
    normalized_name = normalized(F.regexp_replace("company", r"[\s\u00a0]+", " "))
    spellings = (
        postings.groupBy("company")
        .agg(F.count("*").alias("n_postings"))
        .withColumn("name", normalized_name)
    )
    frequency_window = Window.partitionBy("name").orderBy(
        F.desc("n_postings"), "company"
    )
    name_mapping = spellings.filter(F.col("name").isNotNull()).select(
        "company",
        F.first("company").over(frequency_window).alias("usual_spelling"),
        "n_postings",
        F.sum("n_postings").over(Window.partitionBy("name")).alias("company_postings"),
    )
    return name_mapping.filter(F.col("company") != F.col("usual_spelling"))


def company_sketches(tagged: DataFrame, precision: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of hiring companies, as ``(ingest_week, skill, job_count, sketch)`` rows.

    Stored sketches can be merged over any longer period without rereading the postings. The relative
    error of an estimate is about ``1.04 / sqrt(2 ** precision)``.
    """
    # Hash first, because the sketch would otherwise ignore an empty-string company name.
    sketch = F.hll_sketch_agg(F.xxhash64("company"), precision)
    mentions = explode_skills(dated(tagged).filter(F.col("company").isNotNull()))
    return mentions.groupBy("ingest_week", "skill").agg(
        F.count("*").alias("job_count"), sketch.alias("sketch")
    )


def estimate_weekly_hiring_companies(sketches: DataFrame) -> DataFrame:
    """Estimate the weekly and cumulative number of distinct companies hiring for each skill."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("skill").orderBy("ingest_week")
    )
    estimates = {
        "companies_week": F.hll_sketch_estimate("sketch"),
        "companies_to_date": F.hll_sketch_estimate(cumulative_sketch),
    }
    return sketches.withColumns(estimates).drop("sketch")


def estimate_companies_in_period(
    sketches: DataFrame, first_week: dt.date, last_week: dt.date
) -> DataFrame:
    """Estimate the number of distinct companies hiring for each skill from ``first_week`` through ``last_week``."""
    period_sketches = sketches.filter(
        F.col("ingest_week").between(first_week, last_week)
    )
    return period_sketches.groupBy("skill").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("companies")
    )
