"""Salary statistics per skill, from postings with a valid salary range. Outliers are not removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.pay import salary_midpoint
from skilltide.operators.quantiles import exact_quantiles
from skilltide.operators.tagging import dated, explode_skills


def compute_pay_quartiles(tagged: DataFrame) -> DataFrame:
    """Compute exact pay quartiles for each skill and seniority level."""
    quartiles = {"pay_p25": 0.25, "pay_median": 0.5, "pay_p75": 0.75}
    pay_stats = exact_quantiles(
        _explode_skills_with_pay(tagged), ["skill", "seniority"], "pay", quartiles
    )
    return pay_stats.withColumnRenamed("n", "n_postings")


def approx_weekly_pay_percentiles(tagged: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p10, p50 and p90 pay per week and skill, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = {"pay_p10": 0.1, "pay_median": 0.5, "pay_p90": 0.9}
    weekly = (
        _explode_skills_with_pay(dated(tagged))
        .groupBy("ingest_week", "skill")
        .agg(
            F.count("*").alias("n_postings"),
            F.percentile_approx("pay", list(quantiles.values()), accuracy).alias(
                "range"
            ),
        )
    )
    return weekly.withColumns(
        {name: F.col("range")[index] for index, name in enumerate(quantiles)}
    ).drop("range")


def _explode_skills_with_pay(tagged: DataFrame) -> DataFrame:
    return explode_skills(
        tagged.withColumn("pay", salary_midpoint()).filter(F.col("pay").isNotNull())
    )
