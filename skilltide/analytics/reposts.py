"""Detect job openings that were posted more than once under different ids.

Postings are matched on fingerprints of their fields, so descriptions are read once and never
compared pairwise: each posting is linked only to the first posting in its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions.text import fingerprint
from skilltide.operators.graph import with_components
from skilltide.operators.ranking import top_k_per_group
from skilltide.operators.tagging import dated, explode_skills
from skilltide.scratch import save_and_reload


def compute_repost_adjusted_counts(tagged: DataFrame) -> DataFrame:
    """Count skills per week with and without reposts (later postings with the same company and description)."""
    opening_key = F.col("opening")
    postings = save_and_reload(
        dated(tagged).select(
            "id", "ingest_week", "skills", _text_match_key().alias("opening")
        )
    )
    originals = top_k_per_group(
        postings.filter(opening_key.isNotNull()), ["opening"], ["ingest_week", "id"], 1
    )

    # Count every posting with an opening key as a repost, then offset each original with a -1 row.
    is_repost = opening_key.isNotNull().cast("int").alias("reposts")
    increments = postings.select(
        "ingest_week", "skills", F.lit(1).alias("n"), is_repost
    ).union(originals.select("ingest_week", "skills", F.lit(0), F.lit(-1)))
    counts = (
        explode_skills(increments)
        .groupBy("ingest_week", "skill")
        .agg(F.sum("n").alias("job_count"), F.sum("reposts").alias("n_reposts"))
    )
    return counts.withColumn("adjusted_count", F.col("job_count") - F.col("n_reposts"))


def find_repost_chains(postings: DataFrame) -> DataFrame:
    """Group each company's postings into connected components, linked by matching description or offer details."""
    keyed = save_and_reload(
        postings.select(
            "id",
            F.array_compact(F.array(_text_match_key(), _offer_match_key())).alias(
                "keys"
            ),
        )
    )
    members = keyed.select(F.explode("keys").alias("key"), F.col("id").alias("a"))
    groups = members.groupBy("key").agg(F.min("a").alias("b"), F.count("*").alias("n"))
    representatives = save_and_reload(groups.filter(F.col("n") > 1).select("key", "b"))
    edges = members.join(representatives, "key").filter(F.col("a") != F.col("b"))
    return with_components(keyed.select("id"), edges, "id").toDF(
        "id", "chain_id", "chain_size"
    )


def _text_match_key() -> Column:
    return F.when(
        (F.col("company") != "") & (F.col("description") != ""),
        fingerprint("company", "description"),
    )


def _offer_match_key() -> Column:
    has_offer_fields = (
        F.col("position").isNotNull()
        & F.col("location").isNotNull()
        & F.col("salary_max").isNotNull()
    )
    return F.when(
        (F.col("company") != "") & has_offer_fields & (F.col("salary_min") > 0),
        fingerprint("company", "position", "location", "salary_min", "salary_max"),
    )
