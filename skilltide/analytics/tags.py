"""Compare poster-supplied tags with the skill vocabulary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.text import normalize_tags, string_array
from skilltide.vocabulary import create_skills_df

_MIN_SKETCHES = 32


def tag_agreement(tagged: DataFrame, skills: Sequence[str]) -> DataFrame:
    """Count the postings that mention each skill in both text and tags, in the text only and in the tags only."""
    skill = F.col("skill")
    in_text = F.col("in_text")
    in_tags = F.col("in_tags")
    mentions = (
        tagged.select("skills", normalize_tags(F.col("tags")).alias("tags"))
        .withColumn("skill", F.explode(F.array_union("skills", "tags")))
        .filter(F.array_contains(string_array(skills), skill))
        .select(
            skill,
            F.array_contains("skills", skill).alias("in_text"),
            F.array_contains("tags", skill).alias("in_tags"),
        )
    )
    # Add a placeholder row per skill so that skills with no mentions still appear in the output.
    return (
        mentions.unionByName(
            create_skills_df(tagged.sparkSession, skills), allowMissingColumns=True
        )
        .groupBy("skill")
        .agg(
            F.count_if(in_text & in_tags).alias("n_both"),
            F.count_if(in_text & ~in_tags).alias("n_text_only"),
            F.count_if(~in_text & in_tags).alias("n_tag_only"),
            F.try_divide(F.count_if(in_text & in_tags), F.count(in_text)).alias(
                "agreement"
            ),
        )
    )


def approx_frequent_tags(
    postings: DataFrame, skills: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Estimate the most frequent tags with fixed-size sketches, and flag those in the vocabulary.

    Every tag with at least ``min_share`` of all occurrences is reported, and none with less than half of that.
    The estimation error is less than ``min_share / 4`` times the total number of occurrences.
    """
    cutoff = 0.75 * min_share
    n_reported = int(1 / cutoff) + 1
    n_tracked = int(16 / min_share)
    occurrences = postings.select(F.explode(normalize_tags(F.col("tags"))).alias("tag"))

    # Shard the tags by hash, with one sketch per shard, so that no single task has to merge all partial sketches.
    top_k = F.call_function(
        "approx_top_k", F.col("tag"), F.lit(n_reported), F.lit(n_tracked)
    )
    n_sketches = max(
        _MIN_SKETCHES, postings.sparkSession.sparkContext.defaultParallelism
    )
    shards = occurrences.groupBy(F.pmod(F.xxhash64("tag"), F.lit(n_sketches))).agg(
        top_k.alias("top"), F.count("*").alias("n_uses")
    )
    merged = shards.agg(
        F.flatten(F.collect_list("top")).alias("top"), F.sum("n_uses").alias("n_uses")
    )
    return (
        merged.select("n_uses", F.inline("top").alias("tag", "est_postings"))
        .filter(F.col("est_postings") >= cutoff * F.col("n_uses"))
        .select(
            "tag",
            "est_postings",
            F.array_contains(string_array(skills), F.col("tag")).alias("known"),
        )
    )
