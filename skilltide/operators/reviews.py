"""Join human review labels to postings and sample unreviewed postings for labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.operators.ranking import get_latest_per_key, top_k_per_group
from skilltide.operators.tagging import with_week
from skilltide.scratch import save_and_reload

TRAIN = "train"
HOLDOUT = "holdout"
UNLABELLED = "unlabelled"


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review of each posting."""
    return get_latest_per_key(reviews, ["id"], ["reviewed_at", "review_id"])


def with_review(postings: DataFrame, reviews: DataFrame, attribute: str) -> DataFrame:
    """Add ``label`` (the ``attribute`` value from the posting's latest review) and its dataset ``split``."""
    labels = get_latest_reviews(reviews).select(
        "id", F.col(attribute).alias("label"), "holdout"
    )
    split = (
        F.when(F.col("label").isNull(), UNLABELLED)
        .when(F.col("holdout"), HOLDOUT)
        .otherwise(TRAIN)
    )
    return (
        postings.join(labels, "id", "left").withColumn("split", split).drop("holdout")
    )


def build_training_set(
    postings: DataFrame, reviews: DataFrame, attribute: str
) -> DataFrame:
    """Return the postings in the training split, with their ``label``."""
    train_reviews = get_latest_reviews(reviews).filter(
        ~F.col("holdout") & F.col(attribute).isNotNull()
    )
    return postings.join(
        train_reviews.select("id", F.col(attribute).alias("label")), "id"
    )


def sample_for_review(
    postings: DataFrame, reviews: DataFrame, per_week: int = 10, seed: int = 0
) -> DataFrame:
    """Sample ``per_week`` unreviewed postings from each week, including the null week, with a sampling ``weight``.

    The IDs with the smallest hashes are selected, so the sample depends only on the seed and the IDs.
    """
    unreviewed = with_week(postings).join(
        reviews.select("id").distinct(), "id", "left_anti"
    )
    eligible = save_and_reload(unreviewed.select("id", "ingest_week"))
    sampled = top_k_per_group(
        eligible, ["ingest_week"], [F.xxhash64(F.lit(seed), "id"), "id"], per_week
    )
    stratum_sizes = eligible.groupBy(F.col("ingest_week").alias("stratum")).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_week))
    return sampled.join(
        stratum_sizes, F.col("ingest_week").eqNullSafe(F.col("stratum"))
    ).select("id", "ingest_week", "stratum_size", weight.alias("weight"))
