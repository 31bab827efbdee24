"""Cluster postings into role types by their required skills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.learning.features import ready_to_fit, warn_if_not_converged
from skilltide.operators.itemsets import build_weighted_baskets
from skilltide.operators.ranking import top_k_overall
from skilltide.scratch import checkpoint, save_and_reload


def cluster_roles(
    tagged: DataFrame,
    skills: Sequence[str],
    k: int = 8,
    seed: int = 7,
    max_iterations: int = 200,
) -> DataFrame:
    """Return ``(id, n_skills, cluster)`` for each posting with a skill, using k-means on binary skill vectors.

    The model is fitted on the distinct skill sets, weighted by posting count. This gives the
    same centroids as fitting on the postings, with far fewer rows.
    """
    postings = save_and_reload(
        tagged.select("id", F.col("skills").alias("items"))
    ).filter(F.size("items") > 0)
    skill_sets = checkpoint(build_weighted_baskets(postings, "items"))
    n_sets = skill_sets.count()
    if n_sets <= k:
        clusters = top_k_overall(skill_sets, ["items"], k).select(
            "items", (F.col("rank") - 1).alias("cluster")
        )
    else:
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(skills), inputCol="items", outputCol="features"
        )
        estimator = KMeans(
            k=k,
            seed=seed,
            weightCol="weight",
            maxIter=max_iterations,
            tol=1e-3,
            predictionCol="cluster",
        )
        with ready_to_fit(vectorizer.transform(skill_sets), "items", n_sets) as vectors:
            model = estimator.fit(vectors)
            assignments = save_and_reload(
                model.transform(vectors).select("items", "weight", "cluster")
            )
        warn_if_not_converged("role types", model.summary.numIter, max_iterations)
        clusters = fill_empty_clusters(assignments, k)
    return postings.join(clusters, "items").select(
        "id", F.size("items").alias("n_skills"), "cluster"
    )


def fill_empty_clusters(assignments: DataFrame, k: int) -> DataFrame:
    """Fill each empty k-means cluster by reassigning the least frequent skill set from the largest cluster."""
    while True:
        cluster_sizes = dict(assignments.groupBy("cluster").count().collect())
        empty_clusters = [
            cluster for cluster in range(k) if cluster not in cluster_sizes
        ]
        if not empty_clusters:
            return assignments.drop("weight")
        largest_cluster = max(sorted(cluster_sizes), key=cluster_sizes.get)
        rarest_skill_set = (
            assignments.filter(F.col("cluster") == largest_cluster)
            .agg(F.min(F.struct("weight", "items")).items)
            .scalar()
        )
        assignments = save_and_reload(
            assignments.withColumn(
                "cluster",
                F.when(F.col("items") == rarest_skill_set, empty_clusters[0]).otherwise(
                    F.col("cluster")
                ),
            )
        )
