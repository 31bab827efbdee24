"""Classify seniority and work mode with multinomial logistic regression trained on reviewed postings."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.text import string_array
from skilltide.learning.features import (
    hash_features,
    marked,
    bigrams,
    ready_to_fit,
    tokens,
    warn_if_not_converged,
)
from skilltide.operators.reviews import TRAIN, with_review
from skilltide.operators.tagging import with_text
from skilltide.scratch import save_and_reload

N_FEATURES = 1 << 15
# Training stops when the relative improvement in loss falls below this value.
TOLERANCE = 1e-3

# Number of leading tokens treated as the title, where words are more informative than in the body.
_TITLE_WORDS = 5

# The L2 penalty applies to the summed loss, so regularization weakens as more postings are reviewed.
_L2_PENALTY = 10.0


def predict_label(
    postings: DataFrame, reviews: DataFrame, attribute: str, max_iterations: int = 200
) -> DataFrame:
    """Return ``(id, split, predicted, confidence)`` for every posting. Predictions are null without training data.

    Held-out reviews are excluded from training, so the ``holdout`` split gives an unbiased evaluation.
    """
    dataset = _featurize(with_review(postings, reviews, attribute)).select(
        "id", "split", "label", "features"
    )
    dataset = save_and_reload(dataset)
    examples = dataset.filter(F.col("split") == TRAIN)
    label_counts = dict(examples.groupBy("label").count().collect())
    labels = sorted(label_counts)
    n_examples = sum(label_counts.values())

    if len(labels) < 2:
        predicted = F.lit(labels[0] if labels else None)
        confidence = F.lit(1.0 if labels else None)
    else:
        label_array = string_array(labels)
        estimator = LogisticRegression(
            family="multinomial",
            regParam=_L2_PENALTY / n_examples,
            standardization=False,
            maxIter=max_iterations,
            tol=TOLERANCE,
            rawPredictionCol="",
        )
        label_index = (F.array_position(label_array, F.col("label")) - 1).alias("label")
        with ready_to_fit(
            examples.select("id", label_index, "features"), "id", n_examples
        ) as train_df:
            model = estimator.fit(train_df)
        warn_if_not_converged(attribute, model.summary.totalIterations, max_iterations)
        dataset = model.transform(dataset.drop("label"))
        predicted = label_array[F.col("prediction").cast("int")]
        confidence = F.round(F.array_max(vector_to_array("probability")), 6)
    return dataset.select(
        "id",
        "split",
        predicted.cast("string").alias("predicted"),
        confidence.cast("double").alias("confidence"),
    )


def _featurize(postings: DataFrame) -> DataFrame:
    unigrams = F.col("tokens")
    terms = F.concat(
        unigrams, bigrams(unigrams), marked("title", F.slice(unigrams, 1, _TITLE_WORDS))
    )
    return hash_features(
        with_text(postings)
        .withColumn("tokens", tokens(F.col("text")))
        .withColumn("terms", terms),
        N_FEATURES,
    )
