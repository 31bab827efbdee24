"""Pay regression models. Both are fitted on log pay, so effects are multiplicative rather than additive."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.pay import PLAUSIBLE_PAY_RANGE, plausible_salary_midpoint
from skilltide.functions.text import normalized, normalize_tags, search_text
from skilltide.learning.features import (
    hash_features,
    marked,
    bigrams,
    ready_to_fit,
    tokens,
    warn_if_not_converged,
)
from skilltide.operators.itemsets import count_cooccurrences
from skilltide.operators.linear import solve
from skilltide.operators.reviews import HOLDOUT, TRAIN, UNLABELLED
from skilltide.scratch import checkpoint, save_and_reload

N_FEATURES = 1 << 16
# Training stops when the relative improvement in loss falls below this value.
TOLERANCE = 1e-3
# Normal equations with up to this many unknowns are solved on the driver; larger ones use the distributed solver.
MAX_DENSE_TRAITS = 500

# The estimator's L2 penalty applies to the summed loss, so regularization weakens as the data grows.
_L2_PENALTY = 12.0

_INTERCEPT = "intercept"
_LEVEL = "level"
_SKILL = "skill"


def estimate_pay(
    postings: DataFrame, train_before: dt.datetime, max_iterations: int = 200
) -> DataFrame:
    """Return ``(id, split, pay, estimate)`` for every posting, using its title, description, company, location and tags.

    The model is a ridge regression fitted on postings with plausible pay that were fetched before
    ``train_before``. Later ones form the ``holdout`` split for out-of-time validation.
    """
    pay = F.col("pay")
    split = (
        F.when(pay.isNull(), UNLABELLED)
        .when(F.col("fetched_at") < F.lit(train_before), TRAIN)
        .otherwise(HOLDOUT)
    )
    dataset = _featurize(
        postings.withColumn("pay", plausible_salary_midpoint()).withColumn(
            "split", split
        )
    )
    dataset = save_and_reload(dataset.select("id", "split", pay, "features"))
    examples = dataset.filter(F.col("split") == TRAIN).withColumn("label", F.log(pay))
    n_examples = examples.count()
    if not n_examples:
        return dataset.select(
            "id", "split", pay, F.lit(None).cast("double").alias("estimate")
        )

    estimator = LinearRegression(
        regParam=_L2_PENALTY / n_examples,
        standardization=False,
        solver="l-bfgs",
        maxIter=max_iterations,
        tol=TOLERANCE,
    )
    with ready_to_fit(
        examples.select("id", "label", "features"), "id", n_examples
    ) as train_df:
        model = estimator.fit(train_df)
        warn_if_not_converged("pay", model.summary.totalIterations, max_iterations)
    min_log_pay, max_log_pay = (F.lit(math.log(bound)) for bound in PLAUSIBLE_PAY_RANGE)
    estimate = F.exp(F.least(F.greatest("prediction", min_log_pay), max_log_pay))
    return model.transform(dataset).select(
        "id", "split", pay, F.round(estimate, 2).alias("estimate")
    )


def estimate_skill_premiums(tagged: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Estimate each skill's pay multiplier, controlling for seniority and the other skills.

    This is an exact ridge regression with an unpenalized intercept. The normal equations are aggregated
    in one pass over the postings, and their size depends only on the vocabulary.
    """
    features = F.concat(
        F.array(F.lit(_INTERCEPT)),
        marked(_LEVEL, F.array("seniority")),
        marked(_SKILL, F.col("skills")),
    )
    postings_with_pay = tagged.withColumn("pay", plausible_salary_midpoint()).filter(
        F.col("pay").isNotNull()
    )
    feature_sets = checkpoint(
        postings_with_pay.groupBy(features.alias("items")).agg(
            F.count("*").alias("weight"), F.sum(F.log("pay")).alias("log_pay")
        )
    )
    by_feature = feature_sets.select(
        F.explode("items").alias("a"), "weight", "log_pay"
    ).groupBy("a")
    totals = save_and_reload(
        by_feature.agg(
            F.sum("weight").alias("n_postings"), F.sum("log_pay").alias("target")
        )
    )

    a, b = F.col("a"), F.col("b")
    ridge = F.when((a == b) & (a != _INTERCEPT), float(penalty)).otherwise(0.0)
    gram = count_cooccurrences(feature_sets).select(
        a, b, (F.col("weight") + ridge).alias("value")
    )
    n_features, max_target = totals.agg(F.count("*"), F.max("target")).first()
    if n_features <= MAX_DENSE_TRAITS:
        coefficients = _solve_dense(gram, totals)
    else:
        coefficients = solve(
            gram.union(gram.filter(a != b).select(b, a, "value")),
            totals,
            1e-13 * max_target,
        )
    skills = totals.join(coefficients, "a").filter(a.startswith(f"{_SKILL}="))
    return skills.select(
        F.substr(a, F.lit(len(_SKILL) + 2)).alias("skill"),
        "n_postings",
        F.exp("x").alias("pay_factor"),
    )


def _solve_dense(upper_triangle: DataFrame, targets: DataFrame) -> DataFrame:
    target_by_feature = dict(sorted(targets.select("a", "target").collect()))
    feature_index = {feature: index for index, feature in enumerate(target_by_feature)}
    matrix = np.zeros((len(feature_index), len(feature_index)))
    for a, b, value in upper_triangle.collect():
        matrix[feature_index[a], feature_index[b]] = matrix[
            feature_index[b], feature_index[a]
        ] = value
    solution = np.linalg.solve(matrix, np.array(list(target_by_feature.values())))
    return targets.sparkSession.createDataFrame(
        pa.table({"a": pa.array(list(feature_index), pa.string()), "x": solution})
    )


def _featurize(postings: DataFrame) -> DataFrame:
    title, body = F.col("title"), F.col("body")
    tokenized = postings.withColumns(
        {
            "title": tokens(search_text(["position"])),
            "body": tokens(search_text(["description"])),
        }
    )
    terms = F.concat(
        marked("title", title),
        body,
        bigrams(body),
        marked("tag", normalize_tags(F.col("tags"))),
        marked("company", F.array(F.coalesce(normalized(F.col("company")), F.lit("")))),
        marked("place", F.array(F.coalesce(normalized(F.col("location")), F.lit("")))),
    )
    return hash_features(tokenized.withColumn("terms", terms), N_FEATURES)
