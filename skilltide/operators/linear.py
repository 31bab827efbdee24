"""Distributed solver for sparse linear systems."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skilltide.scratch import save_and_reload

_ENTRIES_PER_TASK = 1_000_000


class ConvergenceError(ArithmeticError):
    """Raised when the solver reaches its iteration limit or encounters NaN."""


def solve(
    matrix: DataFrame, targets: DataFrame, tolerance: float, max_iterations: int = 2_000
) -> DataFrame:
    """Solve a positive definite ``(a, b, value)`` system with right-hand side ``(a, target)``, returning ``(a, x)``.

    Iterates until every absolute residual is below ``tolerance``. Uses Jacobi-preconditioned conjugate
    gradient, with residual r, search direction p and matrix-vector product q. The matrix is materialised,
    partitioned and cached once. Each iteration is one join and one aggregation, and its inner products
    are collected as observed metrics while its vectors are written.
    """
    a, b, value, x, r, p, q, diagonal = map(
        F.col, ("a", "b", "value", "x", "r", "p", "q", "diagonal")
    )
    # Carry each row's state through the aggregation via its diagonal entry.
    state_aggs = [
        F.max(F.when(a == b, col)).alias(name)
        for name, col in dict(diagonal=value, x=x, r=r, p=p).items()
    ]
    terms = {
        "rr": r * r / diagonal,
        "pq": p * q,
        "rq": r * q / diagonal,
        "qq": q * q / diagonal,
    }
    metrics = [
        F.max(F.abs(r)).alias("worst"),
        *(F.sum(term).alias(name) for name, term in terms.items()),
    ]

    matrix = save_and_reload(matrix)
    initial = matrix.filter(a == b).join(targets, "a")
    target = F.col("target").cast("double")
    vectors = initial.select(b, F.lit(0.0), target, target / value).toDF(
        "b", "x", "r", "p"
    )
    if not (n_entries := matrix.count()):
        return vectors.select(b.alias("a"), x)
    n_partitions = math.ceil(n_entries / _ENTRIES_PER_TASK)
    matrix = (
        matrix.repartition(n_partitions, "b")
        if n_partitions > 1
        else matrix.coalesce(1)
    ).persist()
    try:
        for _ in range(max_iterations):
            observation = Observation()
            product = (
                matrix.join(vectors, "b")
                .groupBy(a)
                .agg(*state_aggs, F.sum(value * p).alias("q"))
            )
            state = save_and_reload(product.observe(observation, *metrics))
            max_residual, rr, pq, rq, qq = (
                observation.get[name] for name in ("worst", *terms)
            )
            if max_residual < tolerance:
                return state.select(a, x)
            if not pq > 0:
                break
            alpha = rr / pq
            beta = (rr - 2 * alpha * rq + alpha**2 * qq) / rr
            residual = r - alpha * q
            vectors = state.select(
                a, x + alpha * p, residual, residual / diagonal + beta * p
            ).toDF("b", "x", "r", "p")
    finally:
        matrix.unpersist()
    raise ConvergenceError(
        f"A row is still {max_residual} away from its target; the tolerance is {tolerance}."
    )
