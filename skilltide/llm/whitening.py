"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

Spark computes the mean in one pass and the covariance in a second. Vectors are centred before
multiplying, so a large common offset causes no loss of precision. The components come from
:mod:`skilltide.llm.feast`. The amount of data collected to the driver and sent to tasks depends only
on the number of dimensions, which is checked against ``MAX_DIMENSIONS``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skilltide.llm.feast import compute_leading_eigenpairs
from skilltide.llm.texts import lengths_to_offsets

# A covariance matrix with this many dimensions takes 128 MB.
MAX_DIMENSIONS = 4096


class Moments(NamedTuple):
    """The vector count, per-dimension ``sums`` (exact for integers) and population covariance (divisor n)."""

    n_vectors: int
    sums: list[Fraction]
    covariance: np.ndarray


class Whitening(NamedTuple):
    """A fitted transform: unit-norm ``components`` as columns, their descending ``variances`` and the total variance."""

    n_vectors: int
    sums: list[Fraction]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def is_valid_vector(vector: Column | str, n_dimensions: int | None = None) -> Column:
    """Check that ``vector`` is non-empty, has length ``n_dimensions`` if given, and has no null or non-finite values."""
    # Unlike higher-order functions, these support codegen. A null element makes array_contains return null.
    elements = F.coalesce(vector).cast("array<double>")
    is_finite = ~(
        F.array_contains(elements, np.nan) | F.array_contains(elements, np.inf)
    )
    is_finite &= F.array_min(vector) > -np.inf
    has_valid_size = (
        F.array_size(vector) > 0
        if n_dimensions is None
        else F.array_size(vector) == (n_dimensions or -1)
    )
    return F.coalesce(has_valid_size & is_finite, F.lit(False))


def compute_moments(df: DataFrame, vector_col: str = "embedding") -> Moments:
    """Compute the moments of the valid vectors with the most common length, breaking ties by greatest length."""
    vectors = df.select(F.col(vector_col).alias("vector")).filter(
        is_valid_vector("vector")
    )
    length_counts = (
        vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), F.desc("size"))
    )
    n_dims, n_vectors = length_counts.first() or (0, 0)
    if not n_vectors:
        return Moments(0, [], np.zeros((0, 0)))
    if n_dims > MAX_DIMENSIONS:
        raise ValueError(
            f"The covariance of {n_dims} dimensions is too large to collect; the limit is {MAX_DIMENSIONS}."
        )
    vectors = vectors.filter(F.size("vector") == n_dims)

    sum_type = (
        "decimal(28,0)"
        if isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    dimension_sums = (
        vectors.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast(sum_type)))
    )
    sums = [Fraction(total) for _, total in sorted(dimension_sums.collect())]
    return Moments(
        n_vectors,
        sums,
        _compute_scatter_matrix(vectors, _mean(sums, n_vectors)) / n_vectors,
    )


def fit_whitening(
    df: DataFrame, n_components: int, vector_col: str = "embedding"
) -> Whitening:
    """Fit on the vectors used by :func:`compute_moments`. Duplicate rows all count, and other columns are ignored.

    Zero-variance directions cannot be whitened, so rank-deficient input may yield fewer than
    ``n_components`` components. Empty input or identical vectors yield none.
    """
    n_vectors, sums, covariance = compute_moments(df, vector_col)
    # Avoid mistaking rounding error in the mean for variance.
    noise_floor = (1e-14 * np.linalg.norm(_mean(sums, n_vectors))) ** 2
    variances, components = compute_leading_eigenpairs(
        df.sparkSession, covariance, n_components, noise_floor
    )
    return Whitening(n_vectors, sums, components, variances, float(covariance.trace()))


def whiten(vector: Column | str, model: Whitening) -> Column:
    """Return the whitened ``vector``, one coordinate per component, or null if it is invalid or the wrong length."""
    mean = _mean(model.sums, model.n_vectors)
    projection = model.components / np.sqrt(model.variances)

    def project(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        centred = (
            vectors.flatten().to_numpy().reshape(np.count_nonzero(is_valid), len(mean))
            - mean
        )
        offsets = lengths_to_offsets(is_valid * projection.shape[1]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, (centred @ projection).ravel(), mask=vectors.is_null()
        )

    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.arrow_udf(project, "array<double>")(
        F.when(is_valid_vector(vector, len(mean)), vector.cast("array<double>"))
    )


def identity_error(df: DataFrame, vector_col: str) -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix; 0 if there are no vectors."""
    covariance = compute_moments(df, vector_col).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _mean(sums: list[Fraction], n_vectors: int) -> np.ndarray:
    return np.array([float(total / n_vectors) for total in sums])


def _compute_scatter_matrix(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the centred vectors' outer products. Each partition emits a partial matrix, and Spark sums them by row."""
    n_dims = len(mean)
    schema = "row long, values array<double>"

    def to_matrix(list_array: pa.Array) -> np.ndarray:
        return list_array.flatten().to_numpy().reshape(len(list_array), n_dims)

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centred = (to_matrix(batch["vector"]) - mean for batch in batches)
        total = sum((block.T @ block for block in centred), np.zeros((n_dims, n_dims)))
        yield pa.record_batch({"row": np.arange(n_dims), "values": list(total)}).filter(
            total.any(axis=1)
        )

    def sum_by_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(n_dims))
        for batch in batches:
            for row, values in zip(
                batch["row"].to_pylist(), to_matrix(batch["values"])
            ):
                totals[row] += values
        if totals:
            yield pa.record_batch(
                {"row": list(totals), "values": list(totals.values())}
            )

    partials = vectors.select(F.col("vector").cast("array<double>")).mapInArrow(
        compute_partial_scatter, schema
    )
    summed = partials.repartition("row").mapInArrow(sum_by_row, schema).toArrow()
    scatter = np.zeros((n_dims, n_dims))
    scatter[summed["row"].to_numpy()] = to_matrix(summed["values"].combine_chunks())
    return scatter
