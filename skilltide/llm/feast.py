"""Compute the leading eigenpairs of a covariance matrix by FEAST contour integration.

Integrating the resolvent ``(zI - V)^-1`` around a circle projects onto the eigenvectors whose
eigenvalues lie inside it. Quadrature reduces that integral to a few complex shifted solves, and
Rayleigh-Ritz extracts the eigenpairs from the projected block. By Sylvester's law of inertia, the number
of positive pivots of ``V - sI`` equals the number of eigenvalues above ``s``. These counts partition the spectrum
into intervals, size each block, and verify that no eigenvalue was missed. Each interval is a Spark task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Quadrature nodes on the upper half circle. An eigenvector two radii from the centre is damped by 2^-32.
N_QUADRATURE_NODES = 16
PER_INTERVAL, MAX_PASSES = 4, 12
# Relative to the trace: the smallest variance treated as nonzero, and the minimum gap from a split to any eigenvalue.
NEGLIGIBLE, _CLEARANCE = 1e-11, 1e-14


class Interval(NamedTuple):
    """``n_inside`` eigenvalues lie between ``low`` and ``high``, and ``n_near`` within two radii of the centre."""

    low: float
    high: float
    n_inside: int
    n_near: int


class Inertia:
    """Counts the eigenvalues of a symmetric matrix above any shift, without computing them.

    The matrix is tridiagonalized once with Householder reflections; the pivots for each shift then take linear time.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        reduced, self.couplings = matrix.copy(), [0.0]
        for step in range(1, len(matrix)):
            reflector = reduced[step:, step - 1].copy()
            submatrix = reduced[step:, step:]
            self.couplings.append(float(reflector @ reflector))
            if self.couplings[-1] > np.finfo(float).tiny:
                reflector[0] += math.copysign(
                    math.sqrt(self.couplings[-1]), reflector[0]
                )
                reflector /= np.linalg.norm(reflector)
                update = submatrix @ reflector
                update -= (reflector @ update) * reflector
                submatrix -= (
                    2
                    * np.stack([reflector, update], axis=1)
                    @ np.stack([update, reflector])
                )
        self.diagonal = reduced.diagonal().tolist()

    def above(self, shift: float) -> int:
        pivot, count = 1.0, 0
        for entry, coupling in zip(self.diagonal, self.couplings):
            pivot = (entry - shift - coupling / pivot) or -1e-150
            count += pivot > 0
        return count

    def clear_cut(self, low: float, high: float) -> float | None:
        """Return a split point near the geometric mean that is numerically distinct from all eigenvalues, or None."""
        splits = (
            low * (high / low) ** fraction
            for fraction in (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8)
        )
        return next(
            (
                x
                for x in splits
                if self.above(x - _CLEARANCE) == self.above(x + _CLEARANCE)
            ),
            None,
        )


def compute_leading_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, count: int, floor: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Eigenvalues below ``floor`` or ``NEGLIGIBLE`` are dropped, so fewer may be returned. Each vector's largest-magnitude
    entry is positive; for repeated eigenvalues, an arbitrary orthonormal basis of the eigenspace is returned.
    """
    trace = float(covariance.trace())
    scaled = covariance / (trace or 1.0)
    intervals = (
        partition_spectrum(Inertia(scaled), count, max(floor / trace, NEGLIGIBLE))
        if trace > floor
        else []
    )
    if not intervals:
        return np.zeros(0), np.zeros((len(covariance), 0))

    def solve_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield pa.record_batch(
                    {
                        "vector": list(
                            compute_interval_eigenvectors(scaled, intervals[index]).T
                        )
                    }
                )

    results = (
        spark.range(len(intervals), numPartitions=len(intervals))
        .mapInArrow(solve_intervals, "vector array<double>")
        .toArrow()
    )
    # A final Rayleigh-Ritz step makes eigenvectors from adjacent intervals orthogonal to machine precision.
    values, vectors = _rayleigh_ritz(scaled, np.array(results["vector"].to_pylist()).T)
    if len(values) != sum(interval.n_inside for interval in intervals):
        raise ArithmeticError(
            "The eigenvectors found do not span as many dimensions as the inertia counts."
        )
    values = values[::-1][:count]
    vectors = vectors[:, ::-1][:, :count]
    return values * trace, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    )


def partition_spectrum(inertia: Inertia, count: int, floor: float) -> list[Interval]:
    """Return disjoint intervals above ``floor`` containing the ``count`` largest eigenvalues of a unit-trace matrix."""
    intervals = []
    pending = [(inertia.clear_cut(floor / 2, floor * 2) or floor, 2.0)]
    while pending:
        low, high = pending.pop()
        n_higher = inertia.above(high)
        n_inside = inertia.above(low) - n_higher
        if n_higher >= count or not n_inside:
            continue
        # A cluster of nearly equal eigenvalues stays in one interval, regardless of its size.
        should_split = high > 2 * low or (
            n_inside > PER_INTERVAL and high - low > 1e-4 * high
        )
        if should_split and (split := inertia.clear_cut(low, high)):
            pending += [(low, split), (split, high)]
        else:
            radius = (high - low) / 2
            intervals.append(
                Interval(
                    low,
                    high,
                    n_inside,
                    inertia.above(low - radius) - inertia.above(high + radius),
                )
            )
    return intervals


def compute_interval_eigenvectors(matrix: np.ndarray, interval: Interval) -> np.ndarray:
    """Run FEAST iterations until all ``interval.n_inside`` eigenpairs converge, and return their eigenvectors."""
    size = len(matrix)
    centre = (interval.high + interval.low) / 2
    radius = (interval.high - interval.low) / 2
    node_offsets = radius * np.exp(
        1j * np.pi * (np.arange(N_QUADRATURE_NODES) + 0.5) / N_QUADRATURE_NODES
    )
    tolerance = (
        (16 + 2 * math.sqrt(size)) * np.finfo(float).eps * np.linalg.norm(matrix)
    )
    block = np.linalg.qr(
        np.random.default_rng(0).standard_normal((size, min(interval.n_near + 4, size)))
    ).Q
    for _ in range(MAX_PASSES):
        # The lower half circle gives the complex conjugates, so the real parts of the upper half suffice.
        terms = (
            offset * np.linalg.solve((centre + offset) * np.eye(size) - matrix, block)
            for offset in node_offsets
        )
        values, block = _rayleigh_ritz(matrix, sum(terms).real / N_QUADRATURE_NODES)
        residuals = np.linalg.norm(matrix @ block - block * values, axis=0)
        is_converged = (
            (interval.low < values)
            & (values < interval.high)
            & (residuals <= tolerance)
        )
        if np.count_nonzero(is_converged) == interval.n_inside:
            return block[:, is_converged]
    raise ArithmeticError(
        f"Only {np.count_nonzero(is_converged)} eigenpairs converged in {interval}."
    )


def _rayleigh_ritz(
    matrix: np.ndarray, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return Ritz pairs in the span of ``block`` in ascending order, dropping directions with tiny singular values."""
    left_vectors, singular_values, _ = np.linalg.svd(block, full_matrices=False)
    basis = left_vectors[:, singular_values > 1e-6 * singular_values[0]]
    values, coefficients = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ coefficients
