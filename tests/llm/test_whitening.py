from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skilltide.llm import feast, queries, whitening
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
SPECTRA = {
    "flat": np.linspace(1.1, 1, 64),
    "steep": 10.0 ** -np.arange(0, 20, 0.9),
    "equal": np.ones(30),
    "clustered": np.r_[5, 5, 5, 2 + 1e-12 * np.arange(12), np.linspace(1, 0.1, 20)],
    "singular": np.r_[3, 2, 1, np.zeros(40)],
    "single": np.array([7.0]),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray, seed: int = 0) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    ).Q
    return basis * eigenvalues @ basis.T


@pytest.mark.parametrize("name", SPECTRA)
def test_finds_all_leading_eigenpairs(spark, name):
    spectrum = np.sort(SPECTRA[name])[::-1]
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    eigenvalues, eigenvectors = feast.compute_leading_eigenpairs(spark, matrix, 8)
    np.testing.assert_allclose(eigenvalues, spectrum[spectrum > 0][:8], rtol=1e-9)
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-13 * eigenvalues[0]
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-13
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0.0, 1.0, 0.5]) | st.floats(1e-9, 1), max_size=20),
    st.booleans(),
)
def test_interval_eigenpairs_match_inertia_counts(spectrum, is_diagonal):
    spectrum = np.array([1.0, *spectrum]) / (1 + sum(spectrum))
    matrix = np.diag(spectrum) if is_diagonal else make_matrix_with_spectrum(spectrum)
    intervals = feast.partition_spectrum(feast.Inertia(matrix), 8, feast.NEGLIGIBLE)
    assert sum(interval.n_inside for interval in intervals) >= min(
        8, np.count_nonzero(spectrum)
    )
    for interval in intervals:
        eigenvectors = feast.compute_interval_eigenvectors(matrix, interval)
        expected = np.sort(
            spectrum[(interval.low < spectrum) & (spectrum < interval.high)]
        )
        np.testing.assert_allclose(
            (eigenvectors.T @ matrix @ eigenvectors).diagonal(), expected, atol=1e-14
        )


def test_raises_when_interval_has_fewer_eigenpairs_than_expected():
    with pytest.raises(ArithmeticError, match="Only 1 eigenpairs"):
        feast.compute_interval_eigenvectors(
            np.diag([0.7, 0.2, 0.1]), feast.Interval(0.5, 1.0, n_inside=2, n_near=2)
        )


def assert_matches_dense_decomposition(
    spark, data_dir: str, valid_rows: list[tuple], n_components: int
) -> None:
    """Assert that the query output matches a dense eigendecomposition of the covariance of ``valid_rows``."""
    valid_rows = sorted(valid_rows, key=lambda row: row[0])
    quantized = [
        [math.floor(1024 * entry) + 100_000 for entry in vector]
        for _, vector in valid_rows
    ]
    n = len(quantized)
    sums = [sum(column) for column in zip(*quantized)]
    centred = np.array(quantized) - np.array(sums) / n
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(centred.T @ centred / n)
    )
    expected = (
        centred @ eigenvectors[:, :n_components] / np.sqrt(eigenvalues[:n_components])
    )

    rows = (
        queries.whitened_embeddings(spark, data_dir)
        .orderBy("component", "vec_id")
        .collect()
    )
    deviations = [
        sum((n * entry - total) ** 2 for entry, total in zip(vector, sums))
        for vector in quantized
    ]
    expected_int_fields = [
        (row[0], i + 1, n, deviation)
        for i in range(n_components)
        for row, deviation in zip(valid_rows, deviations)
    ]
    assert [row[:4] for row in rows] == expected_int_fields
    actual, variance_ratios, errors = (
        np.reshape(column, (n_components, n)).T
        for column in zip(*(row[4:] for row in rows))
    )
    np.testing.assert_allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), atol=1e-9
    )
    np.testing.assert_allclose(
        variance_ratios,
        np.tile(eigenvalues[:n_components] / eigenvalues.sum(), (n, 1)),
        rtol=1e-10,
    )
    assert errors.min() == errors.max() < 1e-10


def test_query_matches_dense_decomposition(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert_matches_dense_decomposition(spark, sample_dir, rows, 8)


def test_ignores_invalid_vectors_and_drops_zero_variance_components(spark, tmp_path):
    points = np.random.default_rng(0).integers(-500, 500, (40, 3)) / 1024
    valid_rows = [
        (vec_id, [*point, 0.25]) for vec_id, point in enumerate(points.tolist())
    ]
    valid_rows += [valid_rows[0], (40, [0.0, 0.0, 0.0, 0.25])]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 5_000,
        *([0.0, 0.0, 0.0, value] for value in (None, math.nan, -math.inf, 3e38)),
    ]
    embeddings_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 100)], EMBEDDING_SCHEMA
    )
    extra_cols = {
        name: F.lit("extra")
        for name in (
            *CONFLICTING_COLUMN_NAMES,
            "x",
            "white",
            "vector",
            "deviation",
            "pos",
            "col",
        )
    }
    embeddings_df.withColumns(extra_cols).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_matches_dense_decomposition(spark, str(tmp_path), valid_rows, 3)


@pytest.mark.parametrize("rows", [[], [(None, [0.1, 0.7])] * 3 + [(1, None)]])
def test_empty_or_zero_variance_input_returns_no_rows(spark, tmp_path, rows):
    spark.createDataFrame(rows, EMBEDDING_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_whitening_is_numerically_stable_with_large_offset_and_applies_to_unseen_vectors(
    spark,
):
    points = (
        np.random.default_rng(1).standard_normal((500, 6)) * [9, 5, 3, 1, 0.1, 0.01]
        + 1e8
    )
    train_df = spark.createDataFrame(
        [(point,) for point in points.tolist()], "embedding array<double>"
    )
    model = whitening.fit_whitening(train_df, 6)
    np.testing.assert_allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1],
        rtol=1e-6,
    )
    assert (
        whitening.identity_error(
            train_df.select(whitening.whiten("embedding", model).alias("white")),
            "white",
        )
        < 1e-6
    )

    unseen_df = spark.createDataFrame(
        [(points.mean(axis=0).tolist(),), (None,), ([1.0],)], train_df.schema
    )
    whitened_mean, *invalid_results = (
        row[0]
        for row in unseen_df.select(whitening.whiten("embedding", model)).collect()
    )
    assert whitened_mean == pytest.approx([0] * 6, abs=1e-3) and invalid_results == [
        None,
        None,
    ]
