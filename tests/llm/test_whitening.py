"""Test whitening and its eigensolver against NumPy reference results."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from matchlake.llm.qdwh import eigen_decomposition, polar_factor
from matchlake.llm.queries import whitened_vectors
from matchlake.llm.whitening import (
    fit_whitening,
    identity_error,
    compute_moments,
    quantize_vectors,
    whiten,
)
from tests.support import make_df, rows, values

DOUBLE_EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "even": np.linspace(-3, 5, 65),
    "graded": np.logspace(-14, 0, 30),
    "ties": np.repeat([0.0, 1.0, 2.0], 7),
    "nearly tied": 1 + 1e-13 * np.arange(12),
    "one outlier": np.array([1e12, *[1.0] * 20]),
    "huge": np.array([1e300, -1e299]),
    "zero": np.zeros(4),
    "single": np.array([7.0]),
}


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(1).normal(size=(20, 20))
    u, _, vh = np.linalg.svd(matrix)
    assert polar_factor(matrix) == pytest.approx(u @ vh, abs=1e-12)


@pytest.mark.parametrize("name", SPECTRA)
def test_eigen_decomposition_reaches_double_precision_on_difficult_spectra(name):
    spectrum = SPECTRA[name]
    rotation = np.linalg.qr(
        np.random.default_rng(2).normal(size=(len(spectrum),) * 2)
    ).Q
    matrix = rotation * spectrum @ rotation.T
    tolerance = 1e-13 * np.abs(spectrum).max()
    eigenvalues, eigenvectors = eigen_decomposition(matrix)
    assert np.abs(eigenvalues - np.sort(spectrum)[::-1]).max() <= tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(spectrum))).max() <= 1e-13


def test_eigen_decomposition_handles_initial_shift_equal_to_an_eigenvalue():
    eigenvalues, _ = eigen_decomposition(np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]]))
    assert eigenvalues == pytest.approx([2 + 2**0.5, 2, 2 - 2**0.5], abs=1e-14)


def test_tree_aggregated_moments_are_numerically_stable_with_large_mean(spark):
    matrix = 1e9 + np.random.default_rng(3).normal(size=(200, 3))
    moments = compute_moments(
        make_df(
            spark, DOUBLE_EMBEDDINGS_SCHEMA, list(enumerate(matrix.tolist()))
        ).repartition(7),
        "embedding",
        1,
    )
    assert moments.rows == 200
    assert moments.covariance == pytest.approx(
        np.cov((matrix - 1e9).T, bias=True), abs=1e-6
    )


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_whitened_vectors_match_numpy_reference(spark, corpora, folder):
    table = (
        pq.read_table(f"{corpora[folder]}/embeddings.parquet")
        .sort_by("vec_id")
        .to_pylist()
    )
    valid = {
        row["vec_id"]: row["embedding"]
        for row in table
        if np.isfinite(np.array(row["embedding"], float)).all()
    }
    dim, n = max(map(len, valid.values())), len(valid)
    quantized = np.floor(
        64
        * np.array([[*vector, *[0] * (dim - len(vector))] for vector in valid.values()])
    ).astype(int)
    variances, axes = np.linalg.eigh(np.cov(quantized.T, bias=True))
    expected = ((quantized - quantized.mean(axis=0)) @ axes / np.sqrt(variances))[
        :, ::-1
    ][:, :32]

    result = (
        whitened_vectors(spark, corpora[folder])
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(expected.shape)
        for name in result.column_names
    }
    assert actual["vec_id"][:, 0].tolist() == list(valid)
    assert (actual["component"] == 1 + np.arange(expected.shape[1])).all() and (
        actual["n"] == n
    ).all()
    assert (
        actual["deviation"].T
        == ((n * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (
        np.abs(
            actual["whitened"] * np.sign((actual["whitened"] * expected).sum(axis=0))
            - expected
        ).max()
        < 1e-7
    )
    assert actual["explained"][0] == pytest.approx(
        (variances / variances.sum())[::-1][:32], rel=1e-9
    )
    assert actual["identity_error"].min() == actual["identity_error"].max() < 1e-9


def test_whitening_drops_zero_variance_components(spark):
    collinear_df = make_df(
        spark,
        DOUBLE_EMBEDDINGS_SCHEMA,
        [(n, [0.1 * n, 0.2 * n, 0.7]) for n in range(9)],
    )
    whitened = whiten(collinear_df, fit_whitening(collinear_df))
    assert np.ravel(
        values(whitened.orderBy("vec_id").limit(1), "whitened")
    ) == pytest.approx([-4 / np.std(range(9))])
    assert identity_error(whitened) < 1e-12

    constant_df = make_df(
        spark, DOUBLE_EMBEDDINGS_SCHEMA, [(n, [0.1, 0.7]) for n in range(7)]
    )
    assert rows(
        whiten(constant_df, fit_whitening(constant_df)), "vec_id", "whitened"
    ) == [(n, []) for n in range(7)]


def test_deviation_is_null_on_long_overflow(spark):
    quantized_df, deviation = quantize_vectors(
        make_df(
            spark, DOUBLE_EMBEDDINGS_SCHEMA, [(1, [1e30]), (2, [1e30]), (3, [0.0])]
        ),
        64,
        10**6,
    )
    assert (
        values(quantized_df.select(deviation.alias("deviation")), "deviation")
        == [None] * 3
    )
