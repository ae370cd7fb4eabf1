"""Test whitening and the contour eigensolver against a dense eigendecomposition."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_junk_columns
from tests.support.spark import create_df, collect_as_dict, collect_rows
from tidegate.llm import queries
from tidegate.llm.contour import Inertia, Interval, solve_interval, leading_eigenpairs
from tidegate.llm.whitening import (
    MAX_DIMENSIONS,
    fit_whitening,
    whiten,
    whitening_report,
)

NAN, INFINITY = float("nan"), float("inf")
SPECTRA = {
    "flat": np.linspace(1, 1.001, 40),
    "steep": 0.5 ** np.arange(24),
    "tied": [5] * 12 + [3, 3 + 1e-12, 1] + [0.5] * 9,
    "singular": [7, 2] + [0] * 20,
    "single": [3],
}


def make_matrix_with_spectrum(eigenvalues):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues),) * 2)
    )
    return rotation * eigenvalues @ rotation.T


def create_embeddings_df(spark, vectors, *conflicting_columns):
    rows = [
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(vectors)
    ]
    return with_junk_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>"),
        *conflicting_columns,
    )


def assert_matches_reference_report(report_df, rows):
    dim = max(len(vector) for _, vector in rows)
    quantized = np.floor(
        256 * np.array([[*v, *[0] * (dim - len(v))] for _, v in rows])
    ).astype(int)
    distinct = np.unique(quantized, axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    deviations = ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    report_rows = report_df.collect()
    components = range(1, min(dim, 4) + 1)
    assert Counter(row[:4] for row in report_rows) == Counter(
        (vec_id, k, len(distinct), deviation)
        for (vec_id, _), deviation in zip(rows, deviations)
        for k in components
    )
    for k in components:
        rows_by_id = {row.vec_id: row for row in report_rows if row.component == k}
        actual = np.array([rows_by_id[vec_id].whitened for vec_id, _ in rows])
        expected = (
            (quantized - distinct.mean(axis=0))
            @ eigenvectors[:, -k]
            / variances[-k] ** 0.5
        )
        assert actual == pytest.approx(expected * np.sign(actual @ expected), abs=1e-10)
        (explained,) = {row.explained for row in rows_by_id.values()}
        assert explained == pytest.approx(variances[-k] / variances.sum(), rel=1e-12)
    (error,) = {row.identity_error for row in report_rows}
    assert error < 1e-10


@pytest.mark.parametrize("name", SPECTRA)
def test_contour_solver_finds_all_nonzero_eigenpairs(spark, name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    values, vectors = leading_eigenpairs(spark, matrix, len(matrix))
    assert values == pytest.approx(
        sorted(filter(None, SPECTRA[name]), reverse=True), abs=1e-13
    )
    assert vectors @ matrix == pytest.approx(values[:, None] * vectors, abs=1e-12)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-7)


def test_inertia_counts_eigenvalues_above_shift():
    shifts = [-9, -0.5, 0.5, 1.5, 2.5, 9]
    assert Inertia(make_matrix_with_spectrum([-1, 0, 1, 1, 2, 3])).above(
        shifts
    ).tolist() == [6, 5, 4, 2, 1, 0]
    assert Inertia(np.diag([1.0, 2, 2, 3])).above([1, 2, 3]).tolist() == [3, 1, 0]


def test_eigenvalue_count_detects_undersized_search_subspace():
    spectrum = np.linspace(0.01, 0.99, 50)
    matrix = make_matrix_with_spectrum(spectrum)
    values, _ = solve_interval(matrix, Interval(0.4, 0.6, count=10, nearby=1))
    assert values == pytest.approx(spectrum[20:30])
    with pytest.raises(ArithmeticError, match="Found 10 eigenvalues"):
        solve_interval(matrix, Interval(0.4, 0.6, count=11, nearby=20))


def test_whitened_vectors_have_identity_covariance_despite_large_mean(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12)) + 1e8
    df = create_embeddings_df(spark, vectors.tolist()).repartition(5)
    model = fit_whitening(df)
    whitened = np.array([row.whitened for row in whiten(df, model).collect()])
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(12), abs=1e-6)
    assert model.explained.sum() == pytest.approx(1)


def test_whiten_returns_null_for_invalid_vectors_and_preserves_other_columns(spark):
    vectors = [None, [1.0], [NAN, 1, 2], [None], [3.0], [-INFINITY]]
    df = create_embeddings_df(spark, vectors, "whitened", "vector")
    result_df = whiten(df, fit_whitening(df))
    assert result_df.columns == ["vec_id", "whitened", "vector"]
    expected = dict.fromkeys(range(6)) | {1: [pytest.approx(-1)], 4: [pytest.approx(1)]}
    assert collect_as_dict(result_df, "vec_id", "whitened") == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_report_matches_reference_on_edge_cases(spark):
    rows = list(enumerate(np.random.default_rng(3).standard_normal((40, 6)).tolist()))
    rows += [rows[0]] * 30 + [
        (None, rows[1][1]),
        (50, []),
        (51, [-0.0] * 6),
        (52, [-0.001, 0.3]),
    ]
    invalid_rows = [
        (60, None),
        (61, [NAN] * 6),
        (62, [1.0, None]),
        (63, [INFINITY] * 9),
    ]
    df = create_embeddings_df(
        spark, rows + invalid_rows, "cells", "n", "deviation", "whitened"
    )
    assert_matches_reference_report(whitening_report(df), rows)


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]] * 3])
def test_report_is_empty_without_variance(spark, vectors):
    report_df = whitening_report(create_embeddings_df(spark, vectors))
    assert report_df.isEmpty()
    assert (
        " ".join(dict(report_df.dtypes).values())
        == "bigint int bigint bigint double double double"
    )


def test_deviation_is_null_on_int64_overflow(spark):
    report_df = whitening_report(create_embeddings_df(spark, [[1e9], [-1e9]]))
    assert collect_rows(report_df, "component", "deviation") == {(1, None): 2}


def test_fit_rejects_too_many_dimensions(spark):
    with pytest.raises(ValueError, match="at most 4096"):
        fit_whitening(create_embeddings_df(spark, [[0.0] * (MAX_DIMENSIONS + 1)]))


def test_report_matches_reference_on_sample_embeddings(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    rows = list(zip(table["vec_id"], table["embedding"]))
    assert_matches_reference_report(
        queries.whitened_embeddings(spark, sample_dir), rows
    )
