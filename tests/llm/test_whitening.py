import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tastemill.llm import queries
from tastemill.llm.eigensolver import (
    leading_eigenpairs,
    minres,
    residual_precision_limit,
)
from tastemill.llm.whitening import WhiteningModel, identity_error
from tests.llm import corpora

SPECTRA = {
    "decaying": 0.8 ** np.arange(300),
    "flat": np.linspace(2, 1, 600),
    "repeated": np.array([9.0] * 5 + [4.0] * 30 + [1.0] * 365),
    "clustered": np.append(5 + 1e-9 * np.arange(12), np.linspace(0, 4, 300)),
    "wide": np.append([1e8, 1e4], np.linspace(1, 50, 250)),
    "low rank": np.array([3.0, 2.0] + [0.0] * 98),
    "zero": np.zeros(40),
    "tiny": np.array([2.0, 1.0, 0.5]),
}


def make_symmetric_matrix(spectrum):
    basis, _ = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    )
    return (basis * spectrum) @ basis.T


def make_vector_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"v": pa.array(vectors, pa.list_(pa.float64()))})
    )


def run_query(spark, data_dir, vectors):
    columns = [
        pa.array(range(len(vectors)), pa.int64()),
        pa.array(vectors, pa.list_(pa.float32())),
    ]
    pq.write_table(
        pa.table(columns, ["vec_id", "embedding"]), data_dir / "embeddings.parquet"
    )
    return queries.whitened_embeddings(spark, str(data_dir))


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    spectrum = np.sort(SPECTRA[name])[::-1]
    matrix = make_symmetric_matrix(spectrum)
    values, vectors = leading_eigenpairs(matrix.__matmul__, len(matrix), 8)
    tolerance = 2 * residual_precision_limit(len(matrix)) * spectrum[0]
    np.testing.assert_allclose(values, spectrum[:8], rtol=0, atol=tolerance)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert (
        np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() <= tolerance
    )


def test_minres_minimizes_residual_over_krylov_subspace():
    matrix = make_symmetric_matrix(np.linspace(-3, 5, 30))
    right_hand_sides = np.random.default_rng(2).standard_normal((30, 3)) * [1, 100, 0]
    solutions = minres(matrix.__matmul__, right_hand_sides, 5, 0)
    for rhs, solution in zip(right_hand_sides.T, solutions.T):
        krylov = np.column_stack(
            [np.linalg.matrix_power(matrix, n) @ rhs for n in range(5)]
        )
        expected = krylov @ np.linalg.lstsq(matrix @ krylov, rhs)[0]
        np.testing.assert_allclose(solution, expected, atol=1e-9)


def test_handles_large_mean_offset_and_invalid_vectors(spark):
    rng = np.random.default_rng(3)
    valid_vectors = (
        rng.standard_normal((300, 20)) * np.linspace(1, 4, 20) + 1e7
    ).tolist()
    valid_vectors += [valid_vectors[0]] * 150
    invalid_vectors = [
        None,
        [],
        [1.0] * 19,
        *([bad] + [1.0] * 19 for bad in (None, math.nan, -math.inf)),
    ]
    df = corpora.with_conflicting_columns(
        make_vector_df(spark, valid_vectors + invalid_vectors).repartition(3),
        "vector",
        "block",
    )
    model = WhiteningModel.fit(df, "v", 5)

    variances, eigenvectors = np.linalg.eigh(
        np.cov(np.transpose(valid_vectors), bias=True)
    )
    assert model.n_vectors == len(valid_vectors)
    np.testing.assert_allclose(
        model.explained, variances[:-6:-1] / variances.sum(), rtol=1e-12
    )
    np.testing.assert_allclose(
        np.abs(model.components.T @ eigenvectors[:, :-6:-1]), np.eye(5), atol=1e-11
    )
    whitened_df = df.withColumn("w", model.whiten("v"))
    assert whitened_df.filter("w IS NULL").count() == len(invalid_vectors)
    assert identity_error(whitened_df, "w", 5) < 1e-12


def test_query_matches_dense_eigendecomposition(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(1024 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 100_000
    )
    variances, eigenvectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (
        (x - x.mean(axis=0)) @ eigenvectors[:, :-9:-1] / np.sqrt(variances[:-9:-1])
    )

    result = (
        queries.whitened_embeddings(spark, medium_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: np.reshape(result[name], (len(x), 8)) for name in result.column_names
    }
    assert (actual["n"] == len(x)).all() and (
        actual["component"] == np.arange(1, 9)
    ).all()
    assert (
        actual["deviation"].T == np.square(len(x) * x - x.sum(axis=0)).sum(axis=1)
    ).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(actual["whitened"] * signs, expected, atol=1e-10)
    np.testing.assert_allclose(
        actual["explained"][0], variances[:-9:-1] / variances.sum(), rtol=1e-12
    )
    assert (
        np.ptp(actual["identity_error"]) == 0 and actual["identity_error"].max() < 1e-12
    )


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.5, 0.1]], [[0.3, 0.7]] * 3])
def test_tables_without_variance_have_no_components(spark, tmp_path, vectors):
    assert run_query(spark, tmp_path, vectors).isEmpty()


def test_collinear_vectors_have_one_component_and_large_deviation_stays_exact(
    spark, tmp_path
):
    vectors = [[0.0, 1.0], [2.0**30, 1.0], [math.nan, 0.0], [None, 0.0], [3e38, 0.0]]
    rows = run_query(spark, tmp_path, vectors).orderBy("vec_id").collect()
    assert [(row.vec_id, row.component, row.n) for row in rows] == [
        (0, 1, 2),
        (1, 1, 2),
    ]
    assert [row.whitened for row in rows] == pytest.approx([-1, 1])
    assert {(row.deviation, row.wide_deviation) for row in rows} == {(None, 2**80)}


def test_whitening_handles_repeated_eigenvalues(spark, tmp_path):
    corners = [[1.0, 1.0], [1.0, -1.0], [-1.0, 1.0], [-1.0, -1.0]]
    rows = run_query(spark, tmp_path, corners).collect()
    assert [row.explained for row in rows] == pytest.approx([0.5] * 8)
    assert rows[0].identity_error < 1e-12
