import numpy as np
import pandas as pd
import pytest

from starsift.operators.dense import least_squares
from starsift.operators.sparse import sparse_dot, sparse_matmul, to_coordinates
from starsift.operators.svd import truncated_svd
from starsift.plans import algebra
from starsift.workspace import create_small_df
from tests.support import assert_rows_equal, run_sql_to_pandas


def make_dense_df(spark, rows):
    indexed_rows = [("M", i, list(row)) for i, row in enumerate(rows)]
    return create_small_df(
        spark, indexed_rows, "label string, i long, cells array<double>"
    )


def make_coordinate_df(spark, rows):
    return to_coordinates(make_dense_df(spark, rows)).drop("label")


def test_sparse_matmul_keeps_computed_zeros_and_omits_structural_zeros(spark):
    a = make_coordinate_df(spark, [[1, 0, 2], [0, 3, 0]])
    b = make_coordinate_df(spark, [[4, None], [-0.0, 5], [-2, 6]])
    assert (a.count(), b.count()) == (3, 4)
    assert_rows_equal(sparse_matmul(a, b), [(0, 0, 0.0), (0, 1, 12.0), (1, 1, 15.0)])


def test_sparse_dot_handles_missing_indices_and_empty_vector(spark):
    entries = [
        *[("a", 0, 0, 1), ("a", 0, 2, 2), ("a", 1, 1, 5), ("a", 1, 2, 6)],
        *[("b", 0, 1, 3), ("b", 1, 1, 4), ("b", 7, 1, 1), ("b", 1, 2, 6)],
        ("c", 0, 0, 7),
    ]
    df = create_small_df(spark, entries, "key string, side int, idx long, v double")
    assert_rows_equal(sparse_dot(df, "key"), [("a", 12.0), ("b", 15.0), ("c", 0.0)])


def test_stored_singular_vectors_match_numpy(spark, any_warehouse, tmp_path):
    entries = run_sql_to_pandas(
        any_warehouse, "from matrix_entries where label = 'A' and isfinite(v)"
    )
    matrix = entries.pivot_table("v", "i", "j", aggfunc="sum", fill_value=0)
    sigmas = np.linalg.svdvals(matrix)

    values = algebra.matrix_singular_values(spark, any_warehouse, output=str(tmp_path))
    assert_rows_equal(
        values, zip(range(1, 6), sigmas, sigmas**2 / (sigmas**2).sum()), tolerance=1e-9
    )
    left, right = (
        pd.read_parquet(tmp_path / side)
        .pivot_table("v", axis.name, "rank")
        .reindex(axis, fill_value=0)
        .to_numpy()
        for side, axis in [("left", matrix.index), ("right", matrix.columns)]
    )
    np.testing.assert_allclose(
        [left.T @ left, right.T @ right], [np.eye(5)] * 2, atol=1e-8
    )
    np.testing.assert_allclose(matrix.to_numpy() @ right, left * sigmas[:5], atol=1e-8)
    np.testing.assert_allclose(
        matrix.to_numpy().T @ left, right * sigmas[:5], atol=1e-5 * sigmas[0]
    )


@pytest.mark.parametrize(
    "matrix",
    [
        np.diag([3.0] * 4 + [2.0] * 40 + [1.0] * 40),
        np.outer(np.arange(1.0, 50), np.arange(1.0, 70)),
        np.diag([1e4, 1, 0.5, 0.1, 1e-3, *np.linspace(1e-5, 1e-4, 60)]),
        np.diag([1e5, *np.linspace(1, 2, 100)]),
        np.array([[3.0, -4.0]]),
        np.random.default_rng(4).normal(size=(300, 300)),
    ],
    ids=["repeated", "rank_one", "graded", "dominated", "one_row", "crowded"],
)
def test_singular_values_of_edge_case_matrices_match_numpy(spark, matrix):
    sigmas = np.pad(np.linalg.svdvals(matrix), (0, 5))[:5]
    expected = enumerate(np.where(sigmas < 1e-6 * sigmas[0], 0, sigmas), start=1)
    assert_rows_equal(
        truncated_svd(make_coordinate_df(spark, matrix), 5).values.drop("energy"),
        expected,
    )


def test_least_squares_matches_numpy(spark, any_warehouse):
    query = """select a.cells as a, b.cells as b from dense_rows a join dense_rows b using (i)
        where a.label = 'A' and b.label = 'B'"""
    rows = run_sql_to_pandas(any_warehouse, query)

    def standardize(vectors):
        matrix = np.zeros((len(vectors), max(map(len, vectors))))
        for row, values in zip(matrix, vectors):
            row[: len(values)] = np.nan_to_num(
                np.ma.filled(values, 0), posinf=0, neginf=0
            )
        nonconstant = np.flatnonzero(np.ptp(matrix, axis=0))
        return nonconstant.tolist(), (
            matrix[:, nonconstant] - matrix[:, nonconstant].mean(axis=0)
        ) / matrix[:, nonconstant].std(axis=0)

    (a_cols, a), (b_cols, b) = standardize(rows.a), standardize(rows.b)
    betas, residuals, *_ = np.linalg.lstsq(a, b)
    expected = [
        (
            b_cols[j],
            a_cols[i],
            betas[i, j],
            1 - residuals[j] / len(a),
            len(a) - len(a_cols) - 1,
        )
        for i, j in np.ndindex(betas.shape)
    ]
    assert_rows_equal(algebra.least_squares_fit(spark, any_warehouse), expected)


def test_collinear_features_yield_null_coefficients(spark):
    features = make_dense_df(spark, [[x, 7, 2 * x + 1] for x in range(6)])
    targets = make_dense_df(spark, [[x * x] for x in range(6)])
    assert_rows_equal(
        least_squares(features, targets), [(0, 0, None, None, 3), (0, 2, None, None, 3)]
    )
