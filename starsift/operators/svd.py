"""Truncated SVD of a sparse matrix that may be large in both dimensions.

The right singular vectors are eigenvectors of the Gram matrix G = A'A, computed with the locally optimal
block conjugate gradient method (Knyazev, 2001). The search subspace has a tall-and-skinny basis S, stored
as one row per matrix column j with that row of S (`s`) and of GS (`gs`). Only their small inner product
matrix is collected, whereas MLlib's `computeSVD` would hold the right singular vectors on the driver.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.arrays import to_lists, to_matrix
from starsift.operators.dense import cross_products, to_square
from starsift.operators.joins import repeated_lookup
from starsift.operators.sparse import sum_duplicate_cells
from starsift.workspace import (
    materialize_as_table,
    materialize_with_metrics,
    create_small_df,
)

# Singular values below this fraction of the largest are treated as 0.
NEGLIGIBLE_THRESHOLD = 1e-6

# Extra vectors beyond the requested k speed up convergence when singular values are clustered.
_OVERSAMPLING_VECTORS = 15

# A unit vector is linearly dependent on a basis if its orthogonal component has a squared norm below this.
_DEPENDENCE_TOLERANCE = 1e-8

# Residuals below this fraction of the largest eigenvalue are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-14


class Svd(NamedTuple):
    """SVD result: `values` (rank, sigma, energy), `left` (rank, i, v) and `right` (rank, j, v)."""

    values: DataFrame
    left: DataFrame
    right: DataFrame


def truncated_svd(
    entries: DataFrame, k: int, tolerance: float = 1e-5, max_iterations: int = 500
) -> Svd:
    """Compute the `k` largest singular values, and unit singular vectors for the non-zero ones.

    `energy` is the squared singular value as a fraction of the squared Frobenius norm. `tolerance` bounds
    the relative residual of each vector; the error in the singular values is roughly its square.
    """
    cells, input_metrics = materialize_with_metrics(
        sum_duplicate_cells(entries).where("v != 0"), squares=F.expr("sum(v * v)")
    )
    with repeated_lookup(cells, "j") as join_on_column, repeated_lookup(
        cells, "i"
    ) as join_on_row:

        def multiply_by_gram(vectors: DataFrame, n_vectors: int) -> DataFrame:
            return _multiply(
                join_on_row,
                _multiply(join_on_column, vectors, "i", n_vectors),
                "j",
                n_vectors,
            )

        right, rank = _leading_eigenvectors(
            multiply_by_gram, cells.select("j").distinct(), k, tolerance, max_iterations
        )
        norm_exprs = {
            f"sigma_{column}": F.expr(f"sqrt(sum(pow(get(cells, {column}), 2)))")
            for column in range(k)
        }
        scaled_left, norms = materialize_with_metrics(
            _multiply(join_on_column, right, "i", rank), **norm_exprs
        )

    sigmas = [norms[name] or 0.0 for name in norm_exprs]
    left = _vectors_to_coordinates(scaled_left).withColumn(
        "v", F.col("v") / F.element_at(F.lit(sigmas), F.col("rank"))
    )
    values = create_small_df(
        entries.sparkSession, enumerate(sigmas, start=1), "rank int, sigma double"
    )
    energy = F.try_divide(F.pow("sigma", 2), F.lit(input_metrics["squares"] or 0.0))
    return Svd(
        values.withColumn("energy", energy), left, _vectors_to_coordinates(right)
    )


def _leading_eigenvectors(
    multiply_by_gram: Callable[[DataFrame, int], DataFrame],
    column_indices: DataFrame,
    k: int,
    tolerance: float,
    max_iterations: int,
) -> tuple[DataFrame, int]:
    """Return up to `k` leading eigenvectors with non-negligible eigenvalues, and their count.

    Each iteration expands the basis with new search directions (`fresh`), the only vectors that need multiplying
    by G, then restarts from the leading Ritz vectors. Their residuals give the next search directions.
    """
    block_size = k + _OVERSAMPLING_VECTORS
    initial_vectors = (
        f"transform(sequence(1, {block_size}), c -> xxhash64(j, c) / pow(2, 63))"
    )
    state = column_indices.selectExpr(
        "j", "array() as s", "array() as gs", f"{initial_vectors} as fresh"
    )
    n_ritz = 0
    n_retained = 0
    n_directions = block_size
    for _ in range(max_iterations):
        gram_products = multiply_by_gram(
            state.selectExpr("j", "fresh as cells"), n_directions
        ).hint("merge")
        expanded = state.join(gram_products, "j").selectExpr(
            "j", "concat(s, fresh) as s", "concat(gs, cells) as gs"
        )
        basis = materialize_as_table(expanded)
        basis_size = n_retained + n_directions

        inner_products = _inner_products(basis, ["s", "gs"], 2 * basis_size)
        ritz_values, coefficients = _rayleigh_ritz(
            inner_products[:basis_size, :basis_size],
            inner_products[:basis_size, basis_size:],
            block_size,
            n_ritz,
        )
        n_ritz = len(ritz_values)
        n_retained = coefficients.shape[1]

        # Form the residuals explicitly before taking their norms, to avoid catastrophic cancellation.
        restarted = _restart_basis(basis, ritz_values, coefficients)
        inner_products = _inner_products(restarted, ["s", "fresh"], n_retained + n_ritz)
        retained, residuals = np.hsplit(np.eye(len(inner_products)), [n_retained])
        directions = _orthonormalize(residuals, inner_products, against=retained)
        n_directions = directions.shape[1]
        max_ritz_value = ritz_values.max(initial=0)
        converged = (
            np.sqrt(inner_products.diagonal()[n_retained:])
            <= tolerance * ritz_values + _ROUNDING_TOLERANCE * max_ritz_value
        )
        if converged[:k].all() or not n_directions:
            rank = np.count_nonzero(
                ritz_values[:k] >= NEGLIGIBLE_THRESHOLD**2 * max_ritz_value
            )
            return restarted.selectExpr("j", f"slice(s, 1, {rank}) as cells"), rank
        state = _restart_basis(basis, ritz_values, coefficients, directions)
    raise ArithmeticError(
        f"the singular vectors did not converge in {max_iterations} iterations"
    )


def _rayleigh_ritz(
    basis_gram: np.ndarray, projected: np.ndarray, block_size: int, n_previous: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `block_size` largest Ritz values of a basis that starts with `n_previous` prior Ritz vectors.

    Also returns the basis coefficients of the vectors to retain: the Ritz vectors, then their update directions.
    """
    orthonormal_basis = _orthonormalize(np.eye(len(basis_gram)), basis_gram)
    eigenvalues, eigenvectors = np.linalg.eigh(
        orthonormal_basis.T @ projected @ orthonormal_basis
    )
    ritz_vectors = orthonormal_basis @ eigenvectors[:, ::-1][:, :block_size]
    updates = ritz_vectors.copy()
    updates[:n_previous] = 0
    return eigenvalues[::-1][:block_size], np.hstack(
        [ritz_vectors, _orthonormalize(updates, basis_gram, against=ritz_vectors)]
    )


def _orthonormalize(
    vectors: np.ndarray, basis_gram: np.ndarray, against: np.ndarray | None = None
) -> np.ndarray:
    """Orthonormalize `vectors`, projecting out the orthonormal set `against` and dropping dependent directions.

    All vectors are given as coefficients in a basis whose Gram matrix is `basis_gram`.
    """
    norms = np.sqrt(np.abs((vectors.T @ basis_gram @ vectors).diagonal()))
    vectors = vectors[:, norms > 0] / norms[norms > 0]
    if against is not None:
        vectors = vectors - against @ (against.T @ basis_gram @ vectors)
    eigenvalues, eigenvectors = np.linalg.eigh(vectors.T @ basis_gram @ vectors)
    independent = eigenvalues > _DEPENDENCE_TOLERANCE
    return vectors @ eigenvectors[:, independent] / np.sqrt(eigenvalues[independent])


def _restart_basis(
    basis: DataFrame,
    ritz_values: np.ndarray,
    coefficients: np.ndarray,
    directions: np.ndarray | None = None,
) -> DataFrame:
    """Reduce the basis to the linear combinations in `coefficients`. `fresh` holds the residuals, or `directions` if given."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s, gs = (
                to_matrix(batch[name], len(coefficients)) @ coefficients
                for name in ("s", "gs")
            )
            residuals = (
                gs[:, : len(ritz_values)] - s[:, : len(ritz_values)] * ritz_values
            )
            search_vectors = (
                residuals
                if directions is None
                else np.hstack([s, residuals]) @ directions
            )
            yield pa.record_batch(
                {
                    "j": batch["j"],
                    "s": to_lists(s),
                    "gs": to_lists(gs),
                    "fresh": to_lists(search_vectors),
                }
            )

    return basis.mapInArrow(
        transform_batches, basis.withColumn("fresh", F.col("s")).schema
    )


def _inner_products(
    vectors: DataFrame, array_cols: list[str], n_vectors: int
) -> np.ndarray:
    return to_square(
        cross_products(vectors.select(F.concat(*array_cols).alias("cells")), n_vectors),
        n_vectors,
    )


def _multiply(
    join_cells: Callable[[DataFrame], DataFrame],
    vectors: DataFrame,
    output_index: str,
    n_vectors: int,
) -> DataFrame:
    """Multiply the matrix, or its transpose, by `n_vectors` vectors. The result is keyed by `output_index`."""
    sum_exprs = ", ".join(f"sum(v * cells[{column}])" for column in range(n_vectors))
    return (
        join_cells(vectors)
        .groupBy(output_index)
        .agg(F.expr(f"cast(array({sum_exprs}) as array<double>) as cells"))
    )


def _vectors_to_coordinates(vectors: DataFrame) -> DataFrame:
    index_col = vectors.columns[0]
    return vectors.select(index_col, F.posexplode("cells")).selectExpr(
        "pos + 1 as rank", index_col, "col as v"
    )
