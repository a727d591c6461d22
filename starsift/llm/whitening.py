"""PCA whitening of embeddings using Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006).

The covariance matrix V is never formed explicitly. One pass over the materialized vectors X computes
V Q = Xc' (Xc Q) / n for a tall-and-skinny block Q, where Xc is X centred before any multiplication. Each pass
therefore shuffles and collects only dimensions x columns values, regardless of the number of vectors.

Each iteration applies the Chebyshev recurrence to the block, one pass per degree. The polynomial is bounded by 1
on the unwanted eigenvalues and grows fastest above them. QR re-orthonormalizes the block, and Rayleigh-Ritz
extracts the eigenvector estimates. Convergence is checked with the residuals |V q - e q|, which bound the
error of each eigenvalue e.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import is_finite
from starsift.llm.arrays import Ragged
from starsift.llm.batches import map_chunks, sum_partition_vectors
from starsift.llm.rows import pack, unpack
from starsift.workspace import materialize, get_materialized_size

# Components below this fraction of the largest eigenvalue are rounding noise and cannot be whitened.
NEGLIGIBLE = 1e-10
MAX_DEGREE = 8
TASK_BYTES = 32 << 20

# If the filter amplified the first component by more than this, the last ones would be lost to rounding error.
_MAX_GAIN = 1e11


class WhiteningModel(NamedTuple):
    """The leading principal components of `n` vectors, with convergence diagnostics."""

    n: int
    total: np.ndarray  # sum of the vectors; exact for integers up to 2^53
    components: (
        np.ndarray
    )  # [dimension, component]: unit eigenvectors, each with its largest entry positive
    eigenvalues: np.ndarray  # in descending order
    trace: float
    residual: float  # maximum |V q - e q|, relative to the largest eigenvalue
    identity_error: float  # maximum absolute difference between the whitened covariance and the identity

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / self.trace


class Eigenpairs(NamedTuple):
    values: np.ndarray
    vectors: np.ndarray
    images: np.ndarray  # matrix @ vectors
    residual: float


def is_valid_vector(vector_col: Column | str) -> Column:
    """Check that a vector is non-empty and contains only finite, non-null values."""
    return (F.forall(vector_col, is_finite) & (F.size(vector_col) > 0)).eqNullSafe(True)


def fit_whitening(
    df: DataFrame,
    components: int = 32,
    tolerance: float = 1e-13,
    seed: int = 0,
    vector_col: str = "embedding",
) -> WhiteningModel:
    """Fit the leading `components` eigenvectors of the population covariance (divisor n) of all valid vectors.

    Vectors are excluded if they fail `is_valid_vector` or do not have the most common length (the larger length
    on ties). Rows are not deduplicated, and other columns are ignored. Zero-variance components are dropped, so
    small or rank-deficient inputs yield fewer components, and empty input yields none. For repeated
    eigenvalues, `seed` determines the basis of the eigenspace.
    """
    if components < 1 or tolerance <= 0:
        raise ValueError("components and tolerance must be positive")
    vectors = df.select(F.col(vector_col).cast("array<double>").alias("vector"))
    blocks = materialize(
        map_chunks(vectors, _pack_vectors, "width long, n long, cells binary")
    )
    width_counts = blocks.groupBy("width").agg(F.sum("n").alias("n"))
    n, width = width_counts.agg(F.max(F.struct("n", "width"))).first()[0] or (0, 0)
    if not n:
        return WhiteningModel(
            0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0, 0.0
        )

    n_partitions = math.ceil(get_materialized_size(blocks).bytes / TASK_BYTES)
    packed_matrices = (
        blocks.where(F.col("width") == width).select("cells").coalesce(n_partitions)
    )

    def sum_over_blocks(
        map_fn: Callable[[np.ndarray], np.ndarray], size: int
    ) -> np.ndarray:
        def sum_partition(chunks: Iterator[pa.RecordBatch]) -> np.ndarray:
            matrices = (
                np.frombuffer(blob.as_buffer()).reshape(-1, width)
                for chunk in chunks
                for blob in chunk["cells"]
            )
            return sum((map_fn(matrix).ravel() for matrix in matrices), np.zeros(size))

        return sum_partition_vectors(packed_matrices, sum_partition, size, n_partitions)

    total = sum_over_blocks(lambda matrix: matrix.sum(axis=0), width)
    # Correct for rounding error in the mean so that identical vectors have exactly zero variance.
    mean = total / n
    mean_correction = (
        sum_over_blocks(lambda matrix: (matrix - mean).sum(axis=0), width) / n
    )
    trace = (
        sum_over_blocks(
            lambda matrix: np.square(matrix - mean - mean_correction).sum(), 1
        )[0]
        / n
    )

    def multiply_covariance(block: np.ndarray) -> np.ndarray:
        def compute_partial_product(matrix: np.ndarray) -> np.ndarray:
            centred = matrix - mean - mean_correction
            return centred.T @ (centred @ block)

        return (
            sum_over_blocks(compute_partial_product, block.size).reshape(block.shape)
            / n
        )

    pairs = leading_eigenpairs(
        multiply_covariance, width, min(components, width), tolerance, seed
    )
    significant = pairs.values > NEGLIGIBLE * pairs.values[0]
    eigvals = pairs.values[significant]
    eigvecs = pairs.vectors[:, significant]
    products = pairs.images[:, significant]
    whitened_covariance = (
        eigvecs.T @ products / np.outer(np.sqrt(eigvals), np.sqrt(eigvals))
    )
    identity_error = np.abs(whitened_covariance - np.eye(len(eigvals))).max(initial=0)
    signs = np.sign(eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(eigvals))])
    return WhiteningModel(
        n,
        total,
        eigvecs * signs,
        eigvals,
        float(trace),
        pairs.residual,
        float(identity_error),
    )


def whiten(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Add `whitened`: the centred vector projected onto each component and divided by sqrt(eigenvalue).

    The result is null if the vector is invalid or its length does not match the model. All rows are preserved,
    including duplicates, and an existing `whitened` column is overwritten. Empty input produces empty output.
    """
    mean = model.total / max(model.n, 1)
    projection = model.components / np.sqrt(model.eigenvalues)

    @F.arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        vectors = Ragged.of(batch)
        is_valid = _valid_vector_mask(vectors) & (vectors.sizes == len(mean))
        matrix = vectors.take(np.flatnonzero(is_valid)).values.reshape(
            is_valid.sum(), len(mean)
        )
        offsets = np.append(0, np.cumsum(is_valid)) * projection.shape[1]
        return pa.ListArray.from_arrays(
            offsets, ((matrix - mean) @ projection).ravel(), mask=pa.array(~is_valid)
        )

    return unpack(
        pack(
            df,
            whitened=project.asNondeterministic()(
                F.col(vector_col).cast("array<double>")
            ),
        ),
        ["whitened"],
    )


def leading_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray],
    width: int,
    k: int,
    tolerance: float,
    seed: int,
) -> Eigenpairs:
    """Compute the top `k` eigenpairs of a positive semi-definite matrix using only matrix products.

    The block is oversampled with guard vectors, whose smallest Ritz value is the upper bound of the unwanted
    interval. Slow convergence means that the spectral gap is too small, so more guard vectors are added.
    A full-width block gives the exact result, which guarantees termination.
    """
    rng = np.random.default_rng(seed)
    n_guard = max(k // 2, 4)
    min_estimator = _MinEigenvalueEstimator(multiply, rng.normal(size=width))
    block = rng.normal(size=(width, k + n_guard))
    residual_history = [math.inf] * 2
    while True:
        basis = np.linalg.qr(block)[0]
        products = min_estimator.multiply(basis)
        ritz_values, rotation = (
            array[..., ::-1] for array in np.linalg.eigh(basis.T @ products)
        )
        basis, products = basis @ rotation, products @ rotation
        residual = float(
            np.linalg.norm(products - basis * ritz_values, axis=0)[:k].max()
            / (ritz_values[0] or 1)
        )
        if residual <= tolerance or basis.shape[1] == width:
            return Eigenpairs(ritz_values[:k], basis[:, :k], products[:, :k], residual)

        high = max(ritz_values[-1], tolerance * ritz_values[0])
        low = min(min_estimator.estimate(), (1 - 1e-6) * high)
        centre = (high + low) / 2
        radius = (high - low) / 2
        max_growth, min_growth = np.arccosh(
            np.maximum((ritz_values[[0, k - 1]] - centre) / radius, 1 + 1e-9)
        )
        required_degree = math.ceil(math.acosh(2 * residual / tolerance) / min_growth)
        degree = min(
            required_degree, int(math.acosh(_MAX_GAIN) / max_growth), MAX_DEGREE
        )

        prev_block = basis
        block = (products - centre * basis) / radius
        for _ in range(degree - 1):
            prev_block, block = (
                block,
                2 * (min_estimator.multiply(block) - centre * block) / radius
                - prev_block,
            )
        if residual > residual_history[-2] / 10:
            block = np.hstack([block, rng.normal(size=(width, n_guard))])
        residual_history.append(residual)


class _MinEigenvalueEstimator:
    """Estimates the smallest eigenvalue by appending a Lanczos vector to each block multiplication.

    Embeddings have flat spectra, so using this estimate instead of 0 as the filter's lower bound saves many passes.
    """

    def __init__(self, multiply: Callable[[np.ndarray], np.ndarray], start: np.ndarray):
        self._multiply, self._next = multiply, start
        self._basis = self._images = np.zeros((len(start), 0))

    def multiply(self, block: np.ndarray) -> np.ndarray:
        if self._basis.shape[1] == len(block):
            return self._multiply(block)
        lanczos_vec = np.linalg.qr(np.column_stack([self._basis, self._next]))[0][:, -1]
        products = self._multiply(np.column_stack([block, lanczos_vec]))
        self._next = products[:, -1]
        self._basis, self._images = np.column_stack(
            [self._basis, lanczos_vec]
        ), np.column_stack([self._images, self._next])
        return products[:, :-1]

    def estimate(self) -> float:
        """Return the smallest Ritz value minus twice its residual, clamped at 0."""
        ritz_values, rotation = np.linalg.eigh(self._basis.T @ self._images)
        residual = np.linalg.norm(
            (self._images - ritz_values[0] * self._basis) @ rotation[:, 0]
        )
        return max(ritz_values[0] - 2 * residual, 0.0)


def _pack_vectors(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Serialize each chunk's valid vectors as one matrix per vector length, so later passes need no conversion."""
    for chunk in chunks:
        vectors = Ragged.of(chunk["vector"])
        widths = np.where(_valid_vector_mask(vectors), vectors.sizes, 0)
        for width in np.unique(widths[widths > 0]):
            row_indices = np.flatnonzero(widths == width)
            yield [width], [len(row_indices)], [
                vectors.take(row_indices).values.tobytes()
            ]


def _valid_vector_mask(vectors: Ragged) -> np.ndarray:
    """Apply the `is_valid_vector` check in NumPy on executors, where null entries have been converted to NaN."""
    return (vectors.where(~np.isfinite(vectors.values)).sizes == 0) & (
        vectors.sizes > 0
    )
