"""Conversions between Arrow list columns and NumPy matrices, for the kernels that run inside tasks."""

import numpy as np
import pyarrow as pa


def to_matrix(rows: pa.ListArray, width: int) -> np.ndarray:
    """Stack lists of at most `width` numbers into a matrix. Missing, null and non-finite values become 0."""
    lengths = rows.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(rows), width))
    matrix[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy(
        zero_copy_only=False
    )
    return np.nan_to_num(matrix, copy=False, posinf=0.0, neginf=0.0)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
