"""Cross-products, correlations and least squares for tall-and-skinny matrices.

A matrix is a table with a unique row index `i` and a `cells` array. Null, non-finite and missing cells are
treated as 0. Each task multiplies its rows locally, so only width-by-width partial sums are shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import (
    NOISE,
    zero_if_negligible,
    zero_negligible_columns,
    is_finite,
)
from starsift.functions.statistics import pearson_from_sums
from starsift.operators.arrays import to_matrix
from starsift.workspace import materialize, materialize_with_metrics, create_small_df

# Above this width, the matrix of partial sums is too large for one task; use `sparse.sparse_matmul` instead.
MAX_WIDTH = 4096


class _ColumnStats(NamedTuple):
    n_rows: int
    means: np.ndarray
    varies: np.ndarray


def transposed_product(a: DataFrame, b: DataFrame) -> DataFrame:
    """Compute A^T B: a_col, b_col, v and n_terms (the number of rows that are non-zero in both columns)."""
    rows, a_width, b_width = _join_matrices(a, b)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((2, a_width, b_width))
        for batch in batches:
            left = to_matrix(batch["a"], a_width)
            right = to_matrix(batch["b"], b_width)
            sums += left.T @ right
            counts += (left != 0).T @ (right != 0).astype(float)
        a_col, b_col = indices = counts.nonzero()
        yield pa.record_batch(
            {
                "a_col": a_col,
                "b_col": b_col,
                "v": sums[indices],
                "n": counts[indices].astype(np.int64),
            }
        )

    return (
        rows.mapInArrow(multiply_partition, "a_col long, b_col long, v double, n long")
        .groupBy("a_col", "b_col")
        .agg(zero_if_negligible(F.sum("v")).alias("v"), F.sum("n").alias("n_terms"))
    )


def column_correlations(matrix: DataFrame) -> DataFrame:
    """Compute the population covariance and correlation of each column pair: col_a < col_b, n, covariance, r."""
    stats = _collect_column_stats(matrix)
    products = materialize(cross_products(matrix, len(stats.means), stats.means))
    sums_of_squares = products.where("col_a = col_b").select("col_a", "v")
    return (
        products.where("col_a < col_b")
        .join(sums_of_squares.toDF("col_a", "saa"), "col_a")
        .join(sums_of_squares.toDF("col_b", "sbb"), "col_b")
        .withColumn("n", F.lit(stats.n_rows).cast("long"))
        .withColumns(
            {
                "covariance": F.try_divide("v", "n"),
                "r": pearson_from_sums("v", "saa", "sbb"),
            }
        )
        .select("col_a", "col_b", "n", *zero_negligible_columns("covariance", "r"))
    )


def least_squares(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Regress each standardized outcome on all standardized features: b_col, a_col, beta, r_squared, dof.

    Constant columns are excluded. beta and r_squared are null if there are no residual degrees of freedom
    or the features are collinear. Only the correlation matrix is collected and solved on the driver.
    """
    rows, a_width, _ = _join_matrices(features, outcomes)
    joined = rows.selectExpr(
        f"concat(a, array_repeat(0d, {a_width} - size(a)), b) as cells"
    )
    stats = _collect_column_stats(joined)
    products = to_square(
        cross_products(joined, len(stats.means), stats.means), len(stats.means)
    )

    varying_cols = np.flatnonzero(stats.varies)
    scale = np.sqrt(products[varying_cols, varying_cols])
    correlations = products[np.ix_(varying_cols, varying_cols)] / np.outer(scale, scale)
    p = int((varying_cols < a_width).sum())
    corr_xx = correlations[:p, :p]
    corr_xy = correlations[:p, p:]
    dof = stats.n_rows - p - 1
    solvable = p > 0 and dof >= 1 and np.linalg.eigvalsh(corr_xx)[0] >= NOISE
    betas = (
        np.linalg.solve(corr_xx, corr_xy) if solvable else np.full(corr_xy.shape, None)
    )
    r_squared = (
        (betas * corr_xy).sum(axis=0) if solvable else np.full(corr_xy.shape[1], None)
    )

    fits = [
        (varying_cols[p + b] - a_width, varying_cols[a], betas[a, b], r_squared[b], dof)
        for a, b in np.ndindex(corr_xy.shape)
    ]
    schema = "b_col long, a_col long, beta double, r_squared double, dof long"
    result = create_small_df(features.sparkSession, fits, schema)
    return result.select(
        "b_col", "a_col", *zero_negligible_columns("beta", "r_squared"), "dof"
    )


def cross_products(
    matrix: DataFrame, width: int, center: np.ndarray | float = 0.0
) -> DataFrame:
    """Subtract `center` from each row and compute the dot product of each column pair: col_a <= col_b, v."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width))
        for batch in batches:
            centered = to_matrix(batch["cells"], width) - center
            sums += centered.T @ centered
        col_a, col_b = np.triu_indices(width)
        yield pa.record_batch({"col_a": col_a, "col_b": col_b, "v": sums[col_a, col_b]})

    partial_sums = matrix.select("cells").mapInArrow(
        multiply_partition, "col_a long, col_b long, v double"
    )
    return partial_sums.groupBy("col_a", "col_b").agg(F.sum("v").alias("v"))


def to_square(products: DataFrame, width: int) -> np.ndarray:
    """Collect the output of `cross_products` as a symmetric matrix."""
    col_a, col_b, v = (column.to_numpy() for column in products.toArrow().columns)
    matrix = np.zeros((width, width))
    matrix[col_a, col_b] = matrix[col_b, col_a] = v
    return matrix


def _join_matrices(a: DataFrame, b: DataFrame) -> tuple[DataFrame, int, int]:
    """Inner join two matrices on row index; return their cells as columns `a` and `b`, and both widths."""
    joined = (
        a.selectExpr("i", "cells as a")
        .join(b.selectExpr("i", "cells as b"), "i")
        .drop("i")
    )
    rows, widths = materialize_with_metrics(
        joined, a=F.max(F.size("a")), b=F.max(F.size("b"))
    )
    return rows, _validate_width(widths["a"]), _validate_width(widths["b"])


def _validate_width(width: int | None) -> int:
    if width is not None and width > MAX_WIDTH:
        raise ValueError(
            f"{width} columns are too many for a dense matrix; the limit is {MAX_WIDTH}"
        )
    return width or 0


def _collect_column_stats(matrix: DataFrame) -> _ColumnStats:
    """Collect summary statistics for each column. A prepended dummy cell gives the row count in the same pass."""
    cells = matrix.selectExpr("posexplode(array_prepend(cells, 0d)) as (position, v)")
    value = F.when(is_finite("v"), F.col("v")).otherwise(0.0)
    summaries = cells.groupBy("position").agg(
        F.count("*"), F.sum(value), F.min(value), F.max(value)
    )
    stats = np.array(
        summaries.orderBy("position").limit(MAX_WIDTH + 2).collect()
    ).reshape(-1, 5)
    _validate_width(len(stats) - 1)
    n_rows = int(stats[0, 1]) if len(stats) else 0
    _, counts, sums, mins, maxs = stats[1:].T
    varies = (mins != maxs) | ((counts < n_rows) & (mins != 0))
    # Use a constant column's value as its mean, so that centering produces exact zeros.
    return _ColumnStats(n_rows, np.where(varies, sums / max(n_rows, 1), mins), varies)
