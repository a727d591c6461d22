"""Queries on sets, sparse vectors and matrices."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import dense, sets, sparse
from starsift.operators.svd import truncated_svd
from starsift.plans.inputs import load_labelled_matrix, resolve_output_folder
from starsift.sources.sinks import write_result
from starsift.sources.tables import load_table


def set_difference(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find the elements of set R that are not in any other set.

    Reads labelled_sets. Columns: element, occurrences, once_only.
    """
    return sets.exclusive_elements(
        sets.memberships(load_table(spark, warehouse, "labelled_sets")), "R"
    )


def set_overlap(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the intersection and difference sizes for each pair of labelled sets.

    Reads labelled_sets. Columns: left_label, right_label, n_both, n_left_only, n_right_only.
    """
    return sets.overlaps(
        sets.memberships(load_table(spark, warehouse, "labelled_sets"))
    )


def sparse_dot(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the dot product of each pair of sparse vectors.

    Reads vector_entries. Columns: pair_id, dot.
    """
    return sparse.sparse_dot(load_table(spark, warehouse, "vector_entries"), "pair_id")


def sparse_matmul(spark: SparkSession, warehouse: str) -> DataFrame:
    """Multiply the sparse matrices A and B.

    Reads matrix_entries. Columns: i, j, v.
    """
    return sparse.sparse_matmul(
        *(
            load_labelled_matrix(spark, warehouse, "matrix_entries", label)
            for label in "AB"
        )
    )


def matrix_power_iteration(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score the indices of the sparse matrix A with 20 steps of damped power iteration (PageRank).

    Reads matrix_entries. Columns: idx, score.
    """
    return sparse.power_iteration(
        load_labelled_matrix(spark, warehouse, "matrix_entries", "A")
    )


def matrix_singular_values(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Compute and write the five largest singular values of the sparse matrix A and their vectors.

    Reads matrix_entries. Columns: rank, sigma, energy.
    """
    output_folder = resolve_output_folder(spark, output)
    svd = truncated_svd(
        load_labelled_matrix(spark, warehouse, "matrix_entries", "A"), k=5
    )
    write_result(svd.left, f"{output_folder}/left")
    write_result(svd.right, f"{output_folder}/right")
    return write_result(svd.values, f"{output_folder}/values")


def dense_to_coordinates(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Write the non-zero entries of the dense matrices in coordinate (COO) format.

    Reads dense_rows. Columns: label, i, j, v.
    """
    return write_result(
        sparse.to_coordinates(load_table(spark, warehouse, "dense_rows")),
        resolve_output_folder(spark, output),
    )


def dense_matrix_product(spark: SparkSession, warehouse: str) -> DataFrame:
    """Multiply the transposed feature matrix A by the outcome matrix B.

    Reads dense_rows. Columns: a_col, b_col, v, n_terms.
    """
    return dense.transposed_product(
        *(load_labelled_matrix(spark, warehouse, "dense_rows", label) for label in "AB")
    )


def column_correlations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute pairwise column correlations of the feature matrix A to detect collinear features.

    Reads dense_rows. Columns: col_a, col_b, n, covariance, r.
    """
    return dense.column_correlations(
        load_labelled_matrix(spark, warehouse, "dense_rows", "A")
    )


def least_squares_fit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Regress each outcome in B on all the features in A.

    Reads dense_rows. Columns: b_col, a_col, beta, r_squared, dof.
    """
    return dense.least_squares(
        *(load_labelled_matrix(spark, warehouse, "dense_rows", label) for label in "AB")
    )
