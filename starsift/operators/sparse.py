"""Sparse vectors and matrices in coordinate (COO) format. A matrix is a table of i, j and v."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import zero_if_negligible, finite_or_null, is_finite
from starsift.operators.joins import (
    group_size,
    lookup_join,
    repeated_lookup,
    tiled_join,
)
from starsift.workspace import (
    materialize,
    materialize_with_metrics,
    get_materialized_size,
)


def to_coordinates(
    df: DataFrame, row: str = "i", values: str = "cells", label: str = "label"
) -> DataFrame:
    """Convert dense rows to COO entries, dropping nulls and zeros: label, i, j (0-based), v."""
    cells = df.select(
        F.col(label).alias("label"),
        F.col(row).alias("i"),
        F.posexplode(values).alias("j", "v"),
    )
    return cells.where("v != 0").withColumn("j", F.col("j").cast("long"))


def sum_duplicate_cells(entries: DataFrame) -> DataFrame:
    """Sum the finite entries of each cell, keeping cells that sum to zero."""
    return entries.where(is_finite("v")).groupBy("i", "j").agg(F.sum("v").alias("v"))


def sparse_dot(
    df: DataFrame, key: str, side: str = "side", idx: str = "idx", value: str = "v"
) -> DataFrame:
    """Compute the dot product of each key's two vectors: key, dot. Side 0 is the left vector, any other the right.

    Aggregating both sides by key and index avoids a join and distributes long vectors across tasks.
    """
    is_left = F.col(side).eqNullSafe(0)
    finite_value = finite_or_null(value)
    product = F.sum(F.when(is_left, finite_value)) * F.sum(
        F.when(~is_left, finite_value)
    )
    products = df.groupBy(key, idx).agg(product.alias("_product"))
    return products.groupBy(key).agg(
        zero_if_negligible(F.coalesce(F.sum("_product"), F.lit(0.0))).alias("dot")
    )


def sparse_matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """Multiply two sparse matrices. Every cell with a matching inner index is returned, even if it sums to zero."""
    left = sum_duplicate_cells(a).toDF("i", "k", "a")
    right = sum_duplicate_cells(b).toDF("k", "j", "b")
    return (
        tiled_join(left, right, "k")
        .groupBy("i", "j")
        .agg(zero_if_negligible(F.expr("sum(a * b)")).alias("v"))
    )


def power_iteration(
    entries: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank using absolute cell values as edge weights: idx, score. Scores sum to 1.

    Probability mass lost to damping or dangling nodes is redistributed uniformly.
    """
    cells = materialize(sum_duplicate_cells(entries).withColumn("v", F.abs("v")))
    nodes = materialize(cells.selectExpr("explode(array(i, j)) as i").distinct())
    n_nodes = max(get_materialized_size(nodes).rows, 1)
    edges = cells.where("v > 0")
    weighted_edges = lookup_join(
        edges,
        edges.groupBy("i").agg(F.sum("v").alias("row_weight"), group_size()),
        ["i"],
    )
    # Add zero-weight self-loops so nodes with no incoming edges still get a score.
    transitions = weighted_edges.selectExpr("i", "j", "v / row_weight as share").union(
        nodes.selectExpr("i", "i", "0d")
    )

    scores = nodes.withColumn("score", F.lit(1 / n_nodes))
    with repeated_lookup(transitions, "i") as join_transitions:
        for _ in range(iterations):
            inflows = (
                join_transitions(scores)
                .groupBy("j")
                .agg((damping * F.expr("sum(score * share)")).alias("inflow"))
            )
            inflows, metrics = materialize_with_metrics(inflows, moved=F.sum("inflow"))
            teleport_score = (1 - (metrics["moved"] or 0)) / n_nodes
            scores = inflows.select(
                F.col("j").alias("i"), (F.col("inflow") + teleport_score).alias("score")
            )
    return scores.withColumnRenamed("i", "idx")
