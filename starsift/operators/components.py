"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import lookup_join
from starsift.workspace import (
    materialize,
    materialize_as_table,
    rename_columns,
    get_materialized_size,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return node, component (minimum node id) and size for every node in a two-column edge table.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then contracts
    the graph to the edges between those representatives. This removes a constant fraction of the nodes,
    even on a long path, so the number of iterations is logarithmic and each is cheaper than the last.
    """
    edges = materialize_as_table(edges.toDF("a", "b").dropna())
    mappings = []
    while not mappings or get_materialized_size(edges).rows:
        representatives = materialize(
            _choose_representatives(edges, seed=len(mappings))
        )
        mappings.append(representatives)
        contracted = _relabel(
            _relabel(edges, "a", representatives), "b", representatives
        )
        remaining = (
            contracted.where("a != b")
            .selectExpr("least(a, b) as a", "greatest(a, b) as b")
            .distinct()
        )
        edges = materialize_as_table(remaining)

    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = materialize(_relabel(mapping, "root", roots))
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, components, ["root"]).drop("root")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) as (node, root)")
    min_by_hash = F.min(F.struct(F.xxhash64(F.lit(seed), "root"), "root"))
    return candidates.groupBy("node").agg(min_by_hash["root"].alias("root"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their roots, leaving nodes missing from `mapping` unchanged."""
    joined = lookup_join(
        df, rename_columns(mapping, node=column, root="_root"), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")
