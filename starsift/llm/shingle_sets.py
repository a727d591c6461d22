"""Shared helpers for the near-duplicate joins: assigning ids to distinct shingle sets and computing exact overlaps.

Documents with identical sets map to a single *node*, so a group of duplicates costs the same as one document.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import Ragged, splitmix64
from starsift.llm.words import text_shingles
from starsift.operators.joins import GROUP_SIZE, group_size, lookup_join

_SLAB_SHINGLES = 2048


def exact_threshold(threshold: float) -> Fraction:
    """Convert a Jaccard threshold to a fraction so that pairs exactly at the threshold match."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    return Fraction(threshold).limit_denominator(1_000_000)


def compute_set_digests(sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return two independent 64-bit digests for each set: the primary (`node`) and the fallback (`spare`)."""
    return sets.sums().view(np.int64), sets.holding(
        splitmix64(sets.values)
    ).sums().view(np.int64)


def resolve_digest_collisions(members: DataFrame) -> tuple[DataFrame, list[int]]:
    """Use the fallback digest as the node id where primary digests collide. Also return the colliding digests.

    Ten billion sets produce about three collisions, so the list is small enough to collect.
    """
    collision_flags = members.groupBy("node").agg(
        (F.min("spare") != F.max("spare")).alias("differ")
    )
    collisions = [row.node for row in collision_flags.where("differ").collect()]
    node = F.when(F.col("node").isin(collisions), F.col("spare")).otherwise(
        F.col("node")
    )
    return members.withColumn("node", node).drop("spare"), collisions


def iter_unseen_sets(
    chunks: Iterator[pa.RecordBatch], width: int, collisions: list[int]
) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Yield the node ids and shingle sets for each chunk of texts, deduplicated within the task."""
    seen = set()
    for chunk in chunks:
        sets = text_shingles(chunk["text"], width).distinct()
        node_ids, fallback_ids = compute_set_digests(sets)
        node_ids = np.where(np.isin(node_ids, collisions), fallback_ids, node_ids)
        unseen = {
            node_id: row
            for row, node_id in enumerate(node_ids.tolist())
            if node_id not in seen
        }
        seen.update(unseen)
        rows = np.fromiter(unseen.values(), np.int64)
        yield node_ids[rows], sets.take(rows)


def overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets by multiplying incidence matrices.

    Values are processed in blocks, ordered by first occurrence in `left`, so a block of rare values has few rows.
    """
    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    common, first_occurrence, _ = np.intersect1d(
        left.values, right.values, return_indices=True
    )
    column_idx = np.argsort(np.argsort(first_occurrence))

    def iter_blocks(sets: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        common_idx = np.searchsorted(common, sets.values)
        matched = np.flatnonzero(common.take(common_idx, mode="clip") == sets.values)
        matched = matched[np.argsort(column_idx[common_idx[matched]])]
        columns = column_idx[common_idx[matched]]
        set_idx = sets.rows[matched]
        for start in range(0, len(common), _SLAB_SHINGLES):
            block = slice(*np.searchsorted(columns, [start, start + _SLAB_SHINGLES]))
            rows, row_idx = np.unique(set_idx[block], return_inverse=True)
            incidence = np.zeros(
                (len(rows), min(_SLAB_SHINGLES, len(common) - start)), np.float32
            )
            incidence[row_idx, columns[block] - start] = 1
            yield rows, incidence

    for (left_rows, left_block), (right_rows, right_block) in (
        zip(iter_blocks(left), iter_blocks(right)) if len(common) else ()
    ):
        counts[np.ix_(left_rows, right_rows)] += (left_block @ right_block.T).astype(
            np.int64
        )
    return counts


def threshold_overlaps(
    intersections: np.ndarray, left: pa.Table, right: pa.Table, threshold: Fraction
) -> np.ndarray:
    """Zero out the overlaps of pairs whose Jaccard similarity is below `threshold`. Column `n` holds the set sizes."""
    unions = left["n"].to_numpy()[:, None] + right["n"].to_numpy() - intersections
    return intersections * (
        intersections * threshold.denominator >= unions * threshold.numerator
    )


def with_components(members: DataFrame, node_components: DataFrame) -> DataFrame:
    """Add each member's `component` from a node-to-component mapping. An unmapped node is its own component."""
    node_sizes = members.groupBy("node").agg(group_size())
    components = node_sizes.join(node_components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    return lookup_join(
        members, components.select("node", "component", GROUP_SIZE), ["node"]
    )


def assign_component_ids(members: DataFrame) -> DataFrame:
    """Convert materialized (doc_id, n, component) rows to (doc_id, n_shingles, component_id, component_size)."""
    component_stats = members.groupBy("component").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size"), group_size()
    )
    return lookup_join(members, component_stats, ["component"]).selectExpr(
        "doc_id",
        "n as n_shingles",
        "if(n = 0, doc_id, first) as component_id",
        "if(n = 0, 1, size) as component_size",
    )
