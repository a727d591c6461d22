"""Blocked comparison of nodes that share a posting list, without materializing a row per pair.

A similarity join indexes each node under a few keys, so that any two linked nodes share one. Near-duplicates
then land in the same posting lists, as do similar non-matches such as pages built from one template. This module
groups nodes from the same lists into blocks of bounded size, and two blocks that share a list form a *tile*.
Each task compares a tile in memory and emits only the matches.

`nodes` is a materialized table with these columns, plus any others the comparison needs:

- node, and n, its size;
- centrality, which should be highest for the least edited node in a group of near-duplicates;
- keys, of which the first n_close are *close*. Two linked nodes share a key that is close for one of them.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starsift.operators.components import connected_components
from starsift.operators.joins import (
    GROUP_SIZE,
    fanout_join,
    group_size,
    lookup_join,
    tasks_for,
)
from starsift.workspace import (
    materialize,
    materialize_as_table,
    materialize_with_metrics,
    rename_columns,
    get_materialized_size,
)

# Approximate block size limits, in nodes and in shingles.
BLOCK_NODES = 1500
BLOCK_SHINGLES = 600_000

Comparison = Callable[[pa.Table, pa.Table], np.ndarray]
"""Takes two tables of nodes and returns their overlap matrix, with 0 for pairs that are not linked."""

# Bit flags for the `marks` column. Two postings that share a flag do not need to be compared.
_FAR, _IN_LARGEST_STAR = 1, 2


def linked_components(nodes: DataFrame, compare: Comparison) -> DataFrame:
    """Return node and component (the ID of one of its nodes) for at least every linked node.

    The first pass compares each block with itself and with the centre of its posting list. This clusters a group
    of near-duplicates into one *star* at linear cost. Links within a star are redundant, so the second pass compares
    the members of a list's largest star only with non-members. Blocks are reassigned for that pass to keep
    non-members separate: mixing in even a few of them would replicate every member to every block.
    """
    postings = _build_postings(nodes)
    assignments = _assign_blocks(postings, F.col("centre"))

    def assign_stars(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("centrality", "descending"), ("node", "descending")])
        all_rows = np.ones(len(tile), bool)
        root = _connected(tile, all_rows, all_rows, np.arange(len(tile)), compare)
        return pa.table({"node": tile["node"], "star": tile["node"].take(root)}).filter(
            tile["at_home"]
        )

    centres = (
        assignments.selectExpr("camp as node", "block", "0L as n")
        .distinct()
        .join(assignments, ["node", "block"], "anti")
    )
    block_nodes = assignments.selectExpr("node", "block", "n", "true as at_home").union(
        centres.selectExpr("*", "false")
    )
    tiles = _tiles(nodes, block_nodes.withColumn("other", F.col("block")))
    stars = materialize_as_table(
        tiles.applyInArrow(assign_stars, "node long, star long")
    )
    parents = stars.where("node != star").selectExpr("node as star", "star as outer")
    stars = lookup_join(
        stars,
        parents.join(stars.select("star").distinct(), "star", "left_semi"),
        ["star"],
        "left",
    )
    stars = materialize_as_table(
        stars.selectExpr("node", "coalesce(outer, star) as star")
    )

    def find_star_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("centrality", "descending")])
        _, first_rows, star_idx = np.unique(
            tile["star"].to_numpy(), return_index=True, return_inverse=True
        )
        root = _connected(tile, *_tile_block_masks(tile), first_rows[star_idx], compare)
        merged_rows = first_rows[root[first_rows] != first_rows]
        return pa.table(
            {
                "a": tile["star"].take(merged_rows),
                "b": tile["star"].take(root[merged_rows]),
            }
        )

    star_postings = materialize_as_table(postings.drop("centre").join(stars, "node"))
    largest = F.max(F.struct("count", "star"))["star"].alias("largest")
    star_counts = star_postings.groupBy("key", "star").count()
    key_stats = star_counts.groupBy("key").agg(
        largest, F.count("*").alias("stars"), F.sum("count").alias(GROUP_SIZE)
    )
    flags = F.expr(f"marks + if(star = largest, {_IN_LARGEST_STAR}, 0)")
    multi_star = materialize_as_table(
        lookup_join(star_postings, key_stats.where("stars > 1"), ["key"]).withColumn(
            "marks", flags
        )
    )
    candidates = _find_candidate_blocks(
        multi_star,
        _assign_blocks(multi_star, F.expr("xxhash64(largest, star = largest)"), "star"),
    )
    star_edges = materialize_as_table(
        _tiles(nodes, candidates).applyInArrow(find_star_edges, "a long, b long")
    )
    if not get_materialized_size(star_edges).rows:
        return stars.selectExpr("node", "star as component")
    components = connected_components(star_edges).selectExpr(
        "node as star", "component"
    )
    return lookup_join(stars, components, ["star"], "left").selectExpr(
        "node", "coalesce(component, star) as component"
    )


def linked_pairs(nodes: DataFrame, compare: Comparison) -> DataFrame:
    """Return one row per linked pair: nodes a and b, and their overlap."""
    postings = _build_postings(nodes)

    def find_links(tile: pa.Table) -> pa.Table:
        left, right = map(np.flatnonzero, _tile_block_masks(tile))
        overlap = compare(tile.take(left), tile.take(right))
        a, b = (np.triu(overlap, 1) if len(left) == len(tile) else overlap).nonzero()
        return pa.table(
            {
                "a": tile["node"].take(left[a]),
                "b": tile["node"].take(right[b]),
                "overlap": overlap[a, b],
            }
        )

    candidates = _find_candidate_blocks(
        postings, _assign_blocks(postings, F.col("centre"))
    )
    return _tiles(nodes, candidates).applyInArrow(
        find_links, "a long, b long, overlap long"
    )


def _build_postings(nodes: DataFrame) -> DataFrame:
    """Return postings that can yield a link: key, node, n, marks, list length and centre (its most central node)."""
    # Break ties with a tiny fraction of the node ID, so that all lists of a group pick the same centre.
    rank = F.col("centrality") + F.col("node") / 2.0**100
    postings = nodes.select(
        "node",
        "n",
        "n_close",
        rank.alias("rank"),
        F.posexplode("keys").alias("place", "key"),
    )
    postings = postings.selectExpr(
        "key", "node", "n", "rank", f"if(place < n_close, 0, {_FAR}) as marks"
    )
    key_stats = postings.groupBy("key").agg(
        F.max_by("node", "rank").alias("centre"),
        F.min("marks").alias("common"),
        F.count("*").alias("length"),
    )
    shared_keys = (
        key_stats.where("length > 1 and common = 0")
        .withColumn(GROUP_SIZE, F.col("length"))
        .drop("common")
    )
    return materialize_as_table(
        lookup_join(postings.drop("rank"), shared_keys, ["key"])
    )


def _assign_blocks(
    postings: DataFrame, blocking_key: Column, *extra_cols: str
) -> DataFrame:
    """Group nodes by the `blocking_key` of their longest posting list, and split each group into blocks.

    Returns node, n, `extra_cols`, camp (the blocking key) and block.
    """
    keyed = materialize(
        postings.groupBy("node", "n", *extra_cols).agg(
            F.max_by(blocking_key, "length").alias("camp")
        )
    )
    num_blocks = F.ceil(
        F.greatest(F.count("*") / BLOCK_NODES, F.sum("n") / BLOCK_SHINGLES)
    )
    with_counts = lookup_join(
        keyed,
        keyed.groupBy("camp").agg(num_blocks.alias("blocks"), group_size()),
        ["camp"],
    )
    block = F.xxhash64("camp", F.pmod(F.xxhash64("node"), "blocks"))
    return materialize(with_counts.select(*keyed.columns, block.alias("block")))


def _find_candidate_blocks(postings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Pair each node in `assignments` with every block (`other`) holding a posting it must be compared with.

    The posting lists of one group map to the same blocks, so each node's block sets are deduplicated by digest
    (`route`) before they are expanded. Sets whose digests collide are unioned, so no candidate is lost.
    """
    join_key = F.xxhash64("key", "marks").alias("meeting")
    by_block = postings.join(
        assignments.selectExpr("node", "block as other"), "node"
    ).groupBy("key", "length", "other")
    all_flags = f"sequence(0, {_FAR + _IN_LARGEST_STAR})"
    compatible_flags = F.expr(
        f"explode(filter({all_flags}, theirs -> exists(kinds, own -> own & theirs = 0)))"
    )
    targets = by_block.agg(F.collect_set("marks").alias("kinds")).withColumn(
        "marks", compatible_flags
    )
    targets = materialize(targets.select(join_key, "length", "other"))
    set_digest = F.bit_xor(F.xxhash64("other")).alias("route")
    block_sets = materialize(
        targets.groupBy("meeting").agg(set_digest, F.max("length").alias(GROUP_SIZE))
    )
    set_members = (
        lookup_join(targets, block_sets, ["meeting"])
        .select("route", "other")
        .distinct()
    )
    node_sets = (
        lookup_join(postings.select(join_key, "node"), block_sets, ["meeting"])
        .select("node", "route")
        .distinct()
    )
    return (
        fanout_join(node_sets, set_members, "route")
        .drop("route")
        .repartition("node")
        .distinct()
        .join(assignments, "node")
    )


def _tiles(nodes: DataFrame, visits: DataFrame) -> GroupedData:
    """Replicate each node to the tile of each of its (`block`, `other`) pairs in `visits`, and group by tile."""
    visits, metrics = materialize_with_metrics(visits, shingles=F.sum("n"))
    tile_key = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    tiled = fanout_join(nodes, rename_columns(visits, n="weight"), "node").withColumns(
        tile_key
    )
    return tiled.repartition(
        tasks_for(nodes.sparkSession, metrics["shingles"] or 0), *tile_key
    ).groupBy(*tile_key)


def _tile_block_masks(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return row masks for a tile's first and second block, which may be the same block."""
    block = tile["block"].to_numpy()
    return block == tile["low"].to_numpy(), block == tile["high"].to_numpy()


def _connected(
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
    root: np.ndarray,
    compare: Comparison,
) -> np.ndarray:
    """Update the union-find array `root` in place with the links between `left` and `right`, and return it.

    `root` maps each row to the first row it is known to be connected to. Row 0 is compared first: among
    near-duplicates it connects most other rows, which then need no comparison with each other.
    """

    def union_linked(sources: np.ndarray, targets: np.ndarray) -> None:
        sources = np.flatnonzero(sources)
        targets = np.flatnonzero(targets)
        if not (len(sources) and len(targets)):
            return
        a, b = compare(tile.take(sources), tile.take(targets)).nonzero()
        edges = np.array([sources[a], targets[b]])
        while (edges := edges[:, root[edges[0]] != root[edges[1]]]).size:
            np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
            while (root != root[root]).any():
                root[:] = root[root]

    is_first = np.arange(len(tile)) == 0
    union_linked(is_first, root != 0)
    left = left & ~is_first
    right = right & ~is_first
    outside_largest = root != np.bincount(root).argmax()
    if (left | right).sum() > 1:
        union_linked(left & outside_largest, right)
        union_linked(left & ~outside_largest, right & outside_largest & ~left)
    return root
