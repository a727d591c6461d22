"""Similarity of item pairs co-rated only by hubs: users with very many ratings, such as bots or placeholder ids.

Two hubs produce a similarity for every pair of items that both rated. Results are exact, but few of those
pairs are scored and fewer are emitted as rows. Items are partitioned into blocks by the direction of their
rating vectors (see `directions`). Each item is first scored against its nearest block using matrix products.
Those scores set its pruning threshold, and it then probes only the blocks whose upper bound passes that
threshold. Tasks emit only the pairs chosen by a `PairSelection`.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import NOISE, round_for_comparison
from starsift.operators.components import connected_components
from starsift.operators.directions import assign_blocks, find_candidate_blocks
from starsift.operators.joins import (
    GROUP_SIZE,
    fanout_join,
    group_size,
    lookup_join,
    tasks_for,
    with_totals,
)
from starsift.operators.ranking import top_k
from starsift.operators.relational import filter_min_support
from starsift.operators.similarity import EPSILON, top_neighbors
from starsift.workspace import (
    materialize,
    rename_columns,
    get_materialized_size,
    create_small_df,
)

# Items per block. A task scores a block against up to twice as many targets, in batches of _STRIP_CELLS pairs.
TILE_ITEMS = 1500
_STRIP_CELLS = 1_000_000


class Scores(NamedTuple):
    """Scored pairs of a tile, as indices into its sorted items. Ineligible pairs have a `sim` of -inf."""

    target: np.ndarray
    neighbor: np.ndarray
    sim: np.ndarray
    n_common: np.ndarray

    def at(self, *index: np.ndarray) -> "Scores":
        return Scores(
            *(np.broadcast_to(field, self.sim.shape)[index] for field in self)
        )


class PairSelection(NamedTuple):
    """Strategy that determines which pairs a search returns and which blocks it prunes."""

    # Takes a tile's scores, batched by target, and its item count; yields the pairs to emit.
    pick: Callable[[Iterator[Scores], int], Iterator[Scores]]
    # Takes the items and the pairs from their nearest blocks; returns the arguments for `find_candidate_blocks`.
    aim: Callable[[DataFrame, DataFrame], tuple[DataFrame, Column]]


def select_top_k_per_item(k: int) -> PairSelection:
    """Select the top `k` pairs per target in `top_neighbors` order, pruning against the k-th best so far."""

    def select_pairs(batches: Iterator[Scores], _: int) -> Iterator[Scores]:
        for batch in batches:
            sim = np.rint(np.maximum(batch.sim, 0) * 1e9).astype(np.int64)
            width = batch.sim.shape[1]
            sort_key = sim << 32 | batch.n_common
            threshold = np.partition(sort_key, -min(k, width), axis=1)[
                :, [-min(k, width)]
            ]
            above = sort_key > threshold
            tied = sort_key == threshold
            lowest_tied = tied & (
                np.cumsum(tied, axis=1) <= k - above.sum(axis=1, keepdims=True)
            )
            yield batch.at((above | lowest_tied) & (sim > 0))

    def build_block_filter(
        items: DataFrame, initial_pairs: DataFrame
    ) -> tuple[DataFrame, Column]:
        kth_best = top_neighbors(initial_pairs, k).where(F.col("rank") == k)
        thresholds = kth_best.select(
            F.col("target").alias("item"),
            round_for_comparison("sim").alias("bar"),
            "n_common",
            "neighbor",
        )
        wins_tie = (
            "max_common > n_common or max_common = n_common and lowest < neighbor"
        )
        can_improve = F.expr(
            f"if(bar is null, max_sim >= {NOISE}, max_sim > bar or max_sim = bar and ({wins_tie}))"
        )
        return (
            items.join(thresholds, "item", "left").withColumn("label", F.col("item")),
            can_improve,
        )

    return PairSelection(select_pairs, build_block_filter)


def select_by_min_similarity(min_sim: float) -> PairSelection:
    """Select each unordered pair whose rounded similarity is at least `min_sim`."""

    def select_pairs(batches: Iterator[Scores], _: int) -> Iterator[Scores]:
        return (
            batch.at((batch.sim.round(9) >= min_sim) & (batch.target < batch.neighbor))
            for batch in batches
        )

    def build_block_filter(items: DataFrame, _: DataFrame) -> tuple[DataFrame, Column]:
        return items.withColumn("label", F.col("item")), (
            F.col("max_sim") >= min_sim
        ) & F.expr("item < highest")

    return PairSelection(select_pairs, build_block_filter)


def select_spanning_pairs(min_sim: float) -> PairSelection:
    """Select a subset of the `select_by_min_similarity` pairs that preserves their connected components.

    Any edge still needed after scoring the nearest blocks joins two of the resulting components. Items
    therefore skip nodes entirely within their own component, and the largest component needs no further search.
    """

    def select_pairs(batches: Iterator[Scores], items: int) -> Iterator[Scores]:
        root = np.arange(items)
        for batch in batches:
            edges = batch.at(
                (batch.sim.round(9) >= min_sim)
                & (root[batch.target] != root[batch.neighbor])
            )
            while len(
                (edges := edges.at(root[edges.target] != root[edges.neighbor])).sim
            ):
                low, high = np.sort([root[edges.target], root[edges.neighbor]], axis=0)
                merged_roots, edge_indices = np.unique(high, return_index=True)
                yield edges.at(edge_indices)
                root[merged_roots] = low[edge_indices]
                while (root != root[root]).any():
                    root = root[root]

    def build_block_filter(
        items: DataFrame, initial_pairs: DataFrame
    ) -> tuple[DataFrame, Column]:
        components = materialize(
            connected_components(initial_pairs.select("target", "neighbor")).toDF(
                "item", "family", "size"
            )
        )
        labelled = items.join(components, "item", "left").withColumn(
            "label", F.coalesce("family", "item")
        )
        needs_search = F.expr(
            "not label <=> largest and (lowest != label or highest != label)"
        )
        largest = components.agg(
            F.max(F.struct("size", "family"))["family"].alias("largest")
        )
        return (
            with_totals(labelled, largest),
            (F.col("max_sim") >= min_sim) & needs_search,
        )

    return PairSelection(select_pairs, build_block_filter)


def hub_only_pairs(
    of_hubs: DataFrame, known: DataFrame, min_common: int, select: PairSelection
) -> DataFrame:
    """Return the selected pairs that are not in `known`: target, neighbor, sim, n_common.

    `of_hubs` holds the mean-centred ratings of any number of hubs, each with its user's n_items.
    `known` holds the target and neighbor of all qualifying pairs that share a non-hub rater.
    """
    ratings = materialize(filter_min_support(of_hubs, "item", min_common))
    if not get_materialized_size(ratings).rows:
        return create_small_df(of_hubs.sparkSession, [], _pair_schema(of_hubs))

    vectors = ratings.groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("user_id", "rating"))).alias("rated")
    )
    vectors = vectors.selectExpr(
        "item", "rated.user_id as hubs", "rated.rating as ratings"
    )
    items = assign_blocks(
        _build_candidate_groups(ratings, min_common).join(vectors, "item"), TILE_ITEMS
    )
    known = materialize(
        fanout_join(
            known, items.selectExpr("item as neighbor", "circle", "block"), "neighbor"
        )
    )

    def score_probes(visits: DataFrame) -> DataFrame:
        return _score_blocks(items, materialize(visits), known, min_common, select.pick)

    initial_pairs = materialize(
        score_probes(items.withColumn("block", F.explode("nearest"))).dropDuplicates(
            ["target", "neighbor"]
        )
    )
    query_items, block_filter = select.aim(items, initial_pairs)
    candidate_blocks = find_candidate_blocks(
        materialize(query_items), block_filter & (F.col("max_common") >= min_common)
    )
    return initial_pairs.union(score_probes(candidate_blocks)).dropDuplicates(
        ["target", "neighbor"]
    )


def _build_candidate_groups(ratings: DataFrame, min_common: int) -> DataFrame:
    """Group items so that every qualifying pair shares a group. Returns item and circle (the group id).

    Each hub's group holds the items it rated, except those for which it is among the `min_common - 1` most
    active hubs. If the groups overlap so much that they hold more pairs than their union, the union is used.
    """
    most_active = top_k(
        ratings, [F.desc("n_items"), "user_id"], min_common - 1, by=["item"]
    )
    prefix_ratings = ratings.join(most_active, ["item", "user_id"], "left_anti")
    hub_groups = materialize(
        prefix_ratings.select("item", F.xxhash64("user_id").alias("circle")).distinct()
    )
    single_group = materialize(
        hub_groups.select("item").distinct().withColumn("circle", F.lit(0).cast("long"))
    )
    n_pairs = (
        hub_groups.groupBy("circle").count().agg(F.sum(F.pow("count", 2))).first()[0]
    )
    return (
        single_group
        if n_pairs > get_materialized_size(single_group).rows ** 2
        else hub_groups
    )


def _score_blocks(
    items: DataFrame,
    visits: DataFrame,
    known: DataFrame,
    min_common: int,
    select_pairs: Callable,
) -> DataFrame:
    """Score each item in `visits` against its `block`. Blocks with many targets are replicated across tiles."""
    if not get_materialized_size(visits).rows:
        return create_small_df(items.sparkSession, [], _pair_schema(items))
    block_keys = ["circle", "block"]
    tile_keys = ["circle", "block", "part"]
    vector_cols = ["item", "hubs", "ratings"]
    target_counts = (
        visits.groupBy(*block_keys)
        .agg(group_size())
        .withColumn("parts", F.ceil(F.col(GROUP_SIZE) / (2 * TILE_ITEMS)))
    )
    target_counts = materialize(target_counts)
    targets = lookup_join(visits, target_counts, block_keys).withColumn(
        "part", F.pmod(F.xxhash64("item"), "parts")
    )
    targets = materialize(
        targets.select(*tile_keys, *vector_cols, F.lit(True).alias("is_target"))
    )
    neighbors = items.join(target_counts, block_keys).withColumn(
        "part", F.expr("explode(sequence(0, parts - 1))")
    )
    entries = targets.union(neighbors.select(*tile_keys, *vector_cols, F.lit(False)))
    skipped = materialize(
        known.join(
            targets.selectExpr("item as target", *tile_keys), ["target", *block_keys]
        )
    )

    def score_tile(entries: pa.Table, skipped: pa.Table) -> pa.Table:
        tile_items = pc.unique(entries["item"]).sort()
        empty_scores = Scores(*(np.zeros(0, dtype) for dtype in (int, int, float, int)))
        selected = select_pairs(
            _strips(tile_items, entries, skipped, min_common), len(tile_items)
        )
        target, neighbor, sim, n_common = map(
            np.concatenate, zip(empty_scores, *selected)
        )
        return pa.table(
            [tile_items.take(target), tile_items.take(neighbor), sim, n_common],
            Scores._fields,
        )

    n_tasks = tasks_for(
        items.sparkSession, get_materialized_size(visits).rows * TILE_ITEMS
    )
    # Both sides derive from `targets`, so re-alias their columns to avoid ambiguous references.
    sides = (
        df.selectExpr(*(f"{name} as {name}" for name in df.columns))
        for df in (entries, skipped)
    )
    entries, skipped = (
        side.repartition(n_tasks, *tile_keys).groupBy(*tile_keys) for side in sides
    )
    return entries.cogroup(skipped).applyInArrow(score_tile, _pair_schema(items))


def _pair_schema(items: DataFrame) -> str:
    item_type = items.schema["item"].dataType.simpleString()
    return f"target {item_type}, neighbor {item_type}, sim double, n_common long"


def _strips(
    items: pa.Array, entries: pa.Table, skipped: pa.Table, min_common: int
) -> Iterator[Scores]:
    """Yield a tile's similarity scores, one batch of targets at a time."""
    entry_idx = pc.list_parent_indices(entries["hubs"]).to_numpy()
    raters = pc.list_flatten(entries["hubs"])
    item_idx = pc.index_in(entries["item"], items).to_numpy()[entry_idx]
    ratings = pc.list_flatten(entries["ratings"]).to_numpy()
    hub_idx = pc.index_in(raters, pc.unique(raters)).to_numpy()
    is_target = entries["is_target"].to_numpy()[entry_idx]
    targets = np.unique(item_idx[is_target])
    neighbors = np.unique(item_idx[~is_target])
    skip_target, skip_neighbor = (
        pc.index_in(skipped[side], items).to_numpy() for side in ("target", "neighbor")
    )

    def to_dense(
        side_mask: np.ndarray, rows: np.ndarray, hubs: np.ndarray
    ) -> np.ndarray:
        """Build dense item-by-hub matrices of ratings, squared ratings and 0/1 presence indicators."""
        mask = side_mask & np.isin(hub_idx, hubs)
        matrices = np.zeros((3, len(rows), len(hubs)))
        matrices[
            :,
            np.searchsorted(rows, item_idx[mask]),
            np.searchsorted(hubs, hub_idx[mask]),
        ] = ratings[mask] ** [[1], [2], [0]]
        return matrices

    batch_size = max(1, _STRIP_CELLS // len(items))
    for start in range(0, len(targets) if len(neighbors) else 0, batch_size):
        batch = targets[start : start + batch_size]
        in_batch = is_target & np.isin(item_idx, batch)
        shared_hubs = np.intersect1d(hub_idx[in_batch], hub_idx[~is_target])
        sums = np.zeros((4, len(batch), len(neighbors)))
        for hubs in np.split(
            shared_hubs, range(batch_size, len(shared_hubs), batch_size)
        ):
            (a, aa, has_a), (b, bb, has_b) = to_dense(in_batch, batch, hubs), to_dense(
                ~is_target, neighbors, hubs
            )
            for total, left, right in zip(
                sums, (a, aa, has_a, has_a), (b, has_b, bb, has_b)
            ):
                total += left @ right.T
        ab, aa, bb, n_common = sums
        sim = ab / np.sqrt((aa + EPSILON) * (bb + EPSILON))
        sim[(n_common < min_common) | (batch[:, None] == neighbors)] = -np.inf
        skip_mask = np.isin(skip_target, batch)
        sim[
            np.searchsorted(batch, skip_target[skip_mask]),
            np.searchsorted(neighbors, skip_neighbor[skip_mask]),
        ] = -np.inf
        yield Scores(batch[:, None], neighbors, sim, n_common.astype(np.int64))
