"""Exact top-k recommendations from a factor model, without scoring every user-item pair.

Items are sorted by the norm and direction of their factors. The head of this index is replicated to each
user partition and scored in blocks until no later item's score bound is high enough to enter a user's
top k. This finalizes most recommendations without producing a row per scored pair.

For the remaining users, the head provides a score threshold. Contiguous ranges of the tail items form
the nodes of a tree, and a node's bounding box gives an upper bound on a user's score for any item in its
subtree. A branch-and-bound search visits only nodes that could exceed the user's threshold. Each tree
level is one join, so factors are never collected to the driver.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.models.factors import FactorModel
from starsift.operators.arrays import to_matrix
from starsift.operators.joins import fanout_join, lookup_join, with_totals
from starsift.operators.ranking import number_rows, top_k
from starsift.workspace import materialize, materialize_as_table, get_materialized_size

# The head holds k items plus FIRST_ITEMS for every SHARING_USERS users, counting at most SLICE_USERS users.
# Replicating it to every partition therefore costs about as much as shuffling the users.
FIRST_ITEMS = 30
SHARING_USERS = 50
SLICE_USERS = 60_000
FAN_OUT = 8

# Dimensions of the score matrix that a task holds in memory at a time.
_STRIP_USERS = 1024
_STRIP_ITEMS = 256
# Relative tolerance for floating-point error, which can push a score above its upper bound.
_ROUNDING = 1e-12


def recommend_unrated_items(
    model: FactorModel, rated: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend the top `k` unrated items for each user in `rated`, a DataFrame of item and user_id.

    Returns user_id, rank, item and score, the model's prediction before clipping. Cold-start users
    fall back to the mean factors of the users in the model.
    """
    items = _index_items(model)
    indexed_ratings = lookup_join(
        rated.select("item", "user_id"), items.select("item", "place"), ["item"], "left"
    )
    seen = materialize_as_table(indexed_ratings.select("user_id", "place"))
    n_users = seen.select("user_id").distinct().count()
    n_first = k + FIRST_ITEMS * math.ceil(min(n_users, SLICE_USERS) / SHARING_USERS)
    in_head = F.col("place") < n_first

    mean_factors = F.array(
        *(F.avg(F.col("factors")[i]) for i in range(model.rank))
    ).alias("mean_tastes")
    users = seen.groupBy("user_id").agg(
        F.collect_set(F.when(in_head, F.col("place"))).alias("taken")
    )
    users = with_totals(
        users.join(model.users, "user_id", "left"), model.users.agg(mean_factors)
    ).selectExpr(
        "user_id",
        "coalesce(bias, 0d) as user_bias",
        "coalesce(factors, mean_tastes) as tastes",
        "taken",
    )
    tail_bounds = items.where(~in_head).agg(
        F.max("length").alias("longest"), F.max("bias").alias("top_bias")
    )
    head_recs = with_totals(
        _score_head_items(users, n_users, items.where(in_head), model.rank, k),
        tail_bounds,
    )
    head_recs = head_recs.withColumn(
        "searching", F.expr(_exceeds_threshold_sql("reach * longest")).eqNullSafe(True)
    )
    head_recs = head_recs.withColumn(
        "tastes", F.when(F.col("searching"), F.col("tastes"))
    )
    head_recs = materialize_as_table(head_recs.drop("reach", *tail_bounds.columns))

    def explode_recs(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr(
            "user_id", "user_bias", "posexplode(arrays_zip(place, item, match))"
        )
        return exploded.selectExpr("user_id", "user_bias", "col.*", "pos + 1 as rank")

    recs = explode_recs(head_recs.where("not searching"))
    pending = head_recs.where("searching")
    if not pending.isEmpty():
        score = F.expr(
            " + ".join(
                ["bias", *(f"tastes[{i}] * factors[{i}]" for i in range(model.rank))]
            )
        )
        pairs = _promising_items(
            pending.select("user_id", "user_bias", "tastes", "bar"),
            items,
            n_first,
            model.rank,
        )
        better = pairs.where(score > F.col("bar")).select(
            "user_id", "user_bias", "place", "item", score.alias("match")
        )
        unrated = better.join(seen.where(~in_head), ["user_id", "place"], "left_anti")
        candidates = explode_recs(pending).drop("rank").unionByName(unrated)
        recs = recs.unionByName(
            top_k(candidates, [F.desc("match"), "place"], k, by=["user_id"])
        )
    return recs.select(
        "user_id",
        "rank",
        "item",
        (model.mean + F.col("user_bias") + F.col("match")).alias("score"),
    )


def _index_items(model: FactorModel) -> DataFrame:
    """Add a zero-based index, `place`, to the items.

    Items are grouped by descending norm plus bias into exponentially growing buckets, then sorted by
    factor direction within each bucket.
    """
    items = model.items.selectExpr("*", f"{_l2_norm_sql('factors')} as length")
    ranked = number_rows(items, [F.expr("length + bias").desc(), "item"], "promise")
    bucket = F.floor(F.log2(F.ceil(F.col("promise") / FAN_OUT)))
    indexed = number_rows(
        ranked, [bucket, F.expr("transform(factors, x -> x > 0)"), "promise"], "place"
    )
    return materialize(indexed.withColumn("place", F.col("place") - 1).drop("promise"))


def _score_head_items(
    users: DataFrame, n_users: int, head: DataFrame, rank: int, k: int
) -> DataFrame:
    """Replace `taken` with place, item and match arrays for each user's top `k` unrated items in `head`.

    Adds `reach`, the L2 norm of the user's factors, and `bar`, the threshold that any further item's
    `match` (dot product plus item bias) must exceed.
    """

    def score_partition(user_table: pa.Table, item_table: pa.Table) -> pa.Table:
        item_table = item_table.sort_by("place")
        item_factors = to_matrix(item_table["factors"].combine_chunks(), rank)
        biases = item_table["bias"].to_numpy()
        item_ids = item_table["item"].combine_chunks()
        results = []
        for batch in user_table.to_batches(_STRIP_USERS):
            user_factors = to_matrix(batch["tastes"], rank)
            user_idx, item_idx, scores, thresholds = _scan_top_k(
                user_factors, batch["taken"], item_factors, biases, k
            )
            offsets = np.searchsorted(
                user_idx, np.arange(len(user_factors) + 1)
            ).astype(np.int32)
            recs = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (item_idx, item_ids.take(item_idx), scores)
            ]
            columns = [
                *batch.select(user_cols).columns,
                np.linalg.norm(user_factors, axis=1),
                thresholds,
                *recs,
            ]
            results.append(pa.table(columns, schema.names))
        return pa.concat_tables(results)

    user_cols = ["user_id", "user_bias", "tastes"]
    added_cols = [
        "0d as reach",
        "0d as bar",
        "array(0L) as place",
        "array(item) as item",
        "array(0d) as match",
    ]
    schema = StructType(
        [*users.select(user_cols).schema, *head.selectExpr(*added_cols).schema]
    ).toNullable()
    parallelism = users.sparkSession.sparkContext.defaultParallelism
    n_parts = max(
        1, min(parallelism, n_users // _STRIP_USERS), math.ceil(n_users / SLICE_USERS)
    )
    keyed_users = users.withColumn(
        "slice", F.pmod(F.xxhash64("user_id"), F.lit(n_parts)).cast("int")
    )
    head_replicas = head.selectExpr(
        "place",
        "item",
        "bias",
        "factors",
        f"explode(sequence(0, {n_parts - 1})) as slice",
    )
    left, right = (
        df.repartitionById(n_parts, "slice").groupBy("slice")
        for df in (keyed_users, head_replicas)
    )
    return left.cogroup(right).applyInArrow(score_partition, schema)


def _scan_top_k(
    user_factors: np.ndarray,
    seen: pa.ListArray,
    item_factors: np.ndarray,
    biases: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return the user indices, item indices and scores of each user's top `k` items, plus per-user thresholds.

    Results are sorted by user and descending score, with ties broken by the lower item index.
    """
    user_norms = np.linalg.norm(user_factors, axis=1)
    item_norms = np.linalg.norm(item_factors, axis=1)
    seen_users = np.repeat(np.arange(len(seen)), seen.value_lengths())
    seen_items = seen.flatten().to_numpy()
    # Column 0 holds each user's lowest top-k score, which is their pruning threshold.
    top_scores = np.full((len(user_factors), k), -np.inf)
    active = np.arange(len(user_factors))
    candidates = [(active[:0], active[:0], user_norms[:0])]
    for start in range(0, len(item_factors), _STRIP_ITEMS):
        max_bias = biases[start:].max()
        dot_bound = user_norms[active] * item_norms[start:].max()
        active = active[
            max_bias + dot_bound + _ROUNDING * (abs(max_bias) + dot_bound)
            > top_scores[active, 0]
        ]
        if not len(active):
            break
        stop = start + _STRIP_ITEMS
        block_scores = user_factors[active] @ item_factors[start:stop].T
        block_scores += biases[start:stop]
        in_block = (
            (seen_items >= start) & (seen_items < stop) & np.isin(seen_users, active)
        )
        block_scores[
            np.searchsorted(active, seen_users[in_block]), seen_items[in_block] - start
        ] = -np.inf

        is_improved = block_scores.max(axis=1) > top_scores[active, 0]
        improved = active[is_improved]
        block_scores = block_scores[is_improved]
        top_scores[improved] = np.partition(
            np.hstack([top_scores[improved], block_scores]), -k, axis=1
        )[:, -k:]
        row, column = np.nonzero(
            (block_scores >= top_scores[improved, :1]) & (block_scores > -np.inf)
        )
        candidates.append((improved[row], start + column, block_scores[row, column]))

    user_idx, item_idx, scores = map(np.concatenate, zip(*candidates))
    order = np.flatnonzero(scores >= top_scores[user_idx, 0])
    order = order[np.lexsort((item_idx[order], -scores[order], user_idx[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(user_idx[order], user_idx[order]) < k
    ]
    return user_idx[order], item_idx[order], scores[order], top_scores[:, 0]


def _promising_items(
    users: DataFrame, items: DataFrame, n_first: int, rank: int
) -> DataFrame:
    """Join each user to candidate items from index `n_first` on, pruning subtrees that cannot exceed their `bar`."""

    def factor_bounds(agg_func) -> Column:
        return F.array(*(agg_func(F.col("factors")[i]) for i in range(rank)))

    box_bound = " + ".join(
        f"greatest(tastes[{i}] * low[{i}], tastes[{i}] * high[{i}])"
        for i in range(rank)
    )
    may_exceed_threshold = _exceeds_threshold_sql(
        f"least({box_bound}, reach * longest)"
    )

    node_size = 1
    while node_size * FAN_OUT < get_materialized_size(items).rows:
        node_size *= FAN_OUT
    items = items.where(F.col("place") >= n_first)
    frontier = users.selectExpr(
        "*", f"{_l2_norm_sql('tastes')} as reach", "0L as parent"
    )
    while node_size > 1:
        nodes = items.groupBy(F.expr(f"place div {node_size} as node")).agg(
            factor_bounds(F.min).alias("low"),
            factor_bounds(F.max).alias("high"),
            F.max("length").alias("longest"),
            F.max("bias").alias("top_bias"),
        )
        visited = fanout_join(
            frontier, nodes.selectExpr("*", f"node div {FAN_OUT} as parent"), "parent"
        )
        frontier = visited.where(may_exceed_threshold)
        frontier = frontier.selectExpr(*users.columns, "reach", "node as parent")
        node_size = node_size // FAN_OUT
    return fanout_join(
        frontier, items.selectExpr("*", f"place div {FAN_OUT} as parent"), "parent"
    )


def _exceeds_threshold_sql(product: str) -> str:
    return (
        f"top_bias + {product} + {_ROUNDING} * (abs(top_bias) + reach * longest) > bar"
    )


def _l2_norm_sql(vector: str) -> str:
    return f"sqrt(aggregate({vector}, 0d, (total, x) -> total + x * x))"
