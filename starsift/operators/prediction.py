"""Item-item collaborative filtering: predict a user's rating of an item from their ratings of similar items.

`neighbors` is a table of target, neighbor and sim, as returned by `similarity.top_neighbors`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.numeric import truncate_decimals
from starsift.operators.joins import fanout_join, lookup_join, tiled_join
from starsift.operators.ranking import top_k
from starsift.operators.ratings import (
    MIN_ITEMS,
    MIN_RATERS,
    PAIR_KEYS,
    item_means,
    supported_ratings,
)
from starsift.operators.relational import Keys, key_table, select_keys
from starsift.operators.similarity import (
    MIN_COMMON,
    NEIGHBORS,
    item_similarity,
    observed_and_similar,
    top_neighbors,
)
from starsift.workspace import materialize, rename_columns

# Minimum number of an item's neighbours that a user must have rated to get a prediction.
MIN_NEIGHBORS = 2

_FILTER_WORDS = 3


def recommend(
    matrix: DataFrame,
    targets: Keys,
    k: int = NEIGHBORS,
    min_common: int = MIN_COMMON,
    min_neighbors: int = MIN_NEIGHBORS,
) -> DataFrame:
    """Return all observed and predicted ratings of the targets, sorted: item, user_id, rating, is_predicted."""
    matrix = materialize(matrix)
    observed, sims = observed_and_similar(matrix, targets, min_common)
    predicted = exclude_observed(
        predict_ratings(matrix, top_neighbors(sims, k), min_neighbors), observed
    )
    return sort_ratings(merge_ratings(predicted, observed))


def neighbor_ratings(ratings: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Join each neighbour to its ratings. Returns the columns of `neighbors`, user_id and rating."""
    return fanout_join(rename_columns(ratings, item="neighbor"), neighbors, "neighbor")


def predict_ratings(
    ratings: DataFrame, neighbors: DataFrame, min_neighbors: int = MIN_NEIGHBORS
) -> DataFrame:
    """Predict ratings as the similarity-weighted mean of each user's raw ratings of a target's neighbours.

    Returns item, user_id, predicted and n_neighbors, including for pairs that are already rated.
    """
    return _aggregate_weighted_means(
        neighbor_ratings(ratings, neighbors), min_neighbors, predicted="rating"
    )


def target_ratings(matrix: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return the observed ratings of the targets, the only ratings that can overlap with a prediction."""
    return select_keys(matrix, "item", neighbors.select("target"))


def exclude_observed(predicted: DataFrame, observed: DataFrame) -> DataFrame:
    """Drop predictions for pairs that have an observed rating."""
    return predicted.join(observed, PAIR_KEYS, "left_anti")


def merge_ratings(predicted: DataFrame, observed: DataFrame) -> DataFrame:
    """Union predictions, truncated to 3 decimals, with observed ratings: item, user_id, rating, is_predicted."""
    predictions = predicted.select(
        *PAIR_KEYS,
        truncate_decimals("predicted").alias("rating"),
        F.lit(True).alias("is_predicted"),
    )
    return predictions.union(observed.select(*PAIR_KEYS, "rating", F.lit(False)))


def sort_ratings(df: DataFrame) -> DataFrame:
    """Order by item, then user, then descending rating."""
    return df.orderBy(*PAIR_KEYS, F.desc("rating"))


def weighted_mean(value_expr: str) -> Column:
    """Return an aggregate for the mean of a SQL expression, weighted by `sim`."""
    return F.expr(f"try_divide(sum(sim * ({value_expr})), sum(sim))")


def pair_evidence(
    pairs: DataFrame, matrix: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Expand distinct (item, user_id) pairs to one row per neighbour of the item that the user rated.

    Adds rank, neighbor, sim and rating. Most users have rated few of the neighbours, so a small Bloom
    filter of each user's items drops most of the unrated ones before the shuffle.
    """
    bloom_cols = [f"_filter_{i}" for i in range(_FILTER_WORDS)]

    def build_bit_mask(item_col: str, name: str) -> str:
        return f"shiftleft(1L, hash({item_col}, '{name}') & 63)"

    bloom_filters = matrix.groupBy("user_id").agg(
        *(
            F.expr(f"bit_or({build_bit_mask('item', name)}) as {name}")
            for name in bloom_cols
        )
    )
    pairs_with_filters = lookup_join(pairs, bloom_filters, ["user_id"])
    return (
        fanout_join(
            pairs_with_filters, rename_columns(neighbors, target="item"), "item"
        )
        .where(
            " and ".join(
                f"{name} & {build_bit_mask('neighbor', name)} != 0"
                for name in bloom_cols
            )
        )
        .drop(*bloom_cols)
        .join(matrix.withColumnRenamed("item", "neighbor"), ["user_id", "neighbor"])
    )


def expected_ratings(
    df: DataFrame,
    matrix: DataFrame,
    neighbors: DataFrame,
    min_neighbors: int = MIN_NEIGHBORS,
) -> DataFrame:
    """Add n_neighbors and `expected` (null with too few rated neighbours) to rows that have item and user_id."""
    rated_neighbors = pair_evidence(df.select(*PAIR_KEYS).distinct(), matrix, neighbors)
    scores = rated_neighbors.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("n_neighbors"),
        F.when(F.count("*") >= min_neighbors, weighted_mean("rating")).alias(
            "expected"
        ),
    )
    return lookup_join(df, scores, PAIR_KEYS, "left").fillna(0, ["n_neighbors"])


def prediction_evidence(
    matrix: DataFrame, neighbors: DataFrame, min_neighbors: int = MIN_NEIGHBORS
) -> DataFrame:
    """Return the ratings that contribute to each unrated pair's prediction: item, user_id, neighbor, sim, rating, weight."""
    neighbors = materialize(neighbors)
    contributions = neighbor_ratings(matrix, neighbors).withColumnRenamed(
        "target", "item"
    )
    pair_window = Window.partitionBy(*PAIR_KEYS)
    return (
        exclude_observed(contributions, target_ratings(matrix, neighbors))
        .withColumn("weight", F.col("sim") / F.sum("sim").over(pair_window))
        .withColumn("n_neighbors", F.count("*").over(pair_window))
        .where(F.col("n_neighbors") >= min_neighbors)
        .select(*PAIR_KEYS, "neighbor", "sim", "rating", "weight")
    )


def baseline_adjusted(
    matrix: DataFrame, neighbors: DataFrame, min_neighbors: int = MIN_NEIGHBORS
) -> DataFrame:
    """Predict unrated pairs using the item mean as a baseline: item, user_id, adjusted, plain, n_neighbors.

    Each neighbour's rating is offset by the difference between the two item means before weighting.
    """
    neighbors = materialize(neighbors)
    observed = target_ratings(matrix, neighbors)
    means = item_means(matrix)
    for side in ("target", "neighbor"):
        neighbors = lookup_join(
            neighbors,
            rename_columns(means, item=side, item_mean=f"{side}_mean"),
            [side],
        )
    adjusted_expr = "rating - neighbor_mean + target_mean"
    predicted = _aggregate_weighted_means(
        neighbor_ratings(matrix, neighbors),
        min_neighbors,
        adjusted=adjusted_expr,
        plain="rating",
    )
    return exclude_observed(predicted, observed)


def top_users_per_item(
    matrix: DataFrame, neighbors: DataFrame, k: int = 100
) -> DataFrame:
    """Select each target's top `k` users by predicted rating, excluding users who already rated it.

    Returns item, rank, user_id, rating and n_neighbors.
    """
    neighbors = materialize(neighbors)
    candidates = _unrated_predictions(
        predict_ratings(matrix, neighbors), target_ratings(matrix, neighbors)
    )
    top_users = top_k(
        candidates, [F.desc("rating"), F.desc("n_neighbors"), "user_id"], k, by=["item"]
    )
    return top_users.select("item", "rank", "user_id", "rating", "n_neighbors")


def top_items_per_user(
    matrix: DataFrame, neighbors: DataFrame, k: int = 10
) -> DataFrame:
    """Select each user's top `k` unrated items from the neighbours of the items they rated.

    Returns user_id, rank, item, score and n_sources.
    """
    matrix = materialize(matrix)
    contributions = tiled_join(
        matrix,
        neighbors.selectExpr("target as item", "neighbor as target", "sim"),
        "item",
    )
    candidates = _unrated_predictions(
        _aggregate_weighted_means(contributions, MIN_NEIGHBORS, predicted="rating"),
        matrix,
    )
    top_items = top_k(
        candidates, [F.desc("rating"), F.desc("n_neighbors"), "item"], k, by=["user_id"]
    )
    return top_items.selectExpr(
        "user_id", "rank", "item", "rating as score", "n_neighbors as n_sources"
    )


def target_coverage(
    ratings: DataFrame,
    targets: Keys,
    min_raters: int = MIN_RATERS,
    min_items: int = MIN_ITEMS,
) -> DataFrame:
    """Report each target's row counts per pipeline stage, given the latest ratings before any support filter.

    Returns item, n_raters, n_observed, n_neighbors, n_predicted and status.
    """
    ratings = materialize(ratings)
    target_items = key_table(ratings, "item", targets)
    matrix = materialize(supported_ratings(ratings, min_raters, min_items))
    neighbors = materialize(top_neighbors(item_similarity(matrix, target_items)))
    observed = select_keys(matrix, "item", target_items)
    stages = {
        "n_raters": select_keys(ratings, "item", target_items),
        "n_observed": observed,
        "n_neighbors": neighbors.withColumnRenamed("target", "item"),
        "n_predicted": exclude_observed(predict_ratings(matrix, neighbors), observed),
    }
    report = target_items
    for name, stage_df in stages.items():
        report = report.join(
            stage_df.groupBy("item").agg(F.count("*").alias(name)), "item", "left"
        )
    status = (
        F.when(F.col("n_raters") == 0, "unknown")
        .when(F.col("n_raters") < min_raters, "too_few_raters")
        .when(F.col("n_observed") == 0, "no_active_raters")
        .when(F.col("n_neighbors") < MIN_NEIGHBORS, "too_few_neighbors")
        .when(F.col("n_predicted") == 0, "no_candidates")
        .otherwise("served")
    )
    return report.fillna(0, list(stages)).withColumn("status", status)


def recommendation_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two results of `recommend`.

    Returns item, user_id, old_rating, old_predicted, new_rating, new_predicted and change (added,
    removed, changed or same).
    """
    old, new = (
        df.selectExpr(
            *PAIR_KEYS,
            f"rating as {prefix}_rating",
            f"is_predicted as {prefix}_predicted",
        )
        for df, prefix in [(old, "old"), (new, "new")]
    )
    change = (
        F.when(F.col("old_predicted").isNull(), "added")
        .when(F.col("new_predicted").isNull(), "removed")
        .when(
            F.expr("old_rating = new_rating and old_predicted = new_predicted"), "same"
        )
        .otherwise("changed")
    )
    return old.join(new, PAIR_KEYS, "full").withColumn("change", change)


def _aggregate_weighted_means(
    contributions: DataFrame, min_neighbors: int, **value_exprs: str
) -> DataFrame:
    """Compute weighted means and n_neighbors per target (as item) and user with at least `min_neighbors` rows."""
    means = [weighted_mean(expr).alias(name) for name, expr in value_exprs.items()]
    grouped = contributions.groupBy(F.col("target").alias("item"), "user_id")
    return grouped.agg(*means, F.count("*").alias("n_neighbors")).where(
        F.col("n_neighbors") >= min_neighbors
    )


def _unrated_predictions(predicted: DataFrame, observed: DataFrame) -> DataFrame:
    return exclude_observed(predicted, observed).withColumn(
        "rating", truncate_decimals("predicted")
    )
