"""Offline evaluation of recommenders using a time-based train/test split."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.catalogue import catalogue_neighbors
from starsift.operators.joins import lookup_join, with_totals
from starsift.operators.prediction import MIN_NEIGHBORS, pair_evidence, weighted_mean
from starsift.operators.ranking import number_rows, top_k
from starsift.operators.ratings import (
    MIN_ITEMS,
    MIN_RATERS,
    PAIR_KEYS,
    item_means,
    latest_ratings,
    utility_matrix,
)
from starsift.operators.relational import select_keys
from starsift.workspace import materialize, create_small_df


class Split(NamedTuple):
    """A training matrix, and test pairs with the columns item, user_id, actual and item_mean."""

    train: DataFrame
    test: DataFrame


def split_by_time(
    log: DataFrame,
    cutoff: int,
    min_raters: int = MIN_RATERS,
    min_items: int = MIN_ITEMS,
) -> Split:
    """Split ratings at `cutoff`. The test set keeps only new pairs whose item and user appear in the training set."""
    train = materialize(
        utility_matrix(
            log.where(F.col("time") < cutoff),
            min_raters=min_raters,
            min_items=min_items,
        )
    )
    holdout = latest_ratings(log.where(F.col("time") >= cutoff)).selectExpr(
        *PAIR_KEYS, "rating as actual"
    )
    known_item_pairs = lookup_join(
        holdout.join(train, PAIR_KEYS, "left_anti"), item_means(train), ["item"]
    )
    return Split(
        train,
        materialize(select_keys(known_item_pairs, "user_id", train.select("user_id"))),
    )


def holdout_error(split: Split, sizes: Sequence[int] = (5, 10, 20, 50)) -> DataFrame:
    """Compute coverage and error for each neighbourhood size: k, n_test, n_predicted, rmse, mae, baseline_rmse.

    The baseline predicts the item's mean rating and is evaluated on the same pairs.
    """
    evidence = pair_evidence(
        split.test, split.train, catalogue_neighbors(split.train, max(sizes))
    )
    predicted = (
        evidence.withColumn("k", F.explode(F.lit(list(sizes))))
        .where("rank <= k")
        .groupBy("k", *split.test.columns)
        .agg(
            weighted_mean("rating").alias("predicted"),
            F.count("*").alias("n_neighbors"),
        )
        .where(F.col("n_neighbors") >= MIN_NEIGHBORS)
    )
    errors = predicted.groupBy("k").agg(
        *_error_metrics(),
        F.expr("sqrt(avg(pow(item_mean - actual, 2))) as baseline_rmse")
    )
    k_values = create_small_df(split.test.sparkSession, [(k,) for k in sizes], "k int")
    test_counts = with_totals(k_values, split.test.agg(F.count("*").alias("n_test")))
    return test_counts.join(errors, "k", "left").fillna(0, ["n_predicted"])


def prediction_errors(
    predictions: Mapping[str, DataFrame], test: DataFrame
) -> DataFrame:
    """Evaluate each method's predictions (item, user_id, predicted): method, n_test, n_predicted, rmse, mae."""

    def evaluate(method: str, predicted: DataFrame) -> DataFrame:
        return test.join(
            predicted.select(*PAIR_KEYS, "predicted"), PAIR_KEYS, "left"
        ).agg(
            F.lit(method).alias("method"),
            F.count("*").alias("n_test"),
            *_error_metrics()
        )

    return reduce(
        DataFrame.union,
        (evaluate(method, predicted) for method, predicted in predictions.items()),
    )


def popular_items(matrix: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most-rated items in `matrix` that each user in `ratings` has not rated: user_id, rank, item.

    These items rank within `k` positions of the top or of an item the user has rated. Generating `k`
    candidate positions per rating therefore avoids a cross join between users and the full ranking.
    """
    ranking = materialize(
        number_rows(
            matrix.groupBy("item").count(), [F.desc("count"), "item"], "place"
        ).drop("count")
    )
    rated = lookup_join(ratings, ranking, ["item"]).select("user_id", "place")
    start_positions = rated.union(
        ratings.select("user_id").distinct().withColumn("place", F.lit(0))
    )
    unrated = (
        start_positions.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(k))))
        .groupBy("user_id", (F.col("place") + F.col("step")).alias("place"))
        .agg(F.min("step").alias("step"))
        .where("step > 0")
    )
    return lookup_join(
        top_k(unrated, ["place"], k, by=["user_id"]), ranking, ["place"]
    ).select("user_id", "rank", "item")


def hit_rates(recommendations: Mapping[str, DataFrame], test: DataFrame) -> DataFrame:
    """Evaluate each method's recommendations (user_id, item), generated for the users in `test`.

    Returns method, n_users, n_hits, hit_rate, recall and n_items (the number of distinct recommended items).
    """

    def evaluate(method: str, recommended: DataFrame) -> DataFrame:
        recommended = materialize(recommended.select(*PAIR_KEYS))
        per_user = (
            test.join(recommended.withColumn("hit", F.lit(True)), PAIR_KEYS, "left")
            .groupBy("user_id")
            .agg(F.count("hit").alias("hits"), F.count("*").alias("pairs"))
        )
        summary = per_user.agg(
            F.lit(method).alias("method"),
            F.count("*").alias("n_users"),
            F.expr("coalesce(sum(hits), 0) as n_hits"),
            F.expr("avg(cast(hits > 0 as double)) as hit_rate"),
            F.expr("avg(hits / pairs) as recall"),
        )
        return with_totals(
            summary, recommended.agg(F.count_distinct("item").alias("n_items"))
        )

    return reduce(
        DataFrame.union,
        (
            evaluate(method, recommended)
            for method, recommended in recommendations.items()
        ),
    )


def _error_metrics() -> list[Column]:
    return [
        F.expr("count(predicted) as n_predicted"),
        F.expr("sqrt(avg(pow(predicted - actual, 2))) as rmse"),
        F.expr("avg(abs(predicted - actual)) as mae"),
    ]
