"""Item-based rating predictions, top-N recommendations and holdout evaluation on the review archive."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import evaluation, prediction
from starsift.operators.catalogue import catalogue_neighbors
from starsift.operators.ratings import PAIR_KEYS, latest_ratings
from starsift.operators.relational import select_keys
from starsift.operators.similarity import item_similarity, top_neighbors
from starsift.plans.inputs import (
    HOLDOUT_START,
    load_archive_log,
    load_archive_matrix,
    load_target_products,
)
from starsift.sources.reviews import rename_to_review_columns
from starsift.workspace import materialize

_TARGET_COLUMN_RENAMES = {"item": "target", "user_id": "reviewer_id"}


def recommend(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all observed and predicted ratings for the target products, based on the review archive.

    Reads reviews and targets. Columns: asin, reviewer_id, rating, is_predicted.
    """
    return rename_to_review_columns(
        prediction.recommend(
            load_archive_matrix(spark, warehouse),
            load_target_products(spark, warehouse),
        )
    )


def neighbor_ratings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all ratings of each target's neighbors, even where a reviewer has too few for a prediction.

    Reads reviews and targets. Columns: target, reviewer_id, neighbor, sim, rating.
    """
    ratings = prediction.neighbor_ratings(*_build_target_model(spark, warehouse))
    return rename_to_review_columns(
        ratings.select("target", "user_id", "neighbor", "sim", "rating")
    )


def predict_ratings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict target ratings from similar products and join the observed rating where available.

    Reads reviews and targets. Columns: target, reviewer_id, predicted, n_neighbors, observed.
    """
    matrix, neighbors = _build_target_model(spark, warehouse)
    observed = prediction.target_ratings(matrix, neighbors).withColumnRenamed(
        "rating", "observed"
    )
    return (
        prediction.predict_ratings(matrix, neighbors)
        .join(observed, PAIR_KEYS, "left")
        .withColumnsRenamed(_TARGET_COLUMN_RENAMES)
    )


def prediction_evidence(spark: SparkSession, warehouse: str) -> DataFrame:
    """Break each prediction down into the reviewer's ratings of similar products and their weights.

    Reads reviews and targets. Columns: target, reviewer_id, neighbor, sim, rating, weight.
    """
    return prediction.prediction_evidence(
        *_build_target_model(spark, warehouse)
    ).withColumnsRenamed(_TARGET_COLUMN_RENAMES)


def baseline_adjusted_predictions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict ratings using each target's mean as the baseline, correcting for the neighbors' item bias.

    Reads reviews and targets. Columns: target, reviewer_id, adjusted, plain, n_neighbors.
    """
    return prediction.baseline_adjusted(
        *_build_target_model(spark, warehouse)
    ).withColumnsRenamed(_TARGET_COLUMN_RENAMES)


def top_users_per_target(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top 100 reviewers per target by predicted rating, excluding those who already rated it.

    Reads reviews and targets. Columns: target, rank, reviewer_id, rating, n_neighbors.
    """
    return prediction.top_users_per_item(
        *_build_target_model(spark, warehouse)
    ).withColumnsRenamed(_TARGET_COLUMN_RENAMES)


def target_coverage(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report whether each target has predictions and, if not, which stage filtered it out.

    Reads reviews and targets. Columns: asin, n_raters, n_observed, n_neighbors, n_predicted, status.
    """
    ratings = latest_ratings(load_archive_log(spark, warehouse)).drop("time")
    return rename_to_review_columns(
        prediction.target_coverage(ratings, load_target_products(spark, warehouse))
    )


def top_products_per_user(spark: SparkSession, warehouse: str) -> DataFrame:
    """Recommend the top 10 unrated products per reviewer from the neighbors of the products they rated.

    Reads reviews. Columns: reviewer_id, rank, asin, score, n_sources.
    """
    matrix = load_archive_matrix(spark, warehouse)
    return rename_to_review_columns(
        prediction.top_items_per_user(matrix, catalogue_neighbors(matrix))
    )


def recommender_holdout_error(spark: SparkSession, warehouse: str) -> DataFrame:
    """Measure coverage and prediction error on a time-based holdout set for 5, 10, 20 and 50 neighbors.

    Reads reviews. Columns: k, n_test, n_predicted, rmse, mae, baseline_rmse.
    """
    return evaluation.holdout_error(
        evaluation.split_by_time(load_archive_log(spark, warehouse), HOLDOUT_START)
    )


def recommender_hit_rate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare the hit rate of top-10 recommendations with a popularity baseline on a time-based holdout set.

    Reads reviews. Columns: method, n_reviewers, n_hits, hit_rate, recall, n_products.
    """
    train, test = evaluation.split_by_time(
        load_archive_log(spark, warehouse), HOLDOUT_START
    )
    user_histories = materialize(select_keys(train, "user_id", test.select("user_id")))
    recommendations = {
        "neighbors": prediction.top_items_per_user(
            user_histories, catalogue_neighbors(train)
        ),
        "popular": evaluation.popular_items(train, user_histories),
    }
    return evaluation.hit_rates(recommendations, test).withColumnsRenamed(
        {"n_users": "n_reviewers", "n_items": "n_products"}
    )


def _build_target_model(
    spark: SparkSession, warehouse: str
) -> tuple[DataFrame, DataFrame]:
    """Return the archive's utility matrix and the materialized nearest neighbors of each target."""
    matrix = load_archive_matrix(spark, warehouse)
    return matrix, materialize(
        top_neighbors(item_similarity(matrix, load_target_products(spark, warehouse)))
    )
