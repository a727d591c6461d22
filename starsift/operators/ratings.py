"""Build the utility matrix from a review log.

A *log* has the columns item, user_id, rating and time, and may have many rows per item-user pair.
*Ratings* and the *matrix* have item, user_id and rating, with one row per pair.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import finite_or_null
from starsift.operators.joins import group_size
from starsift.operators.relational import (
    latest_per_key,
    filter_min_support,
    require_fields,
)
from starsift.workspace import (
    materialize,
    materialize_as_table,
    get_materialized_size,
    create_small_df,
)

PAIR_KEYS = ["item", "user_id"]

# Minimum support for the matrix: raters per item, and remaining items per user.
MIN_RATERS = 25
MIN_ITEMS = 5


def rating_log(
    df: DataFrame,
    item: str = "item",
    user: str = "user_id",
    rating: str = "rating",
    time: str = "time",
) -> DataFrame:
    """Drop incomplete records and standardize the column names."""
    return require_fields(df, [item, user, rating, time]).toDF(
        *PAIR_KEYS, "rating", "time"
    )


def latest_ratings(log: DataFrame) -> DataFrame:
    """Return the latest record for each item-user pair, breaking ties by highest rating."""
    return latest_per_key(log, PAIR_KEYS, "time", ties=["rating"])


def supported_ratings(
    ratings: DataFrame, min_raters: int = MIN_RATERS, min_items: int = MIN_ITEMS
) -> DataFrame:
    """Filter items and then users by minimum support, once each, so an item may end up below `min_raters`."""
    item_filtered = filter_min_support(materialize(ratings), "item", min_raters)
    return filter_min_support(item_filtered, "user_id", min_items)


def utility_matrix(
    df: DataFrame,
    item: str = "item",
    user: str = "user_id",
    rating: str = "rating",
    time: str = "time",
    min_raters: int = MIN_RATERS,
    min_items: int = MIN_ITEMS,
) -> DataFrame:
    """Clean and deduplicate a review log, then apply the support filters. Returns item, user_id and rating."""
    ratings = latest_ratings(rating_log(df, item, user, rating, time)).drop("time")
    return supported_ratings(ratings, min_raters, min_items)


def item_means(ratings: DataFrame) -> DataFrame:
    """Compute each item's mean rating, as a table of item and item_mean for `lookup_join`."""
    return materialize(
        ratings.groupBy("item").agg(F.avg("rating").alias("item_mean"), group_size())
    )


def support_core(
    ratings: DataFrame, min_raters: int = MIN_RATERS, min_items: int = MIN_ITEMS
) -> DataFrame:
    """Repeat the support filters until both thresholds hold at once."""
    ratings = materialize(ratings)
    while True:
        filtered = materialize_as_table(
            supported_ratings(ratings, min_raters, min_items)
        )
        if get_materialized_size(filtered).rows == get_materialized_size(ratings).rows:
            return filtered
        ratings = filtered


def filter_funnel(
    raw_log: DataFrame, min_raters: int = MIN_RATERS, min_items: int = MIN_ITEMS
) -> DataFrame:
    """Summarize the output of each `utility_matrix` stage: stage, n_rows, n_items, n_users, mean_rating.

    `raw_log` has the log schema and still includes incomplete records.
    """
    stages = {"raw": raw_log, "complete": rating_log(raw_log)}
    stages["latest"] = materialize(latest_ratings(stages["complete"]).drop("time"))
    stages["products"] = filter_min_support(stages["latest"], "item", min_raters)
    stages["reviewers"] = filter_min_support(stages["products"], "user_id", min_items)

    labelled = (
        stage.select(F.lit(name).alias("stage"), *PAIR_KEYS, "rating")
        for name, stage in stages.items()
    )
    rows = reduce(DataFrame.union, labelled).withColumn(
        "rating", finite_or_null("rating")
    )
    item_stats = rows.groupBy("stage", "item").agg(
        F.count("*").alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.sum("rating").alias("total"),
    )
    totals = item_stats.groupBy("stage").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("item").alias("n_items"),
        F.try_divide(F.sum("total"), F.sum("n_rated")).alias("mean_rating"),
    )
    user_counts = rows.groupBy("stage").agg(
        F.count_distinct("user_id").alias("n_users")
    )
    return (
        create_small_df(
            raw_log.sparkSession, [(name,) for name in stages], "stage string"
        )
        .join(totals.join(user_counts, "stage"), "stage", "left")
        .fillna(0, ["n_rows", "n_items", "n_users"])
        .select("stage", "n_rows", "n_items", "n_users", "mean_rating")
    )
