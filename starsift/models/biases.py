"""Baseline rating model: rating = global mean + item bias + user bias."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import blocked_lookup, lookup_join
from starsift.workspace import materialize, rename_columns


class Biases(NamedTuple):
    """Fitted biases for `items` (item, n, bias) and `users` (user_id, n, bias), where n is the rating count."""

    mean: float
    items: DataFrame
    users: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a `predicted` column to (item, user_id) pairs. Unknown items and users get a bias of 0."""
        joined = lookup_join(
            pairs,
            rename_columns(self.items, n="_n_raters", bias="_item_bias"),
            ["item"],
            "left",
        )
        joined = lookup_join(
            joined,
            rename_columns(self.users, n="_n_rated", bias="_user_bias"),
            ["user_id"],
            "left",
        )
        predicted = self.mean + F.expr(
            "coalesce(_item_bias, 0) + coalesce(_user_bias, 0)"
        )
        return joined.select(*pairs.columns, predicted.alias("predicted"))


def fit_biases(
    ratings: DataFrame, iterations: int = 10, shrinkage: float = 10.0
) -> Biases:
    """Fit item and user biases by alternately setting them to their mean residual for `iterations` rounds.

    Each mean includes `shrinkage` pseudo-ratings with zero residual, so biases with few ratings shrink toward 0.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    ratings = materialize(ratings)
    global_mean = ratings.agg(F.avg("rating")).first()[0] or 0.0

    def update_biases(with_fixed_bias: DataFrame, keys: list[str]) -> DataFrame:
        residual_sum = F.sum(F.col("rating") - global_mean - F.col("bias"))
        return with_fixed_bias.groupBy(keys).agg(
            F.count("*").alias("n"),
            (residual_sum / (F.count("*") + shrinkage)).alias("bias"),
        )

    with blocked_lookup(ratings, "user_id", "item") as per_item, blocked_lookup(
        ratings, "item", "user_id"
    ) as per_user:
        user_biases = None
        for _ in range(iterations):
            if user_biases is None:
                item_biases = update_biases(
                    ratings.withColumn("bias", F.lit(0.0)), ["item"]
                )
            else:
                item_biases = per_item(user_biases.drop("n"), update_biases)
            item_biases = materialize(item_biases)
            user_biases = materialize(per_user(item_biases.drop("n"), update_biases))
    return Biases(global_mean, item_biases, user_biases)
