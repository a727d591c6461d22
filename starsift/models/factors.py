"""Matrix factorization: rating = global mean + item bias + user bias + dot(user factors, item factors)."""

from collections.abc import Callable
from functools import partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.hashing import DEFAULT_SEED
from starsift.models.biases import fit_biases
from starsift.operators.arrays import to_lists, to_matrix
from starsift.operators.joins import blocked_lookup, lookup_join
from starsift.sources.sinks import write_result
from starsift.workspace import materialize, get_materialized_size, create_small_df


class FactorModel(NamedTuple):
    """A fitted latent factor model with `items` (item, bias, factors) and `users` (user_id, bias, factors).

    Predictions are clipped to [`low`, `high`], the range of the training ratings.
    """

    items: DataFrame
    users: DataFrame
    rank: int
    mean: float
    low: float
    high: float

    def save(self, folder: str) -> "FactorModel":
        """Save the model to a new folder and return the reloaded copy."""
        spark = self.items.sparkSession
        write_result(self.items, f"{folder}/items")
        write_result(self.users, f"{folder}/users")
        scale = [(self.rank, self.mean, self.low, self.high)]
        write_result(
            create_small_df(
                spark, scale, "rank int, mean double, low double, high double"
            ),
            f"{folder}/scale",
        )
        return self.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FactorModel":
        items, users, scale = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("items", "users", "scale")
        )
        return cls(items, users, *scale.first())

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a `predicted` column to (item, user_id) pairs. Unknown items and users get zero bias and factors."""
        joined = lookup_join(
            pairs, self.items.toDF("item", "item_bias", "traits"), ["item"], "left"
        )
        joined = lookup_join(
            joined,
            self.users.toDF("user_id", "user_bias", "tastes"),
            ["user_id"],
            "left",
        )
        dot_product = " + ".join(f"tastes[{i}] * traits[{i}]" for i in range(self.rank))
        score = self.mean + F.expr(
            f"coalesce(item_bias, 0) + coalesce(user_bias, 0) + coalesce({dot_product}, 0)"
        )
        clipped = F.least(F.greatest(score, F.lit(self.low)), F.lit(self.high))
        return joined.select(*pairs.columns, clipped.alias("predicted"))


def fit_factors(
    ratings: DataFrame,
    rank: int = 8,
    regularization: float = 0.25,
    iterations: int = 10,
    seed: int = DEFAULT_SEED,
) -> FactorModel:
    """Fit the bias model, then fit latent factors to its residuals with alternating least squares (ALS)."""
    ratings = materialize(ratings)
    min_rating, max_rating = ratings.agg(F.min("rating"), F.max("rating")).first()
    biases = fit_biases(ratings, iterations=2)
    residuals = biases.predict(ratings).selectExpr(
        "item", "user_id", "rating - predicted as target"
    )
    items, users = _run_als(residuals, rank, iterations, seed, regularization)
    items = materialize(biases.items.drop("n").join(items, "item"))
    users = materialize(biases.users.drop("n").join(users, "user_id"))
    return FactorModel(items, users, rank, biases.mean, min_rating, max_rating)


def fit_interest(
    pairs: DataFrame,
    rank: int = 8,
    regularization: float = 0.5,
    unobserved_weight: float = 0.1,
    iterations: int = 6,
    seed: int = DEFAULT_SEED,
) -> FactorModel:
    """Fit an implicit-feedback model of which items a user will rate (Hu, Koren and Volinsky, 2008).

    `pairs` holds distinct (item, user_id) pairs, each with target 1. Every possible pair also has target 0 with
    the small `unobserved_weight`. Unlike predicted ratings, these scores are suitable for top-N recommendations.
    """
    observed = pairs.selectExpr("item", "user_id", "1d as target")
    factor_dfs = _run_als(
        observed, rank, iterations, seed, regularization, unobserved_weight
    )
    items, users = (
        df.selectExpr(df.columns[0], "0d as bias", "factors") for df in factor_dfs
    )
    return FactorModel(items, users, rank, mean=0.0, low=0.0, high=1.0)


def least_squares_factors(
    rows: DataFrame,
    key: str | list[str],
    rank: int,
    regularization: float,
    background: np.ndarray | float = 0.0,
) -> DataFrame:
    """Solve for each key's `factors` by ridge regression of `target` on the fixed `factors` in its rows.

    The normal equations are sums, so a hot key can be partially aggregated across any number of tasks and still
    get a single exact solve. Regularization scales with the key's row count. `background` is added to every key's
    Gram matrix, in its flattened upper-triangle form.
    """

    @F.arrow_udf("array<double>")
    def solve(counts: pa.Array, products: pa.Array, moments: pa.Array) -> pa.Array:
        (row_idx, col_idx), gram = np.triu_indices(rank), np.zeros(
            (len(counts), rank, rank)
        )
        gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = (
            to_matrix(products, len(row_idx)) + background
        )
        gram += regularization * counts.to_numpy()[:, None, None] * np.eye(rank)
        return to_lists(
            np.linalg.solve(gram, to_matrix(moments, rank)[:, :, None])[:, :, 0]
        )

    moments = F.expr(
        f"array({', '.join(f'sum(target * factors[{i}])' for i in range(rank))})"
    )
    sums = rows.groupBy(key).agg(
        F.count("*").alias("n"),
        _gram_matrix_agg(rank).alias("products"),
        moments.alias("moments"),
    )
    return sums.withColumn("factors", solve("n", "products", "moments")).drop(
        "n", "products", "moments"
    )


def _run_als(
    rows: DataFrame,
    rank: int,
    iterations: int,
    seed: int,
    regularization: float,
    unobserved_weight: float = 0.0,
) -> tuple[DataFrame, DataFrame]:
    """Run ALS on (item, user_id, target) rows and return the item factors and user factors."""
    rows = materialize(rows)
    initial_factors = F.array(
        *(F.xxhash64("user_id", F.lit(seed), F.lit(i)) / 2.0**63 for i in range(rank))
    )
    users = rows.select("user_id").distinct().withColumn("factors", initial_factors)
    if not get_materialized_size(rows).rows:
        return rows.select("item", initial_factors.alias("factors")), users

    def update_factors(
        per_key: Callable[..., DataFrame], fixed: DataFrame
    ) -> DataFrame:
        background = unobserved_weight and unobserved_weight * np.array(
            fixed.agg(_gram_matrix_agg(rank)).first()[0]
        )
        solve = partial(
            least_squares_factors,
            rank=rank,
            regularization=regularization,
            background=background,
        )
        return materialize(per_key(fixed, solve))

    with blocked_lookup(rows, "user_id", "item") as per_item, blocked_lookup(
        rows, "item", "user_id"
    ) as per_user:
        for _ in range(iterations):
            items = update_factors(per_item, users)
            users = update_factors(per_user, items)
    return items, users


def _gram_matrix_agg(rank: int) -> Column:
    """Build an aggregate expression for the upper triangle of the Gram matrix of `factors`."""
    index_pairs = combinations_with_replacement(range(rank), 2)
    return F.expr(
        f"array({', '.join(f'sum(factors[{i}] * factors[{j}])' for i, j in index_pairs)})"
    )
