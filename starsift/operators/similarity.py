"""Item-item similarity, computed over the users who rated both items.

    sim = sum(a * b) / sqrt((sum(a^2) + eps) * (sum(b^2) + eps))

a and b are centred on each item's mean over *all* its raters, but the sums run over *shared* raters
only. That makes it neither a correlation nor the cosine similarity of the full rating vectors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import zero_if_negligible, round_for_comparison
from starsift.operators.joins import fanout_join, lookup_join
from starsift.operators.ranking import top_k
from starsift.operators.ratings import PAIR_KEYS, item_means
from starsift.operators.relational import Keys, key_column, select_keys
from starsift.workspace import materialize, rename_columns

# Model constants: neighbours per item, minimum shared raters per pair, and an epsilon to avoid 0/0.
NEIGHBORS = 50
MIN_COMMON = 2
EPSILON = 2.0**-52


def co_ratings(ratings: DataFrame, targets: Keys) -> DataFrame:
    """Join each target item's ratings to the same users' ratings of other items.

    Returns target, neighbor, user_id, target_rating and neighbor_rating. Targets are filtered before
    the join, so a user yields (targets rated) x (items rated) rows.
    """
    ratings = materialize(ratings)
    return _join_co_ratings(select_keys(ratings, "item", targets), ratings)


def item_similarity(
    ratings: DataFrame, targets: Keys, min_common: int = MIN_COMMON
) -> DataFrame:
    """Score each target against items with at least `min_common` shared raters: target, neighbor, sim, n_common."""
    return observed_and_similar(ratings, targets, min_common)[1]


def observed_and_similar(
    ratings: DataFrame, targets: Keys, min_common: int
) -> tuple[DataFrame, DataFrame]:
    """Return the targets' observed ratings (a reused intermediate result) and their `item_similarity`."""
    ratings = materialize(ratings)
    means = item_means(ratings)
    # `means` already has each item's row count, so selecting the targets through it avoids another count.
    target_ratings = lookup_join(
        ratings,
        means.join(key_column(ratings, "item", targets), "item", "left_semi"),
        ["item"],
    )
    centered = zero_if_negligible(F.col("rating") - F.col("item_mean"))
    target_ratings = materialize(
        target_ratings.select(
            *PAIR_KEYS, centered.alias("rating"), F.col("rating").alias("observed")
        )
    )
    rating_pairs = _join_co_ratings(target_ratings, ratings)
    # Aggregate by rating value before centring the neighbours, to avoid a join on the full matrix.
    partial_sums = rating_pairs.groupBy("target", "neighbor", "neighbor_rating").agg(
        F.expr("sum(target_rating) as a"),
        F.expr("sum(target_rating * target_rating) as aa"),
        F.expr("count(*) as n"),
    )
    sums = (
        lookup_join(partial_sums, rename_columns(means, item="neighbor"), ["neighbor"])
        .withColumn(
            "b", zero_if_negligible(F.col("neighbor_rating") - F.col("item_mean"))
        )
        .groupBy("target", "neighbor")
        .agg(*pair_sums("a * b", "aa", "n * b * b", "n"))
    )
    return target_ratings.selectExpr(*PAIR_KEYS, "observed as rating"), score(
        sums, min_common
    )


def top_neighbors(sims: DataFrame, k: int = NEIGHBORS) -> DataFrame:
    """Return each target's top `k` neighbours with positive similarity: target, rank, neighbor, sim, n_common.

    Ties are broken by most shared raters, then by lowest neighbour ID.
    """
    ranked = top_k(
        sims.where(round_for_comparison("sim") > 0),
        [round_for_comparison("sim").desc(), F.desc("n_common"), "neighbor"],
        k,
        ["target"],
    )
    return ranked.select("target", "rank", "neighbor", "sim", "n_common")


def center_ratings(ratings: DataFrame, means: DataFrame) -> DataFrame:
    """Subtract the item mean from each rating. `means` is the output of `item_means`."""
    centered = zero_if_negligible(F.col("rating") - F.col("item_mean"))
    return lookup_join(ratings, means, ["item"]).select(
        *PAIR_KEYS, centered.alias("rating")
    )


def pair_sums(ab: str, aa: str, bb: str, n_common: str) -> list[Column]:
    """Build the four sum aggregates for an item pair from SQL expressions for their terms."""
    terms = {"ab": ab, "aa": aa, "bb": bb, "n_common": n_common}
    return [F.expr(f"sum({term}) as {name}") for name, term in terms.items()]


def score(sums: DataFrame, min_common: int) -> DataFrame:
    """Compute similarity from item pairs and their `pair_sums`. Returns both item columns, sim and n_common."""
    sim = F.col("ab") / F.sqrt((F.col("aa") + EPSILON) * (F.col("bb") + EPSILON))
    return sums.where(F.col("n_common") >= min_common).select(
        *sums.columns[:2], zero_if_negligible(sim).alias("sim"), "n_common"
    )


def _join_co_ratings(target_ratings: DataFrame, ratings: DataFrame) -> DataFrame:
    target_df = rename_columns(target_ratings, item="target", rating="target_rating")
    neighbor_df = rename_columns(ratings, item="neighbor", rating="neighbor_rating")
    rating_pairs = fanout_join(neighbor_df, target_df, "user_id").where(
        "target != neighbor"
    )
    return rating_pairs.select(
        "target", "neighbor", "user_id", "target_rating", "neighbor_rating"
    )
