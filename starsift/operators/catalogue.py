"""Exact item-item `similarity` across the whole catalogue.

Candidate pairs come from a self-join on user, so a very active user would cause a quadratic blow-up.
Such users (*hubs*) are excluded from candidate generation, which bounds the number of rows produced
per rating. Their ratings are joined back to the candidate pairs afterwards, and the `hubs` module
scores the pairs whose common raters are all hubs.

Each item's most active non-hub raters can also be withheld. As long as fewer than `min_common` are
withheld, no qualifying pair is missed (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import zero_if_negligible, round_for_comparison
from starsift.operators import hubs
from starsift.operators.components import connected_components
from starsift.operators.joins import fanout_join, group_size, lookup_join, tiled_join
from starsift.operators.ranking import top_k
from starsift.operators.ratings import item_means
from starsift.operators.similarity import (
    MIN_COMMON,
    NEIGHBORS,
    center_ratings,
    pair_sums,
    score,
    top_neighbors,
)
from starsift.workspace import materialize, materialize_with_metrics, rename_columns

# Users with more items than this are treated as hubs, as each of their ratings would generate that many pairs.
HEAVY_USER_ITEMS = 500

_BOTH_WAYS = "stack(2, item_a, item_b, item_b, item_a) as (target, neighbor)"


def catalogue_similarity(
    ratings: DataFrame,
    min_common: int = MIN_COMMON,
    withhold: int = 0,
    heavy: int = HEAVY_USER_ITEMS,
    min_sim: float = -1.0,
) -> DataFrame:
    """Return item pairs that meet the `min_common` and `min_sim` thresholds: item_a < item_b, sim, n_common.

    Users with more than `heavy` items are hubs. Candidate generation excludes hubs and each item's `withhold`
    most active raters. These two parameters affect performance only, never the result.
    """
    scored_pairs, hub_only = _score_pairs(
        ratings, min_common, withhold, heavy, hubs.select_by_min_similarity(min_sim)
    )
    return scored_pairs.where(round_for_comparison("sim") >= min_sim).union(hub_only)


def catalogue_neighbors(
    ratings: DataFrame,
    k: int = NEIGHBORS,
    min_common: int = MIN_COMMON,
    heavy: int = HEAVY_USER_ITEMS,
) -> DataFrame:
    """Return the `top_neighbors` of every item in the catalogue."""
    scored_pairs, hub_only = _score_pairs(
        ratings, min_common, 0, heavy, hubs.select_top_k_per_item(k)
    )
    return top_neighbors(
        scored_pairs.selectExpr(_BOTH_WAYS, "sim", "n_common").union(hub_only), k
    )


def strong_pairs(
    ratings: DataFrame,
    min_common: int = 10,
    min_sim: float = 0.5,
    heavy: int = HEAVY_USER_ITEMS,
) -> DataFrame:
    """Return pairs with many common raters and high similarity: item_a, item_b, sim, n_common.

    Few pairs have many common raters, so candidates are prefiltered on each item's less active raters,
    who generate fewer pairs. The full score is computed only for candidates that pass the filter.
    """
    return catalogue_similarity(ratings, min_common, min_common // 2, heavy, min_sim)


def item_families(
    ratings: DataFrame,
    min_common: int = 10,
    min_sim: float = 0.6,
    heavy: int = HEAVY_USER_ITEMS,
) -> DataFrame:
    """Group items into connected components of strong pairs: item, family (minimum item id), family_size."""
    ratings = materialize(ratings)
    scored_pairs, hub_only = _score_pairs(
        ratings, min_common, 0, heavy, hubs.select_spanning_pairs(min_sim)
    )
    edges = scored_pairs.where(round_for_comparison("sim") >= min_sim).union(hub_only)
    families = connected_components(edges.select("item_a", "item_b")).toDF(
        "item", "family", "family_size"
    )
    return (
        ratings.select("item")
        .distinct()
        .join(families, "item", "left")
        .selectExpr(
            "item",
            "coalesce(family, item) as family",
            "coalesce(family_size, 1) as family_size",
        )
    )


def _score_pairs(
    ratings: DataFrame,
    min_common: int,
    withhold: int,
    heavy: int,
    selection: hubs.PairSelection,
) -> tuple[DataFrame, DataFrame]:
    """Return the scores of all pairs with a common non-hub rater, and of the selected hub-only pairs."""
    if not 0 <= withhold < min_common:
        raise ValueError(
            "withhold must be less than min_common, or pairs would be lost"
        )
    ratings = materialize(ratings)
    centered = materialize(center_ratings(ratings, item_means(ratings)))
    activity = ratings.groupBy("user_id").agg(
        F.count("*").alias("n_items"), group_size()
    )
    is_hub = F.col("n_items") > heavy
    activity, metrics = materialize_with_metrics(activity, hubs=F.count_if(is_hub))
    if not withhold and not metrics["hubs"]:
        scored_pairs = score(_search_pairs(centered), min_common)
        return scored_pairs, scored_pairs.limit(0)

    with_activity = materialize(lookup_join(centered, activity, ["user_id"]))
    most_active = top_k(
        with_activity, [F.desc("n_items"), F.desc("user_id")], withhold, by=["item"]
    ).drop("rank")
    withheld = materialize(
        with_activity.where(is_hub).union(most_active.where(~is_hub))
    )
    prefix = materialize(centered.join(withheld, ["item", "user_id"], "left_anti"))
    scored_pairs = score(
        _add_withheld_raters(
            _search_pairs(prefix), withheld, centered, min_common, heavy
        ),
        min_common,
    )
    if (metrics["hubs"] or 0) < min_common:
        return scored_pairs, scored_pairs.limit(0)
    scored_pairs = materialize(scored_pairs)
    hub_only = hubs.hub_only_pairs(
        with_activity.where(is_hub),
        scored_pairs.selectExpr(_BOTH_WAYS),
        min_common,
        selection,
    )
    return scored_pairs, hub_only.withColumn("sim", zero_if_negligible(F.col("sim")))


def _add_withheld_raters(
    candidates: DataFrame,
    withheld: DataFrame,
    centered: DataFrame,
    min_common: int,
    heavy: int,
) -> DataFrame:
    """Add withheld ratings to each candidate pair's partial sums, pruning pairs that cannot reach `min_common`.

    An item's withheld raters are a suffix of its raters sorted by activity. A pair's uncounted common raters
    are therefore all in the suffix that starts earlier. If both suffixes contain only hubs, the shorter one
    is used.
    """
    sort_key = F.struct(
        F.least("n_items", F.lit(heavy + 1)),
        F.when(F.col("n_items") <= heavy, F.col("user_id")),
    )
    suffixes = withheld.groupBy("item").agg(
        F.struct(F.min(sort_key).alias("place"), F.count("*").alias("n")).alias("list")
    )
    pairs = candidates
    suffixes = materialize(suffixes)
    for side in "ab":
        pairs = lookup_join(
            pairs,
            rename_columns(suffixes, item=f"item_{side}", list=f"list_{side}"),
            [f"item_{side}"],
            "left",
        )
    pairs = materialize(
        pairs.where(f"n_common + greatest(list_a.n, list_b.n, 0) >= {min_common}")
    )

    incomplete = pairs.where("list_a is not null and list_b is not null").selectExpr(
        "if(list_a <= list_b, item_a, item_b) as item",
        "if(list_a <= list_b, item_b, item_a) as item_other",
    )
    co_ratings = lookup_join(
        fanout_join(incomplete, withheld, "item"),
        _rename_for_side(centered, "other"),
        ["item_other", "user_id"],
    )
    ordered = co_ratings.selectExpr(
        "least(item, item_other) as item_a",
        "greatest(item, item_other) as item_b",
        "if(item < item_other, rating, other) as a",
        "if(item < item_other, other, rating) as b",
    )
    terms = pairs.select(*candidates.columns).union(
        ordered.selectExpr("item_a", "item_b", "a * b", "a * a", "b * b", "1")
    )
    return terms.groupBy("item_a", "item_b").agg(
        *pair_sums("ab", "aa", "bb", "n_common")
    )


def _search_pairs(centered: DataFrame) -> DataFrame:
    """Compute the upper triangle of the sparse product of the rating matrix and its transpose."""
    co_ratings = tiled_join(
        _rename_for_side(centered, "a"), _rename_for_side(centered, "b"), "user_id"
    ).where("item_a < item_b")
    return co_ratings.groupBy("item_a", "item_b").agg(
        *pair_sums("a * b", "a * a", "b * b", "1")
    )


def _rename_for_side(centered: DataFrame, name: str) -> DataFrame:
    return rename_columns(centered, item=f"item_{name}", rating=name)
