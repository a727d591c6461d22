"""Mine closed frequent itemsets of any size: sets of items co-rated by many users.

An itemset is *closed* if no item can be added without reducing its support. Forty items that always co-occur have
a trillion frequent subsets but one closed itemset, so those subsets are never enumerated. Each step adds one item
to a closed itemset and computes the closure. The result is kept only if the closure adds no earlier item, so
every closed itemset is visited exactly once (LCM: Uno, Kiyomi and Arimura, 2004).

All itemsets at the same depth are extended together, using joins and aggregations over their users' rows. Items
are ordered by ascending support, so the most popular ones have the fewest extensions.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.catalogue import catalogue_similarity
from starsift.operators.joins import (
    GROUP_SIZE,
    fanout_join,
    group_size,
    lookup_join,
    with_totals,
)
from starsift.operators.ranking import number_rows
from starsift.workspace import (
    materialize,
    materialize_as_table,
    rename_columns,
    get_materialized_size,
)

MIN_USERS = 25


def bundle_rules(ratings: DataFrame, min_users: int = MIN_USERS) -> DataFrame:
    """Build an association rule per member of each closed itemset with 2+ items and at least `min_users` users.

    Returns bundle (its sorted items), item, n_items, n_users, confidence and lift. Confidence is the fraction of
    users who rated this item among those who rated all the other members, and lift divides it by that fraction
    among all users. `ratings` must have one row per item and user_id; other columns are ignored.
    """
    ratings = materialize(ratings)
    item_counts = ratings.groupBy("item").agg(
        F.count("*").alias("n_raters"), group_size()
    )
    items = materialize(
        number_rows(
            item_counts.where(F.col("n_raters") >= min_users),
            ["n_raters", "item"],
            "member",
        )
    )
    indexed = materialize(
        lookup_join(ratings, items, ["item"]).selectExpr("member as item", "user_id")
    )
    closed = materialize(mine_closed_itemsets(indexed, min_users))

    members = closed.where("size(members) > 1").selectExpr(
        "members as whole", "n_users as support", "explode(members) as member"
    )
    antecedents = lookup_join(members, items.drop(GROUP_SIZE), ["member"]).withColumns(
        {
            "bundle": F.sort_array(
                F.collect_list("item").over(Window.partitionBy("whole"))
            ),
            "members": F.array_remove("whole", F.col("member")),
        }
    )
    # An antecedent is either closed itself or has the same support as the full itemset.
    rules = lookup_join(antecedents, closed, ["members"], "left")
    rules = with_totals(
        rules, ratings.agg(F.count_distinct("user_id").alias("everyone"))
    )
    confidence = "support / coalesce(n_users, support)"
    return rules.selectExpr(
        "bundle",
        "item",
        "bigint(size(whole)) as n_items",
        "support as n_users",
        f"{confidence} as confidence",
        f"{confidence} * everyone / n_raters as lift",
    )


def mine_closed_itemsets(ratings: DataFrame, min_users: int) -> DataFrame:
    """Find all non-empty closed itemsets with at least `min_users` users. Returns members and n_users.

    `ratings` must be a materialized table of item and user_id. A candidate is identified by its `path`, the items
    added to reach it. `rows` holds its conditional database: the remaining items of each of its users. Users with
    identical items are merged, and `weight` counts them.
    """
    frequent_items = (
        ratings.groupBy("item")
        .agg(F.count("*").alias("n_users"))
        .where(F.col("n_users") >= min_users)
    )
    candidates = materialize(
        frequent_items.selectExpr(
            "array(item) as path", "array(item) as members", "n_users"
        )
    )
    rows = _frequent_pair_rows(ratings, min_users)
    results = []
    is_later = F.expr("item > element_at(path, -1)")
    while not results or get_materialized_size(candidates).rows:
        counts = rows.groupBy("path", "item").agg(
            F.sum("weight").alias("n"), group_size()
        )
        counts = materialize_as_table(counts.where(F.col("n") >= min_users))
        implied = counts.withColumnRenamed("n", "n_users").join(
            candidates, ["path", "n_users"], "left_semi"
        )
        closures = implied.groupBy("path").agg(
            F.collect_list("item").alias("added"), F.every(is_later).alias("is_new")
        )
        closed = materialize_as_table(
            candidates.join(closures, "path", "left")
            .where("is_new is not false")
            .selectExpr(
                "path",
                "sort_array(concat(members, coalesce(added, array()))) as members",
                "n_users",
            )
        )
        results.append(closed.drop("path"))

        extensions = lookup_join(counts, closed, ["path"]).where("n < n_users")
        child_exprs = (
            "array_append(path, item) as path",
            "array_append(members, item) as members",
            "n as n_users",
        )
        candidates = materialize_as_table(
            extensions.where(is_later).selectExpr(*child_exprs)
        )
        if get_materialized_size(candidates).rows:
            extension_keys = extensions.select("path", "item", GROUP_SIZE)
            rows = _extended(
                lookup_join(rows, extension_keys, ["path", "item"], "left_semi")
            )
    return reduce(DataFrame.union, results)


def _frequent_pair_rows(ratings: DataFrame, min_users: int) -> DataFrame:
    """Build the conditional database of each single item, restricted to frequent pairs.

    The pairs are found without enumerating all item pairs of high-degree users.
    """
    pairs = catalogue_similarity(
        ratings.withColumn("rating", F.lit(0.0)), min_users, withhold=min_users // 2
    )
    candidates = fanout_join(
        rename_columns(ratings, item="item_a"),
        pairs.select("item_a", "item_b"),
        "item_a",
    )
    co_rated = materialize(
        lookup_join(
            candidates,
            rename_columns(ratings, item="item_b"),
            ["item_b", "user_id"],
            "left_semi",
        )
    )
    both_directions = (
        "stack(2, array(item_a), item_b, array(item_b), item_a) as (path, item)"
    )
    return co_rated.selectExpr(both_directions, "user_id", "1L as weight")


def _extended(rows: DataFrame) -> DataFrame:
    """Project each closed itemset's conditional database onto its extensions by one later item."""
    baskets = rows.groupBy("path", "user_id", "weight").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    merged = baskets.groupBy("path", "items").agg(
        F.min("user_id").alias("user_id"), F.sum("weight").alias("weight")
    )
    return (
        materialize_as_table(merged)
        .selectExpr(
            "*", "explode(filter(items, item -> item > element_at(path, -1))) as added"
        )
        .withColumn("path", F.expr("array_append(path, added)"))
        .selectExpr(
            "path", "explode(array_remove(items, added)) as item", "user_id", "weight"
        )
    )
