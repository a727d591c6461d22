"""Lockstep detection: find users who repeatedly give the same items the same rating at about the same time.

Two users *match* on an item if their ratings of it are equal and close in time. On a popular item nearly
every user matches thousands of others, so a per-item self-join is avoided. Three exact steps limit the candidates:

- Users with identical ratings, such as a bot farm, are deduplicated to one representative.
- Each user's ratings are ordered from least to most frequent. The first match of a linked pair must be followed
  by enough ratings for the other matches, so no search starts from a user's most frequent ratings (prefix filtering).
- A user in a large bucket is re-bucketed by their next possible match as well, if that yields fewer
  candidates. A bucket of users who share two or three popular items is thereby split on all of them at once.

Most candidate pairs still share little more than the rating they were bucketed on. Each pair's hash signatures are
therefore compared first, and only the pairs that could be linked are expanded into one row per rating.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.components import connected_components
from starsift.operators.joins import (
    GROUP_SIZE,
    fanout_join,
    group_size,
    lookup_join,
    tiled_join,
)
from starsift.operators.ranking import with_preceding_aggregates
from starsift.operators.relational import filter_min_support
from starsift.workspace import (
    materialize,
    materialize_as_table,
    rename_columns,
    get_materialized_size,
)

MIN_ITEMS = 3
WINDOW_SECONDS = 30 * 24 * 60 * 60
# Buckets with at most this many users are not worth splitting.
SMALL_CROWD = 32
# Users with more ratings than this get no hash signature, so all their candidates are verified rating by rating.
MAX_LISTED = 2000


def lockstep_groups(
    ratings: DataFrame, min_items: int = MIN_ITEMS, window: int = WINDOW_SECONDS
) -> DataFrame:
    """Link users who match on at least `min_items` items, and group them into connected components.

    `ratings` has one row per item and user_id, with rating and an integer time. Matching ratings are at most
    `window` apart. Returns one row per linked user: user_id, group_id (the group's lowest user_id), group_size,
    n_links, and n_items, the number of items on which the user matches any user linked to them.
    """
    if min_items < 1 or window < 0:
        raise ValueError("min_items must be positive, and the window not negative")
    active_ratings = filter_min_support(materialize(ratings), "user_id", min_items)
    shared_ratings = materialize(
        _with_group_count(active_ratings, ["item", "rating"], "commonness").where(
            "commonness > 1"
        )
    )
    user_mapping = _group_identical_users(shared_ratings, min_items)
    representatives = materialize(
        user_mapping.where("user_id = leader")
        .drop("leader")
        .withColumn(GROUP_SIZE, F.col("n"))
    )
    deduped = materialize(lookup_join(shared_ratings, representatives, ["user_id"]))

    self_pairs = representatives.where("copies > 1").selectExpr(
        "user_id", "user_id as other"
    )
    candidates = _prune_candidate_pairs(
        _generate_candidate_pairs(deduped, min_items, window),
        deduped,
        min_items,
        window,
    )
    matches = _coincidences(candidates.union(self_pairs), deduped, window)
    linked_matches = _with_group_count(
        materialize(matches), ["user_id", "other"], "n"
    ).where(F.col("n") >= min_items)
    both_directions = "stack(2, user_id, other, other_copies, other, user_id, copies) as (leader, other, copies)"
    linked_matches = materialize(linked_matches.selectExpr("item", both_directions))

    edges = materialize(linked_matches.drop("item").distinct())
    counts = edges.groupBy("leader").agg(
        F.expr("sum(copies - int(leader = other)) as n_links")
    )
    counts = counts.join(
        linked_matches.groupBy("leader").agg(F.count_distinct("item").alias("n_items")),
        "leader",
    )
    groups = connected_components(edges.select("leader", "other")).selectExpr(
        "node as leader", "component as group_id"
    )
    members = materialize(
        lookup_join(user_mapping, groups.join(counts, "leader"), ["leader"])
    )
    members_with_size = _with_group_count(members, ["group_id"], "group_size")
    return members_with_size.select(
        "user_id", "group_id", "group_size", "n_links", "n_items"
    )


def _group_identical_users(ratings: DataFrame, min_items: int) -> DataFrame:
    """Map each user with `n` >= `min_items` ratings to `leader`, the lowest user_id with identical ratings.

    `copies` is the number of users with that set of ratings. Sets are compared by a 128-bit digest.
    """
    digest_exprs = [
        F.bit_xor(F.xxhash64(F.lit(half), "item", "rating", "time")).alias(half)
        for half in ("left", "right")
    ]
    profiles = (
        ratings.groupBy("user_id")
        .agg(F.count("*").alias("n"), *digest_exprs)
        .where(F.col("n") >= min_items)
    )
    profiles = materialize(profiles)
    digest_cols = ["left", "right"]
    representatives = profiles.groupBy(*digest_cols).agg(
        F.min("user_id").alias("leader"), F.count("*").alias("copies"), group_size()
    )
    return materialize(
        lookup_join(profiles, representatives, digest_cols).drop(*digest_cols)
    )


def _generate_candidate_pairs(
    ratings: DataFrame, min_items: int, window: int
) -> DataFrame:
    """Return distinct candidate pairs: user_id and `other`, a user with at least as many ratings.

    A bucket (the `crowd` column) holds users who share some ratings, each within a time range two windows long.
    For any two users in a bucket, either one is paired with all its members, or both move to a common sub-bucket.
    """
    tokens = ratings.selectExpr(
        "user_id",
        "n",
        "commonness",
        "xxhash64(item, rating) as verdict",
        f"time div {max(window, 1)} as period",
    )
    order = [F.desc("commonness"), F.desc("verdict")]
    tokens = with_preceding_aggregates(
        tokens.withColumn("remaining", F.lit(1).cast("long")),
        ["user_id"],
        order,
        remaining=F.sum,
    )
    tokens = materialize(tokens.fillna(0, "remaining").drop("commonness"))

    def assign_buckets(
        rows: DataFrame, parent_bucket: Column, min_remaining: int
    ) -> DataFrame:
        prefix = rows.where(F.col("remaining") >= min_remaining)
        windowed = prefix.withColumn(
            "period", F.expr("explode(array(period, period - 1))")
        )
        bucketed = windowed.withColumn(
            "crowd", F.xxhash64(parent_bucket, "verdict", "period")
        ).drop("verdict", "period")
        return materialize_as_table(
            _with_group_count(materialize(bucketed), ["crowd"], "size")
        )

    members = assign_buckets(tokens, F.lit(0), min_items - 1).where("size > 1")
    pair_dfs = []
    for min_remaining in reversed(range(min_items - 1)):
        oversized = members.where(F.col("size") > F.greatest("n", F.lit(SMALL_CROWD)))
        oversized = materialize(
            oversized.selectExpr(
                "user_id", "crowd as parent", "size as before", "remaining as unused"
            )
        )
        if not get_materialized_size(oversized).rows:
            break
        sub_buckets = assign_buckets(
            fanout_join(tokens, oversized, "user_id").where("remaining < unused"),
            F.col("parent"),
            min_remaining,
        )
        costs = sub_buckets.groupBy("user_id", "parent", "before").agg(
            F.sum(F.col("size") - 1).alias("after")
        )
        reassigned = materialize(costs.where("after < before"))
        retained = members.join(
            reassigned.withColumnRenamed("parent", "crowd"),
            ["user_id", "crowd"],
            "left_anti",
        )
        pair_dfs.append(_meetings(retained, members))
        members = materialize(
            sub_buckets.join(reassigned, ["user_id", "parent"], "left_semi").where(
                "size > 1"
            )
        )
    return reduce(DataFrame.union, [*pair_dfs, _meetings(members, members)]).distinct()


def _meetings(seekers: DataFrame, members: DataFrame) -> DataFrame:
    user = F.struct("n", "user_id")
    pairs = tiled_join(
        seekers.select("crowd", user.alias("a")),
        members.select("crowd", user.alias("b")),
        "crowd",
    )
    return pairs.where("a != b").selectExpr(
        "least(a, b).user_id as user_id", "greatest(a, b).user_id as other"
    )


def _prune_candidate_pairs(
    pairs: DataFrame, ratings: DataFrame, min_items: int, window: int
) -> DataFrame:
    """Drop pairs that cannot match on `min_items` items. Hash collisions can only cause false positives.

    Each of the first user's ratings is hashed with its time bucket, which is two windows long. Each of the
    other user's ratings is hashed with both time buckets that could contain a match.
    """
    period = f"(time div {max(window, 1)})"

    def build_signatures(*offsets: int) -> DataFrame:
        hashes = ", ".join(
            f"hash(item, rating, shiftright(try_add({period}, {offset}), 1))"
            for offset in offsets
        )
        by_user = ratings.where(F.col("n") <= MAX_LISTED).groupBy("user_id")
        return by_user.agg(F.expr(f"flatten(collect_list(array({hashes}))) as marks"))

    joined = lookup_join(pairs, build_signatures(0), ["user_id"], "left")
    joined = lookup_join(
        joined, build_signatures(-1, 1).toDF("other", "other_marks"), ["other"], "left"
    )
    max_matches = F.array_size("marks") - F.array_size(
        F.array_except("marks", "other_marks")
    )
    return joined.where(F.coalesce(max_matches, F.lit(min_items)) >= min_items).select(
        "user_id", "other"
    )


def _coincidences(pairs: DataFrame, ratings: DataFrame, window: int) -> DataFrame:
    """Return the items on which each pair matches, by looking up the first user's ratings in the other's."""
    per_user_cols = ("time", "copies", "n", "commonness")
    other_ratings = rename_columns(
        ratings, user_id="other", **{name: f"other_{name}" for name in per_user_cols}
    )
    joined = lookup_join(
        fanout_join(pairs, ratings, "user_id"),
        other_ratings,
        ["other", "item", "rating"],
    )
    within_window = joined.where(
        F.try_subtract("time", "other_time").between(-window, window)
    )
    return within_window.select("user_id", "other", "item", "copies", "other_copies")


def _with_group_count(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add the row count of each `keys` group as column `name`."""
    return lookup_join(
        rows, rows.groupBy(*keys).agg(F.count("*").alias(name), group_size()), keys
    )
