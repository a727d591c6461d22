"""Tests for bundle mining (closed frequent itemsets) and lockstep rating detection."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from starsift.operators import bundles, lockstep
from starsift.operators.bundles import bundle_rules
from starsift.operators.lockstep import lockstep_groups
from starsift.workspace import materialize, create_small_df
from tests.support import assert_rows_equal

RATINGS_SCHEMA = "item int, user_id string, rating double, time long"


def brute_force_bundles(baskets, min_users):
    def count_support(itemset):
        return sum(basket >= set(itemset) for basket in baskets)

    items = sorted(set().union(*baskets))
    for bundle in (
        list(itemset)
        for size in range(2, len(items) + 1)
        for itemset in combinations(items, size)
    ):
        support = count_support(bundle)
        if support >= min_users and all(
            count_support([*bundle, item]) < support
            for item in items
            if item not in bundle
        ):
            for item in bundle:
                confidence = support / count_support(set(bundle) - {item})
                yield bundle, item, len(bundle), support, confidence, confidence * len(
                    baskets
                ) / count_support([item])


def make_baskets_df(spark, baskets):
    rows = [(item, user) for user, basket in enumerate(baskets) for item in basket]
    return create_small_df(spark, rows, "item int, user_id int")


def test_bundles_match_brute_force_with_perfectly_correlated_and_universal_items(spark):
    rng = random.Random(0)
    baskets = [
        {0, *(item for item in range(1, 8) if rng.random() < 0.25 + item / 15)}
        for _ in range(40)
    ]
    baskets = [basket | {8} if 3 in basket else basket for basket in baskets]
    assert_rows_equal(
        bundle_rules(make_baskets_df(spark, baskets), min_users=5),
        list(brute_force_bundles(baskets, 5)),
    )


def test_large_bundle_is_mined_without_enumerating_subsets(spark, monkeypatch):
    extension_counts, original = [], bundles._extended

    def extend_spy(df):
        extension_counts.append((extended_df := original(df)).count())
        return extended_df

    monkeypatch.setattr(bundles, "_extended", extend_spy)
    hub_baskets = [set(range(20_000))] * 2
    rules_df = bundle_rules(
        make_baskets_df(
            spark, [set(range(60))] * 23 + [set(range(59))] * 5 + hub_baskets
        )
    )
    assert_rows_equal(
        rules_df.groupBy("n_items", "n_users", "confidence").count(),
        [(59, 30, 1.0, 59), (60, 25, 1.0, 59), (60, 25, 25 / 30, 1)],
    )
    assert sum(extension_counts) == 0


def brute_force_groups(ratings, min_items, window):
    matched_items = defaultdict(set)
    adjacency = defaultdict(dict)
    for (item, a, rating, time), (
        other_item,
        b,
        other_rating,
        other_time,
    ) in combinations(sorted(ratings), 2):
        if (item, rating) == (other_item, other_rating) and abs(
            time - other_time
        ) <= window:
            matched_items[a, b].add(item)
    for (a, b), items in matched_items.items():
        if len(items) >= min_items:
            adjacency[a][b] = adjacency[b][a] = items
    for user, neighbors in adjacency.items():
        component, reachable = set(), {user}
        while reachable != component:
            component, reachable = reachable, reachable.union(
                *(adjacency[member] for member in reachable)
            )
        yield user, min(component), len(component), len(neighbors), len(
            set().union(*neighbors.values())
        )


@pytest.mark.parametrize(
    ("min_items", "window", "small_crowd"), [(3, 10, 1), (4, 30, 1000), (1, 0, 1)]
)
def test_lockstep_groups_match_brute_force(
    spark, monkeypatch, min_items, window, small_crowd
):
    monkeypatch.setattr(lockstep, "SMALL_CROWD", small_crowd)
    rng = random.Random(min_items)
    ratings = [
        (item, f"u{user}", float(rng.choice([4, 5, 5])), rng.randrange(-40, 40))
        for user in range(250)
        for item in rng.sample(range(6), rng.randint(1, 5))
    ]
    ratings += [
        (item, f"twin of {user}", *rest)
        for item, user, *rest in ratings
        if user.endswith("7")
    ]
    expected = list(brute_force_groups(ratings, min_items, window))
    assert len({row[1] for row in expected}) > 3
    assert_rows_equal(
        lockstep_groups(
            create_small_df(spark, ratings, RATINGS_SCHEMA), min_items, window
        ),
        expected,
    )


def test_candidate_count_is_bounded_with_popular_items_and_bot_farm(spark, monkeypatch):
    candidate_counts = []
    original = lockstep._meetings

    def candidate_join_spy(probe_df, members_df):
        candidate_counts.append(
            (pairs_df := materialize(original(probe_df, members_df))).count()
        )
        return pairs_df

    monkeypatch.setattr(lockstep, "_meetings", candidate_join_spy)
    time_expr = "pmod(xxhash64(id), 1000) * 86400"
    organic_df = spark.range(3 * 30_000).selectExpr(
        "id % 3", "id div 3", "double(pmod(hash(id), 5))", time_expr
    )
    bots_df = spark.range(3 * 5000).selectExpr(
        "7 + id % 3", "-1 - id div 3", "5d", "0L"
    )
    groups_df = lockstep_groups(
        organic_df.union(bots_df).toDF("item", "user_id", "rating", "time")
    )
    assert_rows_equal(
        groups_df.where("user_id < 0").drop("user_id").distinct(),
        [(-5000, 5000, 4999, 3)],
    )
    # Each of the three popular items alone has over five million matching pairs of organic users.
    assert sum(candidate_counts) < 10 * 30_000


def test_single_match_candidates_are_pruned_before_expanding_to_ratings(
    spark, monkeypatch
):
    candidate_counts = []
    original = lockstep._coincidences

    def expand_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original(pairs_df, *args)

    monkeypatch.setattr(lockstep, "_coincidences", expand_spy)
    pairs = [*combinations(range(30), 2), (0, 1), (0, 1)]
    ratings = [
        (item, f"u{user}", 5.0, 0) for item, pair in enumerate(pairs) for user in pair
    ]
    assert_rows_equal(
        lockstep_groups(create_small_df(spark, ratings, RATINGS_SCHEMA)),
        [("u0", "u0", 2, 1, 3), ("u1", "u0", 2, 1, 3)],
    )
    assert candidate_counts == [1]


def test_pruning_keeps_pairs_within_window_and_users_over_list_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(lockstep, "MAX_LISTED", 3)
    times = range(-25, 25)
    ratings = [(item, str(time), 5.0, time, 3) for time in times for item in range(3)]
    ratings += [(item, "busy", 5.0, 0, 4) for item in range(4)]
    expected = [(str(a), str(b)) for a in times for b in times if abs(a - b) <= 10] + [
        ("busy", "0"),
        ("0", "busy"),
    ]
    pairs_df = create_small_df(
        spark, [*expected, ("-25", "24")], "user_id string, other string"
    )
    assert_rows_equal(
        lockstep._prune_candidate_pairs(
            pairs_df,
            create_small_df(spark, ratings, f"{RATINGS_SCHEMA}, n long"),
            3,
            10,
        ),
        expected,
    )
