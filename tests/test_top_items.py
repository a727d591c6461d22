"""Test that factor model top-k recommendations are exact without materializing a row per scored user-item pair."""

import numpy as np
import pyarrow as pa

from starsift.models import top_items
from starsift.models.factors import FactorModel
from starsift.workspace import create_small_df
from tests.support import assert_rows_equal


def make_random_case(spark, n_users, n_items):
    """Return a random factor model, the already rated user-item pairs and the brute-force top-10 recommendations."""
    rng = np.random.default_rng(n_users)
    user_factors = rng.normal(size=(n_users, 4))
    item_factors = rng.normal(size=(n_items, 4))
    item_biases = rng.normal(size=n_items)
    is_rated = rng.random((n_users, n_items)) < 0.02
    is_rated[:, 5] = is_rated[0, 3:] = is_rated[1] = True
    scores = np.where(is_rated, -np.inf, user_factors @ item_factors.T + item_biases)
    expected = [
        (user, rank, item, 3.5 + user_scores[item])
        for user, user_scores in enumerate(scores)
        for rank, item in enumerate(np.argsort(-user_scores)[:10].tolist(), start=1)
        if not is_rated[user, item]
    ]
    fields = "long, bias double, factors array<double>"
    items_df = create_small_df(
        spark, zip(range(n_items), item_biases, item_factors.tolist()), f"item {fields}"
    )
    users_df = create_small_df(
        spark,
        [(user, 0.5, factors) for user, factors in enumerate(user_factors.tolist())],
        f"user_id {fields}",
    )
    rated_df = create_small_df(
        spark, np.argwhere(is_rated).tolist() * 2, "user_id long, item long"
    )
    return FactorModel(items_df, users_df, 4, 3.0, 1.0, 5.0), rated_df, expected


def test_recommends_for_many_users_without_fanout_join(spark, monkeypatch):
    monkeypatch.delattr(top_items, "fanout_join")
    model, rated_df, expected = make_random_case(spark, 2500, 1200)
    assert_rows_equal(top_items.recommend_unrated_items(model, rated_df), expected)


def test_recommendations_include_long_tail_items(spark):
    model, rated_df, expected = make_random_case(spark, 150, 400)
    assert_rows_equal(top_items.recommend_unrated_items(model, rated_df), expected)


def test_scan_top_k_breaks_ties_by_lowest_unrated_index():
    user_factors = np.array([[1.0, 0.0], [0.0, 0.0]])
    rated_idx = pa.array([list(range(255)), [1]])
    user_idx, item_idx, _, thresholds = top_items._scan_top_k(
        user_factors, rated_idx, np.ones((900, 2)), np.zeros(900), 3
    )
    assert (list(user_idx), list(item_idx), list(thresholds)) == (
        [0, 0, 0, 1, 1, 1],
        [255, 256, 257, 0, 2, 3],
        [1, 0],
    )
