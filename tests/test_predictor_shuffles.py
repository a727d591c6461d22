"""Tests that the bias and peer predictors shuffle vectors and arrays instead of one row per rating or vote."""

from starsift.models import peers
from starsift.models.biases import fit_biases


def ratings(spark):
    """Build ratings with two preference profiles, so that users in the same bucket vote on the same items."""
    rating_expr = "double(1 + 4 * ((id div 10 + id) % 2)) as rating"
    return (
        spark.range(600)
        .where("id % 7 > 0")
        .selectExpr("id % 10 as item", "id div 10 as user_id", rating_expr)
    )


def test_bias_aggregation_does_not_shuffle_cached_ratings(spark, plans_run):
    fit_biases(ratings(spark), iterations=2)
    downstream_plans = [
        plan.split("InMemoryTableScan")[0]
        for plan in plans_run
        if "InMemoryTableScan" in plan
    ]
    assert downstream_plans and not any("Exchange" in plan for plan in downstream_plans)


def test_peer_join_emits_one_row_per_user_and_bucket(spark, monkeypatch):
    row_counts, original = [], peers.fanout_join

    def join_spy(*args):
        row_counts.append((joined_df := original(*args)).count())
        return joined_df

    monkeypatch.setattr(peers, "fanout_join", join_spy)
    predictions_df = peers.predict_from_peers(ratings(spark), range(10), hashes=8)
    assert predictions_df.count() == 600 - ratings(spark).count()
    assert row_counts == [60 * 8]
