import random

from pyspark.sql import functions as F

from starsift.operators.history import ratings_valid_before, rating_history
from starsift.operators.ranking import with_preceding_aggregates
from starsift.operators.ratings import latest_ratings
from starsift.plans import ratings
from starsift.plans.inputs import HOLDOUT_START, load_archive_log
from starsift.workspace import create_small_df
from tests.support import assert_rows_equal

RATING_LOG_SCHEMA = "item string, user_id string, rating double, time long"


def brute_force_history(log):
    versions = {
        (item, user, time): rating
        for item, user, rating, time in sorted(log, key=lambda row: row[2])
    }
    periods = [
        (
            item,
            user,
            time,
            min(
                (t for i, u, t in versions if (i, u) == (item, user) and t > time),
                default=None,
            ),
            rating,
        )
        for (item, user, time), rating in versions.items()
    ]
    for period in periods:
        prior_stats = []
        for key_index in (0, 1):
            prior_periods = (
                other
                for other in periods
                if other[key_index] == period[key_index] and other[2] < period[2]
            )
            active_ratings = [
                rating
                for *_, valid_to, rating in prior_periods
                if valid_to is None or valid_to >= period[2]
            ]
            prior_stats += [
                len(active_ratings),
                sum(active_ratings) / len(active_ratings) if active_ratings else None,
            ]
        yield *period, *prior_stats


def test_history_handles_timestamp_ties_and_superseded_ratings(spark):
    log = [
        ("p", "ann", 2, 1),
        ("p", "ann", 4, 1),
        ("p", "bob", 1, 1),
        ("p", "ann", 4, 5),
        ("p", "ann", 3, 7),
    ]
    assert_rows_equal(
        rating_history(
            create_small_df(
                spark,
                [*log, *log, ("q", "ann", 5, 7), ("p", "cy", 5, 8)],
                RATING_LOG_SCHEMA,
            )
        ),
        [
            ("p", "ann", 1, 5, 4.0, 0, None, 0, None),
            ("p", "bob", 1, None, 1.0, 0, None, 0, None),
            ("p", "ann", 5, 7, 4.0, 2, 2.5, 1, 4.0),
            ("p", "ann", 7, None, 3.0, 2, 2.5, 1, 4.0),
            ("q", "ann", 7, None, 5.0, 0, None, 1, 4.0),
            ("p", "cy", 8, None, 5.0, 2, 2.0, 0, None),
        ],
    )


def test_history_with_skewed_keys_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    pairs = [("hot", "bot")] * 150 + [
        (rng.choice(["hot", "hot", "p", "q"]), f"u{n % 60}") for n in range(300)
    ]
    log = [(*pair, rng.randint(10, 50) / 10, rng.randrange(400)) for pair in pairs]
    assert_rows_equal(
        rating_history(create_small_df(spark, log, RATING_LOG_SCHEMA)),
        list(brute_force_history(log)),
    )


def test_superseded_outlier_does_not_affect_later_averages(spark):
    log = [
        ("p", "ann", 1.1, 1),
        ("p", "bob", 1e30, 2),
        ("p", "bob", 2.1, 3),
        ("p", "cy", 5, 4),
    ]
    assert_rows_equal(
        rating_history(create_small_df(spark, log, RATING_LOG_SCHEMA)),
        list(brute_force_history(log)),
    )


def test_preceding_aggregates_span_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "greatest(id div 10, 200) as key", "id", "id as total", "id as first"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = with_preceding_aggregates(
            df, ["key"], ["id"], total=F.sum, first=F.min
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    preceding_ids = {
        id: range(0 if id < 2010 else id - id % 10, id) for id in range(3000)
    }
    assert {row.id: (row.total, row.first) for row in actual} == {
        id: (sum(ids), ids[0]) if ids else (None, None)
        for id, ids in preceding_ids.items()
    }


def test_stored_history_reconstructs_point_in_time_snapshot(spark, warehouse, tmp_path):
    ratings.rating_history(spark, warehouse, output=str(tmp_path / "history"))
    snapshot_df = ratings_valid_before(
        spark.read.parquet(str(tmp_path / "history")), HOLDOUT_START
    )
    expected_df = latest_ratings(
        load_archive_log(spark, warehouse).where(F.col("time") < HOLDOUT_START)
    )
    assert_rows_equal(
        snapshot_df.select("asin", "reviewer_id", "rating", "valid_from"), expected_df
    )
