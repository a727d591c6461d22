"""Tests that the join operators match plain joins and distribute a hot key (a third of the rows) across partitions."""

import pytest
from pyspark.sql import functions as F

from starsift.operators.joins import (
    fits_broadcast,
    lookup_join,
    repeated_lookup,
    tiled_join,
    with_totals,
)
from starsift.operators.ranking import number_rows, with_running_aggregate, top_k
from starsift.workspace import materialize, create_small_df
from tests.support import assert_rows_equal, get_query_plan


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third of them with key 0 and some with a null key."""
    key_expr = (
        "case when id % 3 = 0 then 0 when id % 100 != 1 then id % 5000 end as key"
    )
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("large", [False, True])
def test_lookup_join_matches_null_safe_join(spark, skewed, how, large, request):
    if large:
        request.getfixturevalue("as_if_large")
    lookup_rows = [
        (0, "hot"),
        (0, "hot again"),
        (2, "cold"),
        (None, "null"),
        (-1, "unused"),
    ]
    lookup_df = create_small_df(spark, lookup_rows, "key int, name string")
    expected_df = skewed.join(
        lookup_df.toDF("other", "name"), F.expr("key <=> other"), how
    ).drop("other")
    assert_rows_equal(lookup_join(skewed, lookup_df, ["key"], how), expected_df)


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed):
    narrow_df = spark.range(5000).toDF("key")
    wide_df = narrow_df.withColumn("padding", F.expr("repeat(string(key), 1000)"))
    assert fits_broadcast(materialize(narrow_df)) and not fits_broadcast(
        materialize(wide_df)
    )
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(skewed, narrow_df, ["key"], "left")
    )
    assert "BroadcastHashJoin" not in get_query_plan(
        lookup_join(skewed, wide_df, ["key"], "left")
    )


def test_lookup_join_mitigates_key_skew(spark, skewed, as_if_large, fixed_partitions):
    counts_df = skewed.groupBy("key").count()
    assert largest_partition_share(skewed.join(counts_df, "key")) > 0.38
    assert largest_partition_share(lookup_join(skewed, counts_df, ["key"])) < 0.25


def test_repeated_lookup_mitigates_key_skew(
    spark, skewed, as_if_large, fixed_partitions
):
    vector_df = spark.range(4000).selectExpr("id as key", "id * 2 as value")
    with repeated_lookup(skewed, "key") as join:
        assert_rows_equal(join(vector_df), skewed.join(vector_df, "key"))
        assert largest_partition_share(join(vector_df)) < 0.25


def test_repeated_lookup_is_correct_after_cache_eviction(spark, skewed, as_if_large):
    vector_df = spark.range(4000).selectExpr("id as key", "id * 2 as value")
    with repeated_lookup(skewed, "key") as join:
        spark.catalog.clearCache()
        assert_rows_equal(join(vector_df), skewed.join(vector_df, "key"))


@pytest.mark.parametrize("size", [100, 200_000])
def test_repeated_lookup_does_not_shuffle_cached_side(spark, size):
    with repeated_lookup(
        spark.range(size).selectExpr("id as key", "1d as v"), "key"
    ) as join:
        plan = get_query_plan(
            join(spark.range(size).selectExpr("id * 2 as key").distinct())
        )
    assert (
        "InMemoryTableScan" in plan
        and "Exchange" not in plan.split("InMemoryTableScan")[0]
    )


@pytest.mark.parametrize(("left_hot", "right_hot"), [(300, 300), (3000, 20), (1, 4000)])
def test_tiled_join_mitigates_output_skew(spark, as_if_large, left_hot, right_hot):
    left_df = spark.range(left_hot + 200).selectExpr(
        f"greatest(id - {left_hot} + 1, 0) as key", "id as a"
    )
    right_df = spark.range(right_hot + 200).selectExpr(
        f"greatest(id - {right_hot} + 1, 0) as key", "id as b"
    )
    joined_df = tiled_join(left_df, right_df, "key")
    assert_rows_equal(joined_df, left_df.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.3


def test_with_totals_avoids_cross_join(spark, skewed):
    result_df = with_totals(skewed, skewed.agg(F.max("id").alias("last")))
    assert result_df.select("last").distinct().collect() == [(29_999,)]
    assert "Join" not in get_query_plan(
        result_df
    ) and "Cartesian" not in get_query_plan(result_df)


def test_row_numbers_are_consecutive_across_range_partitions(skewed, fixed_partitions):
    numbered_df = number_rows(skewed, [F.desc("key"), "id"])
    assert largest_partition_share(numbered_df) < 0.25
    assert [
        row.position for row in numbered_df.orderBy(F.desc("key"), "id").collect()
    ] == list(range(1, 30_001))


def test_running_aggregate_accumulates_across_range_partitions(
    skewed, fixed_partitions
):
    running_totals_df = with_running_aggregate(
        skewed.select("id"), ["id"], "id", F.sum, "total"
    )
    assert_rows_equal(running_totals_df, [(n, n * (n + 1) // 2) for n in range(30_000)])


def test_top_k_limits_groups_before_shuffle(skewed):
    top_df = top_k(skewed, [F.desc("id")], 2, by=["key"])
    assert_rows_equal(top_df.where("key = 0"), [(29_997, 0, 1), (29_994, 0, 2)])
    assert "Partial" in get_query_plan(top_df).split("Exchange")[-1]
