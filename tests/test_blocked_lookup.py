"""Tests that `blocked_lookup` aggregates each group within its cached partition and shuffles only the lookup vector."""

from pyspark.sql import functions as F

from starsift.operators.joins import blocked_lookup
from tests.support import assert_rows_equal, get_query_plan


def totals(joined, keys):
    return joined.groupBy(keys).agg(F.expr("sum(id * value) as total"))


def test_skewed_null_and_regular_groups_match_plain_join(spark):
    owner_expr = (
        "case when id % 3 = 0 then 0 when id % 100 != 1 then id % 5000 end as owner"
    )
    df = spark.range(60_000).selectExpr("id", "id % 701 as key", owner_expr)
    vector_df = spark.range(650).selectExpr("id as key", "id * 2 as value")
    expected = totals(df.join(vector_df, "key"), ["owner"]).collect()
    with blocked_lookup(df, "key", "owner") as aggregate_by_owner:
        assert_rows_equal(aggregate_by_owner(vector_df, totals), expected)
        spark.catalog.clearCache()
        assert_rows_equal(aggregate_by_owner(vector_df, totals), expected)


def test_non_skewed_groups_are_aggregated_without_shuffle(spark):
    df = spark.range(60_000).selectExpr("id", "id % 701 as key", "id % 5000 as owner")
    with blocked_lookup(df, "key", "owner") as aggregate_by_owner:
        plan = get_query_plan(
            aggregate_by_owner(
                spark.range(701).selectExpr("id as key", "id as value"), totals
            )
        )
    assert (
        "InMemoryTableScan" in plan
        and "Exchange" not in plan.split("InMemoryTableScan")[0]
    )
