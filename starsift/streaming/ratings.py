"""Streaming jobs for ratings. Results are published to stored tables that other jobs can read."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.jobs.refresh import store_ratings
from starsift.operators.prediction import expected_ratings
from starsift.operators.ratings import MIN_RATERS, PAIR_KEYS, rating_log
from starsift.operators.relational import require_fields, select_keys
from starsift.sources.reviews import (
    RATING_COLUMNS,
    parse_reviews,
    rename_to_review_columns,
)
from starsift.streaming.runner import RunningStream, StreamJobContext, is_new_batch
from starsift.workspace import materialize

_PRODUCT_SUPPORT_SCHEMA = (
    "asin string, n_raters long, mean_rating double, supported_since int, "
    "cohorts array<struct<batch_no int, n long, total double>>"
)


def start_latest_ratings(
    context: StreamJobContext, review_lines: DataFrame
) -> RunningStream:
    """Maintain each pair's latest rating by review time, including late data: item, user_id, rating, time."""
    reviews = parse_reviews(review_lines, RATING_COLUMNS).select(*RATING_COLUMNS)
    table = context.table(rating_log(reviews, *RATING_COLUMNS).schema)
    return context.start(
        reviews, "append", table, lambda batch_df, _: store_ratings(table, batch_df)
    )


def start_rating_checks(
    context: StreamJobContext,
    review_lines: DataFrame,
    matrix: DataFrame,
    neighbors: DataFrame,
) -> RunningStream:
    """Append each incoming rating, along with n_neighbors and the `expected` rating from a stored model."""
    metadata_cols = [name for name in review_lines.columns if name != "line"]
    valid_df = require_fields(
        parse_reviews(review_lines, RATING_COLUMNS), RATING_COLUMNS, keep=metadata_cols
    )
    ratings = valid_df.toDF(*metadata_cols, *PAIR_KEYS, "rating", "time").drop("time")
    table = context.table(
        rename_to_review_columns(ratings)
        .selectExpr("*", "0L as n_neighbors", "double(null) as expected")
        .schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(table, batch_id):
            # The model is much larger than a batch, so filter it to the batch's keys before joining.
            batch_df = materialize(batch_df)
            histories = materialize(
                select_keys(matrix, "user_id", batch_df.select("user_id"))
            )
            neighbors_df = select_keys(neighbors, "target", batch_df.select("item"))
            table.append(
                rename_to_review_columns(
                    expected_ratings(batch_df, histories, neighbors_df)
                ),
                batch=batch_id,
            )

    return context.start(ratings, "append", table, process_batch)


def start_product_support(
    context: StreamJobContext, reviews: DataFrame, min_raters: int = MIN_RATERS
) -> RunningStream:
    """Maintain each product's n_raters, mean_rating and the first batch_no at which it reached `min_raters`.

    The state store holds the few rating versions of each product-reviewer pair, so a batch updates only its
    own pairs. Each product also stores up to `min_raters` `cohorts`: rater counts and rating totals, grouped
    by the delivery in which each rater first appeared. A batch retracts its pairs' old values from those
    sums and adds the new ones, so even a hot key is updated without re-aggregating its history.
    """
    context.pin(min_raters=min_raters)
    table = context.table(_PRODUCT_SUPPORT_SCHEMA)
    # In a stream, current_timestamp is the batch timestamp, which stays the same when the batch is replayed.
    valid_df = require_fields(reviews, RATING_COLUMNS, keep=["batch_no"]).withColumn(
        "arrived", F.current_timestamp()
    )
    versions = F.collect_set(
        F.struct("unix_review_time", "overall", "batch_no", "arrived")
    )
    pairs = valid_df.groupBy("asin", "reviewer_id").agg(versions.alias("after"))
    pairs = pairs.withColumn(
        "before",
        F.expr("filter(after, version -> version.arrived != current_timestamp())"),
    )
    deltas = (
        pairs.selectExpr("asin", "stack(2, -1L, before, 1L, after) as (n, versions)")
        .where("size(versions) > 0")
        .selectExpr(
            "asin",
            "array_min(versions.batch_no) as batch_no",
            "n",
            "n * array_max(versions).overall as total",
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be evaluated, because that is what commits its state.
        batch_df = materialize(batch_df.groupBy("asin", "batch_no").sum("n", "total"))
        if is_new_batch(table, batch_id):
            existing_df = table.read(only=batch_df.select("asin").distinct()).select(
                "asin", F.inline("cohorts")
            )
            table.upsert(
                _aggregate_product_support(existing_df.union(batch_df), min_raters),
                ["asin"],
                batch=batch_id,
            )

    return context.start(deltas, "update", table, process_batch)


def _aggregate_product_support(cohort_deltas: DataFrame, min_raters: int) -> DataFrame:
    """Aggregate by product. `supported_since` can only move earlier, so later cohorts are merged into its cohort."""
    sum_exprs = [F.sum("n").alias("n"), F.sum("total").alias("total")]
    product_window = Window.partitionBy("asin")
    return (
        cohort_deltas.groupBy("asin", "batch_no")
        .agg(*sum_exprs)
        .withColumn(
            "supported",
            F.sum("n").over(product_window.orderBy("batch_no")) >= min_raters,
        )
        .withColumn(
            "since",
            F.min(F.when(F.col("supported"), F.col("batch_no"))).over(product_window),
        )
        .groupBy("asin", "since", F.least("batch_no", "since").alias("batch_no"))
        .agg(*sum_exprs)
        .where("n > 0")
        .groupBy("asin")
        .agg(
            F.expr("sum(n) as n_raters"),
            F.expr("sum(total) / sum(n) as mean_rating"),
            F.expr("min(since) as supported_since"),
            F.expr("collect_list(struct(batch_no, n, total)) as cohorts"),
        )
    )
