"""Streaming jobs that run until all available warehouse data has been processed.

Jobs that stream from a table accept an `output` folder and resume from their checkpoint when it is reused.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.catalogue import catalogue_neighbors
from starsift.operators.text import top_vocabulary
from starsift.plans.inputs import (
    SAMPLE_FRACTIONS,
    load_archive_corpus,
    load_archive_matrix,
    restore_landing_files,
    resolve_output_folder,
)
from starsift.sources.deliveries import stream_lines
from starsift.sources.reviews import rename_to_review_columns
from starsift.sources.tables import stream_table
from starsift.streaming import payments, ratings, text
from starsift.streaming.runner import StreamJobContext


def stream_sample_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the mean and standard deviation of streamed payments from 2% and 0.5% of users, without storing rows.

    Reads transaction_lines. Columns: fraction, n, mean, stddev.
    """
    landing_dir = restore_landing_files(spark, warehouse, "transaction_lines")
    return payments.start_sample_stats(
        _create_stream_context(spark), landing_dir, SAMPLE_FRACTIONS
    ).result()


def stream_transaction_ingest(spark: SparkSession, warehouse: str) -> DataFrame:
    """Append incoming payment lines to a typed table with exactly-once semantics.

    Reads transaction_lines. Columns: user_id, ts, amount.
    """
    return payments.start_ingest(
        _create_stream_context(spark),
        restore_landing_files(spark, warehouse, "transaction_lines"),
    ).result()


def stream_daily_sample_stats(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Maintain daily amount statistics for a 2% user sample, handling late and duplicate payments.

    Reads transaction_log. Columns: day, n, mean, stddev.
    """
    transactions = stream_table(spark, warehouse, "transaction_log")
    return payments.start_daily_sample_stats(
        _create_stream_context(spark, output), transactions
    ).result()


def stream_fixed_size_user_sample(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Maintain a uniform sample of 100 users, with statistics over all their payments, in constant space.

    Reads transaction_log. Columns: rank, user_id, n, mean, stddev.
    """
    transactions = stream_table(spark, warehouse, "transaction_log")
    return payments.compute_reservoir_stats(
        payments.start_user_reservoir(
            _create_stream_context(spark, output), transactions
        ).result()
    )


def stream_word_count(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Update word counts incrementally as documents arrive.

    Reads documents. Columns: word, n.
    """
    documents = stream_table(spark, warehouse, "documents", spread=True)
    return text.start_word_count(
        _create_stream_context(spark, output), documents
    ).result()


def stream_word_associations(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Update the rating regression coefficients for the archive's vocabulary as new reviews arrive.

    Reads reviews and review_lines. Columns: word, n, n_with, beta_plain, beta_controlled.
    """
    vocab = top_vocabulary(load_archive_corpus(spark, warehouse))
    lines = stream_table(spark, warehouse, "review_lines", spread=True)
    return text.start_word_associations(
        _create_stream_context(spark, output), lines, vocab
    ).result()


def stream_latest_ratings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Maintain the latest rating per product and reviewer as review files arrive.

    Reads review_lines. Columns: asin, reviewer_id, rating, unix_review_time.
    """
    lines = stream_lines(spark, restore_landing_files(spark, warehouse, "review_lines"))
    return rename_to_review_columns(
        ratings.start_latest_ratings(_create_stream_context(spark), lines).result()
    )


def stream_product_support(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Track each product's rater count, mean rating and the delivery in which it reached minimum support.

    Reads reviews. Columns: asin, n_raters, mean_rating, supported_since.
    """
    reviews = stream_table(spark, warehouse, "reviews")
    return (
        ratings.start_product_support(_create_stream_context(spark, output), reviews)
        .result()
        .drop("cohorts")
    )


def stream_rating_predictions(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Pair each incoming rating with the prediction of a recommender trained on the archive.

    The model is persisted on the first run and reused on restart, even if the archive has changed.

    Reads reviews and review_lines. Columns: line_id, asin, reviewer_id, rating, n_neighbors, expected.
    """
    context = _create_stream_context(spark, output)
    matrix = context.fixed("matrix", lambda: load_archive_matrix(spark, warehouse))
    neighbors = context.fixed("neighbors", lambda: catalogue_neighbors(matrix))
    lines = stream_table(spark, warehouse, "review_lines", spread=True).drop("batch_no")
    return ratings.start_rating_checks(context, lines, matrix, neighbors).result()


def _create_stream_context(
    spark: SparkSession, output: str | None = None
) -> StreamJobContext:
    return StreamJobContext(spark, resolve_output_folder(spark, output))
