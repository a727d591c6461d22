"""Shared helpers that load and prepare warehouse tables as query inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.associations import corpus
from starsift.operators.ratings import rating_log, utility_matrix
from starsift.operators.relational import deduplicate_rows, require_fields
from starsift.operators.text import relative_frequency, tokenize, top_vocabulary
from starsift.sources.deliveries import write_deliveries
from starsift.sources.reviews import RATING_COLUMNS, WORD_COLUMNS, parse_reviews
from starsift.sources.tables import load_table
from starsift.workspace import materialize, new_scratch_path

# Fractions of users sampled by the payment reports.
SAMPLE_FRACTIONS = (0.02, 0.005)

# Train/test cutoff (1 July 2023 UTC): recommenders train on earlier ratings and are evaluated on the rest.
HOLDOUT_START = 1_688_169_600


def load_archive_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the archived ratings that have all required fields: item, user_id, rating, time."""
    return rating_log(load_table(spark, warehouse, "reviews"), *RATING_COLUMNS)


def load_archive_matrix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build and materialize the utility matrix from the review archive."""
    return materialize(
        utility_matrix(load_table(spark, warehouse, "reviews"), *RATING_COLUMNS)
    )


def load_archive_corpus(
    spark: SparkSession, warehouse: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Load the archived reviews valid for word statistics: the `keep` columns, overall, verified, tokens."""
    return corpus(
        load_table(spark, warehouse, "reviews", spread=True), *WORD_COLUMNS, keep
    )


def load_review_features(spark: SparkSession, warehouse: str, key: str) -> DataFrame:
    """Return sparse word-frequency features for each deduplicated review, with its `key` column."""
    columns = dict.fromkeys(["review_id", key, *WORD_COLUMNS])
    reviews = deduplicate_rows(
        load_table(spark, warehouse, "reviews", spread=True).select(*columns),
        "review_id",
    )
    vocab = top_vocabulary(load_archive_corpus(spark, warehouse))
    return relative_frequency(
        corpus(reviews, *WORD_COLUMNS, keep=[key]).select(key, "tokens"), vocab
    )


def load_delivered_texts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return line_id and tokens for each newly delivered review with at least one token."""
    reviews = parse_reviews(
        load_table(spark, warehouse, "review_lines", spread=True), ["review_text"]
    )
    return tokenize(reviews.select("line_id", "review_text"), "review_text")


def load_target_products(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the target products requested by callers."""
    return load_table(spark, warehouse, "targets")


def load_ledger_payments(
    spark: SparkSession, warehouse: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Load the ledger rows with a non-null user_id and a finite amount."""
    return require_fields(
        load_table(spark, warehouse, "transaction_log"), ["user_id", "amount"], keep
    )


def load_labelled_matrix(
    spark: SparkSession, warehouse: str, table: str, label: str
) -> DataFrame:
    """Load the matrix with the given label from `dense_rows` or `matrix_entries`."""
    return (
        load_table(spark, warehouse, table).where(F.col("label") == label).drop("label")
    )


def restore_landing_files(
    spark: SparkSession, warehouse: str, table: str, numbered: bool = False
) -> str:
    """Recreate the source files from a table of raw lines and return their landing folder."""
    return write_deliveries(
        load_table(spark, warehouse, table), new_scratch_path(spark, table), numbered
    )


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a new scratch path in the shared folder."""
    return output or new_scratch_path(spark, "output")
