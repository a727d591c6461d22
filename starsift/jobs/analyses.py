"""End-to-end jobs on raw files: recommendations, rating history, word associations, text models and payment samples."""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.hashing import DEFAULT_SEED, validate_fractions, in_hash_sample
from starsift.models.ridge import MODEL_SCHEMA, predict_outcome
from starsift.models.selection import (
    NUM_FOLDS,
    PENALTIES,
    VOCABULARY_SIZES,
    assign_fold,
    select_text_ridge,
)
from starsift.operators.associations import corpus, top_associations, word_tests
from starsift.operators.history import ratings_valid_before, rating_history
from starsift.operators.prediction import recommend
from starsift.operators.ratings import (
    MIN_ITEMS,
    MIN_RATERS,
    latest_ratings,
    rating_log,
    supported_ratings,
)
from starsift.operators.relational import Keys
from starsift.operators.sampling import SampleSpec, compare_samplers, describe_samples
from starsift.operators.similarity import NEIGHBORS
from starsift.operators.text import VOCABULARY_SIZE
from starsift.operators.word_sums import filter_top_word_sums, word_sums
from starsift.sources.deliveries import read_deliveries, read_lines
from starsift.sources.payments import USER_FIELD_INDEX, parse_payments
from starsift.sources.reviews import (
    RATING_COLUMNS,
    WORD_COLUMNS,
    rename_history_columns,
    parse_reviews,
    rename_to_review_columns,
)
from starsift.sources.sinks import write_result
from starsift.workspace import materialize_with_metrics

logger = logging.getLogger(__name__)


class JobResult(NamedTuple):
    """A job's result, with counts of lines read and unparseable lines skipped."""

    result: DataFrame
    n_lines: int
    n_skipped: int


def recommend_from_files(
    spark: SparkSession,
    reviews: str,
    targets: Keys,
    output: str,
    strict: bool = False,
    format: str = "parquet",
    min_raters: int = MIN_RATERS,
    min_items: int = MIN_ITEMS,
    neighbors: int = NEIGHBORS,
) -> JobResult:
    """Write all observed and predicted ratings for the target products, sorted by product and reviewer.

    Keeps products with at least `min_raters` raters, then reviewers who rated at least `min_items` of them.
    Each target uses its `neighbors` most similar products.
    """
    if targets is None or (isinstance(targets, (list, tuple, set)) and not targets):
        raise ValueError("the list of target products is missing")
    lines = _observe_line_counts(
        parse_reviews(read_lines(spark, reviews), RATING_COLUMNS, strict),
        ~F.col("well_formed"),
    )
    ratings, counts = _materialize_with_counts(
        latest_ratings(rating_log(lines, *RATING_COLUMNS)).drop("time"), lines
    )
    result = rename_to_review_columns(
        recommend(supported_ratings(ratings, min_raters, min_items), targets, neighbors)
    )
    return JobResult(write_result(result, output, format), **counts)


def history_from_files(
    spark: SparkSession, reviews: str, output: str, strict: bool = False
) -> JobResult:
    """Write the `rating_history` of review files as Parquet for point-in-time queries with `recommend_as_of`."""
    lines = _observe_line_counts(
        parse_reviews(read_lines(spark, reviews), RATING_COLUMNS, strict),
        ~F.col("well_formed"),
    )
    rating_events, counts = _materialize_with_counts(
        rating_log(lines, *RATING_COLUMNS), lines
    )
    return JobResult(
        write_result(rename_history_columns(rating_history(rating_events)), output),
        **counts
    )


def recommend_as_of(
    spark: SparkSession,
    history_path: str,
    as_of_time: int,
    targets: Keys,
    min_raters: int = MIN_RATERS,
    min_items: int = MIN_ITEMS,
    neighbors: int = NEIGHBORS,
) -> DataFrame:
    """Compute the `recommend_from_files` ratings using only reviews before `as_of_time`, in epoch seconds.

    A single filtered scan of the stored history avoids recomputing the latest rating per product and reviewer.
    """
    ratings = ratings_valid_before(spark.read.parquet(history_path), as_of_time).select(
        "asin", "reviewer_id", "rating"
    )
    matrix = supported_ratings(
        ratings.toDF("item", "user_id", "rating"), min_raters, min_items
    )
    return rename_to_review_columns(recommend(matrix, targets, neighbors))


def associations_from_files(
    spark: SparkSession,
    reviews: str,
    output: str,
    strict: bool = False,
    format: str = "parquet",
    n_words: int = VOCABULARY_SIZE,
) -> JobResult:
    """Write the words most strongly associated with high and low ratings, among the `n_words` most frequent.

    Associations are reported with and without controlling for verified purchase.
    """
    lines = _observe_line_counts(
        parse_reviews(read_lines(spark, reviews), WORD_COLUMNS, strict),
        ~F.col("well_formed"),
    )
    all_sums = word_sums(corpus(lines, *WORD_COLUMNS), "overall", "verified")
    top_sums, counts = _materialize_with_counts(
        filter_top_word_sums(all_sums, n_words), lines
    )
    associations = top_associations(word_tests(top_sums, n_words)).sortWithinPartitions(
        "model", "direction", "rank"
    )
    return JobResult(write_result(associations, output, format), **counts)


def select_model_from_files(
    spark: SparkSession,
    reviews: str,
    output: str,
    strict: bool = False,
    vocabulary_sizes: Sequence[int] = VOCABULARY_SIZES,
    penalties: Sequence[float] = PENALTIES,
) -> JobResult:
    """Cross-validate the text regression with folds grouped by reviewer, and save the best model for `score_from_files`.

    The result holds the validation errors, with one row per vocabulary size and penalty.
    """
    parsed = parse_reviews(
        read_lines(spark, reviews), [*WORD_COLUMNS, "reviewer_id"], strict
    )
    lines = _observe_line_counts(parsed, ~F.col("well_formed"))
    records, counts = _materialize_with_counts(lines.drop("well_formed"), lines)
    docs = corpus(records, *WORD_COLUMNS, keep=["reviewer_id"])
    fold = assign_fold("reviewer_id")
    cv_errors, model = select_text_ridge(
        docs, "overall", "verified", fold, NUM_FOLDS, vocabulary_sizes, penalties
    )
    write_result(model, output)
    return JobResult(cv_errors, **counts)


def score_from_files(
    spark: SparkSession,
    reviews: str,
    model_path: str,
    output: str,
    strict: bool = False,
    format: str = "parquet",
) -> JobResult:
    """Score reviews with a saved text model and write the actual rating, `predicted` rating and residual (`gap`)."""
    id_columns = ["asin", "reviewer_id", "unix_review_time"]
    lines = _observe_line_counts(
        parse_reviews(read_lines(spark, reviews), [*id_columns, *WORD_COLUMNS], strict),
        ~F.col("well_formed"),
    )
    records, counts = _materialize_with_counts(
        lines.withColumn("line_no", F.monotonically_increasing_id()), lines
    )
    docs = corpus(records, *WORD_COLUMNS, ["line_no", *id_columns])
    weights = spark.read.schema(MODEL_SCHEMA).parquet(model_path)
    scored = predict_outcome(
        docs, ["line_no", *id_columns, "overall"], "verified", weights
    ).drop("line_no")
    return JobResult(
        write_result(
            scored.selectExpr("*", "overall - predicted as gap"), output, format
        ),
        **counts
    )


def sample_stats_from_files(
    spark: SparkSession,
    payments: str,
    fractions: float | Sequence[float],
    key_index: int = USER_FIELD_INDEX,
    method: str = "exact",
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Summarize payment amounts for each sample of users: fraction, n_users (exact only), n, mean, stddev."""
    fractions = validate_fractions(fractions)
    parsed = parse_payments(read_lines(spark, payments), key_index).select(
        "user_id", "amount"
    )
    lines = _observe_line_counts(parsed, F.col("amount").isNull())
    valid_payments = lines.dropna()
    # Hash sampling can filter before materializing. Exact sampling needs the full set of users first.
    if method == "hash":
        valid_payments = valid_payments.where(
            reduce(
                or_,
                (in_hash_sample("user_id", fraction, seed) for fraction in fractions),
            )
        )
    records, counts = _materialize_with_counts(valid_payments, lines)
    stats = describe_samples(
        records,
        "user_id",
        "amount",
        [SampleSpec(method, fraction) for fraction in fractions],
        seed,
    )
    return JobResult(
        stats.selectExpr("fraction", "n_keys as n_users", "n", "mean", "stddev"),
        **counts
    )


def compare_samplers_on_files(
    spark: SparkSession,
    landing: str,
    fractions: Sequence[float],
    key_index: int = USER_FIELD_INDEX,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare both samplers against the true mean for each delivery in a landing directory."""
    payments = parse_payments(read_deliveries(spark, landing), key_index).select(
        "batch_no", "user_id", "amount"
    )
    return compare_samplers(
        payments, "user_id", "amount", fractions, ["batch_no"], seed
    )


def _observe_line_counts(parsed: DataFrame, is_skipped: Column) -> DataFrame:
    """Attach observed metrics for total and skipped lines, avoiding a second scan of the files."""
    return parsed.drop("line").observe(
        "lines",
        F.count("*").alias("n_lines"),
        F.count_if(is_skipped).alias("n_skipped"),
    )


def _materialize_with_counts(
    df: DataFrame, lines: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize a DataFrame derived from `_observe_line_counts` output and return it with the line counts."""
    df, counts = materialize_with_metrics(df)
    if not counts:
        # Spark discards the observed metrics of a stage that produces no rows.
        _, counts = materialize_with_metrics(lines.select(F.lit(True).alias("seen")))
    logger.info("read %(n_lines)d lines and skipped %(n_skipped)d", counts)
    return df, counts
