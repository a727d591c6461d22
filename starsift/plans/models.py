"""Models fitted to the review archive and the payment ledger."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.numeric import zero_negligible_columns
from starsift.models.biases import fit_biases
from starsift.models.factors import fit_factors, fit_interest
from starsift.models.peers import predict_from_peers
from starsift.models.polarity import favorable_probability, fit_polarity
from starsift.models.ridge import fit_text_ridge, predict_outcome
from starsift.models.segments import spending_segments
from starsift.models.selection import (
    NUM_FOLDS,
    PENALTIES,
    VOCABULARY_SIZES,
    assign_fold,
    select_text_ridge,
)
from starsift.models.top_items import recommend_unrated_items
from starsift.models.topics import topic_effects
from starsift.operators.associations import corpus
from starsift.operators.evaluation import prediction_errors, split_by_time
from starsift.operators.prediction import predict_ratings
from starsift.operators.ratings import MIN_RATERS, PAIR_KEYS, latest_ratings
from starsift.operators.relational import (
    key_table,
    filter_min_support,
    require_fields,
    select_keys,
)
from starsift.operators.similarity import item_similarity, top_neighbors
from starsift.operators.text import tokenize
from starsift.plans.inputs import (
    HOLDOUT_START,
    load_archive_corpus,
    load_archive_log,
    load_archive_matrix,
    load_delivered_texts,
    load_ledger_payments,
    resolve_output_folder,
    load_target_products,
)
from starsift.sources.reviews import (
    WORD_COLUMNS,
    parse_reviews,
    rename_to_review_columns,
)
from starsift.sources.sinks import write_result
from starsift.sources.tables import load_table
from starsift.workspace import materialize


def rating_bias_model(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the rating bias of each product and each reviewer.

    Reads reviews. Columns: kind, id, n, bias.
    """
    biases = fit_biases(load_archive_matrix(spark, warehouse))
    product_biases = biases.items.select(
        F.lit("product").alias("kind"),
        F.col("item").alias("id"),
        "n",
        *zero_negligible_columns("bias")
    )
    return product_biases.union(
        biases.users.select(
            F.lit("reviewer"), "user_id", "n", *zero_negligible_columns("bias")
        )
    )


def rating_factor_model(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Fit and save a latent factor model on ratings before the cutoff, then predict the holdout ratings.

    Reads reviews. Columns: asin, reviewer_id, actual, product_mean, predicted.
    """
    train, test = split_by_time(load_archive_log(spark, warehouse), HOLDOUT_START)
    model = fit_factors(train).save(resolve_output_folder(spark, output))
    return rename_to_review_columns(model.predict(test)).withColumnRenamed(
        "item_mean", "product_mean"
    )


def factor_top_products(spark: SparkSession, warehouse: str) -> DataFrame:
    """Recommend ten unreviewed products to every reviewer using latent factors, regardless of their review count.

    The score reflects how likely the reviewer is to interact with the product; it is not a predicted rating.

    Reads reviews. Columns: reviewer_id, rank, asin, score.
    """
    ratings = materialize(
        latest_ratings(load_archive_log(spark, warehouse)).drop("time")
    )
    model = fit_interest(filter_min_support(ratings, "item", MIN_RATERS))
    reviewed_pairs = require_fields(
        load_table(spark, warehouse, "reviews"), ["asin", "reviewer_id"]
    ).toDF(*PAIR_KEYS)
    return rename_to_review_columns(recommend_unrated_items(model, reviewed_pairs))


def user_based_predictions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict target ratings with user-based collaborative filtering, as an alternative to the item-based model.

    Reads reviews and targets. Columns: target, reviewer_id, predicted, evidence.
    """
    predictions = predict_from_peers(
        load_archive_matrix(spark, warehouse), load_target_products(spark, warehouse)
    )
    return predictions.withColumnsRenamed({"item": "target", "user_id": "reviewer_id"})


def recommender_comparison(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare the coverage and error of all five predictors on the targets' holdout ratings.

    Reads reviews and targets. Columns: method, n_test, n_predicted, rmse, mae.
    """
    train, test = split_by_time(load_archive_log(spark, warehouse), HOLDOUT_START)
    targets = key_table(train, "item", load_target_products(spark, warehouse))
    test = materialize(select_keys(test, "item", targets))
    predictions = {
        "product_mean": test.withColumnRenamed("item_mean", "predicted"),
        "biases": fit_biases(train).predict(test),
        "similar_products": predict_ratings(
            train, top_neighbors(item_similarity(train, targets))
        ),
        "similar_reviewers": predict_from_peers(train, targets),
        "factors": fit_factors(train).predict(test),
    }
    return prediction_errors(predictions, test)


def rating_text_model(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Fit and save a ridge regression of ratings on all vocabulary words, and return its coefficients.

    Reads reviews. Columns: feature, beta.
    """
    model = fit_text_ridge(load_archive_corpus(spark, warehouse), "overall", "verified")
    return write_result(model, resolve_output_folder(spark, output)).select(
        "feature", "beta"
    )


def text_model_selection(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    vocabulary_sizes: Sequence[int] = VOCABULARY_SIZES,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Cross-validate the text regression's vocabulary size and penalty by reviewer, and save the best model.

    Reads reviews. Columns: n_words, penalty, n, rmse, baseline_rmse, chosen.
    """
    docs = load_archive_corpus(spark, warehouse, keep=["reviewer_id"])
    fold = assign_fold("reviewer_id")
    errors, model = select_text_ridge(
        docs, "overall", "verified", fold, NUM_FOLDS, vocabulary_sizes, penalties
    )
    write_result(model, resolve_output_folder(spark, output))
    return errors


def text_rating_gaps(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare each new review's rating with the one predicted from its text, to detect mistaken or fake ratings.

    Reads reviews and review_lines. Columns: line_id, overall, predicted, gap.
    """
    model = fit_text_ridge(load_archive_corpus(spark, warehouse), "overall", "verified")
    reviews = parse_reviews(
        load_table(spark, warehouse, "review_lines", spread=True), WORD_COLUMNS
    )
    docs = corpus(reviews, *WORD_COLUMNS, keep=["line_id"])
    predictions = predict_outcome(docs, ["line_id", "overall"], "verified", model)
    return predictions.withColumn("gap", F.col("overall") - F.col("predicted"))


def review_polarity_classifier(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Fit and save a sentiment classifier on the archive, then score the new reviews with it.

    Reads reviews and review_lines. Columns: line_id, p_favorable.
    """
    model_path = resolve_output_folder(spark, output)
    reviews = load_table(spark, warehouse, "reviews", spread=True).select(
        "overall", "review_text"
    )
    fit_polarity(tokenize(reviews, "review_text"), "overall").save(model_path)
    return favorable_probability(
        load_delivered_texts(spark, warehouse), PipelineModel.load(model_path)
    )


def review_topics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fit a topic model and estimate each topic's association with ratings, controlling for verified purchase.

    Reads reviews. Columns: topic, top_words, mean_share, n, beta, t, p_bonferroni.
    """
    return topic_effects(load_archive_corpus(spark, warehouse), "overall", "verified")


def user_spending_segments(spark: SparkSession, warehouse: str) -> DataFrame:
    """Cluster users into five segments by the count, mean and standard deviation of their payments.

    Reads transaction_log. Columns: user_id, n, mean, stddev, segment.
    """
    return spending_segments(
        load_ledger_payments(spark, warehouse), "user_id", "amount"
    )
