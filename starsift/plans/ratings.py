"""Queries that build a rating matrix from the review archive and compute product similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.export import export_matrix, read_matrix_export
from starsift.operators import (
    bundles,
    catalogue,
    history,
    lockstep,
    ratings,
    similarity,
)
from starsift.operators.moments import mean_center
from starsift.operators.relational import require_fields
from starsift.operators.text_similarity import text_neighbors
from starsift.plans.inputs import (
    load_archive_log,
    load_archive_matrix,
    resolve_output_folder,
    load_review_features,
    load_target_products,
)
from starsift.sources.reviews import (
    RATING_COLUMNS,
    rename_history_columns,
    rename_to_review_columns,
)
from starsift.sources.sinks import write_result
from starsift.sources.tables import load_table


def utility_matrix(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Write one rating per pair, filtering to products with 25+ raters and then reviewers with 5+ such products.

    Reads reviews. Columns: asin, reviewer_id, rating.
    """
    matrix = ratings.utility_matrix(
        load_table(spark, warehouse, "reviews"), *RATING_COLUMNS
    )
    return write_result(
        rename_to_review_columns(matrix), resolve_output_folder(spark, output)
    )


def utility_matrix_export(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Export the matrix as one nested record per product, and read it back as one row per rating.

    Reads reviews. Columns: asin, position, reviewer_id, rating, n_raters.
    """
    export_path = resolve_output_folder(spark, output)
    export_matrix(
        ratings.utility_matrix(load_archive_log(spark, warehouse)), export_path, format
    )
    return read_matrix_export(spark, export_path)


def latest_reviews(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the latest full review for each product-reviewer pair, with its version count.

    Reads reviews. Columns: asin, reviewer_id, review_id, overall, verified, unix_review_time, review_text,
    n_versions.
    """
    keys = ["asin", "reviewer_id"]
    raw_reviews = load_table(spark, warehouse, "reviews")
    reviews = require_fields(
        raw_reviews, RATING_COLUMNS, keep=["review_id", "verified", "review_text"]
    )
    latest_expr = F.max(
        F.struct("unix_review_time", "overall", "review_id", "verified", "review_text")
    )
    latest = reviews.groupBy(*keys).agg(
        latest_expr.alias("newest"), F.count_distinct("review_id").alias("n_versions")
    )
    return latest.select("*", "newest.*").select(
        *keys,
        "review_id",
        "overall",
        "verified",
        "unix_review_time",
        "review_text",
        "n_versions"
    )


def rating_history(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Write each rating with its validity interval and the product and reviewer statistics as of just before it.

    Reads reviews. Columns: asin, reviewer_id, valid_from, valid_to, rating, product_raters, product_mean,
    reviewer_products, reviewer_mean.
    """
    rating_versions = rename_history_columns(
        history.rating_history(load_archive_log(spark, warehouse))
    )
    return write_result(rating_versions, resolve_output_folder(spark, output))


def rating_filter_funnel(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the ratings, products and reviewers remaining after each cleaning stage.

    Reads reviews. Columns: stage, n_rows, n_products, n_reviewers, mean_rating.
    """
    raw = (
        load_table(spark, warehouse, "reviews")
        .select(*RATING_COLUMNS)
        .toDF(*ratings.PAIR_KEYS, "rating", "time")
    )
    return ratings.filter_funnel(raw).withColumnsRenamed(
        {"n_items": "n_products", "n_users": "n_reviewers"}
    )


def support_core(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find the largest set of ratings in which every product has 25+ raters and every reviewer has 5+ products.

    Reads reviews. Columns: asin, reviewer_id, rating.
    """
    return rename_to_review_columns(
        ratings.support_core(
            ratings.latest_ratings(load_archive_log(spark, warehouse)).drop("time")
        )
    )


def centered_ratings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Mean-center the ratings in the utility matrix by product.

    Reads reviews. Columns: asin, reviewer_id, rating, product_mean, centered.
    """
    centered = mean_center(load_archive_matrix(spark, warehouse), "rating", ["item"])
    return rename_to_review_columns(centered).withColumnRenamed("mean", "product_mean")


def co_ratings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Pair each rating of a target with the same reviewer's ratings of other products.

    Reads reviews and targets. Columns: target, neighbor, reviewer_id, target_rating, neighbor_rating.
    """
    return rename_to_review_columns(
        similarity.co_ratings(
            load_archive_matrix(spark, warehouse),
            load_target_products(spark, warehouse),
        )
    )


def item_similarity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the similarity between each target and every product with at least two raters in common.

    Reads reviews and targets. Columns: target, neighbor, sim, n_common.
    """
    return similarity.item_similarity(
        load_archive_matrix(spark, warehouse), load_target_products(spark, warehouse)
    )


def top_neighbors(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank each target's 50 most similar products.

    Reads reviews and targets. Columns: target, rank, neighbor, sim, n_common.
    """
    return similarity.top_neighbors(item_similarity(spark, warehouse))


def all_item_neighbors(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Write the 50 nearest neighbors of every product.

    Reads reviews. Columns: asin, rank, neighbor, sim, n_common.
    """
    neighbors = catalogue.catalogue_neighbors(load_archive_matrix(spark, warehouse))
    return write_result(
        neighbors.withColumnRenamed("target", "asin"),
        resolve_output_folder(spark, output),
    )


def approx_similar_products(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find product pairs with 10+ common raters and similarity of at least 0.5, scoring only prefiltered candidates.

    Reads reviews. Columns: asin_a, asin_b, sim_estimate.
    """
    pairs = catalogue.strong_pairs(load_archive_matrix(spark, warehouse))
    return pairs.selectExpr(
        "item_a as asin_a", "item_b as asin_b", "sim as sim_estimate"
    )


def product_families(spark: SparkSession, warehouse: str) -> DataFrame:
    """Group products into connected components linked by high rating similarity.

    Reads reviews. Columns: asin, family, family_size.
    """
    return rename_to_review_columns(
        catalogue.item_families(load_archive_matrix(spark, warehouse))
    )


def product_bundles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Mine frequent itemsets with 25+ common raters, and association rules predicting each member from the rest.

    Reads reviews. Columns: bundle, asin, n_products, n_reviewers, confidence, lift.
    """
    rules = bundles.bundle_rules(load_archive_matrix(spark, warehouse)).withColumn(
        "bundle", F.array_join("bundle", ",")
    )
    return rename_to_review_columns(rules).withColumnsRenamed(
        {"n_items": "n_products", "n_users": "n_reviewers"}
    )


def lockstep_reviewer_groups(spark: SparkSession, warehouse: str) -> DataFrame:
    """Group reviewers who gave 3+ products the same ratings within 30 days, to screen for fake ratings.

    Reads reviews. Columns: reviewer_id, group_id, group_size, n_links, n_products.
    """
    groups = lockstep.lockstep_groups(
        ratings.latest_ratings(load_archive_log(spark, warehouse))
    )
    return rename_to_review_columns(groups).withColumnRenamed("n_items", "n_products")


def product_text_neighbors(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank each target's 10 nearest neighbors by review text similarity.

    Reads reviews and targets. Columns: target, rank, neighbor, sim.
    """
    return text_neighbors(
        load_review_features(spark, warehouse, "asin"),
        "asin",
        load_target_products(spark, warehouse),
    )
