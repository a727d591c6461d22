"""Queries that correlate ratings in the review archive with words, phrases, time and review length."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import associations, regression, word_vectors
from starsift.operators.text import VOCABULARY_SIZE
from starsift.operators.word_sums import filter_top_word_sums, word_sums
from starsift.plans.inputs import (
    load_archive_corpus,
    load_delivered_texts,
    load_target_products,
)
from starsift.sources.reviews import WORD_COLUMNS
from starsift.sources.tables import load_table


def word_significance(spark: SparkSession, warehouse: str) -> DataFrame:
    """Test every vocabulary word against ratings, with and without controlling for verified purchase.

    Reads reviews. Columns: word, model, dof, beta, t, p, p_bonferroni.
    """
    sums = word_sums(load_archive_corpus(spark, warehouse), "overall", "verified")
    return associations.word_tests(filter_top_word_sums(sums, VOCABULARY_SIZE)).drop(
        "t_textbook"
    )


def word_associations(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the archive's 20 most positive and most negative words under each of the two models.

    Reads reviews. Columns: model, direction, rank, word, beta, t, p_bonferroni.
    """
    return associations.word_associations(
        load_table(spark, warehouse, "reviews", spread=True), *WORD_COLUMNS
    )


def word_association_drift(spark: SparkSession, warehouse: str) -> DataFrame:
    """Track year-over-year drift in each vocabulary word's correlation with ratings.

    Reads reviews. Columns: word, year, n, beta, change.
    """
    docs = load_archive_corpus(spark, warehouse, ["unix_review_time"])
    return associations.yearly_drift(docs, "overall", "unix_review_time")


def target_word_associations(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the words most associated with high and low ratings for each target product.

    Reads reviews and targets. Columns: asin, direction, rank, word, beta, n.
    """
    docs = load_archive_corpus(spark, warehouse, ["asin"])
    return associations.associations_per_key(
        docs, "overall", "asin", load_target_products(spark, warehouse)
    )


def phrase_associations(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the bigrams, such as negations, most associated with high and low ratings.

    Reads reviews. Columns: direction, rank, phrase, occurrences, beta.
    """
    return associations.phrase_associations(
        load_archive_corpus(spark, warehouse), "overall"
    )


def within_product_word_associations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare pooled and within-product correlations to separate sentiment words from product terms.

    Reads reviews. Columns: word, beta_pooled, beta_within.
    """
    return associations.within_group_associations(
        load_archive_corpus(spark, warehouse, ["asin"]), "overall", "asin"
    )


def sampled_word_associations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare each word's correlation in a 2% sample of reviewers with that in the full archive.

    Reads reviews. Columns: word, n_sample, beta_full, beta_sample.
    """
    docs = load_archive_corpus(spark, warehouse, ["reviewer_id"])
    return associations.sampled_associations(docs, "overall", "reviewer_id")


def word_false_discovery(spark: SparkSession, warehouse: str) -> DataFrame:
    """Test every token, however rare, and flag those significant at a 5% false discovery rate.

    Reads reviews. Columns: word, beta, p, q, discovered.
    """
    return associations.word_discoveries(
        load_archive_corpus(spark, warehouse), "overall"
    )


def word_association_bootstrap(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate bootstrap standard errors for the strongest word correlations.

    Reads reviews. Columns: word, beta, n_with, std_error.
    """
    return word_vectors.bootstrap_errors(
        load_archive_corpus(spark, warehouse), "overall"
    )


def word_cooccurrence(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute pairwise correlations between vocabulary words to identify redundant features.

    Reads reviews. Columns: word_a, word_b, n_both, r.
    """
    return word_vectors.cooccurrence(load_archive_corpus(spark, warehouse))


def lexicon_review_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score the sentiment of newly delivered reviews, using the archive's word correlations as weights.

    Reads reviews and review_lines. Columns: line_id, n_known, score.
    """
    plain_model = word_significance(spark, warehouse).where("model = 'plain'")
    weights = plain_model.selectExpr("word", "beta as weight").dropna()
    return associations.lexicon_scores(
        load_delivered_texts(spark, warehouse), "line_id", weights
    )


def product_rating_trend(spark: SparkSession, warehouse: str) -> DataFrame:
    """Test each product's ratings for a linear time trend, with Bonferroni correction across products.

    Reads reviews. Columns: asin, n, beta, t, p, p_bonferroni.
    """
    reviews = load_table(spark, warehouse, "reviews").where("asin is not null")
    return regression.significance(
        regression.grouped_ols(reviews, "asin", "unix_review_time", "overall")
    ).drop("dof")


def product_length_effect(spark: SparkSession, warehouse: str) -> DataFrame:
    """Regress each product's ratings on review length, controlling for verified purchase.

    Reads reviews. Columns: asin, n, beta, t, t_textbook.
    """
    reviews = load_table(spark, warehouse, "reviews").where("asin is not null")
    reviews_with_length = reviews.withColumn("length", F.length("review_text"))
    return regression.grouped_ols_controlled(
        reviews_with_length, "asin", "length", "overall", "verified"
    ).drop("dof")
