"""Word, letter and token counts for the documents and the review archive."""

import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.text import TOKEN_PATTERN
from starsift.operators import custom, sketches, text
from starsift.operators.relational import deduplicate_rows
from starsift.plans.inputs import (
    load_archive_corpus,
    resolve_output_folder,
    load_review_features,
)
from starsift.sources.sinks import write_result
from starsift.sources.tables import load_table


def word_count(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the lowercased, whitespace-delimited words in the documents.

    Reads documents. Columns: word, n.
    """
    return text.word_count(load_table(spark, warehouse, "documents", spread=True))


def letter_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute summary statistics of the per-document count of each letter from a to z.

    Reads documents. Columns: letter, count_sum, count_sq_sum, n, mean, stddev.
    """
    return text.letter_stats(load_table(spark, warehouse, "documents", spread=True))


def tokenize_reviews(spark: SparkSession, warehouse: str) -> DataFrame:
    """Tokenize each review into a space-separated string of words, hashtags, mentions and punctuation marks.

    Reads reviews. Columns: review_id, tokens, n_tokens, n_distinct.
    """
    reviews = load_table(spark, warehouse, "reviews", spread=True).select(
        "review_id", "review_text"
    )
    return text.tokenize(
        deduplicate_rows(reviews, "review_id"), "review_text"
    ).selectExpr(
        "review_id",
        "array_join(tokens, ' ') as tokens",
        "bigint(size(tokens)) as n_tokens",
        "bigint(size(array_distinct(tokens))) as n_distinct",
    )


def term_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the total count and document frequency of each review token.

    Reads reviews. Columns: word, n, n_reviews.
    """
    return text.term_counts(load_archive_corpus(spark, warehouse)).withColumnRenamed(
        "n_docs", "n_reviews"
    )


def top_vocabulary(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Write the 1000 most frequent review tokens with their cumulative corpus coverage.

    Reads reviews. Columns: rank, word, n, coverage.
    """
    return write_result(
        text.top_vocabulary(load_archive_corpus(spark, warehouse)),
        resolve_output_folder(spark, output),
    )


def approx_top_vocabulary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the 1000 most frequent review tokens in bounded memory.

    Reads reviews. Columns: word, n_estimate.
    """
    return sketches.approx_top_tokens(load_archive_corpus(spark, warehouse))


def relative_frequency(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the relative frequencies of the vocabulary words in each review.

    Reads reviews. Columns: review_id, word, occurrences, rel_freq.
    """
    return load_review_features(spark, warehouse, "review_id")


def custom_flat_map(spark: SparkSession, warehouse: str) -> DataFrame:
    """Extract each hashtag and mention with its review's rating, using a Python flat-map function.

    Reads reviews. Columns: tag, review_id, position, overall.
    """
    reviews = load_table(spark, warehouse, "reviews", spread=True).select(
        "review_id", "overall", "review_text"
    )
    return custom.flat_map(
        reviews,
        _extract_tags,
        "tag string, review_id long, position long, overall double",
    )


def custom_map_reduce(spark: SparkSession, warehouse: str) -> DataFrame:
    """Index the words that appear in at least two documents, using a Python mapper, combiner and reducer.

    Reads documents. Columns: word, n_docs, first_doc, last_doc, n_extra.
    """
    return custom.map_reduce(
        load_table(spark, warehouse, "documents", spread=True),
        mapper=_map_postings,
        pair_schema="word string, n_docs long, first_doc long, last_doc long, n long",
        combiner=_merge_postings,
        reducer=_reduce_recurring_word,
        schema="word string, n_docs long, first_doc long, last_doc long, n_extra long",
    )


def _extract_tags(
    review_id: int, overall: float | None, review_text: str | None
) -> Iterator[tuple]:
    if review_text and ("#" in review_text or "@" in review_text):
        for position, token in enumerate(
            re.findall(TOKEN_PATTERN, review_text.lower())
        ):
            if token[0] in "#@":
                yield token, review_id, position, overall


def _map_postings(doc_id: int, body: str | None) -> Iterator[tuple]:
    for word, n in Counter((body or "").lower().split()).items():
        yield word, 1, doc_id, doc_id, n


def _merge_postings(_: str, postings: Iterator[tuple]) -> tuple:
    n_docs, first_doc, last_doc, n = next(postings)
    for doc_count, min_doc, max_doc, term_count in postings:
        n_docs = n_docs + doc_count
        first_doc = min(first_doc, min_doc)
        last_doc = max(last_doc, max_doc)
        n = n + term_count
    return n_docs, first_doc, last_doc, n


def _reduce_recurring_word(word: str, postings: Iterator[tuple]) -> tuple | None:
    n_docs, first_doc, last_doc, n = _merge_postings(word, postings)
    return (word, n_docs, first_doc, last_doc, n - n_docs) if n_docs >= 2 else None
