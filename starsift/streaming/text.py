"""Streaming jobs for text statistics. The state is one row of sums per word; raw text is not stored."""

from pyspark.sql import DataFrame

from starsift.operators.associations import corpus, word_betas
from starsift.operators.text import word_count, collect_vocabulary
from starsift.operators.word_sums import word_sums
from starsift.sources.reviews import WORD_COLUMNS, parse_reviews
from starsift.streaming.runner import RunningStream, StreamJobContext
from starsift.workspace import materialize, create_small_df


def start_word_count(
    context: StreamJobContext, documents: DataFrame, text_col: str = "text"
) -> RunningStream:
    """Maintain a table of running word counts (word, n)."""
    return context.start_upserts(word_count(documents, text_col), ["word"])


def start_word_associations(
    context: StreamJobContext, review_lines: DataFrame, vocab: DataFrame
) -> RunningStream:
    """Publish word, n, n_with, beta_plain and beta_controlled for a fixed vocabulary after every batch."""
    words = collect_vocabulary(vocab)
    context.pin(vocabulary=words)
    vocab = create_small_df(context.spark, [(word,) for word in words], "word string")
    docs = corpus(parse_reviews(review_lines, WORD_COLUMNS), *WORD_COLUMNS)
    table = context.table(
        "word string, n long, n_with long, beta_plain double, beta_controlled double"
    )

    def process_batch(sums_df: DataFrame, _: int) -> None:
        table.replace(word_betas(materialize(sums_df), vocab).drop("occurrences"))

    return context.start(
        word_sums(docs, "overall", "verified", only=words),
        "complete",
        table,
        process_batch,
    )
