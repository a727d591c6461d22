"""Statistics that need each document as a sparse vector of relative word frequencies.

Each task aggregates its partition into arrays whose size depends only on the vocabulary, and Spark sums
these partial results. No rows are emitted per word pair in a document or per resample of a document.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import DEFAULT_SEED
from starsift.functions.numeric import NOISE, zero_if_negligible
from starsift.functions.statistics import pearson_from_sums
from starsift.operators.associations import LIST_LENGTH, strongest_words
from starsift.operators.joins import lookup_join
from starsift.operators.text import VOCABULARY_SIZE, collect_vocabulary
from starsift.operators.word_sums import (
    filter_top_word_sums,
    word_correlations,
    word_sums,
)
from starsift.workspace import materialize, rename_columns

# Caps the vocabulary size, since each task holds two square matrices of this dimension at 8 bytes per cell.
MAX_PAIRED_WORDS = 4096


def cooccurrence(docs: DataFrame, n_words: int = VOCABULARY_SIZE) -> DataFrame:
    """Correlate each pair of frequent words that co-occur in a document. Columns: word_a < word_b, n_both, r."""
    sums = materialize(filter_top_word_sums(word_sums(docs), n_words))
    stats = materialize(word_correlations(sums).select("word", "n", "mean_x", "sxx"))
    pairs = word_products(docs, collect_vocabulary(stats, MAX_PAIRED_WORDS))
    for side in "ab":
        side_stats = rename_columns(
            stats, **{name: f"{name}_{side}" for name in stats.columns}
        )
        pairs = lookup_join(pairs, side_stats, [f"word_{side}"])
    r = pearson_from_sums(
        F.expr("product - n_a * mean_x_a * mean_x_b"), "sxx_a", "sxx_b"
    )
    return pairs.select("word_a", "word_b", "n_both", zero_if_negligible(r).alias("r"))


def word_products(docs: DataFrame, words: Sequence[str]) -> DataFrame:
    """Compute the strict upper triangle of the Gram matrix of the sorted `words`: word_a, word_b, n_both, product."""
    vocabulary = pa.array(words, pa.string())
    vocab_size = len(words)

    def accumulate_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros(vocab_size * vocab_size)
        counts = np.zeros(vocab_size * vocab_size, np.int64)
        for batch in batches:
            for _, a, b, product in _word_pairs(batch, vocabulary):
                np.add.at(products, a * vocab_size + b, product)
                np.add.at(counts, a * vocab_size + b, 1)
        nonzero_idx = counts.nonzero()[0]
        word_a, word_b = (
            vocabulary.take(word_idx) for word_idx in np.divmod(nonzero_idx, vocab_size)
        )
        yield pa.record_batch(
            {
                "word_a": word_a,
                "word_b": word_b,
                "n": counts[nonzero_idx],
                "product": products[nonzero_idx],
            }
        )

    return (
        _with_n_distinct(docs)
        .mapInArrow(
            accumulate_products, "word_a string, word_b string, n long, product double"
        )
        .groupBy("word_a", "word_b")
        .agg(F.sum("n").alias("n_both"), F.sum("product").alias("product"))
    )


def word_products_by_fold(
    docs: DataFrame, words: Sequence[str], n_folds: int
) -> DataFrame:
    """Compute the products of `word_products` per zero-based `fold`. Columns: fold, word indices a < b, product."""
    vocabulary = pa.array(words, pa.string())
    column_offsets = np.cumsum(np.arange(-1, len(words))) + 1
    cells_per_fold = max(column_offsets[-1], 1)

    def accumulate_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        packed_triangles = np.zeros(n_folds * cells_per_fold)
        for batch in batches:
            fold_offsets = batch["fold"].to_numpy() * cells_per_fold
            for doc_idx, a, b, product in _word_pairs(batch, vocabulary):
                np.add.at(
                    packed_triangles,
                    fold_offsets[doc_idx] + column_offsets[b] + a,
                    product,
                )
        nonzero_idx = np.flatnonzero(packed_triangles)
        fold, cell_idx = np.divmod(nonzero_idx, cells_per_fold)
        b = np.searchsorted(column_offsets, cell_idx, side="right") - 1
        yield pa.record_batch(
            {
                "fold": fold,
                "a": cell_idx - column_offsets[b],
                "b": b,
                "product": packed_triangles[nonzero_idx],
            }
        )

    partial_sums = _with_n_distinct(docs, F.col("fold")).mapInArrow(
        accumulate_products, "fold long, a long, b long, product double"
    )
    return partial_sums.groupBy("fold", "a", "b").agg(F.sum("product").alias("product"))


def bootstrap_errors(
    docs: DataFrame,
    outcome: str,
    n_resamples: int = 400,
    seed: int = DEFAULT_SEED,
    n_words: int = VOCABULARY_SIZE,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Bootstrap standard errors for the `k` strongest betas in each direction: word, beta, n_with, std_error.

    Uses the Poisson bootstrap: each resample weights each document by a Poisson(1) draw. This samples with
    replacement without fixing the sample size, so all resamples are summed in one pass with no coordination.
    """
    top_words = materialize(
        strongest_words(filter_top_word_sums(word_sums(docs, outcome), n_words), k)
    )
    vocabulary = pa.array(collect_vocabulary(top_words), pa.string())
    vocab_size = len(vocabulary)

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        feature_sums = np.zeros((3, n_resamples, vocab_size))
        outcome_sums = np.zeros((3, n_resamples))
        for batch in batches:
            doc_idx, word_idx, frequency = _sparse_rows(batch, vocabulary)
            x = np.zeros((batch.num_rows, vocab_size))
            y = batch["y"].to_numpy()
            x[doc_idx, word_idx] = frequency
            weights = rng.poisson(1.0, (n_resamples, batch.num_rows)).astype(float)
            feature_sums += weights @ np.stack([x, x * x, x * y[:, None]])
            outcome_sums += np.stack([np.ones_like(y), y, y * y]) @ weights.T
        resample_idx, word_idx = np.divmod(
            np.arange(n_resamples * vocab_size), vocab_size
        )
        columns = [
            resample_idx,
            vocabulary.take(word_idx),
            *feature_sums[:, resample_idx, word_idx],
            *outcome_sums[:, resample_idx],
        ]
        yield pa.record_batch(
            [pa.array(column) for column in columns], ["resample", "word", *sum_names]
        )

    def centred_sum_of_squares(name: str) -> Column:
        centred = F.expr(f"{name}{name} - try_divide({name} * {name}, n)")
        return F.when(centred > NOISE * F.col(name * 2), centred)

    sum_names = ["x", "xx", "xy", "n", "y", "yy"]
    std_errors = (
        _with_n_distinct(docs, F.col(outcome).cast("double").alias("y"))
        .mapInArrow(
            resample_partition,
            "resample long, word string, "
            + ", ".join(f"{name} double" for name in sum_names),
        )
        .groupBy("resample", "word")
        .agg(*(F.sum(name).alias(name) for name in sum_names))
        .groupBy("word")
        .agg(
            F.stddev_samp(
                pearson_from_sums(
                    F.expr("xy - try_divide(x * y, n)"),
                    centred_sum_of_squares("x"),
                    centred_sum_of_squares("y"),
                )
            ).alias("std_error")
        )
    )
    return top_words.join(std_errors, "word", "left").select(
        "word", "beta", "n_with", "std_error"
    )


def _with_n_distinct(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        "tokens", F.size(F.array_distinct("tokens")).alias("n_distinct"), *extra_cols
    )


def _word_pairs(
    batch: pa.RecordBatch, vocabulary: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each row's vocabulary word pairs in chunks: row index, word indices a < b, product of frequencies."""
    doc_idx, word_idx, x = _sparse_rows(batch, vocabulary)
    row_end = np.searchsorted(doc_idx, doc_idx, side="right")
    entry_idx, offset = np.arange(len(doc_idx)), 1
    while len(entry_idx := entry_idx[entry_idx + offset < row_end[entry_idx]]):
        yield doc_idx[entry_idx], word_idx[entry_idx], word_idx[entry_idx + offset], x[
            entry_idx
        ] * x[entry_idx + offset]
        offset += 1


def _sparse_rows(
    batch: pa.RecordBatch, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a batch to COO format, sorted by row and word: row index, `vocabulary` index, relative frequency."""
    tokens = batch["tokens"]
    word_idx = pc.index_in(tokens.flatten(), vocabulary).fill_null(-1).to_numpy()
    doc_idx = pc.list_parent_indices(tokens).to_numpy()
    cell_idx, occurrences = np.unique(
        (doc_idx * len(vocabulary) + word_idx)[word_idx >= 0], return_counts=True
    )
    doc_idx, word_idx = np.divmod(cell_idx, len(vocabulary))
    return doc_idx, word_idx, occurrences / batch["n_distinct"].to_numpy()[doc_idx]
