"""Topic modelling with latent Dirichlet allocation (LDA), and each topic's association with an outcome.

Fitting uses batch variational Bayes (Blei, Ng and Jordan, 2003): every pass reads every document.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import DEFAULT_SEED
from starsift.operators.arrays import to_lists
from starsift.operators.regression import grouped_ols_controlled, significance
from starsift.operators.text import VOCABULARY_SIZE, collect_vocabulary
from starsift.operators.word_sums import word_correlations, word_sums
from starsift.workspace import materialize, create_small_df

TOPIC_SCHEMA = "topic int, top_words string, mean_share double, n long, beta double, t double, p_bonferroni double"

_TOP_WORDS = 10
_STEPS_PER_DOCUMENT = 10
# Small enough for a block's topic-term weights to stay in the CPU cache across all iterations.
_BLOCK_TERMS = 16_384


def topic_effects(
    docs: DataFrame,
    outcome: str,
    control: str,
    n_topics: int = 8,
    n_words: int = VOCABULARY_SIZE,
    n_buckets: int = 1024,
    max_doc_freq: float = 0.5,
    passes: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit topics and regress the outcome on each topic's proportion of a document, adjusting for the control.

    Returns a `TOPIC_SCHEMA` table, whose t accounts for the proportion's correlation with the control. The `n_words`
    most frequent words get their own term IDs, and the rest are hashed into `n_buckets` additional terms.
    Punctuation, stop words and words in more than a `max_doc_freq` fraction of documents are dropped as
    uninformative; a document with no remaining words gets a uniform topic distribution.
    """
    stats = word_correlations(materialize(word_sums(docs, outcome))).where(
        F.col("word").rlike("[a-z]")
    )
    stop_words = collect_vocabulary(
        stats.where(F.col("n_with") > max_doc_freq * F.col("n"))
    )
    stop_words += StopWordsRemover.loadDefaultStopWords("english")
    words = collect_vocabulary(
        stats.where(~F.col("word").isin(stop_words))
        .orderBy(F.desc("occurrences"), "word")
        .limit(n_words)
    )
    if len(words) < 2:
        return create_small_df(docs.sparkSession, [], TOPIC_SCHEMA)

    encoded = materialize(
        _encode_terms(
            docs.select(outcome, control, "tokens"), words, stop_words, n_buckets
        )
    )
    weights = fit_topics(encoded, n_topics, len(words) + n_buckets, passes, seed)

    @F.arrow_udf("array<double>")
    def infer_mixture(terms: pa.Array) -> pa.Array:
        return to_lists(_infer_topics(terms, weights)[0])

    mixtures = materialize(
        encoded.select(outcome, control, infer_mixture("terms").alias("shares"))
    )
    shares = mixtures.select(
        outcome, control, F.posexplode("shares").alias("topic", "share")
    )
    fits = grouped_ols_controlled(shares, "topic", "share", outcome, control)
    fits = significance(fits, "t_textbook", n_tests=n_topics)

    # Label each topic with the words that are both frequent in it and specific to it.
    word_weights = weights[:, : len(words)]
    top_indices = (-word_weights * word_weights / word_weights.sum(axis=0)).argsort(
        axis=1
    )[:, :_TOP_WORDS]
    labels = [
        (topic, " ".join(words[index] for index in indices))
        for topic, indices in enumerate(top_indices)
    ]
    return (
        create_small_df(docs.sparkSession, labels, "topic int, top_words string")
        .join(shares.groupBy("topic").agg(F.avg("share").alias("mean_share")), "topic")
        .join(
            fits.selectExpr("topic", "n", "beta", "t_textbook as t", "p_bonferroni"),
            "topic",
        )
    )


def fit_topics(
    docs: DataFrame, n_topics: int, n_terms: int, passes: int, seed: int = DEFAULT_SEED
) -> np.ndarray:
    """Fit LDA to the term ID arrays in `terms`. Returns expected topic-term counts plus a prior of 1 / n_topics."""
    weights = np.random.default_rng(seed).gamma(100, 0.01, (n_topics, n_terms))

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (_infer_topics(batch["terms"], weights)[1] for batch in batches),
            np.zeros_like(weights),
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    for _ in range(passes):
        counts = docs.select("terms").mapInArrow(
            compute_expected_counts, "cell long, n double"
        )
        cells, sums = (
            column.to_numpy()
            for column in counts.groupBy("cell").sum("n").toArrow().columns
        )
        weights = 1 / n_topics + np.bincount(cells, sums, weights.size).reshape(
            weights.shape
        )
    return weights


def _encode_terms(
    docs: DataFrame, words: list[str], stop_words: list[str], n_buckets: int
) -> DataFrame:
    """Replace the tokens with `terms`: each word's index in `words`, or else its hash bucket offset by `len(words)`."""

    @F.arrow_udf("array<int>")
    def to_term_ids(tokens: pa.Array, buckets: pa.Array) -> pa.Array:
        terms = pc.coalesce(
            pc.index_in(tokens.flatten(), pa.array(words)), buckets.flatten()
        )
        return pa.ListArray.from_arrays(tokens.offsets, terms)

    filtered = docs.withColumn(
        "tokens",
        F.filter("tokens", lambda tok: ~tok.isin(stop_words) & tok.rlike("[a-z]")),
    )
    buckets = F.transform(
        "tokens", lambda tok: len(words) + F.pmod(F.hash(tok), F.lit(n_buckets))
    )
    return filtered.withColumn("terms", to_term_ids("tokens", buckets)).drop("tokens")


def _infer_topics(
    docs: pa.ListArray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the E-step, returning each document's topic proportions and the expected topic-term counts."""
    terms = docs.flatten().to_numpy()
    lengths = docs.value_lengths().to_numpy()
    n_topics, n_terms = weights.shape
    # Add a term with zero weight in every topic, used to pad the documents of a block to the same length.
    exp_elog_beta = np.pad(
        _exp_digamma(weights) / _exp_digamma(weights.sum(axis=1, keepdims=True)),
        [(0, 0), (0, 1)],
    )
    mixtures = np.ones((n_topics, len(lengths)))
    counts = np.zeros_like(exp_elog_beta)
    for doc_indices, block in _batch_by_length(terms, lengths, n_terms):
        block_weights = exp_elog_beta.take(block, axis=1)
        mixture = np.ones((n_topics, 1))
        for _ in range(_STEPS_PER_DOCUMENT):
            exp_elog_theta = _exp_digamma(mixture)
            scale = 1 / (
                np.einsum("twd,td->wd", block_weights, exp_elog_theta) + 1e-300
            )
            mixture = 1 / n_topics + exp_elog_theta * np.einsum(
                "twd,wd->td", block_weights, scale
            )
        mixtures[:, doc_indices] = mixture
        for topic_counts, doc_weights in zip(counts, exp_elog_theta):
            topic_counts += np.bincount(
                block.ravel(), (scale * doc_weights).ravel(), n_terms + 1
            )
    return (mixtures / mixtures.sum(axis=0)).T, counts[:, :-1] * exp_elog_beta[:, :-1]


def _batch_by_length(
    terms: np.ndarray, lengths: np.ndarray, pad_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch non-empty documents by length, yielding their indices and a padded term matrix with one column each."""
    offsets = np.cumsum(lengths) - lengths
    non_empty = np.flatnonzero(lengths)
    buckets = np.ceil(2 * np.log2(lengths[non_empty]))
    for bucket in np.unique(buckets):
        bucket_docs = non_empty[buckets == bucket]
        positions = np.arange(lengths[bucket_docs].max())[:, None]
        batch_size = max(1, _BLOCK_TERMS // len(positions))
        for doc_indices in np.array_split(
            bucket_docs, math.ceil(len(bucket_docs) / batch_size)
        ):
            block = terms.take(offsets[doc_indices] + positions, mode="clip").astype(
                np.intp
            )
            yield doc_indices, np.where(positions < lengths[doc_indices], block, pad_id)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) using the recurrence up to x + 3, then the asymptotic series."""
    return (x + 2.5 + 1 / (24 * (x + 2.5))) * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))
