"""Two interpolated Kneser-Ney bigram models, one per text class, with shared backoff counts.

Each class has its own bigram continuation counts: the number of distinct words preceding each bigram. A
footer or near-duplicate therefore counts once, however often it occurs. The mass discounted from these counts
forms the class's word continuation counts, which sum to its stem counts. The mass discounted from words and
stems is pooled across both classes:

    P(word | previous) = (retained(previous, word) + discount(previous) * P(word)) / count(previous)
    P(word)            = (retained(word) + discount * P(stem) * shared P(word | stem)) / count
    P(stem)            = (retained(stem) + discount * shared P(stem)) / count

Each count is discounted by an absolute amount, plus the amount explained by the other class's count. Rare
terms, and those whose rates differ only due to the mix of languages and topics, are thus predicted from the
shared counts in both classes. Otherwise their sampling noise would outweigh the few discriminative words.

Words are runs of letters and digits, with A-Z lowercased. A stem is the first `STEM_BYTES` bytes of a word.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import KeyMap, Ragged
from starsift.llm.batches import map_chunks
from starsift.llm.words import LETTERS_AND_DIGITS, split_words

STEM_BYTES = 5
# Absolute discounts for the minority class. The majority class scales them by the ratio of text counts.
BIGRAM_DISCOUNT, WORD_DISCOUNT = 12.0, 2.5
# A rate up to this multiple of the other class's rate is considered explained and is fully discounted.
EXPLAINED_RATIO = 4.0

_TEXT_START = 1
_BIGRAM_SHIFT = 7


class Level(NamedTuple):
    """Lookup table of model parameters by key and class."""

    rows: KeyMap
    numbers: np.ndarray  # [row, class]; the last row is the default for unseen keys

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "Level":
        return cls(
            KeyMap.of(keys, np.arange(len(keys), dtype=np.int32)),
            values.astype(np.float32, copy=False),
        )

    def at(self, keys: np.ndarray) -> np.ndarray:
        return self.numbers.take(self.rows.get(keys, -1), axis=0)


class ClassModels(NamedTuple):
    """Language models for class 0 and class 1."""

    bigrams: Level  # count retained after discounting
    words: Level  # P(word), or 0 if unseen; then 1 / count and backoff weight for the word as a context
    stems: Level  # P(word) of an unseen word with this stem

    def probabilities(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the word hashes of the texts and P(word | previous), indexed by [word, class]."""
        words, previous, stems = _hash_tokens(texts)
        word_params = self.words.at(words.values)
        unigram_probs = word_params[:, 0]
        unseen = np.flatnonzero(word_params[:, 0, 0] == 0)
        unigram_probs[unseen] = self.stems.at(stems[unseen])
        context = np.roll(word_params[:, 1:], 1, axis=0)
        context[previous == _TEXT_START] = self.words.at(
            np.array([_TEXT_START], np.uint64)
        )[0, 1:]
        return (
            words,
            self.bigrams.at(previous << _BIGRAM_SHIFT ^ words.values) * context[:, 0]
            + context[:, 1] * unigram_probs,
        )


def count_bigrams(examples: DataFrame, **group_masks: int) -> DataFrame:
    """Return previous, word, stem and one continuation count column per entry in `group_masks`.

    `examples` needs a `text` column and a `group` below 63. Each bitmask selects the groups to count.
    """

    def extract_trigrams(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in chunks:
            words, previous, stems = _hash_tokens(chunk["text"])
            before_previous = np.where(
                previous == _TEXT_START, previous, np.roll(previous, 1)
            )
            hashes = (
                part.view(np.int64)
                for part in (before_previous, previous, words.values, stems)
            )
            yield *hashes, 1 << chunk["group"].to_numpy().astype(np.int64)[words.rows]

    bigram_cols = ["previous", "word", "stem"]
    trigrams = map_chunks(
        examples,
        extract_trigrams,
        "before long, previous long, word long, stem long, groups long",
    )
    distinct_trigrams = trigrams.groupBy("before", *bigram_cols).agg(
        F.bit_or("groups").alias("groups")
    )
    counts = (
        F.expr(f"count_if(groups & {mask} != 0) as {name}")
        for name, mask in group_masks.items()
    )
    return distinct_trigrams.groupBy(*bigram_cols).agg(*counts)


def estimate(bigrams: DataFrame, text_counts: np.ndarray) -> ClassModels:
    """Fit both models from the bigram counts and the number of texts per class.

    `bigrams` is a materialized table of previous, word, stem and the per-class counts n0 and n1. The models
    contain every word, but only the bigrams with a positive count in either class after discounting.
    """
    totals = np.array(
        [total or 0 for total in bigrams.agg(F.sum("n0"), F.sum("n1")).first()]
    )
    for label, other_label in ((0, 1), (1, 0)):
        absolute_discount = BIGRAM_DISCOUNT * max(
            _class_size_ratios(text_counts)[label], 1
        )
        explained_ratio = EXPLAINED_RATIO * _class_size_ratios(totals)[label]
        discount = F.col(f"n{other_label}") * float(explained_ratio) + float(
            absolute_discount
        )
        bigrams = bigrams.withColumn(f"freed{label}", F.least(f"n{label}", discount))

    word_fields = "word, stem, freed0, freed1, 0L, 0L, 0d, 0d"
    context_fields = "previous, null, 0d, 0d, n0, n1, freed0, freed1"
    unpivoted = bigrams.where("n0 + n1 > 0").selectExpr(
        f"stack(2, {word_fields}, {context_fields}) as (word, stem, ends0, ends1, n0, n1, freed0, freed1)"
    )
    words = unpivoted.groupBy("word").agg(
        F.coalesce(F.max("stem"), F.lit(0)), *map(F.sum, unpivoted.columns[2:])
    )
    word, stem, *sums = map(np.asarray, words.toArrow().sort_by("word"))
    continuations, context_counts, context_discounts = np.split(
        _pad_for_unseen(np.column_stack(sums)), 3, axis=1
    )
    word_probs, stems = _build_lower_order_models(continuations, stem, text_counts)
    scale = 1 / np.maximum(context_counts, 1)
    word_params = np.stack(
        [word_probs, scale, np.where(context_counts > 0, context_discounts * scale, 1)],
        1,
        dtype=np.float32,
    )

    retained = bigrams.selectExpr(
        f"shiftleft(previous, {_BIGRAM_SHIFT}) ^ word",
        "n0 - freed0 as a",
        "n1 - freed1 as b",
    )
    bigram_keys, *retained = map(np.asarray, retained.where("a + b > 0").toArrow())
    return ClassModels(
        Level.of(bigram_keys, _pad_for_unseen(np.column_stack(retained))),
        Level.of(word, word_params),
        stems,
    )


def _build_lower_order_models(
    continuations: np.ndarray, stems: np.ndarray, text_counts: np.ndarray
) -> tuple[np.ndarray, Level]:
    """Return P(word) for each word in the vocabulary, and a lookup by stem for unseen words."""
    stems, stem_indices = np.unique(stems, return_inverse=True)
    stem_indices = np.append(stem_indices, len(stems))
    discounted_word_probs, word_backoff, word_discounts = _discount_counts(
        continuations, text_counts
    )
    stem_counts = np.column_stack(
        [np.bincount(stem_indices, class_counts) for class_counts in continuations.T]
    )
    discounted_stem_probs, stem_backoff, stem_discounts = _discount_counts(
        stem_counts, text_counts
    )

    # The shared counts include a pseudocount of one for the unseen stem, and for each stem's unseen word.
    shared_stem_counts = np.append(stem_discounts[:-1].sum(axis=1), 1)
    stem_probs = (
        discounted_stem_probs
        + stem_backoff * (shared_stem_counts / shared_stem_counts.sum())[:, None]
    )
    shared_word_counts = word_discounts.sum(axis=1)
    unseen_word_probs = (
        word_backoff
        * stem_probs
        / (np.bincount(stem_indices, shared_word_counts)[:, None] + 1)
    )
    word_probs = (
        discounted_word_probs
        + shared_word_counts[:, None] * unseen_word_probs[stem_indices]
    )
    return word_probs, Level.of(stems, unseen_word_probs)


def _discount_counts(
    counts: np.ndarray, text_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Discount [term, class] counts, returning the probabilities, per-class backoff weights and applied discounts."""
    totals = counts.sum(axis=0)
    discounts = (
        WORD_DISCOUNT * np.maximum(_class_size_ratios(text_counts), 1)
        + EXPLAINED_RATIO * _class_size_ratios(totals) * counts[:, ::-1]
    )
    applied_discounts = np.minimum(counts, discounts)
    discounted_probs = (counts - applied_discounts) / np.maximum(totals, 1)
    return discounted_probs, 1 - discounted_probs.sum(axis=0), applied_discounts


def _class_size_ratios(sizes: np.ndarray) -> np.ndarray:
    """Return the ratio of each class's size to the other's."""
    return sizes / np.maximum(sizes[::-1], 1)


def _pad_for_unseen(values: np.ndarray) -> np.ndarray:
    return np.pad(values, [(0, 1), (0, 0)])


def _hash_tokens(texts: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return the hashes of each word, its preceding word and its stem."""
    tokens = split_words(texts, LETTERS_AND_DIGITS)
    words = tokens.hashes()
    previous = np.insert(words.values, 0, _TEXT_START)
    previous[words.offsets] = _TEXT_START
    return words, previous[:-1], tokens.cut_to(STEM_BYTES).hashes().values
