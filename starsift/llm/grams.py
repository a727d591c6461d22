"""Variable-length character n-grams (VGRAM: Li, Wang and Yang, 2007).

Short grams have long posting lists, while long grams are more sensitive to edits. To keep grams as short as
possible, a gram is extended by one character only while it appears in a dictionary of frequent grams.
Words are padded on both sides so that a gram starts before and ends after each character.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import KeyMap, splitmix64, sizes_to_offsets, concat_ranges
from starsift.llm.batches import map_chunks
from starsift.llm.bounded import collect_most_frequent
from starsift.workspace import temporary_table

# The dictionary is sent to every task. Omitting a gram lengthens a posting list but does not affect results.
MAX_DICTIONARY_GRAMS = 1 << 18


class Letters(NamedTuple):
    """Concatenated words, stored as code points plus 1, with zero padding before, between and after them."""

    codes: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array | pa.ChunkedArray, marks: int) -> "Letters":
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        offsets = sizes_to_offsets(lengths + marks) + marks
        codes = np.zeros(offsets[-1], np.uint32)
        codes[concat_ranges(offsets[:-1], lengths)] = (
            np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4") + 1
        )
        return cls(codes, offsets[:-1], lengths)

    def gram_hashes(self, shortest: int, longest: int) -> list[np.ndarray]:
        """Return one hash array per gram length, covering every position where the longest gram fits."""
        num_positions = len(self.codes) - longest + 1
        hashes = [np.zeros(num_positions, np.uint64)]
        for length in range(1, longest + 1):
            hashes.append(
                splitmix64(
                    hashes[-1]
                    + self.codes[length - 1 : length - 1 + num_positions]
                    + np.uint64(length << 32)
                )
            )
        return hashes[shortest:]


class Grams(NamedTuple):
    """The gram starting at each position of a `Letters` buffer. End offsets are non-decreasing."""

    hashes: np.ndarray
    ends: np.ndarray
    frequencies: np.ndarray  # 0 unless the gram is still frequent at the maximum length
    is_maximal: (
        np.ndarray
    )  # True if not contained in an earlier gram; these grams form the word's decomposition


class GramDictionary(NamedTuple):
    frequent: KeyMap
    shortest: int
    longest: int

    def decompose(self, letters: Letters) -> Grams:
        """Decompose words into variable-length grams. The words must be padded with `longest` - 1 zeros."""
        *shorter_hashes, hashes = letters.gram_hashes(self.shortest, self.longest)
        lengths = np.full(len(hashes), self.longest)
        for length, candidates in reversed(
            list(enumerate(shorter_hashes, self.shortest))
        ):
            is_rare = self.frequent.get(candidates, 0) == 0
            lengths[is_rare], hashes[is_rare] = length, candidates[is_rare]
        ends = np.arange(len(hashes)) + lengths
        is_maximal = np.diff(ends, prepend=0) > 0
        is_maximal[letters.firsts - self.longest + 1] = True
        return Grams(hashes, ends, self.frequent.get(hashes, 0), is_maximal)


def build_gram_dictionary(
    words: DataFrame, shortest: int = 2, longest: int = 5, max_frequency: int = 200
) -> GramDictionary:
    """Build a dictionary of the grams that occur more than `max_frequency` times in the `word` column.

    A substring is at least as frequent as the gram containing it, so it is retained whenever that gram is.
    """
    if not 1 <= shortest <= longest or longest < 2:
        raise ValueError("grams need 1 <= shortest <= longest, and longest at least 2")

    def count_grams(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in chunks:
            hashes = Letters.of(chunk["word"], longest - 1).gram_hashes(
                shortest, longest
            )
            yield np.unique(np.concatenate(hashes).view(np.int64), return_counts=True)

    counts = (
        map_chunks(words.select("word"), count_grams, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
    )
    with temporary_table(counts.where(F.col("n") > max_frequency)) as frequent_grams:
        top_grams = collect_most_frequent(frequent_grams, MAX_DICTIONARY_GRAMS)
    return GramDictionary(
        KeyMap.of(top_grams["gram"].to_numpy(), top_grams["n"].to_numpy()),
        shortest,
        longest,
    )
