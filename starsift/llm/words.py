"""Tokenize UTF-8 texts into words and word shingles, each identified by a 64-bit hash."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays import Ragged, splitmix64, sizes_to_offsets, concat_ranges

_ALPHANUMERIC = {*(string.ascii_letters + string.digits).encode(), *range(128, 256)}
_WHITE_SPACE = set(string.whitespace.encode())

# Tokenization tables mapping each byte to a character class. A word is a run of one class; class 0 is dropped.
WHITESPACE_DELIMITED = bytes(byte not in _WHITE_SPACE for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte in _ALPHANUMERIC for byte in range(256))
WITH_PUNCTUATION = bytes(
    (byte not in _WHITE_SPACE) + (byte in _ALPHANUMERIC) for byte in range(256)
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words in a batch of texts, as byte ranges of `data`. Text i has words `offsets[i]:offsets[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        """Return one hash per word, computed over 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = splitmix64(
            blocks[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_index = np.repeat(long_words, n_extra_blocks)
        offset = 8 * concat_ranges(1, n_extra_blocks)
        block = (
            blocks[self.starts[word_index] + offset]
            & _LOW_BYTES[np.minimum(lengths[word_index] - offset, 8)]
        )
        hashes[long_words] += Ragged(
            splitmix64(block + splitmix64(offset)), sizes_to_offsets(n_extra_blocks)
        ).sums()
        return Ragged(splitmix64(hashes), self.offsets)

    def cut_to(self, max_bytes: int) -> "Words":
        """Truncate each word to at most `max_bytes` bytes."""
        return self._replace(ends=np.minimum(self.ends, self.starts + max_bytes))


def split_words(texts: pa.Array, class_table: bytes) -> Words:
    """Lowercase ASCII letters and split each text into words. Null texts produce no words."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    text_starts = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    data = terminated.buffers()[2][: text_starts[-1]].to_pybytes().lower() + b" " * 8
    byte_classes = np.frombuffer(b"\0" + data.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1])
    start_indices = np.flatnonzero(byte_classes[boundaries + 1] != 0)
    starts = boundaries[start_indices]
    return Words(
        data,
        starts,
        boundaries[start_indices + 1],
        np.searchsorted(starts, text_starts),
    )


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each run of `width` consecutive words, in text order. A shorter, non-empty text yields one shingle."""
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    window_hashes = np.zeros(max(0, len(padded) - width + 1), np.uint64)
    for offset in reversed(range(width)):
        window_hashes *= _GOLDEN_RATIO
        window_hashes += padded[offset : offset + len(window_hashes)]
    sizes = np.maximum(words.sizes - width + 1, words.sizes > 0)
    text_starts = words.offsets[:-1] + (width - 1) * np.arange(len(sizes))
    return Ragged(
        splitmix64(window_hashes[concat_ranges(text_starts, sizes)]),
        sizes_to_offsets(sizes),
    )


def text_shingles(texts: pa.Array, width: int) -> Ragged:
    """Return word shingle hashes for near-duplicate detection, splitting on ASCII whitespace."""
    return shingle_hashes(split_words(texts, WHITESPACE_DELIMITED).hashes(), width)
