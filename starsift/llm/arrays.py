"""Ragged arrays and hash maps backed by flat NumPy arrays, so kernels can vectorize over a batch of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Ragged(NamedTuple):
    """A ragged array in which row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from an Arrow list column, treating null lists as empty."""
        sizes = pc.list_value_length(list_array).fill_null(0).to_numpy()
        return cls(
            pc.list_flatten(list_array).to_numpy(zero_copy_only=False),
            sizes_to_offsets(sizes),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        sizes = self.offsets[row_indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return self.holding(values).where(is_first[:-1])

    def sums(self) -> np.ndarray:
        sums = np.zeros(len(self.offsets) - 1, self.values.dtype)
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return sums

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.values)


class KeyMap(NamedTuple):
    """A read-only map from uniformly distributed 64-bit hashes to numbers.

    Keys are sorted, and `directory` maps a key's leading bits to the position where its linear probe starts.
    """

    keys: np.ndarray
    values: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "KeyMap":
        keys = keys.view(np.uint64)
        order = np.argsort(keys)
        prefix_bits = len(keys).bit_length() + 1
        keys = np.append(keys[order], ~np.uint64(0))
        directory = np.zeros((1 << prefix_bits) + 1, np.int32)
        np.add.at(
            directory[1:], (keys[:-1] >> (64 - prefix_bits)).view(np.int64), np.int32(1)
        )
        return cls(
            keys,
            np.pad(values[order], (0, 1)),
            np.cumsum(directory[:-1], dtype=np.int32),
        )

    def get(self, keys: np.ndarray, default: int | np.ndarray) -> np.ndarray:
        positions = self.directory[
            (keys >> (65 - len(self.directory).bit_length())).view(np.int64)
        ].astype(np.int64)
        pending = np.flatnonzero(self.keys[positions] < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.keys[positions[pending]] < keys[pending]]
        return np.where(self.keys[positions] == keys, self.values[positions], default)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which distributes them uniformly without collisions."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
