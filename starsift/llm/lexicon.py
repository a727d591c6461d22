"""A minimal acyclic finite-state transducer from words to lists of ids (Mihov and Maurel, 2001).

Each id is emitted on the earliest arc that determines it. Words share prefixes as in a trie, and
also share suffixes, because states with identical arcs and outputs are merged.
"""

import io
from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from starsift.llm.arrays import KeyMap, Ragged, splitmix64, sizes_to_offsets

# Label of the end-of-word arc; all other labels are byte values.
_END_OF_WORD = 256
_LABEL_BITS = 9


class Lexicon(NamedTuple):
    """Arc `arcs[state, label]` leads to `targets[arc]` and emits row `arc` of `outputs`. The start state is 0."""

    arcs: KeyMap
    targets: np.ndarray
    outputs: Ragged

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, Sequence[int]]]) -> "Lexicon":
        """Build the minimal transducer bottom-up, suffixes first. Words must be distinct."""
        states: dict[tuple, int] = {}

        def build_state(
            words: list[tuple[bytes, tuple]], depth: int
        ) -> tuple[int, tuple]:
            """Return the state accepting these words' suffixes from `depth`, and the ids to emit before it."""
            branches = []
            for label, branch in groupby(
                words,
                lambda entry: (
                    entry[0][depth] if depth < len(entry[0]) else _END_OF_WORD
                ),
            ):
                target, ids = (
                    (0, next(branch)[1])
                    if label == _END_OF_WORD
                    else build_state(list(branch), depth + 1)
                )
                branches.append((label, target, ids))
            output_prefix = (
                commonprefix([ids for _, _, ids in branches]) if depth else ()
            )
            arcs = tuple(
                (label, target, ids[len(output_prefix) :])
                for label, target, ids in branches
            )
            return states.setdefault(arcs, len(states)), output_prefix

        start, _ = build_state(sorted((word, tuple(ids)) for word, ids in entries), 0)
        arcs = [
            (start - state, *arc)
            for state_arcs, state in states.items()
            for arc in state_arcs
        ]
        keys = np.array(
            [state << _LABEL_BITS | label for state, label, _, _ in arcs], np.int64
        )
        output_ids = np.array([id for *_, ids in arcs for id in ids], np.int32)
        return cls(
            KeyMap.of(splitmix64(keys), np.arange(len(arcs))),
            np.array([start - target for _, _, target, _ in arcs], np.int64),
            Ragged(output_ids, sizes_to_offsets([len(ids) for *_, ids in arcs])),
        )

    def to_bytes(self) -> bytes:
        """Serialize for `memory_map` as concatenated arrays in NumPy format, each 8-byte aligned."""
        file = io.BytesIO()
        for array in (*self.arcs, self.targets, *self.outputs):
            np.lib.format.write_array(file, array, version=(1, 0))
            file.write(bytes(-file.tell() % 8))
        return file.getvalue()

    @classmethod
    def memory_map(cls, path: str) -> "Lexicon":
        """Memory-map a serialized lexicon, so all workers on a machine share its pages."""
        mapped, arrays = np.memmap(path, mode="r"), []
        with open(path, "rb") as file:
            while file.tell() < len(mapped):
                np.lib.format.read_magic(file)
                (length,), _, dtype = np.lib.format.read_array_header_1_0(file)
                arrays.append(np.frombuffer(mapped, dtype, length, file.tell()))
                file.seek(arrays[-1].nbytes + -arrays[-1].nbytes % 8, io.SEEK_CUR)
        return cls(KeyMap(*arrays[:3]), arrays[3], Ragged(*arrays[4:]))

    def look_up(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Look up byte-encoded words in one vectorized traversal, returning a mask of known words and their ids."""
        active = np.arange(len(words.offsets) - 1)
        sizes = words.sizes
        labels = np.insert(
            words.values.astype(np.int64), words.offsets[1:], _END_OF_WORD
        )
        offsets = sizes_to_offsets(sizes + 1)
        path = np.full(len(labels), -1)
        state = np.zeros(len(active), np.int64)
        depth = 0
        while len(active):
            positions = offsets[active] + depth
            path[positions] = arc = self.arcs.get(
                splitmix64(state << _LABEL_BITS | labels[positions]), -1
            )
            has_next = (arc >= 0) & (depth < sizes[active])
            active = active[has_next]
            state = self.targets[arc[has_next]]
            depth = depth + 1

        is_known = path[offsets[1:] - 1] >= 0
        paths = Ragged(path, offsets).take(np.flatnonzero(is_known))
        output_ids = self.outputs.take(paths.values)
        return is_known, Ragged(output_ids.values, output_ids.offsets[paths.offsets])
