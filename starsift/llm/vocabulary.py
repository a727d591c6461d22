"""Pre-tokenization and byte-pair encoding (BPE) with a pretrained vocabulary.

Character classes and normalization follow the Unicode versions of Python and `regex`. Results can differ
from the `tokenizers` library on the few code points that only one implementation recognizes.
"""

import heapq
import json
import unicodedata
from pathlib import Path
from typing import NamedTuple

import numpy as np
import regex

from starsift.llm.arrays import KeyMap, Ragged, splitmix64

# The built-in split pattern of the ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to characters starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
BYTE_CHARACTERS = [
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]

# Words up to this many bytes are merged in a vectorized batch; longer words each use a priority queue.
SHORT_WORD_BYTES = 48

_NO_MERGE = np.iinfo(np.int64).max
_ID_MASK = (1 << 32) - 1
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class Vocabulary(NamedTuple):
    tokens: list[str]  # indexed by token id
    special: dict[str, int]
    pattern: str
    folds_case: bool
    decodes_bytes: bool
    byte_ids: np.ndarray  # [end-of-word flag, byte]
    merges: KeyMap  # pair of ids -> rank << 32 | merged id

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a byte-level BPE file in `tokenizers` format, with optional lowercasing and end-of-word suffix."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        normalizer = config["normalizer"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        match pre_tokenizer.get(
            "pretokenizers", [pre_tokenizer]
        ), normalizer and normalizer.get("normalizers"):
            case [
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
            ], _ if not normalizer:
                pattern = BYTE_LEVEL_PATTERN
            case [
                {"behavior": "Removed", "invert": True} as split,
                {"use_regex": False},
            ], steps if (
                steps == _LOWERCASE_NORMALIZERS
            ):
                pattern = split["pattern"]["Regex"]
            case _:
                raise ValueError(
                    f"{path} normalizes or splits text in a way that is not supported"
                )
        unsupported = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ]
        if model["type"] != "BPE" or any(unsupported):
            raise ValueError(f"{path} is not a plain BPE model")

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_to_id = model["vocab"] | special_tokens
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        left, right, merged = np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs]
        ).T
        suffixes = ("", model.get("end_of_word_suffix") or "")
        return cls(
            sorted(token_to_id, key=token_to_id.get),
            special_tokens,
            pattern,
            bool(normalizer),
            bool(config["decoder"]),
            np.array(
                [
                    [token_to_id[character + suffix] for character in BYTE_CHARACTERS]
                    for suffix in suffixes
                ]
            ),
            KeyMap.of(
                splitmix64(left << 32 | right), np.arange(len(pairs)) << 32 | merged
            ),
        )

    def words(self, text: str) -> list[str]:
        """Pre-tokenize text into words that are encoded independently. Each special token is a separate word."""
        special_tokens = [
            token
            for token in sorted(self.special, key=len, reverse=True)
            if token in text
        ]
        parts = (
            regex.split(f"({'|'.join(map(regex.escape, special_tokens))})", text)
            if special_tokens
            else [text]
        )
        words = []
        for part in parts:
            if part in special_tokens:
                words.append(part)
                continue
            if self.folds_case:
                # The vocabulary lowercases each character independently, so bypass Python's final-sigma rule.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            words += regex.findall(self.pattern, part, concurrent=False)
        return words

    def merge(self, words: Ragged) -> Ragged:
        """Encode the bytes of non-empty words as token ids, merging the lowest-rank pair first (leftmost on ties)."""
        is_last = np.zeros(len(words.values), np.intp)
        is_last[words.offsets[1:] - 1] = 1
        symbols = words.holding(self.byte_ids[is_last, words.values])
        for word_idx in np.flatnonzero(words.sizes > SHORT_WORD_BYTES):
            self._merge_long_word(
                symbols.values[words.offsets[word_idx] : words.offsets[word_idx + 1]]
            )
        positions = words.holding(np.arange(len(words.values))).take(
            np.flatnonzero(words.sizes <= SHORT_WORD_BYTES)
        )
        self._merge_side_by_side(symbols.values, positions)
        return symbols.where(symbols.values >= 0)

    def _merge_side_by_side(self, symbols: np.ndarray, positions: Ragged) -> None:
        """Apply BPE merges in place, one per mergeable word in each vectorized pass. Removed symbols become -1."""
        while len(positions.values):
            ids = symbols[positions.values]
            word_starts = positions.offsets[:-1]
            merges = self._merge_of(ids, np.roll(ids, -1))
            merges[positions.offsets[1:] - 1] = _NO_MERGE
            best_merges = np.minimum.reduceat(merges, word_starts)
            active = np.flatnonzero(best_merges != _NO_MERGE)
            candidates = np.flatnonzero(
                merges == np.repeat(best_merges, positions.sizes)
            )
            left = candidates[np.searchsorted(candidates, word_starts[active])]
            symbols[positions.values[left]], symbols[positions.values[left + 1]] = (
                best_merges[active] & _ID_MASK,
                -1,
            )
            positions = positions.take(active)
            positions = positions.where(symbols[positions.values] >= 0)

    def _merge_long_word(self, symbols: np.ndarray) -> None:
        """Apply BPE merges to a single word in place, in O(n log n) time. Removed symbols become -1."""
        ids, end = symbols.tolist(), len(symbols)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        merge_cache = {}

        def lookup_merge(left: int) -> int:
            if left < 0 or ids[left] < 0 or next_idx[left] == end:
                return _NO_MERGE
            pair = ids[left], ids[next_idx[left]]
            if pair not in merge_cache:
                merge_cache[pair] = int(self._merge_of(*np.array(pair)[:, None])[0])
            return merge_cache[pair]

        heap = sorted((lookup_merge(left), left) for left in range(end))
        while heap[0][0] != _NO_MERGE:
            merge, left = heapq.heappop(heap)
            if merge == lookup_merge(left):
                right = next_idx[left]
                ids[left], ids[right], next_idx[left] = (
                    merge & _ID_MASK,
                    -1,
                    next_idx[right],
                )
                prev_idx[next_idx[left]] = left
                for changed_idx in (prev_idx[left], left):
                    heapq.heappush(heap, (lookup_merge(changed_idx), changed_idx))
        symbols[:] = ids

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merges.get(splitmix64(left << 32 | right), _NO_MERGE)
