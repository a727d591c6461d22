"""Fixed-size MinHash fingerprints for estimating the Jaccard similarity of two texts.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once, partitions the hashes into
bins and keeps each bin's minimum. Each empty bin is filled from the first non-empty bin in its own probe
sequence (optimal densification, Shrivastava, 2017). Only the low-order bits of each minimum are stored,
and `estimate_jaccard` corrects for random collisions (b-bit MinHash, Li and König, 2010).
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import as_column
from starsift.llm.arrays import Ragged, splitmix64
from starsift.llm.batches import apply_text_kernel
from starsift.llm.words import text_shingles

_EMPTY_BIN = ~np.uint64(0)
_WORD_BITS = 32


def with_fingerprints(
    docs: DataFrame, text: str = "text", bins: int = 256, bits: int = 4, width: int = 5
) -> DataFrame:
    """Add a `fingerprint` column, overwriting any existing one.

    All rows (including duplicates) and other columns are preserved. Empty input returns an empty DataFrame.
    """
    return docs.withColumn("fingerprint", fingerprint(text, bins, bits, width))


def fingerprint(
    text: Column | str, bins: int = 256, bits: int = 4, width: int = 5
) -> Column:
    """Return a hex-encoded MinHash of the full text's `width`-word shingles, with `bins` bins of `bits` bits each.

    The result depends only on the text. Words are split on ASCII whitespace, with A-Z lowercased. A text with
    fewer than `width` words forms a single shingle. Null texts and texts with no words produce all zeros.
    """
    if bits not in (1, 2, 4, 8) or bins < 1 or bins * bits % _WORD_BITS:
        raise ValueError(
            f"bits must be 1, 2, 4 or 8, and bins * bits a multiple of {_WORD_BITS}"
        )

    def compute_fingerprints(texts: pa.Array) -> list[list[str]]:
        shingles = text_shingles(texts, width)
        # Rehash with a per-bin salt so collisions stay independent across bins filled from the same minimum.
        values = splitmix64(
            _densify_bins(_min_hash_per_bin(shingles, bins))
            + splitmix64(np.arange(bins))
        ).astype(np.uint8)
        values[shingles.sizes == 0] = 0
        low_bits = np.unpackbits(values[:, :, None], axis=2)[:, :, -bits:]
        return [
            [
                row.tobytes().hex()
                for row in np.packbits(
                    low_bits.reshape(len(texts), bins * bits), axis=1
                )
            ]
        ]

    return apply_text_kernel(text, compute_fingerprints, "fingerprint string")[
        "fingerprint"
    ]


def estimate_jaccard(left: Column | str, right: Column | str, bits: int = 4) -> Column:
    """Estimate Jaccard similarity in [0, 1] from two fingerprints with the same settings; null if either is null."""
    left, right, hex_digits = as_column(left), as_column(right), _WORD_BITS // 4
    low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, bits))

    def xor_words_at(position: Column) -> Column:
        left_word, right_word = (
            F.conv(F.substring(side, position, hex_digits), 16, 10).cast("long")
            for side in (left, right)
        )
        return left_word.bitwiseXOR(right_word)

    def add_mismatch_count(total: Column, word: Column) -> Column:
        mismatch_bits = reduce(
            lambda acc, shift: acc.bitwiseOR(F.shiftright(word, shift)),
            range(1, bits),
            word,
        )
        return total + F.bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

    def to_similarity(mismatches: Column) -> Column:
        expected_if_disjoint = 4 * F.length(left) / bits * (1 - 2.0**-bits)
        return F.when(mismatches > expected_if_disjoint, 0.0).otherwise(
            1 - mismatches / expected_if_disjoint
        )

    xor_words = F.transform(
        F.sequence(F.lit(1), F.length(left), F.lit(hex_digits)), xor_words_at
    )
    return F.aggregate(xor_words, F.lit(0), add_mismatch_count, to_similarity)


def _min_hash_per_bin(shingles: Ragged, bins: int) -> np.ndarray:
    """Return the minimum hash for each text and bin. Each bin covers a contiguous range of hash values."""
    min_hashes = np.full(len(shingles.sizes) * bins, _EMPTY_BIN)
    bin_ids = ((shingles.values >> 32) * bins >> 32).view(np.int64)
    np.minimum.at(min_hashes, shingles.rows * bins + bin_ids, shingles.values)
    return min_hashes.reshape(-1, bins)


def _densify_bins(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin found by probing with a hash of (bin, attempt)."""
    bins = min_hashes.shape[1]
    is_filled = min_hashes != _EMPTY_BIN
    dense = min_hashes.copy()
    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    attempt = 0
    while len(rows):
        attempt += 1
        source_bins = (splitmix64(attempt * bins + np.arange(bins)) % bins).view(
            np.int64
        )[empty_bins]
        found = is_filled[rows, source_bins]
        dense[rows[found], empty_bins[found]] = min_hashes[
            rows[found], source_bins[found]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    return dense
