"""Size-bounded Bloom filters for pruning rows before a join. Saturation affects performance, not correctness."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.workspace import get_materialized_size

MAX_CELLS = 1 << 22

# Each hash sets four bits in one 64-bit cell. Its low bits select the cell; these shifts select the bit positions.
_SHIFTS = (32, 38, 44, 50)


def build_bloom_filter(table: DataFrame, hash_col: Column) -> Broadcast:
    """Broadcast a Bloom filter of a materialized table's 64-bit `hash_col`, using at most `MAX_CELLS` cells."""
    num_cells = min(
        1 << (16 * get_materialized_size(table).rows).bit_length(), MAX_CELLS
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
        for shift in _SHIFTS
    )
    hashes = table.select(hash_col.alias("hash"))
    nonzero_cells = (
        hashes.groupBy(F.expr(f"hash & {num_cells - 1}"))
        .agg(F.expr(f"bit_or({mask_sql})"))
        .toArrow()
    )
    bloom = np.zeros(num_cells, np.int64)
    bloom[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return table.sparkSession.sparkContext.broadcast(bloom.view(np.uint64))


def may_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    mask = reduce(
        np.bitwise_or, (np.uint64(1) << (hashes >> shift & 63) for shift in _SHIFTS)
    )
    return bloom[hashes.view(np.int64) & (len(bloom) - 1)] & mask == mask


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into (definite non-matches, possible matches) against materialized `lookup_df`, without a shuffle."""
    bloom = build_bloom_filter(lookup_df, F.xxhash64(*keys))

    @F.arrow_udf("boolean")
    def probe_filter(hashes: pa.Array) -> pa.Array:
        return pa.array(may_contain(bloom.value, hashes.to_numpy().view(np.uint64)))

    is_candidate = probe_filter(F.xxhash64(*keys))
    return rows.where(~is_candidate), rows.where(is_candidate)
