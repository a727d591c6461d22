"""Threshold-based top-k and bottom-k selection for large tables.

`orderBy(...).limit(k)` sends the first k rows of every partition to a single task, which does not
scale to a large k and many partitions. These functions compute a threshold and filter on it instead.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` top rows of a materialized (key, `n`) table, ordered by `n` descending, then by key.

    Counts are grouped into buckets about 4% wide and only whole buckets are kept, so fewer rows may be returned.
    """
    log_bucket = F.floor(16 * F.log2("n"))
    histogram = sorted(counts.groupBy(log_bucket).count().collect(), reverse=True)
    running_totals = accumulate(num_rows for _, num_rows in histogram)
    cutoff_bucket = next(
        (
            bucket[0]
            for bucket, total in zip(histogram, running_totals)
            if total > limit
        ),
        -1,
    )
    return (
        counts.where(log_bucket > cutoff_bucket)
        .toArrow()
        .sort_by([("n", "descending"), (counts.columns[0], "ascending")])
    )


def is_bottom_k_candidate(hash_col: Column, k: int, num_rows: int) -> Column:
    """Return whether a 64-bit hash may be among the `k` smallest of `num_rows`. Oversamples by about 4x."""
    return hash_col <= min(2**64 * (4 * k + 50) // max(num_rows, 1) - 2**63, 2**63 - 1)
