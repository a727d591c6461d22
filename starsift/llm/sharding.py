"""Range-partition groups of rows into shards, minimizing the size of the largest shard.

A binary search finds the smallest capacity at which greedy packing fits into the requested number of
shards. It operates on a fixed number of totals, each aggregated over a run of consecutive groups. Spark
re-aggregates a run at finer granularity only when it is too coarse to decide feasibility, so the capacity
is exact without collecting the groups to the driver. All row-level work uses DataFrame operations.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import as_column
from starsift.llm.rows import pack, text_digest, unpack
from starsift.operators.ranking import number_rows
from starsift.workspace import materialize_as_table, materialize_with_metrics

RUNS_PER_SHARD = 256


class _GroupRange(NamedTuple):
    """Totals for a run of consecutive groups starting at row position `first`."""

    first: int
    rows: int
    size: int
    groups: int


def minimax_shards(
    df: DataFrame,
    n_shards: int,
    group: Column | str,
    size: Column | str,
    order: Column | str | None = None,
) -> DataFrame:
    """Add a zero-based `shard` id and `slot`, the consecutive zero-based row number within the shard.

    Rows with the same `group` share a shard, and each shard is a contiguous range of the sorted groups. The
    partitioning minimizes the maximum total `size` per shard. Among optimal solutions a balanced one is chosen,
    so a single skewed group doesn't leave other shards empty. Within a group, slots follow `order`.

    Null keys form the first group, and nulls sort first in `order`. A null or negative size counts as 0. Tied and
    duplicate rows get distinct slots. With fewer groups than shards, some shards are empty. Input
    columns named `shard` or `slot` are replaced, and empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = pack(
        df,
        key=as_column(group),
        size=F.greatest(as_column(size).cast("long"), F.lit(0)),
        tie=F.lit(0) if order is None else as_column(order),
        copy=F.monotonically_increasing_id(),
    )
    rows = number_rows(materialize_as_table(rows), ["key", "tie", "copy"])
    groups = rows.groupBy("key").agg(
        F.min("position").alias("first"),
        F.count("*").alias("rows"),
        F.sum("size").alias("size"),
    )
    layout = _GroupLayout(groups.drop("key"), n_shards)
    shard_starts = layout.even_cuts(layout.smallest_capacity())
    sharded = rows.withColumn("shard", range_index("position", shard_starts))
    return unpack(
        sharded.withColumn(
            "slot",
            F.col("position") - _long_array_literal(shard_starts)[F.col("shard")],
        ),
        ["shard", "slot"],
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, id: str = "doc_id", text: str = "text"
) -> None:
    """Write documents to the new directory `path` as Parquet partitions `shard=<n>` of roughly equal text size.

    Identical texts share a shard, and ordering by digest shuffles the corpus. Null text is grouped with empty
    text. All rows and columns are written, including duplicates, but `shard` and `slot` columns are overwritten.
    Empty shards have no partition directory, so empty input produces no data files.
    """
    sharded = minimax_shards(docs, n_shards, text_digest(text), text_size(text), id)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def text_size(text: str) -> Column:
    """Return the text's length in UTF-8 bytes, plus one byte for a separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def range_index(column: str, starts: Sequence[int]) -> Column:
    """Return the index of the last entry in the sorted `starts` that is <= the column value, or 0 if there is none."""

    def build_search_expr(low: int, high: int) -> str:
        if high - low <= 1:
            return str(low)
        mid = (low + high) // 2
        return f"if({column} >= {starts[mid]}, {build_search_expr(mid, high)}, {build_search_expr(low, mid)})"

    return F.expr(build_search_expr(0, len(starts)))


class _GroupLayout:
    """Driver-side summary of the sorted groups as `runs`, with the prefix sums of their sizes in `edges`."""

    def __init__(self, groups: DataFrame, n_shards: int):
        self.groups, metrics = materialize_with_metrics(
            groups, all_rows=F.sum("rows"), largest=F.max("size")
        )
        self.shards = n_shards
        self.rows = metrics["all_rows"] or 0
        self.largest = metrics["largest"] or 0
        self.runs, self.edges = [], [0]
        if self.rows:
            self._split([_GroupRange(1, self.rows, 0, 0)])

    def smallest_capacity(self) -> int:
        mean = -(-self.edges[-1] // self.shards)
        candidates = range(max(mean, self.largest), mean + self.largest + 1)
        return candidates[bisect_left(candidates, True, key=self._fits)]

    def even_cuts(self, capacity: int) -> list[int]:
        """Return the position of each shard's first row.

        Greedy packing from the front gives the latest feasible split point, and from the back the earliest.
        Within those bounds, pick the run boundary closest to an even split of the remaining size.
        """
        earliest = [len(self.runs)]
        for _ in range(self.shards - 1):
            earliest.append(
                bisect_left(self.edges, self.edges[earliest[-1]] - capacity)
            )
        cum_weights, splits = self._levelled_edges(), [0]
        for shards_left in range(self.shards, 1, -1):
            target = (
                cum_weights[splits[-1]]
                + (cum_weights[-1] - cum_weights[splits[-1]]) / shards_left
            )
            upper = min(bisect_left(cum_weights, target), len(self.runs))
            nearest = upper - (
                upper > 0
                and target - cum_weights[upper - 1] < cum_weights[upper] - target
            )
            latest = bisect_right(self.edges, self.edges[splits[-1]] + capacity) - 1
            nonempty_limit = len(self.runs) - shards_left + 1
            splits.append(
                min(
                    max(
                        min(nearest, nonempty_limit),
                        splits[-1] + 1,
                        earliest[shards_left - 1],
                    ),
                    latest,
                )
            )
        run_starts = [run.first for run in self.runs] + [self.rows + 1]
        return [run_starts[split] for split in splits]

    def _fits(self, capacity: int) -> bool:
        """Check whether `capacity` is feasible, refining runs until the conservative and optimistic packings agree."""
        while True:
            definitely_fits, deferred_runs = self._fill(capacity, cut_runs=False)
            possibly_fits, split_runs = self._fill(capacity, cut_runs=True)
            if definitely_fits == possibly_fits:
                return definitely_fits
            self._split(sorted(deferred_runs | split_runs))

    def _fill(self, capacity: int, cut_runs: bool) -> tuple[bool, set[_GroupRange]]:
        """Pack shards greedily. Return whether everything fits, and the multi-group runs at which a shard filled up.

        Splitting only at run boundaries is conservative and can prove that a capacity is feasible. With `cut_runs`,
        multi-group runs may be split anywhere, which is optimistic and can prove that it is infeasible.
        """
        offset, coarse_runs = 0, set()
        for _ in range(self.shards):
            if offset + capacity >= self.edges[-1]:
                return True, coarse_runs
            run_idx = bisect_right(self.edges, offset + capacity) - 1
            is_splittable = self.runs[run_idx].groups > 1
            if is_splittable:
                coarse_runs.add(self.runs[run_idx])
            offset = (
                offset + capacity if is_splittable and cut_runs else self.edges[run_idx]
            )
        return False, coarse_runs

    def _split(self, runs: Sequence[_GroupRange]) -> None:
        """Replace `runs` with at most `RUNS_PER_SHARD` finer runs per shard, using a single aggregation."""
        n_buckets = max(2, RUNS_PER_SHARD * self.shards // len(runs))
        run_idx = range_index("first", [run.first for run in runs])
        start = _long_array_literal([run.first for run in runs])[run_idx]
        length = _long_array_literal([run.rows for run in runs])[run_idx]
        groups_with_bounds = self.groups.select(
            "*", start.alias("start"), length.alias("length")
        )
        # A run's last group always gets its own bucket, so even a heavily skewed run is subdivided.
        bucket = F.expr(
            f"if(first + rows = start + length, {n_buckets}, (first - start) div ceil(length / {n_buckets}))"
        )
        refined_runs = (
            groups_with_bounds.where("first >= start and first < start + length")
            .groupBy("start", bucket)
            .agg(F.min("first"), F.sum("rows"), F.sum("size"), F.count("*"))
        )
        self.runs = sorted(
            {*self.runs} - {*runs}
            | {_GroupRange(*row[2:]) for row in refined_runs.collect()}
        )
        self.edges = list(accumulate((run.size for run in self.runs), initial=0))

    def _levelled_edges(self) -> list[float]:
        """Return the prefix sums of run sizes, with oversized runs capped at the mean size of the remaining shards."""
        remaining_size, shards_left = self.edges[-1], self.shards
        for size in sorted((run.size for run in self.runs), reverse=True):
            if size * shards_left <= remaining_size:
                break
            remaining_size, shards_left = remaining_size - size, shards_left - 1
        return list(
            accumulate(
                (min(run.size, remaining_size / shards_left) for run in self.runs),
                initial=0,
            )
        )


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
