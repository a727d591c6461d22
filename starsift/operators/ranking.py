"""Top-k lists, row numbers and running aggregates that never sort a large table in one task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.workspace import materialize

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank`.

    Spark limits each group to `k` rows per task before the shuffle, so skewed groups are cheap.
    With `by`, this applies for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000).
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    if not by:
        return df.orderBy(*order_by).limit(k).withColumn("rank", rank)
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number, sorted by `order_by`, which should have no ties.

    Each range partition is numbered by its own task; only the partition row counts are collected.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    row_counts = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return partitioned.withColumn(
        output_col, offset_array[partition_id] + F.col(output_col) % (1 << _ROW_BITS)
    )


def with_running_aggregate(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value: str,
    agg_func: Callable[[str], Column],
    output_col: str,
) -> DataFrame:
    """Add the cumulative aggregate of `value`, up to and including the current row.

    `agg_func` must be able to merge its own partial results, as sum and min can. Each range partition
    then needs only one extra leading row, which holds the aggregate of all preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_rows = (
        partitioned.groupBy("_range")
        .agg(agg_func(value).alias(value))
        .select(
            "_range",
            agg_func(value).over(preceding_window).alias(value),
            F.lit(True).alias("_carried"),
        )
    )
    return (
        partitioned.unionByName(prefix_rows, allowMissingColumns=True)
        .withColumn(
            output_col,
            agg_func(value).over(
                Window.partitionBy("_range").orderBy(F.desc("_carried"), *order_by)
            ),
        )
        .where(F.col("_carried").isNull())
        .drop("_range", "_carried")
    )


def with_preceding_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Replace each named column with its aggregate over the group's preceding rows (null for the first row).

    As in `with_running_aggregate`, the functions must be able to merge their own partial results.
    A large group spans many range partitions, so it is processed in parallel.
    """

    def aggregate_preceding(
        rows: DataFrame, group_cols: Sequence[str], *order_by: Column | str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return rows.withColumns(
            {name: agg_func(name).over(window) for name, agg_func in agg_funcs.items()}
        )

    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    totals = partitioned.groupBy(*by, "_range").agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
    prefix_rows = aggregate_preceding(totals, by, "_range").dropna(
        "all", subset=list(agg_funcs)
    )
    combined = partitioned.unionByName(
        prefix_rows.withColumn("_carried", F.lit(True)), allowMissingColumns=True
    )
    aggregated = aggregate_preceding(
        combined, ["_range", *by], F.desc("_carried"), *order_by
    )
    return aggregated.where(F.col("_carried").isNull()).drop("_range", "_carried")
