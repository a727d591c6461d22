"""Skew-aware joins that stay balanced when one key holds a large fraction of the rows.

Adaptive query execution (AQE) cannot be relied on here. It does not split a join whose other side is
an aggregate on the join key, and it detects skew by input bytes, so it misses keys with few input
rows but a large fan-out. These joins measure the work per key and salt the hot keys.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from starsift.session import get_broadcast_threshold, get_parallelism
from starsift.workspace import (
    is_materialized,
    materialize,
    materialize_with_metrics,
    get_materialized_size,
)

MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 20_000_000
MAX_BLOCK_ROWS = 2_000_000
_MAX_TASKS = 50_000
_SLICES_PER_TASK = 8

GROUP_SIZE = "_group_size"


def group_size() -> Column:
    """Return a row count aggregate. Add it to per-key statistics so `lookup_join` finds hot keys without recounting."""
    return F.count("*").alias(GROUP_SIZE)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table with one or a few rows per key, using null-safe equality.

    The lookup table is broadcast only if its measured size is within the session's broadcast threshold.
    Otherwise, both sides are shuffled and the hot keys of `rows` are salted. `how` is inner, left,
    left_semi or left_anti. With no keys, the lookup table is a single row whose columns are added to every row.
    """
    if not keys:
        return with_totals(rows, lookup.drop(GROUP_SIZE))
    lookup = materialize(lookup)
    values = lookup.drop(GROUP_SIZE)
    if fits_broadcast(lookup):
        return _null_safe_join(rows, F.broadcast(values), keys, how)

    if GROUP_SIZE in lookup.columns:
        hot_keys, _ = _find_hot_keys(lookup)
    else:
        rows = materialize(rows)
        hot_keys, _ = _find_hot_keys(rows.groupBy(*keys).agg(group_size()))
    if hot_keys is None:
        return _null_safe_join(rows, values.hint("merge"), keys, how)
    hot_keys = hot_keys.select(*keys, "_slices")
    salted = _salt_rows(rows, hot_keys, keys)
    replicated = _replicate_rows(values, hot_keys, keys)
    return _null_safe_join(
        salted, replicated.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def fanout_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Inner join to a table with any number of rows per key. Broadcast it if it fits, otherwise use `tiled_join`."""
    other = materialize(other)
    return (
        rows.join(F.broadcast(other), key)
        if fits_broadcast(other)
        else tiled_join(rows, other, key)
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join on a key that may be skewed on both sides.

    Tasks are sized by their input and output row counts. Hot keys are salted on both sides to form
    a grid, and each tile of that grid is joined independently.
    """
    left = materialize(left)
    right = materialize(right)
    tagged_keys = left.selectExpr(key, "1d as _left", "0d as _right").union(
        right.selectExpr(key, "0d", "1d")
    )
    counts = tagged_keys.groupBy(key).agg(
        F.sum("_left").alias("_left"), F.sum("_right").alias("_right")
    )
    hot_keys, n_tasks = _find_hot_keys(
        counts.dropna().withColumn(
            GROUP_SIZE, F.expr("greatest(_left * _right, _left, _right)")
        )
    )
    join_keys = [key]
    if hot_keys is not None:
        grid_rows = F.expr(
            "least(ceil(sqrt(_slices * (_left + 1) / (_right + 1))), _slices)"
        )
        grid = hot_keys.select(
            key,
            grid_rows.alias("_down"),
            F.ceil(F.col("_slices") / grid_rows).alias("_across"),
        )
        left = _with_salt_counts(left, grid, join_keys).select(
            *left.columns,
            _hash_salt(left, "_down").alias("_row"),
            _explode_salts("_across").alias("_column"),
        )
        right = _with_salt_counts(right, grid, join_keys).select(
            *right.columns,
            _explode_salts("_down").alias("_row"),
            _hash_salt(right, "_across").alias("_column"),
        )
        join_keys = [key, "_row", "_column"]
    joined = left.repartition(n_tasks, *join_keys).join(
        right.repartition(n_tasks, *join_keys).hint("merge"), join_keys
    )
    return joined.drop("_row", "_column")


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare `rows` for an iterative job, and yield a function that inner-joins a vector to them.

    The rows are salted, partitioned, sorted and cached once, so each iteration shuffles only its
    vector, which has one row per key. Lost cache blocks are recomputed from shared storage.
    """
    rows = materialize(rows)
    hot_keys, n_tasks = _find_hot_keys(rows.groupBy(key).agg(group_size()))
    n_tasks, join_keys = max(n_tasks, 2), [key]
    if hot_keys is not None:
        rows, join_keys = _salt_rows(rows, hot_keys, [key]), [key, "_salt"]
    cached = (
        rows.repartition(n_tasks, *join_keys).sortWithinPartitions(*join_keys).persist()
    )

    def join_vector(vector: DataFrame) -> DataFrame:
        replicated = (
            vector if hot_keys is None else _replicate_rows(vector, hot_keys, [key])
        )
        return cached.join(
            replicated.repartition(n_tasks, *join_keys).hint("merge"), join_keys
        ).drop("_salt")

    try:
        # Spark reuses a cache's partitioning and sort order only once it is populated, and never for a single partition.
        cached.count()
        yield join_vector
    finally:
        cached.unpersist()


@contextmanager
def blocked_lookup(
    rows: DataFrame, key: str, group: str
) -> Iterator[Callable[..., DataFrame]]:
    """Prepare `rows` like `repeated_lookup`, for a job that joins a vector on `key` and computes wide sums per `group`.

    Each group's rows are co-located in one cached block, and each vector entry is sent once to every block that
    needs it. This avoids shuffling rows or sums, except the sums of the few hot groups too large for one block.

    The yielded function takes the vector and `aggregate(joined_df, group_cols)`, and returns
    one aggregated row per group.
    """
    rows = materialize(rows)
    # Each extra block needs its own copy of the vector entries, so use only as many as cores and memory require.
    n_rows = get_materialized_size(rows).rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        2, n_cores if n_rows > MIN_TASK_ROWS else 0, math.ceil(n_rows / MAX_BLOCK_ROWS)
    )
    skew_threshold = max(MIN_TASK_ROWS, n_rows / n_blocks) / _SLICES_PER_TASK
    hot_groups = materialize(
        rows.groupBy(group).count().where(F.col("count") > skew_threshold).select(group)
    )
    regular_rows, hot_rows = (
        _null_safe_join(rows, F.broadcast(hot_groups), [group], how)
        for how in ("left_anti", "left_semi")
    )
    blocked_rows = regular_rows.withColumn(
        "_block", F.pmod(F.xxhash64(group), F.lit(n_blocks)).cast("int")
    )
    cached = (
        blocked_rows.repartitionById(n_blocks, "_block")
        .sortWithinPartitions("_block", key)
        .persist()
    )
    block_keys = cached.select("_block", key).distinct().repartition(n_blocks, key)
    routing_table = (
        block_keys.groupBy(key)
        .agg(F.collect_list("_block").alias("_block"))
        .sortWithinPartitions(key)
        .persist()
    )
    hot_rows = hot_rows.repartition(n_blocks, key).sortWithinPartitions(key).persist()

    def join_and_aggregate(
        vector: DataFrame, aggregate: Callable[[DataFrame, list[str]], DataFrame]
    ) -> DataFrame:
        vector = vector.repartition(n_blocks, key).hint("merge")
        replicated = (
            routing_table.join(vector, key)
            .withColumn("_block", F.explode("_block"))
            .repartitionById(n_blocks, "_block")
        )
        result = aggregate(
            cached.join(replicated.hint("merge"), ["_block", key]), ["_block", group]
        ).drop("_block")
        return (
            result.union(aggregate(hot_rows.join(vector, key), [group]))
            if get_materialized_size(hot_groups).rows
            else result
        )

    try:
        # Spark reuses a cache's partitioning and sort order only once it is populated.
        routing_table.count()
        if get_materialized_size(hot_groups).rows:
            hot_rows.count()
        yield join_and_aggregate
    finally:
        for table in (hot_rows, routing_table, cached):
            table.unpersist()


def with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a single-row table to every row, using a scalar subquery."""
    totals_struct = totals.select(F.struct(*totals.columns)).scalar()
    return rows.withColumn("_totals", totals_struct).select(*rows.columns, "_totals.*")


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a materialized table is within `spark.sql.autoBroadcastJoinThreshold`."""
    return get_materialized_size(table).bytes <= get_broadcast_threshold(
        table.sparkSession
    )


def tasks_for(spark: SparkSession, rows: float) -> int:
    """Return the task count for `rows` rows: the cluster's parallelism, unless tasks would be too small or too large."""
    parallel_tasks = min(get_parallelism(spark), math.ceil(rows / MIN_TASK_ROWS))
    return max(1, parallel_tasks, min(math.ceil(rows / MAX_TASK_ROWS), _MAX_TASKS))


def _find_hot_keys(key_sizes: DataFrame) -> tuple[DataFrame | None, int]:
    """Return the hot keys with their salt counts as `_slices` (None if there are none), and the task count.

    `GROUP_SIZE` holds the work per key. A hot key has over 1/s of the total, where s is the number of salt
    buckets in the stage. There are therefore fewer than s hot keys at any data size, so they are safe to broadcast.
    """
    metric_exprs = {"total": F.sum(GROUP_SIZE), "heaviest": F.max(GROUP_SIZE)}
    if is_materialized(key_sizes):
        metrics = dict(zip(metric_exprs, key_sizes.agg(*metric_exprs.values()).first()))
    else:
        key_sizes, metrics = materialize_with_metrics(key_sizes, **metric_exprs)
    total_size = metrics["total"] or 0
    max_size = metrics["heaviest"] or 0
    n_tasks = tasks_for(key_sizes.sparkSession, total_size)
    bucket_size = max(1, total_size / (n_tasks * _SLICES_PER_TASK))
    if n_tasks == 1 or max_size <= bucket_size:
        return None, n_tasks
    hot_keys = key_sizes.where(F.col(GROUP_SIZE) > bucket_size).withColumn(
        "_slices", F.ceil(F.col(GROUP_SIZE) / bucket_size)
    )
    return hot_keys.drop(GROUP_SIZE), n_tasks


def _salt_rows(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _with_salt_counts(df, hot_keys, keys).select(
        *df.columns, _hash_salt(df, "_slices").alias("_salt")
    )


def _replicate_rows(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return _with_salt_counts(df, hot_keys, keys).select(
        *df.columns, _explode_salts("_slices").alias("_salt")
    )


def _with_salt_counts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return _null_safe_join(df, F.broadcast(hot_keys), keys, "left")


def _hash_salt(df: DataFrame, salt_count_col: str) -> Column:
    """Compute each row's salt. It is independent of row order, so it is stable across task retries.

    The hash includes the input partition id so that duplicate rows are also distributed.
    """
    hash_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, StringType))
    ]
    return F.pmod(
        F.xxhash64(F.spark_partition_id(), *hash_cols),
        F.coalesce(salt_count_col, F.lit(1)),
    )


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(salt_count_col, F.lit(1)) - 1))


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
