"""Filter, deduplicate and group rows by key."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from starsift.functions.numeric import is_finite
from starsift.operators.joins import GROUP_SIZE, fits_broadcast, group_size, lookup_join
from starsift.operators.ranking import number_rows
from starsift.workspace import (
    is_materialized,
    materialize,
    materialize_with_metrics,
    get_materialized_size,
    create_small_df,
)

# Maximum number of array entries sorted by one task, and Spark's 2 GiB row size limit.
PIECE_ENTRIES = 1_000_000
MAX_RECORD_BYTES = 2**31

Keys = DataFrame | Iterable
"""Key values, as a list or as the first column of a table."""


def require_fields(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a missing value in any of `cols`, and select the `keep` and `cols` columns.

    NaN and infinities count as missing.
    """
    for name in cols:
        is_float = isinstance(df.schema[name].dataType, (DoubleType, FloatType))
        df = df.where(is_finite(name) if is_float else F.col(name).isNotNull())
    return df.select(*keep, *cols)


def key_table(df: DataFrame, key: str, values: Keys) -> DataFrame:
    """Materialize the distinct non-null `values` as a table whose single column matches `key` of `df`."""
    return materialize(key_column(df, key, values).dropna().distinct())


def key_column(df: DataFrame, key: str, values: Keys) -> DataFrame:
    """Convert `values` to a table whose single column matches `key` of `df`, keeping duplicates and nulls."""
    if isinstance(values, str):
        raise TypeError("pass a list of keys, not one string")
    if not isinstance(values, DataFrame):
        schema = StructType([StructField(key, df.schema[key].dataType)])
        values = create_small_df(
            df.sparkSession, [(value,) for value in values], schema
        )
    return values.select(F.col(values.columns[0]).alias(key))


def select_keys(df: DataFrame, key: str, targets: Keys) -> DataFrame:
    """Return the rows whose key is in `targets`. Duplicate and null targets are ignored."""
    is_key_table = (
        isinstance(targets, DataFrame)
        and is_materialized(targets)
        and targets.columns == [key]
    )
    target_keys = targets if is_key_table else key_table(df, key, targets)
    return lookup_join(df, target_keys, [key], "left_semi").where(
        F.col(key).isNotNull()
    )


def filter_min_support(df: DataFrame, key: str, n: int) -> DataFrame:
    """Keep all rows of the keys that have at least `n` rows.

    `df` is read twice. If the join needs a shuffle, the result is materialized so chained filters don't repeat it.
    """
    supported_keys = materialize(
        df.groupBy(key).agg(group_size()).where(F.col(GROUP_SIZE) >= n)
    )
    filtered = lookup_join(df, supported_keys, [key], "left_semi")
    return filtered if fits_broadcast(supported_keys) else materialize(filtered)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time: str, ties: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the latest `time` for each key.

    Ties are broken by the highest values in `ties` and then in the remaining columns, so the result
    never depends on row order. Partial aggregation reduces hot keys before the shuffle.
    """
    sort_cols = dict.fromkeys(
        [time, *ties, *(name for name in df.columns if name not in keys)]
    )
    latest = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("_newest"))
    return latest.select(*keys, "_newest.*").select(*df.columns)


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Remove duplicate rows, assuming that rows with the same `key` are identical.

    Duplicates are detected by key alone. If the duplicate keys fit in a broadcast, only their rows are shuffled.
    """
    duplicate_keys = materialize(
        df.groupBy(key).agg(group_size()).where(F.col(GROUP_SIZE) > 1)
    )
    if not fits_broadcast(duplicate_keys):
        return df.distinct()
    return lookup_join(df, duplicate_keys, [key], "left_anti").union(
        lookup_join(df, duplicate_keys, [key], "left_semi").distinct()
    )


def collect_by_key(
    df: DataFrame, key: str, cols: Sequence[str], split_at: int | None = None
) -> DataFrame:
    """Collect `cols` into a sorted array of structs per key: key, n_entries, first_position, entries.

    By default each key yields one record. Large arrays are sorted in parallel chunks and then concatenated.
    Raises ValueError if an array would exceed the row size limit. For such data, pass `split_at` to split
    arrays into records of at most that many entries; `first_position` gives each record's starting position.
    """
    rows = materialize(df.select(key, *cols))
    chunk_size = split_at or PIECE_ENTRIES
    entries = F.sort_array(F.collect_list(F.struct(*cols))).alias("entries")
    counts = rows.groupBy(key).agg(F.count("*").alias("n_entries"))
    hot_keys, metrics = materialize_with_metrics(
        counts.where(F.col("n_entries") > chunk_size), longest=F.max("n_entries")
    )
    small_groups = (
        lookup_join(rows, hot_keys, [key], "left_anti")
        .groupBy(key)
        .agg(
            F.count("*").alias("n_entries"),
            F.lit(1).cast("long").alias("first_position"),
            entries,
        )
    )
    if not metrics["longest"]:
        return small_groups
    if (
        not split_at
        and metrics["longest"]
        * get_materialized_size(rows).bytes
        / get_materialized_size(rows).rows
        > MAX_RECORD_BYTES
    ):
        raise ValueError(
            f"a list of {metrics['longest']} entries does not fit in one record; pass split_at"
        )

    numbered = number_rows(lookup_join(rows, hot_keys, [key]), [key, *cols], "_number")
    group_starts = numbered.groupBy(key).agg(F.min("_number").alias("_start"))
    offset = F.col("_number") - F.col("_start")
    chunks = (
        lookup_join(numbered, group_starts, [key])
        .groupBy(
            key, "n_entries", (offset - offset % chunk_size + 1).alias("first_position")
        )
        .agg(entries)
    )
    if not split_at:
        sorted_chunks = F.sort_array(
            F.collect_list(F.struct("first_position", "entries"))
        )
        chunks = chunks.groupBy(key, "n_entries").agg(
            F.min("first_position"), F.flatten(sorted_chunks["entries"])
        )
    return small_groups.union(chunks)


def flatten_entries(records: DataFrame, key: str) -> DataFrame:
    """Explode the output of `collect_by_key`: key, 1-based position, the nested columns, n_entries."""
    entries = records.select("*", F.posexplode("entries").alias("_offset", "_entry"))
    position = F.col("first_position") + F.col("_offset")
    return entries.select(key, position.alias("position"), "_entry.*", "n_entries")
