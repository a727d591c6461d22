"""Sampling by key, such as by user. A sample includes either all of a key's rows or none of them.

A hash sample selects approximately the given fraction of keys. It needs no shuffle, works on streams
and selects the same keys in every table. An exact sample selects the floor(fraction * keys) keys
with the lowest hashes. Once the cutoff hash is known, it is also just a filter.
Null keys are never sampled.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.hashing import (
    DEFAULT_SEED,
    exact_fraction,
    hash_bucket,
    in_hash_sample,
    hash_sort_key,
)
from starsift.functions.numeric import zero_if_negligible, zero_negligible_columns
from starsift.functions.statistics import population_stddev
from starsift.operators.joins import lookup_join, with_totals
from starsift.operators.moments import describe, describe_parts, summarize
from starsift.workspace import materialize, create_small_df

# Hashes are binned by this many leading hexadecimal digits, giving 4096 uniform bins.
_BIN_DIGITS = 3
_Z_95 = 1.96


class SampleSpec(NamedTuple):
    """A sampling method (`exact`, `hash`, or `full` for all keys) and the fraction of keys to sample."""

    method: str
    fraction: float = 1.0


def sample_keys_hash(
    df: DataFrame, key: str, fraction: float = 0.01, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all rows for approximately `fraction` of the keys."""
    return df.where(in_hash_sample(key, fraction, seed))


def sample_keys_exact(
    df: DataFrame, key: str, fraction: float = 0.01, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all rows for exactly floor(fraction * distinct keys) keys. `df` is read twice."""
    cutoffs = _find_hash_cutoffs(
        materialize(df.select(key).distinct()), key, [fraction], seed
    )
    return df.where(
        hash_sort_key(key, seed)
        <= materialize(cutoffs).select("_cutoff_0.ticket").scalar()
    )


def sample_stats(
    df: DataFrame,
    key: str,
    value: str,
    fraction: float = 0.01,
    method: str = "exact",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the mean and standard deviation from one sample of keys: method, n, mean, stddev."""
    stats = describe_samples(df, key, value, [SampleSpec(method, fraction)], seed)
    return stats.select("method", "n", "mean", "stddev")


def describe_samples(
    df: DataFrame,
    key: str,
    value: str,
    samples: Sequence[SampleSpec],
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute statistics for several samples in one pass: by, method, fraction, n_keys, n, mean, stddev.

    Each group is sampled separately and has a row for every sample, even an empty one. `n_keys` is only
    set for exact samples. Without exact samples, `df` may be a stream. Exact samples require grouping by key
    anyway, so values are pre-aggregated in that step and the samples are drawn from one row per key.
    """
    exact_fractions = [
        sample.fraction for sample in samples if sample.method == "exact"
    ]
    rows = df.select(*by, key, F.col(value).alias("_values"))
    stats_func = describe
    if exact_fractions:
        key_stats = _summarize_by_key(rows, [*by, key])
        stats_func = describe_parts
        rows = lookup_join(
            key_stats,
            _find_hash_cutoffs(key_stats, key, exact_fractions, seed, by=by),
            by,
            "left",
        )

    results = []
    for method, fraction in samples:
        n_keys = F.lit(None)
        if method == "exact":
            cutoff = F.col(f"_cutoff_{exact_fractions.index(fraction)}")
            is_sampled = hash_sort_key(key, seed) <= cutoff["ticket"]
            n_keys = F.coalesce(F.max(cutoff["size"]), F.lit(0))
        elif method == "hash":
            is_sampled = in_hash_sample(key, fraction, seed)
        elif method == "full":
            is_sampled = F.col(key).isNotNull()
        else:
            raise ValueError(f"method must be exact, hash or full, got {method!r}")
        sample_col = f"_sampled_{len(results)}"
        rows = rows.withColumn(sample_col, F.when(is_sampled, F.col("_values")))
        label_cols = [
            F.lit(method).alias("method"),
            F.lit(float(fraction)).alias("fraction"),
        ]
        results.append(
            F.struct(
                *label_cols,
                n_keys.cast("long").alias("n_keys"),
                *stats_func(sample_col),
            )
        )

    return (
        rows.groupBy(*by)
        .agg(F.array(*results).alias("_samples"))
        .select(*by, F.inline("_samples"))
    )


def compare_samplers(
    df: DataFrame,
    key: str,
    value: str,
    fractions: Sequence[float],
    by: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare exact and hash samples with each group's full data, reporting each sample's `mean_error`."""
    samples = [
        SampleSpec("full"),
        *(
            SampleSpec(method, fraction)
            for method in ("exact", "hash")
            for fraction in fractions
        ),
    ]
    true_mean = F.max(F.when(F.col("method") == "full", F.col("mean"))).over(
        Window.partitionBy(*by)
    )
    return (
        describe_samples(df, key, value, samples, seed, by)
        .withColumn("mean_error", F.col("mean") - true_mean)
        .select(
            *by,
            "method",
            "fraction",
            "n",
            *zero_negligible_columns("mean", "stddev", "mean_error"),
        )
    )


def confidence_intervals(
    df: DataFrame,
    key: str,
    value: str,
    fractions: Sequence[float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute 95% confidence intervals for hash sample means: fraction, n_keys, n, mean, std_error, ci_low, ci_high.

    Rows with the same key are sampled as a cluster, so this uses the standard error of a ratio of
    per-key totals. Treating the rows as independent would give a much smaller error.
    """
    memberships = F.array(
        *(
            F.when(in_hash_sample(key, fraction, seed), float(fraction))
            for fraction in fractions
        )
    )
    clusters = materialize(
        df.select(key, value, F.explode(memberships).alias("fraction"))
        .dropna()
        .groupBy("fraction", key)
        .agg(F.sum(value).alias("_total"), F.count("*").alias("_size"))
    )
    means = clusters.groupBy("fraction").agg(
        (F.sum("_total") / F.sum("_size")).alias("mean")
    )
    residual = F.col("_total") - F.col("mean") * F.col("_size")
    sums = (
        lookup_join(clusters, means, ["fraction"])
        .groupBy("fraction", "mean")
        .agg(
            F.count("*").alias("n_keys"),
            F.sum("_size").alias("n"),
            F.sum(residual * residual).alias("_squares"),
        )
    )
    variance = (
        (1 - F.col("fraction"))
        * F.try_divide("n_keys", F.col("n_keys") - 1)
        * F.col("_squares")
    )
    margin = _Z_95 * F.col("std_error")
    return (
        create_small_df(
            df.sparkSession, [(fraction,) for fraction in fractions], "fraction double"
        )
        .join(sums, "fraction", "left")
        .fillna(0, ["n_keys", "n"])
        .withColumn("std_error", F.try_divide(F.sqrt(variance), "n"))
        .withColumns(
            {"ci_low": F.col("mean") - margin, "ci_high": F.col("mean") + margin}
        )
        .select(
            "fraction",
            "n_keys",
            "n",
            *zero_negligible_columns("mean", "std_error", "ci_low", "ci_high"),
        )
    )


def replicate_samples(
    df: DataFrame, key: str, value: str, percent: int = 2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split all keys into disjoint hash samples of `percent` each, and report the sampling error of each.

    Returns replicate, n_keys, n, mean, stddev, mean_error and stddev_error.
    """
    if percent < 1 or 100 % percent:
        raise ValueError(f"percent must divide 100, got {percent}")
    rows = df.where(F.col(key).isNotNull())
    replicate = (
        F.floor(hash_bucket(key, 100, seed) / percent).cast("int").alias("replicate")
    )
    stats = rows.groupBy(replicate).agg(
        F.count_distinct(key).alias("n_keys"), *describe(value)
    )
    replicate_ids = create_small_df(
        df.sparkSession, [(i,) for i in range(100 // percent)], "replicate int"
    )
    population_stats = rows.agg(
        F.avg(value).alias("_mean"), population_stddev(value).alias("_stddev")
    )
    return with_totals(
        replicate_ids.join(stats, "replicate", "left").fillna(0, ["n_keys", "n"]),
        population_stats,
    ).select(
        "replicate",
        "n_keys",
        "n",
        *zero_negligible_columns("mean", "stddev"),
        zero_if_negligible(F.col("mean") - F.col("_mean")).alias("mean_error"),
        zero_if_negligible(F.col("stddev") - F.col("_stddev")).alias("stddev_error"),
    )


def stratified_sample_stats(
    df: DataFrame,
    key: str,
    value: str,
    fraction: float = 0.02,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ceiling(fraction * keys) keys per activity stratum, so rare high-volume keys are represented.

    A key's stratum is the number of digits in its row count. Returns stratum, n_keys, n_sampled, n,
    mean, stddev and est_total, the stratum's total as estimated from its sample.
    """
    stratum = F.length(F.count("*").cast("string")).alias("stratum")
    keys = materialize(df.where(F.col(key).isNotNull()).groupBy(key).agg(stratum))
    cutoffs = _find_hash_cutoffs(
        keys, key, [fraction], seed, by=["stratum"], to_whole=F.ceil
    )
    cutoff = F.col("_cutoff_0")
    sampled_keys = (
        lookup_join(keys, cutoffs, ["stratum"])
        .where(hash_sort_key(key, seed) <= cutoff["ticket"])
        .select(
            key,
            "stratum",
            cutoff["population"].alias("n_keys"),
            cutoff["size"].alias("n_sampled"),
        )
    )
    return (
        lookup_join(df.select(key, value), sampled_keys, [key])
        .groupBy("stratum", "n_keys", "n_sampled")
        .agg(
            *describe(value),
            (F.sum(value) * F.col("n_keys") / F.col("n_sampled")).alias("est_total"),
        )
        .select(
            "stratum",
            "n_keys",
            "n_sampled",
            "n",
            *zero_negligible_columns("mean", "stddev", "est_total"),
        )
    )


def _summarize_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize one row per key, aggregating `_values` into a struct of the `summarize` columns."""
    grouped = df.groupBy(*keys).agg(F.struct(*summarize("_values")).alias("_values"))
    fields = grouped.schema["_values"].dataType.names
    # Flat numeric columns are much cheaper to size and materialize than a struct.
    flattened = materialize(
        grouped.select(
            *keys, *(F.col("_values")[name].alias(f"_{name}") for name in fields)
        )
    )
    return flattened.select(
        *keys,
        F.struct(*(F.col(f"_{name}").alias(name) for name in fields)).alias("_values"),
    )


def _find_hash_cutoffs(
    keys: DataFrame,
    key: str,
    fractions: Sequence[float],
    seed: int,
    by: Sequence[str] = (),
    to_whole: Callable[[Column], Column] = F.floor,
) -> DataFrame:
    """Find the highest sampled hash for each group and fraction. `keys` must be distinct and is read twice.

    Column `_cutoff_i` is a struct of ticket (the cutoff hash), size and population for the i-th fraction, or
    null if that sample is empty. A histogram locates the bin containing the cutoff, and only that bin is sorted.
    """
    sample_sizes = [
        to_whole(F.col("population") * F.lit(exact_fraction(fraction))).cast("long")
        for fraction in fractions
    ]
    hashes = keys.where(F.col(key).isNotNull()).select(
        *by, hash_sort_key(key, seed).alias("ticket")
    )
    hashes = hashes.withColumn("_bin", F.substring("ticket", 1, _BIN_DIGITS))

    group_window = Window.partitionBy(*by)
    cutoff_bins = (
        hashes.groupBy(*by, "_bin")
        .count()
        .withColumn("population", F.sum("count").over(group_window))
        .withColumn(
            "_before",
            F.sum("count").over(group_window.orderBy("_bin")) - F.col("count"),
        )
        .select("*", F.posexplode(F.array(*sample_sizes)).alias("_sample", "size"))
        .withColumn("_wanted", F.col("size") - F.col("_before"))
        .where(F.col("_wanted").between(1, F.col("count")))
    )
    cutoff_rows = (
        lookup_join(hashes, cutoff_bins, [*by, "_bin"])
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(*by, "_sample").orderBy("ticket")),
        )
        .where(F.col("_place") == F.col("_wanted"))
    )
    cutoff = F.struct("ticket", "size", "population")
    return cutoff_rows.groupBy(*by).agg(
        *(
            F.max(F.when(F.col("_sample") == i, cutoff)).alias(f"_cutoff_{i}")
            for i in range(len(fractions))
        )
    )
