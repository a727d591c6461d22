"""Compute and merge means and population standard deviations, and use them to normalize columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import as_column
from starsift.functions.numeric import zero_if_negligible
from starsift.functions.statistics import population_stddev
from starsift.operators.joins import group_size, lookup_join


def moments(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute n, total, sum_sq, mean and stddev of the non-null values, overall or per group."""
    return finish_moments(partial_moments(df, value, by))


def describe(value: Column | str) -> list[Column]:
    """Return aggregate expressions for n, mean and stddev."""
    return [
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        population_stddev(value).alias("stddev"),
    ]


def summarize(value: Column | str) -> list[Column]:
    """Return the partial aggregates that `merge_moments` can combine: n, total, scatter, low and high.

    `scatter` is the sum of squared deviations from the mean. Unlike a raw sum of squares, it is numerically
    stable when values are large and close together. `low` and `high` detect exactly constant groups.
    """
    value = as_column(value).cast("double")
    return [
        F.count(value).alias("n"),
        F.sum(value).alias("total"),
        (F.var_pop(value) * F.count(value)).alias("scatter"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]


def describe_parts(part: Column | str) -> list[Column]:
    """Return the `describe` aggregates, computed from a struct column of `summarize` partial aggregates."""
    part = as_column(part)
    n, total = part["n"], part["total"]
    part_mean = F.try_divide(total, n)
    mean = F.try_divide(F.sum(total), F.sum(n))
    # Sum of n * (part_mean - mean)^2, written as covariances to take one pass and preserve precision for large values.
    between_sum_sq = F.count(total) * (
        F.covar_pop(total, part_mean) - mean * F.covar_pop(n, part_mean)
    )
    variance = F.try_divide(
        F.sum(part["scatter"]) + F.greatest(between_sum_sq, F.lit(0.0)), F.sum(n)
    )
    stddev = F.when(F.min(part["low"]) == F.max(part["high"]), 0.0).otherwise(
        F.sqrt(variance)
    )
    return [
        F.coalesce(F.sum(n), F.lit(0)).alias("n"),
        mean.alias("mean"),
        stddev.alias("stddev"),
    ]


def partial_moments(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute partial aggregates for `moments` that can be stored and merged incrementally."""
    value_col = F.col(value).cast("double")
    return df.groupBy(*by).agg(
        *summarize(value_col), F.sum(value_col * value_col).alias("sum_sq")
    )


def merge_moments(old: DataFrame, new: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge two tables of `summarize` columns, each with one row per group. Other columns are summed."""
    mean = F.try_divide("total", "n")
    # Chan's parallel variance formula. The difference in means is zero for a group present on only one side.
    weight = F.try_divide(F.min("n").cast("double") * F.max("n"), F.sum("n"))
    custom_aggs = {
        "scatter": F.sum("scatter") + F.pow(F.max(mean) - F.min(mean), 2) * weight,
        "low": F.min("low"),
        "high": F.max("high"),
    }
    agg_exprs = [
        custom_aggs.get(name, F.sum(name)).alias(name)
        for name in old.columns
        if name not in by
    ]
    return old.unionByName(new).groupBy(*by).agg(*agg_exprs)


def finish_moments(partial: DataFrame) -> DataFrame:
    """Replace the intermediate columns of `summarize` with mean and stddev."""
    stddev = F.when(F.col("low") == F.col("high"), 0.0).otherwise(
        F.sqrt(F.try_divide("scatter", "n"))
    )
    finalized = partial.withColumns(
        {"mean": F.try_divide("total", "n"), "stddev": stddev}
    )
    return finalized.drop("scatter", "low", "high")


def zscore(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), prefix: str = "z_"
) -> DataFrame:
    """Add each column's z-score within its group, or null where the group is constant.

    Group statistics are aggregated and joined back; a window would put a hot group in one task.
    """
    group_stats = df.groupBy(*by).agg(
        *(F.avg(name).alias(f"_mean_{name}") for name in cols),
        *(population_stddev(name).alias(f"_stddev_{name}") for name in cols),
        group_size(),
    )
    scores = [
        zero_if_negligible(
            F.try_divide(F.col(name) - F.col(f"_mean_{name}"), f"_stddev_{name}")
        ).alias(prefix + name)
        for name in cols
    ]
    return lookup_join(df, group_stats, by).select(*df.columns, *scores)


def mean_center(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Add the group's `mean`, and the value's deviation from it as `centered`."""
    means = df.groupBy(*by).agg(F.avg(value).alias("mean"), group_size())
    return lookup_join(df, means, by).withColumn(
        "centered", zero_if_negligible(F.col(value) - F.col("mean"))
    )
