"""Approximate aggregations using bounded-memory sketches."""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.ranking import with_running_aggregate
from starsift.operators.text import VOCABULARY_SIZE
from starsift.session import get_parallelism

# A sketch of 2**14 hashes has a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_top_tokens(
    docs: DataFrame, k: int = VOCABULARY_SIZE, counters: int = 100_000
) -> DataFrame:
    """Estimate the `k` most frequent tokens using Misra-Gries summaries: word, n_estimate.

    Each task keeps at most `counters` words, and an estimate undercounts by at most 1/counters of all
    occurrences. Spark's `approx_top_k` is not used because it returns nothing when there are no heavy hitters.
    """
    if counters < k:
        raise ValueError("counters must be at least k")

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = pa.table(
            {"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())}
        )
        for batch in batches:
            batch_counts = pc.value_counts(batch["tokens"].flatten().cast(pa.string()))
            merged = pa.concat_tables(
                [summary, pa.table(batch_counts.flatten(), summary.schema.names)]
            )
            totals = merged.group_by("word", use_threads=False).aggregate(
                [("n", "sum")]
            )
            words = totals["word"]
            counts = totals["n_sum"].to_numpy()
            if len(counts) > counters:
                indices = np.argpartition(-counts, counters)
                words = words.take(indices[:counters])
                counts = counts[indices[:counters]] - counts[indices[counters]]
            summary = pa.table({"word": words, "n": counts})
        yield from summary.to_batches()

    summaries = docs.select("tokens").mapInArrow(
        summarize_partition, "word string, n long"
    )
    estimates = summaries.groupBy("word").agg(
        F.greatest(F.sum("n"), F.lit(1)).alias("n_estimate")
    )
    return estimates.orderBy(F.desc("n_estimate"), "word").limit(k)


def approx_distinct_keys(df: DataFrame, key: str, period: str) -> DataFrame:
    """Estimate per-period and cumulative counts of distinct non-null keys: period, n_rows, n_keys, n_keys_so_far.

    A theta sketch retains the lowest hashes, so the estimates do not depend on row order.
    """
    # The sketch would skip an empty string, so keys are hashed first.
    sketch = F.theta_sketch_agg(
        F.when(F.col(key).isNotNull(), F.xxhash64(key)), _SKETCH_BITS
    )
    # Merge the partial sketches in two stages, so no single task has to merge them all.
    salt = F.spark_partition_id() % get_parallelism(df.sparkSession)
    partials = (
        df.withColumn("_lane", salt)
        .groupBy(period, "_lane")
        .agg(F.count("*").alias("n"), sketch.alias("sketch"))
    )
    merged = F.theta_union_agg("sketch", _SKETCH_BITS)
    per_period = partials.groupBy(period).agg(
        F.sum("n").alias("n_rows"), merged.alias("sketch")
    )
    cumulative = with_running_aggregate(
        per_period,
        [period],
        "sketch",
        lambda name: F.theta_union_agg(name, _SKETCH_BITS),
        "so_far",
    )
    return cumulative.select(
        period,
        "n_rows",
        F.theta_sketch_estimate("sketch").alias("n_keys"),
        F.theta_sketch_estimate("so_far").alias("n_keys_so_far"),
    )


def approx_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    scopes: Mapping[str, Column],
    accuracy: int = 16_384,
) -> DataFrame:
    """Estimate quantiles for each named filter in one pass, using KLL sketches: scope, q, n and the value.

    Each result is a value from the input. With 99% confidence its rank error is at most 3 n / accuracy, and
    runs may differ by as much. Sketches are merged in two stages, so no single task merges them all.
    """
    qs = F.lit([float(p) for p in probabilities])
    n_buckets = math.isqrt(get_parallelism(df.sparkSession))
    sketch_aggs, merge_aggs = [], []
    for i, (name, condition) in enumerate(scopes.items()):
        scoped_values = F.when(condition, F.col(value).cast("double"))
        sketch_col = f"_sketch_{i}"
        sketch_aggs.append(
            F.kll_sketch_agg_double(scoped_values, accuracy).alias(sketch_col)
        )
        merge_aggs.append(
            F.struct(
                F.lit(name).alias("scope"),
                F.kll_merge_agg_double(sketch_col, accuracy).alias("sketch"),
            )
        )
    return (
        df.withColumn("_lane", F.spark_partition_id() % n_buckets)
        .groupBy("_lane")
        .agg(*sketch_aggs)
        .agg(F.array(*merge_aggs).alias("summaries"))
        .select(F.inline("summaries"))
        .withColumn("n", F.kll_sketch_get_n_double("sketch"))
        .withColumn(
            "quantiles",
            F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", qs)),
        )
        .select("scope", "n", "quantiles", F.posexplode(qs).alias("position", "q"))
        .select("scope", "q", "n", F.get("quantiles", "position").alias(value))
    )
