"""Streaming jobs for payment ingestion and sample statistics."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import DEFAULT_SEED, validate_fractions, hash_sort_key
from starsift.functions.numeric import zero_negligible_columns
from starsift.jobs.ingest import LoadTarget, parsed_once
from starsift.operators.moments import (
    describe,
    finish_moments,
    merge_moments,
    summarize,
)
from starsift.operators.ranking import top_k
from starsift.operators.relational import require_fields
from starsift.operators.sampling import SampleSpec, describe_samples, sample_keys_hash
from starsift.sources.deliveries import stream_lines
from starsift.sources.payments import (
    USER_FIELD_INDEX,
    parse_payments,
    stream_transactions,
)
from starsift.streaming.runner import RunningStream, StreamJobContext, is_new_batch


def stream_sample_stats(
    stream: DataFrame,
    key_col: str,
    value_col: str,
    fractions: float | Sequence[float] = 0.01,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Aggregate hash-sampled keys into fraction, n, mean and stddev, for use in complete output mode.

    The state is a single row of aggregates per fraction. No input rows or keys are stored.
    """
    sample_specs = [
        SampleSpec("hash", fraction) for fraction in validate_fractions(fractions)
    ]
    return describe_samples(stream, key_col, value_col, sample_specs, seed).select(
        "fraction", "n", "mean", "stddev"
    )


def start_sample_stats(
    context: StreamJobContext,
    folder: str,
    fractions: float | Sequence[float],
    key_index: int = USER_FIELD_INDEX,
    seed: int = DEFAULT_SEED,
) -> RunningStream:
    """Publish `stream_sample_stats` for the payment files in `folder` after every batch."""
    payments = stream_transactions(context.spark, folder, key_index)
    stats = stream_sample_stats(payments, "user_id", "amount", fractions, seed)
    context.pin(fractions=validate_fractions(fractions), seed=seed, key_index=key_index)
    table = context.table(stats.schema)
    return context.start(
        stats, "complete", table, lambda batch_df, _: table.replace(batch_df)
    )


def start_ingest(
    context: StreamJobContext, folder: str, key_index: int = USER_FIELD_INDEX
) -> RunningStream:
    """Ingest each line of the payment files in `folder` exactly once, into a typed table or a quarantine table."""
    parsed_df = parse_payments(stream_lines(context.spark, folder), key_index)
    context.pin(key_index=key_index)
    target = LoadTarget(context.spark, context.folder)
    for table, routed_df in target.route(parsed_df):
        table.create(routed_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table, routed_df in target.route(parsed_once(batch_df)):
            if is_new_batch(table, batch_id):
                table.append(routed_df, batch=batch_id)

    return context.start(parsed_df, "append", target.records, process_batch)


def start_daily_sample_stats(
    context: StreamJobContext,
    payments: DataFrame,
    fraction: float = 0.02,
    seed: int = DEFAULT_SEED,
) -> RunningStream:
    """Maintain daily statistics (day, n, mean, stddev) for a sample of users, deduplicated by txn_id.

    There is no watermark, because a payment or its duplicate can arrive arbitrarily late. Sampling runs
    before deduplication, so only the ids of sampled payments are kept in state.
    """
    valid_df = require_fields(payments, ["user_id", "ts", "amount"], keep=["txn_id"])
    daily_stats = (
        sample_keys_hash(valid_df, "user_id", fraction, seed)
        .mapInArrow(_deduplicate_within_batches, valid_df.schema)
        .dropDuplicates(["txn_id"])
        .groupBy(F.col("ts").cast("date").alias("day"))
        .agg(*describe("amount"))
    )
    context.pin(fraction=fraction, seed=seed)
    return context.start_upserts(
        daily_stats.select("day", "n", *zero_negligible_columns("mean", "stddev")),
        ["day"],
    )


def start_user_reservoir(
    context: StreamJobContext,
    payments: DataFrame,
    size: int = 100,
    seed: int = DEFAULT_SEED,
) -> RunningStream:
    """Maintain moments for the `size` users with the lowest hashes; read them with `compute_reservoir_stats`.

    The hash threshold for entering the sample never increases, so every sampled user has been included
    since their first payment, and no state is needed for other users.
    """
    valid_df = require_fields(payments, ["user_id", "amount"])
    sort_key = hash_sort_key("user_id", seed)

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(*summarize("amount"))

    context.pin(size=size, seed=seed)
    table = context.table(aggregate_by_user(valid_df).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(table, batch_id):
            sample = table.read()
            threshold = sample.agg(
                F.when(F.count("*") >= size, F.max(sort_key))
            ).scalar()
            candidates = aggregate_by_user(
                batch_df.where(F.coalesce(sort_key <= threshold, F.lit(True)))
            )
            table.replace(
                merge_moments(sample, candidates, ["user_id"])
                .orderBy(sort_key)
                .limit(size),
                batch=batch_id,
            )

    return context.start(valid_df, "append", table, process_batch)


def compute_reservoir_stats(
    reservoir: DataFrame, size: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute rank, user_id, n, mean and stddev from the table written by `start_user_reservoir`."""
    ranked_df = top_k(finish_moments(reservoir), [hash_sort_key("user_id", seed)], size)
    return ranked_df.select(
        "rank", "user_id", "n", *zero_negligible_columns("mean", "stddev")
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch; on a stream, Spark would otherwise shuffle all duplicates of a row to one task."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
