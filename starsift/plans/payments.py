"""Sampling and summary statistics for the payment ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.hashing import in_hash_sample
from starsift.operators import sampling, sketches
from starsift.operators.moments import moments, zscore
from starsift.plans.inputs import SAMPLE_FRACTIONS, load_ledger_payments
from starsift.sources.tables import load_table
from starsift.workspace import materialize

QUANTILE_LEVELS = (0.01, 0.25, 0.5, 0.75, 0.9, 0.99)


def sample_users_exact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all payments for an exact 1% sample of users.

    Reads transaction_log. Columns: txn_id, user_id, ts, amount.
    """
    return sampling.sample_keys_exact(_load_full_ledger(spark, warehouse), "user_id")


def sample_users_hash(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all payments for a hash sample of about 1% of users that is consistent across tables.

    Reads transaction_log. Columns: txn_id, user_id, ts, amount.
    """
    return sampling.sample_keys_hash(_load_full_ledger(spark, warehouse), "user_id")


def sample_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the mean and standard deviation of amounts from exact and hash samples of 1% of users.

    Reads transaction_log. Columns: method, n, mean, stddev.
    """
    sample_specs = [sampling.SampleSpec(method, 0.01) for method in ("exact", "hash")]
    stats = sampling.describe_samples(
        load_ledger_payments(spark, warehouse), "user_id", "amount", sample_specs
    )
    return stats.select("method", "n", "mean", "stddev")


def delivery_amount_moments(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute amount totals and summary statistics per batch, to reconcile the ledger with its source files.

    Reads transaction_log. Columns: batch_no, n, total, sum_sq, mean, stddev.
    """
    return moments(
        load_ledger_payments(spark, warehouse, ["batch_no"]), "amount", ["batch_no"]
    )


def amount_zscores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the global and per-user z-score of each payment amount.

    Reads transaction_log. Columns: txn_id, user_id, amount, z_all, z_user.
    """
    payments = materialize(
        load_ledger_payments(spark, warehouse, ["txn_id"]).distinct()
    )
    scored = zscore(
        zscore(payments, ["amount"], prefix="all_"),
        ["amount"],
        ["user_id"],
        prefix="user_",
    )
    return scored.withColumnsRenamed({"all_amount": "z_all", "user_amount": "z_user"})


def sample_confidence_interval(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute 95% confidence intervals for the mean amount from 2% and 0.5% samples of users.

    Reads transaction_log. Columns: fraction, n_users, n, mean, std_error, ci_low, ci_high.
    """
    payments = load_ledger_payments(spark, warehouse)
    return _rename_key_count(
        sampling.confidence_intervals(payments, "user_id", "amount", SAMPLE_FRACTIONS)
    )


def sample_replicates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Split users into 50 disjoint 2% samples to measure sampling variability.

    Reads transaction_log. Columns: replicate, n_users, n, mean, stddev, mean_error, stddev_error.
    """
    return _rename_key_count(
        sampling.replicate_samples(
            load_ledger_payments(spark, warehouse), "user_id", "amount"
        )
    )


def stratified_user_sample(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sample 2% of users, stratified by activity level, and estimate each stratum's total amount.

    Reads transaction_log. Columns: stratum, n_users, n_sampled, n, mean, stddev, est_total.
    """
    return _rename_key_count(
        sampling.stratified_sample_stats(
            load_ledger_payments(spark, warehouse), "user_id", "amount"
        )
    )


def approx_distinct_users(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct user counts.

    Reads transaction_log. Columns: batch_no, n_rows, users, users_so_far.
    """
    estimates = sketches.approx_distinct_keys(
        load_table(spark, warehouse, "transaction_log"), "user_id", "batch_no"
    )
    return estimates.toDF("batch_no", "n_rows", "users", "users_so_far")


def approx_amount_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate amount quantiles for all payments and for a 2% sample of users.

    Reads transaction_log. Columns: scope, q, n, amount.
    """
    scopes = {"all": F.lit(True), "sample": in_hash_sample("user_id", 0.02)}
    return sketches.approx_quantiles(
        load_ledger_payments(spark, warehouse), "amount", QUANTILE_LEVELS, scopes
    )


def _load_full_ledger(spark: SparkSession, warehouse: str) -> DataFrame:
    return load_table(spark, warehouse, "transaction_log").select(
        "txn_id", "user_id", "ts", "amount"
    )


def _rename_key_count(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("n_keys", "n_users")
