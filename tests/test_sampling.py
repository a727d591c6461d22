import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.operators.sampling import (
    SampleSpec,
    describe_samples,
    sample_keys_exact,
    sample_keys_hash,
    sample_stats,
)
from starsift.operators.sketches import approx_quantiles, approx_top_tokens
from starsift.plans import payments, text, text_sql
from starsift.plans.inputs_sql import PAYMENTS_CTE, key_hash
from starsift.workspace import create_small_df
from tests.support import assert_rows_equal, get_query_plan, run_sql_to_pandas


@pytest.fixture
def ledger(spark):
    rows = [
        ("u1", 10),
        ("u2", 20),
        ("u1", 30),
        ("u3", 40),
        ("u4", 50),
        ("u4", 70),
        (None, 1000),
    ]
    return create_small_df(spark, rows, "user string, amount double")


@pytest.mark.parametrize(
    ("method", "fraction", "expected"),
    [
        ("exact", 0.5, (3, 20.0, 8.164966)),
        ("hash", 0.5, (2, 60.0, 10.0)),
        ("exact", 1.0, (6, 36.666667, 19.720266)),
        ("hash", 1.0, (6, 36.666667, 19.720266)),
        ("exact", 0.1, (0, None, None)),
        ("hash", 0.1, (0, None, None)),
    ],
)
def test_sample_stats(ledger, method, fraction, expected):
    assert_rows_equal(
        sample_stats(ledger, "user", "amount", fraction, method), [(method, *expected)]
    )


@pytest.mark.parametrize(
    ("n_keys", "fraction", "size"), [(100, 0.29, 29), (20_000, 0.333, 6660)]
)
def test_exact_sample_keeps_all_rows_of_keys_with_lowest_hashes(
    spark, n_keys, fraction, size
):
    df = spark.range(3 * n_keys).select((F.col("id") % n_keys).alias("key"))
    expected_keys = sorted(
        range(n_keys), key=lambda key: hashlib.md5(f"5:{key}".encode()).hexdigest()
    )[:size]
    assert_rows_equal(
        sample_keys_exact(df, "key", fraction, seed=5), zip(expected_keys * 3)
    )


@pytest.mark.parametrize(("level", "spread"), [(0, 50), (1e9, 1), (0.1, 0)])
def test_per_key_aggregation_preserves_numerical_precision(spark, level, spread):
    rng = np.random.default_rng(0)
    users = np.where(rng.random(3000) < 1 / 3, 0, rng.integers(1, 900, 3000))
    amounts = level + spread * (rng.normal(size=3000) + users % 3)
    rows = [*zip(users.tolist(), amounts.tolist()), (0, None), (900, None), (None, 5.0)]
    df = create_small_df(spark, rows, "n long, total double")
    (row,) = describe_samples(df, "n", "total", [SampleSpec("exact")]).collect()
    assert (row.n_keys, row.n) == (len(set(users)) + 1, 3000)
    assert row.mean == pytest.approx(amounts.mean(), rel=1e-12)
    assert row.stddev == (pytest.approx(amounts.std(), rel=1e-6) if spread else 0)


def test_exact_sampling_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = (
        spark.range(600)
        .mapInArrow(count_rows, "id long")
        .selectExpr("id % 20 as user", "id as amount")
    )
    stats = describe_samples(
        df, "user", "amount", [SampleSpec("exact", 0.5), SampleSpec("full")]
    )
    assert [row.n for row in stats.collect()] == [300, 600] and rows_read.value == 600


def test_hash_sample_filters_rows_independently_without_shuffle(spark):
    first_df = spark.range(500)
    second_df = spark.range(300, 900)
    sample_df = sample_keys_hash(first_df.union(second_df), "id", 0.1)
    assert_rows_equal(
        sample_df,
        sample_keys_hash(first_df, "id", 0.1).union(
            sample_keys_hash(second_df, "id", 0.1)
        ),
    )
    assert "Exchange" not in get_query_plan(sample_df)


def test_distinct_user_estimates(spark, any_warehouse):
    log = run_sql_to_pandas(any_warehouse, "from transaction_log")
    estimates = payments.approx_distinct_users(spark, any_warehouse).collect()
    assert {row.batch_no: row.n_rows for row in estimates} == log.groupby(
        "batch_no"
    ).size().to_dict()
    for row in estimates:
        batch_mask = log.batch_no == row.batch_no
        cumulative_mask = log.batch_no <= row.batch_no
        for estimate, mask in [
            (row.users, batch_mask),
            (row.users_so_far, cumulative_mask),
        ]:
            exact_count = log.user_id[mask].nunique()
            assert estimate == pytest.approx(
                exact_count, rel=0.05, abs=2 if exact_count else 0
            )


def test_quantile_estimates(spark, any_warehouse):
    rows = run_sql_to_pandas(
        any_warehouse,
        f"with {PAYMENTS_CTE} select amount, {key_hash()} % 100 < 2 as sampled from payments",
    )
    scopes = {"all": np.sort(rows.amount), "sample": np.sort(rows.amount[rows.sampled])}
    for scope, q, n, amount in payments.approx_amount_quantiles(
        spark, any_warehouse
    ).collect():
        ranks = np.flatnonzero(scopes[scope] == amount) + 1
        assert n == len(scopes[scope]) and np.abs(ranks - q * n).min() <= 0.001 * n + 1


def test_approx_quantiles_stay_within_error_bound_across_many_partitions(spark):
    scopes = {"all": F.lit(True), "none": F.col("id") < 0}
    estimates = approx_quantiles(
        spark.range(0, 2_000_000, 1, 40), "id", [0.01, 0.5, 0.99], scopes
    )
    assert "Coalesce" not in get_query_plan(estimates) and estimates.count() == 6
    for scope, q, n, value in estimates.collect():
        assert (n, value) == (
            (2_000_000, pytest.approx(q * n, abs=0.001 * n))
            if scope == "all"
            else (0, None)
        )


def test_vocabulary_estimates(spark, any_warehouse):
    exact_counts = (
        run_sql_to_pandas(any_warehouse, text_sql.TERM_COUNTS).set_index("word").n
    )
    estimates = (
        text.approx_top_vocabulary(spark, any_warehouse)
        .toPandas()
        .set_index("word")
        .n_estimate
    )
    error_bound = np.ceil(exact_counts.sum() / 100_000)
    assert estimates.index.is_unique and len(estimates) == min(1000, len(exact_counts))
    assert (estimates - exact_counts[estimates.index]).abs().max() <= error_bound
    assert (
        exact_counts.drop(estimates.index)
        <= exact_counts[estimates.index].min() + 2 * error_bound
    ).all()


def test_approx_top_tokens_stay_within_error_bound_when_sketch_is_full(spark):
    docs = spark.range(0, 60_000, 1, 2).selectExpr(
        "array(string(id), concat('w', int(log2(id + 1)))) as tokens"
    )
    estimates = dict(approx_top_tokens(docs, k=20, counters=200).collect())
    assert len(estimates) == 20
    for power in range(11, 15):
        assert 2**power - 120_000 / 200 <= estimates[f"w{power}"] <= 2**power
