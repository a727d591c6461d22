import hashlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.models.ridge import fit_text_ridge, predict_outcome
from starsift.models.selection import select_text_ridge
from starsift.plans.inputs import load_archive_corpus
from starsift.plans.inputs_sql import corpus_ctes
from starsift.plans.models import text_model_selection
from starsift.workspace import create_small_df
from tests.support import assert_rows_equal, run_sql_to_pandas

DOCS_SCHEMA = "fold int, y double, c boolean, tokens array<string>"


def reference_cross_validation(warehouse, vocab_sizes, penalties):
    """Cross-validate in NumPy, fitting each model separately on dense matrices and scoring each held-out review."""
    docs = run_sql_to_pandas(
        warehouse,
        f"with {corpus_ctes()} select tokens, overall, verified, reviewer_id from docs",
    )
    digests = (
        hashlib.md5(f"42:{reviewer}".encode()).hexdigest()
        for reviewer in docs.reviewer_id.fillna("")
    )
    folds = np.array([int(digest[:8], 16) % 5 for digest in digests])
    y = docs.overall.to_numpy()
    term_freqs = [Counter(tokens) for tokens in docs.tokens]
    predictions = {
        params: np.zeros(len(y)) for params in product(vocab_sizes, penalties)
    }
    baseline = np.zeros(len(y))
    for train in (folds != fold for fold in range(5)):
        totals = Counter(token for tokens in docs.tokens[train] for token in tokens)
        vocab = sorted(totals, key=lambda word: (-totals[word], word))[
            : max(vocab_sizes)
        ]
        x = np.column_stack(
            [
                docs.verified,
                [[tf.get(word, 0) / len(tf) for word in vocab] for tf in term_freqs],
            ]
        )
        z, baseline[~train] = (x - x[train].mean(axis=0)) / x[train].std(axis=0), y[
            train
        ].mean()
        for vocab_size, penalty in predictions:
            z_train = z[train, : vocab_size + 1]
            gram = z_train.T @ z_train + penalty * len(z_train) * np.eye(
                z_train.shape[1]
            )
            weights = np.linalg.solve(gram, z_train.T @ y[train])
            predictions[vocab_size, penalty][~train] = (
                y[train].mean() + z[~train, : vocab_size + 1] @ weights
            )
    errors = {
        params: np.sqrt(np.mean((y - y_pred) ** 2))
        for params, y_pred in predictions.items()
    }
    best = min(errors, key=errors.get)
    baseline_rmse = np.sqrt(np.mean((y - baseline) ** 2))
    return [
        (*params, len(y), float(rmse), float(baseline_rmse), params == best)
        for params, rmse in errors.items()
    ]


def test_default_grid_matches_reference_cross_validation_in_two_scans(
    spark, warehouse, plans_run, tmp_path
):
    cv_results = text_model_selection(spark, warehouse, output=str(tmp_path / "model"))
    assert sum(plan.count("FileScan") for plan in plans_run) == 2
    assert_rows_equal(
        cv_results,
        reference_cross_validation(warehouse, (100, 300, 1000), (0.01, 0.1, 1.0)),
    )

    best = cv_results.where("chosen").first()
    docs = load_archive_corpus(spark, warehouse, keep=["review_id"])
    saved_model = spark.read.parquet(str(tmp_path / "model"))
    assert_rows_equal(
        saved_model,
        fit_text_ridge(docs, "overall", "verified", best.penalty, best.n_words),
    )
    predictions = predict_outcome(
        docs.distinct(), ["review_id", "overall"], "verified", saved_model
    )
    assert (
        predictions.selectExpr("sqrt(avg(pow(overall - predicted, 2)))").first()[0]
        < best.rmse
        < best.baseline_rmse
    )


def test_custom_grid_matches_reference_on_edge_case_data(
    spark, as_if_large, awkward_warehouse
):
    vocab_sizes = (0, 3, 30, 500)
    penalties = (0.003, 2.0)
    cv_results = text_model_selection(
        spark, awkward_warehouse, vocabulary_sizes=vocab_sizes, penalties=penalties
    )
    assert_rows_equal(
        cv_results,
        reference_cross_validation(awkward_warehouse, vocab_sizes, penalties),
    )


def test_breaks_ties_by_smallest_vocabulary_then_highest_penalty(spark):
    docs = create_small_df(
        spark, [(i % 3, 0.1, i < 4, ["a", f"w{i}"]) for i in range(9)], DOCS_SCHEMA
    )
    cv_results, model = select_text_ridge(
        docs, "y", "c", F.col("fold"), 3, [5, 2], [0.1, 1]
    )
    param_grid = product((2, 5), (0.1, 1.0))
    assert_rows_equal(
        cv_results, [(*params, 9, 0.0, 0.0, params == (2, 1)) for params in param_grid]
    )
    assert_rows_equal(
        model.select("feature", "beta"), [("[c]", 0.0), ("a", 0.0), ("w0", 0.0)]
    )


def test_single_fold_is_not_scored_but_still_fits_model(spark):
    docs = create_small_df(
        spark, [(1, 5.0, True, ["good"]), (1, 1.0, True, ["bad"])], DOCS_SCHEMA
    )
    cv_results, model = select_text_ridge(docs, "y", "c", F.col("fold"), 3, [2], [1])
    assert cv_results.collect() == [(2, 1.0, 0, None, None, True)]
    assert_rows_equal(
        model.select("feature", "beta"),
        [("[c]", 0.0), ("bad", -1 / 3), ("good", 1 / 3)],
    )
    with pytest.raises(ValueError):
        select_text_ridge(docs, "y", "c", F.col("fold"), penalties=[0])
