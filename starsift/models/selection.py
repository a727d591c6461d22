"""Select the vocabulary size and penalty of the text regression by cross-validation.

The text is scanned twice, regardless of the number of hyperparameter combinations and folds: once for per-fold
word sums, and once for per-fold word cross products. Each training set's vocabulary and covariances are derived
from its folds' aggregates. The squared error of a fit is a quadratic form in the covariances of the held-out
fold, so individual documents are never scored.
"""

from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import hash_bucket
from starsift.functions.numeric import NOISE
from starsift.models.ridge import MODEL_SCHEMA, solve_standardized_ridge
from starsift.operators.relational import select_keys
from starsift.operators.word_sums import CONTROL, OUTCOME, word_sums
from starsift.operators.word_vectors import MAX_PAIRED_WORDS, word_products_by_fold
from starsift.workspace import materialize, create_small_df

NUM_FOLDS = 5
VOCABULARY_SIZES = (100, 300, 1000)
PENALTIES = (0.01, 0.1, 1.0)

ERROR_SCHEMA = "n_words int, penalty double, n long, rmse double, baseline_rmse double, chosen boolean"


class ModelSelectionResult(NamedTuple):
    errors: DataFrame  # one `ERROR_SCHEMA` row per hyperparameter combination
    model: DataFrame  # the best model refitted on all documents, as `fit_text_ridge` would return it


class _Moments(NamedTuple):
    """Summary statistics of the outcome, the control and the word features, in that order, over `n` documents."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray


def assign_fold(key: str, n_folds: int = NUM_FOLDS) -> Column:
    """Hash `key` (e.g. author) so documents with the same key share a fold. Null is treated as an empty string."""
    return hash_bucket(F.coalesce(F.col(key).cast("string"), F.lit("")), n_folds)


def select_text_ridge(
    docs: DataFrame,
    outcome: str,
    control: str,
    fold: Column,
    n_folds: int = NUM_FOLDS,
    vocabulary_sizes: Sequence[int] = VOCABULARY_SIZES,
    penalties: Sequence[float] = PENALTIES,
) -> ModelSelectionResult:
    """Cross-validate `fit_text_ridge` for every size and penalty. `fold` is each document's zero-based fold index.

    Each fold is predicted by a model trained only on the other folds, using their vocabulary, means and standard
    deviations; it is skipped if they are empty. `rmse` is pooled over all `n` predictions, and `baseline_rmse` is
    the error of predicting the training mean. The lowest error is selected, with ties broken by the smallest
    vocabulary and then the highest penalty.
    """
    grid = list(
        product(
            sorted(set(vocabulary_sizes)),
            sorted(set(map(float, penalties)), reverse=True),
        )
    )
    if (
        not grid
        or min(penalties) <= 0
        or not 0 <= min(vocabulary_sizes) <= grid[-1][0] <= MAX_PAIRED_WORDS
    ):
        raise ValueError(
            f"give at least one positive penalty, and sizes from 0 to {MAX_PAIRED_WORDS}"
        )
    docs = docs.select(outcome, control, "tokens", fold.cast("long").alias("fold"))
    sums = materialize(word_sums(docs, outcome, control, by=["fold"]))
    *vocabularies, full_vocabulary = _build_fold_vocabularies(
        sums, n_folds, max(vocabulary_sizes)
    )
    get_fold_moments = _collect_fold_moments(
        docs, sums, n_folds, sorted({*full_vocabulary}.union(*vocabularies))
    )

    n, baseline_sse, sse = 0, 0.0, np.zeros(len(grid))
    for fold_id, vocabulary in enumerate(vocabularies):
        fold_moments = get_fold_moments(vocabulary)
        held_out = fold_moments.pop(fold_id, None)
        if held_out and fold_moments:
            train = _pool_moments(list(fold_moments.values()))
            n += held_out.n
            baseline_sse += _squared_error(train, held_out, np.zeros(0))
            sse += [
                _squared_error(train, held_out, _solve_betas(train, *params))
                for params in grid
            ]

    errors = np.sqrt(
        np.column_stack([sse, np.full(len(grid), baseline_sse)]) / max(n, 1)
    )
    best_idx = errors[:, 0].round(9).argmin()
    rows = [
        (*params, n, *(errors[i] if n else (None, None)), i == best_idx)
        for i, params in enumerate(grid)
    ]
    words = full_vocabulary[: grid[best_idx][0]]
    model = _build_model_rows(
        list(get_fold_moments(words).values()),
        [f"[{control}]", *words],
        grid[best_idx][1],
    )
    spark = docs.sparkSession
    return ModelSelectionResult(
        create_small_df(spark, rows, ERROR_SCHEMA),
        create_small_df(spark, model, MODEL_SCHEMA),
    )


def _build_fold_vocabularies(
    sums: DataFrame, n_folds: int, size: int
) -> list[list[str]]:
    """Return each fold's training vocabulary, followed by the full corpus's, in descending word frequency."""
    train_counts = [
        F.expr(f"sum(occurrences) filter (where fold != {fold}) as n{fold}")
        for fold in range(n_folds + 1)
    ]
    counts = materialize(
        sums.where(~F.col("word").isin(OUTCOME, CONTROL))
        .groupBy("word")
        .agg(*train_counts)
    )
    ranked = (
        counts.dropna(subset=name).orderBy(F.desc(name), "word").limit(size)
        for name in counts.columns[1:]
    )
    return [[row.word for row in top_words.collect()] for top_words in ranked]


def _collect_fold_moments(
    docs: DataFrame, sums: DataFrame, n_folds: int, words: list[str]
) -> Callable[[list[str]], dict[int, _Moments]]:
    """Collect per-fold sums and return a function mapping a subset of `words` to each non-empty fold's moments."""
    stats = select_keys(sums, "word", [OUTCOME, CONTROL, *words]).toArrow()
    pairs = word_products_by_fold(docs, words, n_folds).toArrow()

    def compute_moments(fold: int, variables: pa.Array) -> _Moments:
        fold_stats, fold_pairs = (
            table.filter(pc.field("fold") == fold) for table in (stats, pairs)
        )
        fold_stats = fold_stats.take(pc.index_in(variables, fold_stats["word"]))
        n_with, total, scatter, low, high, sum_xy, sum_xc = (
            fold_stats[c].fill_null(0).to_numpy()
            for c in ("n", "total", "scatter", "low", "high", "sum_xy", "sum_xc")
        )
        # Products of unrequested words are written to an extra last row and column, which are then discarded.
        indices = (
            pc.index_in(pa.array(words, pa.string()), variables)
            .fill_null(-1)
            .to_numpy()
        )
        a, b = (indices[fold_pairs[side].to_numpy()] for side in "ab")
        products = np.zeros((len(variables) + 1,) * 2)
        products[a, b] = products[b, a] = fold_pairs["product"].to_numpy()
        products[:2, :-1] = products.T[:2, :-1] = sum_xy, sum_xc

        n = int(n_with[0])
        has_implicit_zeros = n_with < n_with[0]
        centred = products[:-1, :-1] - np.outer(total, total / n)
        np.fill_diagonal(
            centred, scatter + total * total / np.maximum(n_with, 1) * (1 - n_with / n)
        )
        return _denoise_constant_variables(
            _Moments(n, total / n, centred, np.where(has_implicit_zeros, 0, low), high)
        )

    fold_ids = sorted(pc.unique(stats["fold"]).to_pylist())
    return lambda subset: {
        fold: compute_moments(fold, pa.array([OUTCOME, CONTROL, *subset]))
        for fold in fold_ids
    }


def _pool_moments(fold_moments: list[_Moments]) -> _Moments:
    """Combine per-fold moments using the parallel axis theorem."""
    ns, means, scatters, lows, highs = map(np.array, zip(*fold_moments))
    mean = ns @ means / ns.sum()
    between = (means - mean).T * ns @ (means - mean)
    return _denoise_constant_variables(
        _Moments(ns.sum(), mean, scatters.sum(0) + between, lows.min(0), highs.max(0))
    )


def _denoise_constant_variables(moments: _Moments) -> _Moments:
    """Remove rounding errors from constant variables, since standardization would amplify them."""
    varies = moments.low < moments.high
    return moments._replace(
        mean=np.where(varies, moments.mean, moments.low),
        scatter=moments.scatter * np.outer(varies, varies),
    )


def _solve_betas(train: _Moments, n_words: int, penalty: float) -> np.ndarray:
    """Solve for the standardized coefficients of the control and the first `n_words` words."""
    features = slice(1, 2 + n_words)
    scatter = train.scatter
    betas = solve_standardized_ridge(
        scatter[features, features], scatter[0, features], scatter[0, 0], penalty
    )
    return np.where(np.abs(betas) < NOISE, 0, betas)


def _squared_error(train: _Moments, held_out: _Moments, betas: np.ndarray) -> float:
    """Return the held-out sum of squared errors. Residuals are linear in the variables centred on training means."""
    used = slice(0, 1 + len(betas))
    norms = np.sqrt(train.scatter.diagonal()[used])
    residual_coefs = np.append(
        1,
        -np.divide(
            betas * norms[0], norms[1:], out=np.zeros(len(betas)), where=betas != 0
        ),
    )
    bias = residual_coefs @ (held_out.mean - train.mean)[used]
    return (
        max(residual_coefs @ held_out.scatter[used, used] @ residual_coefs, 0)
        + held_out.n * bias**2
    )


def _build_model_rows(
    fold_moments: list[_Moments], features: list[str], penalty: float
) -> list[tuple]:
    if not fold_moments:
        return [(features[0], *[0.0] * 5)]
    pooled = _pool_moments(fold_moments)
    stddevs = np.sqrt(pooled.scatter.diagonal() / pooled.n)
    fitted = zip(
        features,
        _solve_betas(pooled, len(features) - 1, penalty),
        pooled.mean[1:],
        stddevs[1:],
    )
    return [(*row, pooled.mean[0], stddevs[0]) for row in fitted]
