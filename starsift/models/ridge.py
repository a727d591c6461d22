"""Joint ridge regression of an outcome on all frequent words and a control variable."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import zero_if_negligible
from starsift.operators.joins import lookup_join, with_totals
from starsift.operators.text import VOCABULARY_SIZE, term_frequencies
from starsift.operators.word_sums import (
    corpus_totals,
    filter_top_word_sums,
    word_correlations,
    word_sums,
)
from starsift.operators.word_vectors import MAX_PAIRED_WORDS, word_products
from starsift.workspace import materialize, create_small_df

MODEL_SCHEMA = "feature string, beta double, mean double, stddev double, outcome_mean double, outcome_stddev double"


def fit_text_ridge(
    docs: DataFrame,
    outcome: str,
    control: str,
    penalty: float = 0.1,
    n_words: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Minimize the mean squared error on standardized variables plus `penalty` times the sum of squared betas.

    Returns a `MODEL_SCHEMA` DataFrame with one row per word and one named `[<control>]`. Spark aggregates the
    corpus into feature covariances, and only those are collected to the driver for the solve.
    """
    if n_words > MAX_PAIRED_WORDS:
        raise ValueError(f"n_words must be at most {MAX_PAIRED_WORDS}")
    sums = materialize(filter_top_word_sums(word_sums(docs, outcome, control), n_words))
    totals = corpus_totals(sums).fillna(0).first()
    stats = word_correlations(sums).toArrow().sort_by("word")
    words = stats["word"].to_pylist()
    mean_x, sxx, sxy, sxc = (
        stats[name].to_numpy() for name in ("mean_x", "sxx", "sxy", "sxc")
    )

    pairs = word_products(docs, words).toArrow()
    idx_a, idx_b = (
        pc.index_in(pairs[name], pa.array(words, pa.string())).to_numpy()
        for name in ("word_a", "word_b")
    )
    word_scatter = np.zeros((len(words),) * 2)
    word_scatter[idx_a, idx_b] = word_scatter[idx_b, idx_a] = pairs[
        "product"
    ].to_numpy()
    word_scatter -= totals.n_docs * np.outer(mean_x, mean_x)
    np.fill_diagonal(word_scatter, sxx)

    scatter = np.block([[word_scatter, sxc[:, None]], [sxc, totals.scc]])
    betas = solve_standardized_ridge(
        scatter, np.append(sxy, totals.scy), totals.syy, penalty
    )
    *stddevs, outcome_stddev = np.sqrt(
        np.append(scatter.diagonal(), totals.syy) / max(totals.n_docs, 1)
    )
    features = zip([*words, f"[{control}]"], betas, [*mean_x, totals.mean_c], stddevs)
    model = create_small_df(
        docs.sparkSession,
        [(*row, totals.mean_y, outcome_stddev) for row in features],
        MODEL_SCHEMA,
    )
    return model.withColumn("beta", zero_if_negligible("beta"))


def predict_outcome(
    docs: DataFrame, keys: Sequence[str], control: str, model: DataFrame
) -> DataFrame:
    """Predict the outcome for tokenized documents on its original scale.

    Returns the `keys` columns, which must uniquely identify each document, and `predicted`.
    """
    weight = F.coalesce(
        F.try_divide(F.col("beta") * F.col("outcome_stddev"), "stddev"), F.lit(0.0)
    )
    intercept = model.agg(
        (F.max("outcome_mean") - F.sum(weight * F.col("mean"))).alias("intercept")
    )
    features = term_frequencies(
        docs, keys, extras={f"[{control}]": F.col(control).cast("double")}
    )
    weighted = lookup_join(
        features,
        model.select(F.col("feature").alias("word"), weight.alias("weight")),
        ["word"],
    )
    sums = weighted.groupBy(*keys).agg(
        F.expr("coalesce(sum(weight * rel_freq), 0d) as effect")
    )
    return with_totals(sums, intercept).selectExpr(
        *keys, "intercept + effect as predicted"
    )


def solve_standardized_ridge(
    scatter: np.ndarray, sxy: np.ndarray, syy: float, penalty: float
) -> np.ndarray:
    """Compute standardized ridge coefficients from centred sums of products.

    Correlations are undefined for a constant variable, so its coefficient is 0.
    """
    norms = np.sqrt(np.append(scatter.diagonal(), syy))
    *scale, outcome_scale = np.divide(
        1, norms, out=np.zeros_like(norms), where=norms > 0
    )
    correlations = scatter * np.outer(scale, scale)
    return np.linalg.solve(
        correlations + penalty * np.eye(len(scale)), sxy * scale * outcome_scale
    )
