"""Toxicity scoring with Kneser-Ney language models of toxic and non-toxic text (see `kneser_ney`).

Scores are based on the per-word log-likelihood ratio of the toxic to the non-toxic model. Both are trained on a
bounded sample of labelled texts, so they are small enough to broadcast and scoring requires no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.batches import apply_text_kernel
from starsift.llm.bounded import is_bottom_k_candidate
from starsift.llm.kneser_ney import count_bigrams, estimate
from starsift.llm.rows import pack, text_digest, unpack, with_struct_fields
from starsift.workspace import materialize, materialize_as_table, temporary_table

_CALIBRATION_STEPS = 200


class ToxicityModel(NamedTuple):
    classes: Broadcast  # `ClassModels` for non-toxic and toxic text
    examples: tuple[int, int]  # number of training examples per class
    # Platt scaling coefficients that map the log-likelihood ratio to the log-odds of toxicity.
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_bytes: int = 16_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on untruncated texts from at most `max_examples` ids, up to `max_bytes` per class.

    Both limits use hash-based sampling, and `max_bytes` bounds the model size. Labels are 0 or 1. Rows with a null
    id or label are ignored, an id with both labels is treated as toxic, and texts are deduplicated within each
    class. If either class has no examples, the model is uninformative and scores texts just below 0.5.
    """
    examples, class_counts = _sample(
        docs, labels, max_examples, max_bytes, id_col, text_col, label_col
    )
    fold_sizes = np.zeros((2, 2), int)
    for fold, label, count in examples.groupBy("half", "label").count().collect():
        fold_sizes[fold, label] = count
    # Each bit selects one group, where the bit index is 2 * half + label.
    group_masks = {
        "n0": 0b0101,
        "n1": 0b1010,
        "first0": 0b0001,
        "first1": 0b0010,
        "second0": 0b0100,
        "second1": 0b1000,
    }
    grouped = examples.selectExpr("text", "2 * half + label as group")

    with temporary_table(count_bigrams(grouped, **group_masks)) as bigrams:

        def fit_and_broadcast(prefix: str, n_examples: np.ndarray) -> Broadcast:
            bigram_counts = bigrams.selectExpr(
                "previous", "word", "stem", f"{prefix}0 as n0", f"{prefix}1 as n1"
            )
            return docs.sparkSession.sparkContext.broadcast(
                estimate(bigram_counts, n_examples)
            )

        # In-sample scores are overconfident, so calibrate by scoring each fold with a model trained on the other.
        coefs, histograms = (0.0, -1e-9), []
        if fold_sizes.sum(axis=0).all():
            for fold, prefix in enumerate(("first", "second")):
                class_models = fit_and_broadcast(prefix, fold_sizes[fold])
                log_ratio = F.round(
                    _score_text("text", class_models)["log_ratio"], 3
                ).alias("evidence")
                holdout = examples.where(F.col("half") != fold).select(
                    log_ratio, "label"
                )
                histograms.append(
                    holdout.groupBy("evidence", "label").count().toArrow()
                )
                class_models.destroy()
            coefs = _fit_platt_scaling(pa.concat_tables(histograms), class_counts)
        return ToxicityModel(
            fit_and_broadcast("n", fold_sizes.sum(axis=0)),
            tuple(fold_sizes.sum(axis=0).tolist()),
            *coefs,
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `log_ratio` (per-word log-likelihood ratio) and `score` (probability that the text is toxic).

    Scoring uses the full text and no other column. Null texts and texts without words get 0 for both. All rows
    are preserved, including duplicates, and existing columns with these names are overwritten. Empty input
    produces empty output.
    """
    return with_struct_fields(
        docs, _score_text(text_col, model.classes, model.slope, model.intercept)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, preserving all input columns."""
    return unpack(
        score_toxicity(pack(docs, text=F.col(text_col)), model).where(
            F.col("score") < threshold
        )
    )


def _sample(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> tuple[DataFrame, np.ndarray]:
    """Return the materialized sample (text, label, half) and per-class distinct text counts before the byte cap."""
    id_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    id_labels = (
        id_labels.where("id is not null and label in (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    candidates = id_labels.where(
        is_bottom_k_candidate(F.xxhash64("id"), max_examples, id_labels.count())
    )
    sampled_labels = materialize(
        candidates.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    )
    texts = docs.select(
        F.coalesce(text_col, F.lit("")).alias("text"), F.col(id_col).alias("id")
    )
    metadata_cols = {"digest": text_digest("text"), "bytes": F.octet_length("text")}
    texts = (
        texts.join(F.broadcast(sampled_labels), "id")
        .drop("id")
        .withColumns(metadata_cols)
    )

    with temporary_table(texts.where(F.col("bytes") <= max_bytes)) as texts:
        label_window = Window.partitionBy("label").orderBy("digest")
        window_cols = {
            "used": F.sum("bytes").over(label_window),
            "half": F.row_number().over(label_window) % 2,
        }
        digests = materialize(texts.drop("text").distinct().withColumns(window_cols))
        sampled_digests = digests.where(F.col("used") <= max_bytes).select(
            "label", "digest", "half"
        )
        examples = texts.join(
            F.broadcast(sampled_digests), ["label", "digest"]
        ).dropDuplicates(["label", "digest"])
        class_counts = digests.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)"
        ).first()
        return materialize_as_table(examples.select("text", "label", "half")), np.array(
            class_counts
        )


def _score_text(
    text_col: str, class_models: Broadcast, slope: float = 1.0, intercept: float = 0.0
) -> Column:
    """Return a struct column with the `log_ratio` and `score` of each text."""

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        words, probabilities = class_models.value.probabilities(texts)
        non_toxic, toxic = (
            words.holding(np.log(probs, dtype=np.float64)).sums()
            for probs in probabilities.T
        )
        log_ratio = (toxic - non_toxic) / np.maximum(words.sizes, 1)
        return [log_ratio, _logistic(slope * log_ratio + intercept) * (words.sizes > 0)]

    return apply_text_kernel(text_col, score_batch, "log_ratio double, score double")


def _fit_platt_scaling(
    histogram: pa.Table, class_counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression to a histogram of (log ratio, label), using Platt's smoothed targets.

    Classes are reweighted to match `class_counts`. Log ratios are clipped to the range between the class medians.
    Otherwise outliers, such as a text made up entirely of insults, would flatten the curve at the decision boundary.
    """
    sorted_histogram = histogram.sort_by(
        [(name, "ascending") for name in histogram.column_names]
    )
    log_ratios, labels, counts = map(np.asarray, sorted_histogram)
    sizes = np.bincount(labels, counts)
    weights = counts * (class_counts / sizes)[labels]
    targets = (labels * sizes[labels] + 1) / (sizes[labels] + 2)
    medians = [
        np.quantile(
            log_ratios, 0.5, weights=weights * (labels == label), method="inverted_cdf"
        )
        for label in (0, 1)
    ]
    design = np.column_stack(
        [log_ratios.clip(*sorted(medians)), np.ones(len(log_ratios))]
    )
    coefs = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        probs = _logistic(design @ coefs)
        hessian = design.T * (weights * np.maximum(probs * (1 - probs), 1e-4)) @ design
        coefs += (
            0.5 * np.linalg.lstsq(hessian, design.T @ (weights * (targets - probs)))[0]
        )
    return float(coefs[0]), float(coefs[1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
