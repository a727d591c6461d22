"""Sentiment polarity classification using logistic regression on unigrams and bigrams.

Bigrams let the model learn negations.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import is_finite
from starsift.functions.text import token_bigrams
from starsift.workspace import materialize, get_materialized_size, create_small_df

# Ratings >= FAVORABLE are positive and ratings <= UNFAVORABLE are negative; the rest are excluded from training.
FAVORABLE = 4
UNFAVORABLE = 2

# Target number of tokens per task. Each task holds their features and scans them in every training iteration.
TASK_TOKENS = 3_000_000


def fit_polarity(
    docs: DataFrame,
    rating: str,
    n_terms: int = 5000,
    n_buckets: int = 4096,
    prior_variance: float = 0.25,
) -> PipelineModel:
    """Train a polarity classifier on tokenized documents.

    Weights have a Gaussian prior, so regularization weakens as the training set grows. Every term is hashed into
    one of `n_buckets` shared features, and the `n_terms` most frequent terms also get a dedicated feature.
    """
    label = F.when(F.col(rating) >= FAVORABLE, 1.0).when(
        F.col(rating) <= UNFAVORABLE, 0.0
    )
    examples = (
        docs.where(is_finite(rating))
        .select("tokens", label.alias("label"))
        .where("label is not null")
    )
    # Add one blank example per class so the fit is well defined even when a class is missing.
    placeholders = create_small_df(
        docs.sparkSession,
        [([""], 0.0), ([""], 1.0)],
        "tokens array<string>, label double",
    )
    training = materialize(
        _with_terms(
            _repartition_by_token_count(examples).union(placeholders.coalesce(1))
        )
    )
    reg_param = 1 / (prior_variance * get_materialized_size(training).rows)
    stages = [
        CountVectorizer(
            inputCol="terms", outputCol="own", vocabSize=n_terms, binary=True
        ),
        HashingTF(
            inputCol="terms", outputCol="hashed", numFeatures=n_buckets, binary=True
        ),
        VectorAssembler(inputCols=["own", "hashed"], outputCol="features"),
        LogisticRegression(regParam=reg_param, standardization=False, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(training)


def favorable_probability(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """Score each document, replacing `tokens` with the positive-class probability `p_favorable`."""
    scored = model.transform(_with_terms(docs))
    return scored.select(
        *docs.drop("tokens").columns,
        vector_to_array("probability")[1].alias("p_favorable"),
    )


def _repartition_by_token_count(examples: DataFrame) -> DataFrame:
    """Repartition the examples if any partition has more than `TASK_TOKENS` tokens.

    Spark sizes scan partitions by the compressed text, but the extracted features are many times larger.
    """
    partition_counts = examples.groupBy(F.spark_partition_id()).agg(
        F.sum(F.array_size("tokens")).alias("n")
    )
    total_tokens, max_tokens = partition_counts.agg(F.sum("n"), F.max("n")).first()
    if (max_tokens or 0) <= TASK_TOKENS:
        return examples
    cores = examples.sparkSession.sparkContext.defaultParallelism
    return examples.repartition(cores * math.ceil(total_tokens / TASK_TOKENS / cores))


def _with_terms(docs: DataFrame) -> DataFrame:
    return docs.withColumn("terms", F.concat("tokens", token_bigrams("tokens"))).drop(
        "tokens"
    )
