"""User-based collaborative filtering without pairwise user comparisons.

Each user is represented by the set of items they liked and disliked. The probability that two users share
a MinHash value equals the Jaccard similarity of their sets. Aggregating ratings per hash bucket and then
summing over a user's buckets therefore weights every other user's ratings by their estimated similarity
(hashing-based kernel regression: Coleman and Shrivastava, 2020). Buckets are reduced to sums, so large ones
do not need to be capped or sampled.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import DEFAULT_SEED
from starsift.models.biases import fit_biases
from starsift.operators.joins import fanout_join, lookup_join, tasks_for
from starsift.operators.prediction import exclude_observed
from starsift.operators.ratings import PAIR_KEYS
from starsift.operators.relational import Keys, select_keys
from starsift.session import get_parallelism
from starsift.workspace import materialize, get_materialized_size

# A bucket's aggregates are packed into rows of about this many target items before being joined to its users.
BALLOT_TARGETS = 64


def predict_from_peers(
    ratings: DataFrame,
    targets: Keys,
    hashes: int = 32,
    shrinkage: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict ratings of the target items for users who share a bucket with someone who rated them.

    Returns item, user_id, predicted and evidence. Each prediction is the bias model's baseline plus the
    similarity-weighted mean of the peers' residuals. `evidence` is the sum of the similarities, and the
    denominator of that mean is `evidence + shrinkage`.
    """
    ratings = materialize(ratings)
    min_rating, max_rating = ratings.agg(F.min("rating"), F.max("rating")).first()
    biases = fit_biases(ratings, iterations=2)
    residuals = materialize(
        biases.predict(ratings).selectExpr(*PAIR_KEYS, "rating - predicted as surprise")
    )
    min_hashes = ", ".join(f"min(xxhash64(opinion, {i}))" for i in range(hashes))
    signatures = materialize(
        residuals.withColumn(
            "opinion", F.xxhash64(F.lit(seed), "item", F.col("surprise") > 0)
        )
        .groupBy("user_id")
        .agg(F.expr(f"array({min_hashes}) as buckets"))
    )

    observed = materialize(select_keys(residuals, "item", targets))
    bucket_sums = (
        lookup_join(observed, signatures, ["user_id"])
        .select("item", "surprise", F.explode("buckets").alias("bucket"))
        .groupBy("bucket", "item")
        .agg(
            (F.sum("surprise") / hashes).alias("surprise"),
            (F.count("*") / hashes).alias("evidence"),
        )
    )
    n_targets = observed.select("item").distinct().count()
    chunk_id = F.pmod(
        F.xxhash64("item"), F.lit(max(1, math.ceil(n_targets / BALLOT_TARGETS)))
    ).alias("sheet")
    chunks = bucket_sums.groupBy("bucket", chunk_id).agg(
        F.expr("collect_list(struct(item, surprise, evidence)) as votes")
    )
    user_buckets = signatures.select("user_id", F.explode("buckets").alias("bucket"))
    # Each user fans out to hashes x targets rows, which Spark cannot infer from the input size in bytes.
    spark = ratings.sparkSession
    n_tasks = max(
        get_parallelism(spark),
        tasks_for(spark, get_materialized_size(signatures).rows * hashes * n_targets),
    )
    peer_sums = (
        fanout_join(user_buckets, chunks.drop("sheet"), "bucket")
        .select("user_id", "votes")
        .repartition(n_tasks, "user_id")
        .select("user_id", F.inline("votes"))
        .groupBy(*PAIR_KEYS)
        .agg(F.sum("surprise").alias("surprise"), F.sum("evidence").alias("evidence"))
    )
    predicted = F.col("predicted") + F.col("surprise") / (F.col("evidence") + shrinkage)
    clipped = F.least(F.greatest(predicted, F.lit(min_rating)), F.lit(max_rating))
    return biases.predict(exclude_observed(peer_sums, observed)).select(
        *PAIR_KEYS, clipped.alias("predicted"), "evidence"
    )
