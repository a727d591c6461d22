"""Cluster keys by payment frequency, average amount and variability."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import zero_negligible_columns, round_for_comparison
from starsift.operators.moments import describe, zscore
from starsift.operators.ranking import number_rows
from starsift.workspace import materialize, get_materialized_size

Point = Sequence[float]

_MAX_ITERATIONS = 500


def spending_segments(
    payments: DataFrame, key: str, value: str, k: int = 5
) -> DataFrame:
    """Cluster keys on standardized ln(n), mean and standard deviation. Returns key, n, mean, stddev and segment."""
    stats = materialize(
        payments.groupBy(key)
        .agg(*describe(value))
        .select(key, "n", *zero_negligible_columns("mean", "stddev"))
    )
    feature_exprs = {
        "activity": F.ln("n"),
        "level": round_for_comparison("mean"),
        "spread": round_for_comparison("stddev"),
    }
    features = [f"z_{name}" for name in feature_exprs]
    points = zscore(stats.withColumns(feature_exprs), list(feature_exprs)).fillna(
        0.0, features
    )
    return kmeans(points, features, k, start_order=["mean", key]).select(
        *stats.columns, "segment"
    )


def kmeans(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    start_order: Sequence[str],
    tolerance: float = 0.005,
) -> DataFrame:
    """Add `segment` using Lloyd's algorithm, stopping once at most a `tolerance` fraction of points would be reassigned.

    Centroids are initialized from k equal-sized groups ordered by `start_order`. Unlike with MLlib's random
    initialization, the result is independent of partitioning and never worse than that initial grouping. An empty
    cluster is reseeded at the farthest point, so all k clusters are used whenever there are k distinct points.
    Features should be standardized: they are rounded to 9 decimals so floating-point noise cannot prevent convergence.
    """
    points = materialize(
        points.withColumns({name: round_for_comparison(name) for name in features})
    )
    n_points = get_materialized_size(points).rows
    if not n_points:
        return points.withColumn("segment", F.lit(0))
    init_groups = number_rows(points, start_order, "_position").groupBy(
        F.expr(f"(_position - 1) * {k} div {n_points}")
    )
    centroids = [
        row.centre for row in sorted(init_groups.agg(_centroid(features)).collect())
    ]

    previous_cluster = unassigned = F.lit(-1)
    for _ in range(_MAX_ITERATIONS):
        distances = _squared_distances(features, centroids)
        min_distance = F.array_min(distances)
        nearest_cluster = (F.array_position(distances, min_distance) - 1).cast("int")
        cluster_stats = points.groupBy(nearest_cluster).agg(
            _centroid(features),
            F.count_if(nearest_cluster != previous_cluster).alias("moved"),
            F.max(min_distance).alias("reach"),
            F.expr(
                " or ".join(f"min({name}) < max({name})" for name in features)
            ).alias("divisible"),
        )
        clusters = sorted(cluster_stats.collect())
        centroids = [cluster.centre for cluster in clusters]
        squared_radii = [cluster.reach for cluster in clusters if cluster.divisible]
        if len(clusters) < k and squared_radii:
            farthest_point = (
                points.where(min_distance == max(squared_radii))
                .agg(F.max(F.array(*features)))
                .first()[0]
            )
            centroids = [*centroids, farthest_point]
            previous_cluster = unassigned
        elif sum(cluster.moved for cluster in clusters) > tolerance * n_points:
            previous_cluster = nearest_cluster
        else:
            return points.withColumn("segment", previous_cluster)
    raise ArithmeticError(
        f"the segments did not settle in {_MAX_ITERATIONS} iterations"
    )


def _centroid(features: Sequence[str]) -> Column:
    return F.array(*(F.avg(name) for name in features)).alias("centre")


def _squared_distances(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    """Return an array column of squared Euclidean distances to each centroid."""
    exprs = (
        " + ".join(
            f"pow({name} - ({coord!r}d), 2)" for name, coord in zip(features, point)
        )
        for point in centroids
    )
    return F.expr(f"array({', '.join(exprs)})")
