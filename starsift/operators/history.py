"""Rating history with validity periods (SCD Type 2), for point-in-time queries without data leakage.

A rating is *valid* just before time T if it was created before T and not superseded before T. Item and user
statistics are computed without a range join: each period emits a start event that adds its rating and an end
event that subtracts it. Events are aggregated by key and time, then accumulated into running totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import zero_if_negligible, zero_negligible_columns
from starsift.operators.joins import GROUP_SIZE, group_size, lookup_join
from starsift.operators.ranking import with_preceding_aggregates
from starsift.operators.ratings import PAIR_KEYS
from starsift.workspace import materialize

# Multiples of this are summed separately, so an extreme outlier leaves no rounding error once it is superseded.
_COARSE_STEP = 2.0**20


def rating_history(log: DataFrame) -> DataFrame:
    """Return the `rating_periods` of a log, with statistics on the ratings valid just before each period starts.

    Adds item_n and item_mean for the item, and user_n and user_mean for the user. These include the pair's own
    previous rating. If no ratings were valid, the count is 0 and the mean is null.
    """
    history = periods = materialize(rating_periods(log))
    for key, prefix in zip(PAIR_KEYS, ("item", "user")):
        history = lookup_join(
            history, _prior_rating_stats(periods, key, prefix), [key, "valid_from"]
        )
    return history.select(
        *PAIR_KEYS,
        "valid_from",
        "valid_to",
        *zero_negligible_columns("rating"),
        *history.columns[-4:],
    )


def rating_periods(log: DataFrame) -> DataFrame:
    """Return one row per rating version: item, user_id, valid_from, valid_to, rating.

    Timestamp ties keep the highest rating. valid_to is the pair's next timestamp, or null for the latest version.
    """
    versions = log.groupBy(*PAIR_KEYS, F.col("time").alias("valid_from")).agg(
        F.max("rating").alias("rating")
    )
    periods = versions.selectExpr(
        *PAIR_KEYS, "valid_from", "valid_from as valid_to", "rating"
    )
    return with_preceding_aggregates(
        periods, PAIR_KEYS, [F.desc("valid_from")], valid_to=F.min
    )


def ratings_valid_before(periods: DataFrame, time: object) -> DataFrame:
    """Return the ratings valid just before `time`. On a stored history, the filter is pushed down to the scan."""
    return periods.where(
        (F.col("valid_from") < time)
        & (F.isnull("valid_to") | (F.col("valid_to") >= time))
    )


def _prior_rating_stats(periods: DataFrame, key: str, prefix: str) -> DataFrame:
    """Compute, per key, the count and mean of the ratings valid just before each change."""
    events = periods.selectExpr(
        key, "rating", "stack(2, valid_from, 1, valid_to, -1) as (time, sign)"
    ).dropna()
    remainder = F.col("rating") % _COARSE_STEP
    sign = F.col("sign")
    deltas = events.groupBy(key, F.col("time").alias("valid_from")).agg(
        F.sum(sign).alias("n"),
        F.sum(sign * remainder).alias("fine"),
        F.sum(sign * (F.col("rating") - remainder)).alias("coarse"),
        group_size(),
    )
    return with_preceding_aggregates(
        deltas, [key], ["valid_from"], n=F.sum, fine=F.sum, coarse=F.sum
    ).select(
        key,
        "valid_from",
        F.coalesce("n", F.lit(0)).alias(f"{prefix}_n"),
        zero_if_negligible(F.try_divide(F.col("coarse") + F.col("fine"), "n")).alias(
            f"{prefix}_mean"
        ),
        GROUP_SIZE,
    )
