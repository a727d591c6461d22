"""Incrementally refresh stored tables as new deliveries arrive.

Each `store_*` function performs the initial load from historical data; otherwise a table starts empty.
Each `merge_*` function applies the unprocessed deliveries in a landing directory in a single atomic
commit, so it is safe to run at any time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.jobs.ingest import pending_deliveries, with_deliveries
from starsift.operators.associations import corpus
from starsift.operators.moments import merge_moments, partial_moments
from starsift.operators.prediction import recommend, recommendation_changes
from starsift.operators.ratings import (
    PAIR_KEYS,
    latest_ratings,
    rating_log,
    supported_ratings,
)
from starsift.operators.relational import Keys, require_fields
from starsift.operators.word_sums import word_sums
from starsift.sources.deliveries import list_deliveries, read_deliveries
from starsift.sources.payments import USER_FIELD_INDEX, parse_payments
from starsift.sources.reviews import RATING_COLUMNS, WORD_COLUMNS, parse_reviews
from starsift.sources.versioned import VersionedTable
from starsift.workspace import materialize, materialize_with_metrics


def store_ratings(
    table: VersionedTable, reviews: DataFrame, **commit_metadata: object
) -> None:
    """Upsert the latest rating per item and user (item, user_id, rating, time), unless the stored one is newer."""
    table.upsert(
        latest_ratings(rating_log(reviews, *RATING_COLUMNS)),
        PAIR_KEYS,
        order=["time", "rating"],
        **commit_metadata
    )


def merge_rating_deliveries(table: VersionedTable, landing: str) -> None:
    """Merge new review files into a table of current ratings, without reading or rewriting that table."""
    lines, deliveries = _read_new_deliveries(table, landing)
    if lines is not None:
        store_ratings(
            table, parse_reviews(lines, RATING_COLUMNS), deliveries=deliveries
        )


def publish_recommendations(
    output_table: VersionedTable, ratings_table: VersionedTable, targets: Keys
) -> DataFrame:
    """Recompute the target ratings from `ratings_table`, publish them to `output_table` and return the changes.

    A single new rating can shift a product's mean and therefore all its similarities, so this is a full
    recompute. The table is overwritten in full, and only if the result has changed.
    """
    recommendations = materialize(
        recommend(supported_ratings(ratings_table.read().drop("time")), targets)
    )
    changes = recommendation_changes(
        output_table.create(recommendations.schema).read(), recommendations
    )
    changes, metrics = materialize_with_metrics(
        changes, differences=F.count_if(F.col("change") != "same")
    )
    if metrics["differences"]:
        output_table.replace(recommendations)
    return changes


def store_word_sums(table: VersionedTable, reviews: DataFrame) -> None:
    """Store the `word_sums` of every token, so that a word can enter the vocabulary later."""
    table.replace(_review_word_sums(reviews), deliveries=[])


def merge_word_deliveries(table: VersionedTable, landing: str) -> None:
    """Merge new review files into the stored word sums without reprocessing earlier reviews."""
    lines, deliveries = _read_new_deliveries(table, landing)
    if lines is not None:
        updates = _review_word_sums(parse_reviews(lines, WORD_COLUMNS))
        _merge_aggregates(table, updates, "word", deliveries)


def store_user_moments(table: VersionedTable, payments: DataFrame) -> None:
    """Store the `partial_moments` of amount per user. `n_new` counts payments merged after this initial load."""
    table.replace(
        _user_moments(payments).withColumn("n_new", F.lit(0).cast("long")),
        deliveries=[],
    )


def merge_payment_deliveries(
    table: VersionedTable, landing: str, key_index: int = USER_FIELD_INDEX
) -> None:
    """Merge new payment files into the stored user moments without reprocessing earlier payments."""
    lines, deliveries = _read_new_deliveries(table, landing)
    if lines is not None:
        updates = _user_moments(parse_payments(lines, key_index)).withColumn(
            "n_new", F.col("n")
        )
        _merge_aggregates(table, updates, "user_id", deliveries)


def _read_new_deliveries(
    table: VersionedTable, landing: str
) -> tuple[DataFrame | None, list[int]]:
    """Return the lines of unprocessed deliveries (None if there are none) and the updated delivery list to commit."""
    pending = pending_deliveries(table, list_deliveries(table.spark, landing))
    return (
        read_deliveries(table.spark, landing, pending) if pending else None
    ), with_deliveries(table, pending)


def _merge_aggregates(
    table: VersionedTable, updates: DataFrame, key: str, deliveries: list[int]
) -> None:
    """Merge `updates` with the stored aggregates and upsert only the affected keys."""
    updates = materialize(updates)
    existing = table.create(updates.schema).read(only=updates.select(key))
    table.upsert(merge_moments(existing, updates, [key]), [key], deliveries=deliveries)


def _review_word_sums(reviews: DataFrame) -> DataFrame:
    return word_sums(corpus(reviews, *WORD_COLUMNS), "overall", "verified")


def _user_moments(payments: DataFrame) -> DataFrame:
    return partial_moments(
        require_fields(payments, ["user_id", "amount"]), "amount", ["user_id"]
    )
