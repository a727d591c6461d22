"""Parse review files in JSON Lines format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starsift.sources.json_lines import parse_json_lines

# Maps each review column to its JSON key and data type.
REVIEW_FIELDS = {
    "asin": ("asin", "string"),
    "reviewer_id": ("reviewerID", "string"),
    "overall": ("overall", "double"),
    "verified": ("verified", "boolean"),
    "unix_review_time": ("unixReviewTime", "long"),
    "review_text": ("reviewText", "string"),
}

# Columns required by the recommender (item, user, rating, time) and by word statistics (text, outcome, control).
RATING_COLUMNS = ("asin", "reviewer_id", "overall", "unix_review_time")
WORD_COLUMNS = ("review_text", "overall", "verified")


def parse_reviews(
    lines: DataFrame,
    columns: Sequence[str] = tuple(REVIEW_FIELDS),
    strict: bool = False,
) -> DataFrame:
    """Add `well_formed` and the given review columns to a batch or streaming DataFrame with a `line` column."""
    schema = ", ".join(" ".join(REVIEW_FIELDS[name]) for name in columns)
    return parse_json_lines(lines, schema, strict).toDF(
        *lines.columns, "well_formed", *columns
    )


def rename_to_review_columns(df: DataFrame) -> DataFrame:
    """Rename the recommender's item, user_id and time columns to match the review schema."""
    return df.withColumnsRenamed(
        {"item": "asin", "user_id": "reviewer_id", "time": "unix_review_time"}
    )


def rename_history_columns(history: DataFrame) -> DataFrame:
    """Apply `rename_to_review_columns` to a rating history and also rename its item and user statistics."""
    renamed_df = rename_to_review_columns(history).withColumnsRenamed(
        {"item_n": "product_raters", "item_mean": "product_mean"}
    )
    return renamed_df.withColumnsRenamed(
        {"user_n": "reviewer_products", "user_mean": "reviewer_mean"}
    )
