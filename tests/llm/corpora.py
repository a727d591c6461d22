"""Synthetic documents for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.workspace import create_small_df

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ré",
    "tu",
    "sch",
    "an",
    "ñe",
    "or",
    "be",
    "vi",
    "du",
    "pa",
    "zo",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "Two\x0bwords",
    "a\x00b \u00a0 İstanbul ΟΔΟΣ 😀",
    "?!",
    "x" * 5000,
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "n",
    "node",
    "digest",
    "size",
    "key",
    "count",
    "label",
    "fields",
    "position",
    "_salt",
    "a.b",
]


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def make_near_duplicate(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of `words` with `num_edits` words replaced."""
    edit_indices = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"new{seed}x{index}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def documents(
    spark: SparkSession, texts: Iterable[str | list[str] | None]
) -> DataFrame:
    """Create a multi-partition DataFrame of `texts` with sequential ids starting at 0."""
    return table(
        spark,
        enumerate(" ".join(text) if isinstance(text, list) else text for text in texts),
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_small_df(spark, rows, schema).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    rows = df.collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
