import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.llm import batches
from starsift.llm.arrays import KeyMap, splitmix64
from starsift.llm.bounded import is_bottom_k_candidate, collect_most_frequent
from starsift.llm.words import (
    WHITESPACE_DELIMITED,
    LETTERS_AND_DIGITS,
    split_words,
    text_shingles,
)
from tests.llm.corpora import documents

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé1 \t\n\x00\x1c.'\u00a0😀", max_size=40), max_size=5
)
PATTERNS = {
    WHITESPACE_DELIMITED: r"[^\x20\x09-\x0D]+",
    LETTERS_AND_DIGITS: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY, st.sampled_from(list(PATTERNS)))
def test_split_words_matches_regex_without_hash_collisions(texts, char_classes):
    expected = [
        re.findall(PATTERNS[char_classes].encode(), (text or "").encode().lower())
        for text in texts
    ]
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], char_classes)
    actual = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    assert actual == sum(expected, [])
    assert words.hashes().sizes.tolist() == [len(text_words) for text_words in expected]
    assert (
        len(set(zip(actual, words.hashes().values)))
        == len(set(actual))
        == len(set(words.hashes().values))
    )


def test_shingles_respect_word_order_and_text_boundaries():
    shingles = text_shingles(pa.array(["a b c d", "b c", "", "B  c d", "d c b"]), 3)
    assert shingles.sizes.tolist() == [2, 1, 0, 1, 1]
    assert shingles.values[1] == shingles.values[3] and len(set(shingles.values)) == 4


def test_key_map_returns_value_or_default():
    for size in (0, 1, 1000):
        key_map = KeyMap.of(splitmix64(np.arange(size)), 10 * np.arange(size))
        assert key_map.get(splitmix64(np.arange(2000)), -1).tolist() == [
            10 * n if n < size else -1 for n in range(2000)
        ]


def test_text_kernel_processes_all_rows_in_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 2000)
    docs = documents(spark, ["x" * (50 * n) for n in range(60)]).coalesce(1)
    output_col = batches.apply_text_kernel(
        "text",
        lambda texts: [texts, [len(texts)] * len(texts)],
        "echo string, rows int",
    )
    rows = docs.select("text", output_col.alias("seen")).collect()
    assert (
        all(row.text == row.seen.echo and row.seen.rows < 8 for row in rows)
        and len(rows) == 60
    )


def test_collect_most_frequent_does_not_split_ties(spark):
    counts = spark.createDataFrame(
        [("d", 1), ("c", 5), ("b", 5), ("a", 9)], "word string, n long"
    )
    top_words = [
        collect_most_frequent(counts, limit)["word"].to_pylist()
        for limit in (0, 2, 3, 9)
    ]
    assert top_words == [[], ["a"], ["a", "b", "c"], ["a", "b", "c", "d"]]


def test_bottom_k_filter_keeps_small_multiple_of_sample_size(spark):
    assert (
        100
        < spark.range(100_000)
        .where(is_bottom_k_candidate(F.xxhash64("id"), 100, 100_000))
        .count()
        < 600
    )
    assert (
        spark.range(50).where(is_bottom_k_candidate(F.xxhash64("id"), 100, 50)).count()
        == 50
    )
