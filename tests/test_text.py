import string

import pytest
from pyspark.sql import functions as F

from starsift.operators import custom
from starsift.operators.custom import flat_map, map_reduce, reduce_by_key
from starsift.operators.text import (
    letter_stats,
    relative_frequency,
    term_counts,
    tokenize,
    top_vocabulary,
    word_count,
)
from starsift.workspace import create_small_df
from tests.support import assert_rows_equal, get_query_plan

WORD_COUNTS = [("red", 3), ("fish,", 1), ("blue", 1), ("fish", 1)]


@pytest.fixture
def documents(spark):
    rows = [(1, "Red fish, blue fish"), (2, "  red\tRED "), (3, ""), (4, None)]
    return create_small_df(spark, rows, "id long, text string")


def test_word_count(documents):
    assert_rows_equal(word_count(documents), WORD_COUNTS)


def test_letter_stats_include_texts_with_zero_occurrences(documents):
    stats = letter_stats(documents)
    assert stats.count() == 26
    expected = [
        ("e", 4, 8, 3, 1.333, 0.943),
        ("r", 3, 5, 3, 1.0, 0.816),
        ("z", 0, 0, 3, 0.0, 0.0),
    ]
    assert_rows_equal(stats.where("letter in ('e', 'r', 'z')"), expected)
    assert "Arrow" not in get_query_plan(stats) and "Python" not in get_query_plan(
        stats
    )


def test_letter_stats_match_python_counts_for_unicode_text(spark):
    texts = [
        string.printable * 3,
        "İstanbul \u212aelvin ÉCOLE e\u0301 straße",
        "日本語 😀",
        "zq" * 50_000,
        "",
        None,
    ]
    counts_by_letter = {
        letter: [text.lower().count(letter) for text in texts[:-1]]
        for letter in string.ascii_lowercase
    }
    stats = letter_stats(
        create_small_df(
            spark, [(text, text) for text in texts], "letter string, text string"
        ),
        "letter",
    )
    expected = [
        (letter, sum(counts), sum(n**2 for n in counts), len(counts))
        for letter, counts in counts_by_letter.items()
    ]
    assert_rows_equal(stats.drop("mean", "stddev"), expected)


def test_vocabulary_breaks_ties_by_word(documents):
    docs = tokenize(documents, "text")
    assert_rows_equal(
        term_counts(docs), [("red", 3, 2), ("fish", 2, 1), (",", 1, 1), ("blue", 1, 1)]
    )
    assert_rows_equal(
        top_vocabulary(docs, 3),
        [(1, "red", 3, 3 / 7), (2, "fish", 2, 5 / 7), (3, ",", 1, 6 / 7)],
    )


def test_relative_frequency_divides_by_distinct_tokens(spark, documents):
    docs = tokenize(documents, "text")
    vocab = create_small_df(spark, [("red",), ("fish",)], "word string")
    expected_sparse = [(1, "red", 1, 0.25), (1, "fish", 2, 0.5), (2, "red", 2, 2.0)]
    assert_rows_equal(relative_frequency(docs, vocab), expected_sparse)
    assert_rows_equal(
        relative_frequency(docs, vocab, dense=True),
        [*expected_sparse, (2, "fish", 0, 0.0)],
    )
    assert "hashpartitioning" not in get_query_plan(relative_frequency(docs, vocab))


def test_term_counts_do_not_truncate_long_text(spark):
    df = create_small_df(
        spark, [(" ".join(f"w{i % 50_000}" for i in range(300_000)),)], "text string"
    )
    df = df.repartition(1)
    assert term_counts(tokenize(df, "text")).agg(
        F.count("*"), F.min("n"), F.max("n")
    ).first() == (50_000, 6, 6)


@pytest.mark.parametrize(
    "combiner", [None, lambda word, counts: sum(counts)], ids=["plain", "combined"]
)
def test_custom_word_count(documents, combiner):
    def mapper(_, text):
        return text and [(word, 1) for word in text.lower().split()]

    def reducer(word, counts):
        return word, sum(counts)

    schema = "word string, n long"
    assert_rows_equal(
        reduce_by_key(
            flat_map(documents, mapper, schema), "word", reducer, schema, combiner
        ),
        WORD_COUNTS,
    )
    assert_rows_equal(
        map_reduce(documents, mapper, schema, reducer, schema, combiner), WORD_COUNTS
    )


def test_flat_map_preserves_nulls_and_integer_precision(spark):
    rows = [(2**62 + 1, None), (None, 1.5)]
    df = create_small_df(spark, rows, "id long, v double")
    assert_rows_equal(flat_map(df, lambda *row: [row, row], df.schema), rows * 2)


@pytest.mark.parametrize(
    "combiner", [None, lambda key, values: sum(values)], ids=["plain", "combined"]
)
@pytest.mark.parametrize(
    "key", ["x", "array(string(x), null)", "struct(array(x) as xs, id % 2 as odd)"]
)
def test_reduce_by_key_matches_group_by_key_equality(spark, key, combiner):
    x_expr = "array(double('nan'), 0d, -0d, 1.5d, null)[id % 5] as x"
    df = (
        spark.range(400).selectExpr("id", x_expr).selectExpr(f"{key} as key", "id as v")
    )
    totals = reduce_by_key(
        df,
        "key",
        lambda key, values: (key, sum(values)),
        df.schema.toNullable(),
        combiner,
    )
    assert_rows_equal(totals.select("v"), df.groupBy("key").sum("v").drop("key"))
    assert totals.subtract(df.groupBy("key").sum("v")).isEmpty()


def test_key_is_dropped_only_when_reducer_returns_none(spark):
    df = create_small_df(
        spark,
        [("a", 1, 0), ("a", 2, 5), (None, 1, 0), (None, 1, 0)],
        "name string, part int, v int",
    )

    def keep_zero_sums(key, values):
        return None if sum(values) else (*key, 0)

    assert_rows_equal(
        reduce_by_key(df, ["name", "part"], keep_zero_sums, df.schema),
        [("a", 1, 0), (None, 1, 0)],
    )


def test_combiner_preaggregates_hot_key_before_shuffle(spark):
    def count_and_sum(key, values):
        values = list(values)
        return len(values), sum(values)

    skewed_df = spark.range(0, 100_000, 1, 4).selectExpr("'hot' as key", "1L as v")
    reduced_df = reduce_by_key(
        skewed_df,
        "key",
        count_and_sum,
        "seen long, total long",
        lambda key, values: sum(values),
    )
    assert_rows_equal(reduced_df, [(4, 100_000)])


def test_full_combiner_buffer_does_not_drop_values(spark, monkeypatch):
    monkeypatch.setattr(custom, "COMBINER_KEYS", 5)
    df = spark.range(5000).selectExpr("if(id % 3 = 0, id % 50, -1) as key", "id as v")
    totals = reduce_by_key(
        df,
        "key",
        lambda key, vs: (key, sum(vs)),
        "key long, v long",
        lambda key, vs: sum(vs),
    )
    assert_rows_equal(totals, df.groupBy("key").sum("v"))
