import random
from collections import Counter
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import grams, spelling
from starsift.llm.grams import Letters, build_gram_dictionary
from starsift.llm.spelling import explode_words, find_spelling_variants
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


def occurrences(spark, counts):
    return table(spark, [(word,) for word in Counter(counts).elements()], "word string")


def is_one_edit_apart(a, b):
    shorter, longer = sorted([a, b], key=len)
    prefix_len = len(commonprefix([a, b]))
    return (
        a != b
        and longer[prefix_len + 1 :] == shorter[prefix_len + (len(a) == len(b)) :]
    )


def brute_force_corrections(counts, dominance):
    neighbors = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if is_one_edit_apart(a, b):
            neighbors[a].append(b)
            neighbors[b].append(a)
    top_neighbor = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: best
        for word, best in top_neighbor.items()
        if counts[best] >= dominance * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbors[word]), counts.get(
            corrections.get(word)
        )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"max_frequency": 8},
        {"shortest": 1, "longest": 7, "max_frequency": 30},
        {"shortest": 3, "longest": 3},
    ],
)
def test_dense_vocabulary_matches_brute_force_across_gram_settings(
    spark, as_if_large, monkeypatch, settings
):
    monkeypatch.setattr(spelling, "MAX_LIST_WORDS", 5)
    monkeypatch.setattr(grams, "MAX_DICTIONARY_GRAMS", 150)
    rng = random.Random(len(settings))
    words = (
        "".join(rng.choices("abé😀\0", [9, 5, 2, 1, 1], k=rng.randint(1, 10)))
        for _ in range(1500)
    )
    counts = {word: rng.choice([1, 1, 1, 2, 2, 4, 9, 20]) for word in words}
    variants_df = find_spelling_variants(
        occurrences(spark, counts), min_length=1, min_count=1, dominance=2, **settings
    )
    assert_rows_equal(variants_df, list(brute_force_corrections(counts, 2)))


def test_corrections_require_dominance_break_ties_by_code_point_and_resolve_to_root(
    spark,
):
    counts = {
        "spelling": 2000,
        "spellinq": 200,
        "spelinq": 20,
        "spelunq": 2,
        "spelunk": 19,
    }
    counts |= {
        "zzzzzzé": 20,
        "zzzzzzb": 20,
        "zzzzzza": 2,
        "spelin": 50,
        "spellinx": 1,
        None: 5,
        "": 5,
    }
    assert_rows_equal(
        find_spelling_variants(add_conflicting_columns(occurrences(spark, counts))),
        [
            ("spelling", None, "spelling", 2000, 1, None),
            ("spellinq", "spelling", "spelling", 200, 2, 2000),
            ("spelinq", "spellinq", "spelling", 20, 2, 200),
            ("spelunq", "spelinq", "spelling", 2, 2, 20),
            ("spelunk", None, "spelunk", 19, 1, None),
            ("zzzzzzé", None, "zzzzzzé", 20, 2, None),
            ("zzzzzzb", None, "zzzzzzb", 20, 2, None),
            ("zzzzzza", "zzzzzzb", "zzzzzzb", 2, 2, 20),
        ],
    )


def test_only_frequent_grams_are_extended(spark):
    words = [f"{a}{b}tion" for a, b in product("bcdfghjklmpqrsvwxz", repeat=2)]
    dictionary = build_gram_dictionary(
        occurrences(spark, words), shortest=2, longest=4, max_frequency=20
    )
    spans = dictionary.decompose(Letters.of(pa.array(["bction"]), 3))
    padded = "___bction___"
    decomposition = [
        padded[start : spans.ends[start]] for start in np.flatnonzero(spans.is_maximal)
    ]
    assert decomposition == ["___b", "bc", "ct", "tion", "ion_", "on__", "n___"]


def test_long_common_prefix_yields_few_false_positive_candidates(spark, monkeypatch):
    comparisons = spark.sparkContext.accumulator(0)
    original_verify = spelling._verified

    def count_and_verify(letters, longer, *args):
        comparisons.add(len(longer))
        return original_verify(letters, longer, *args)

    monkeypatch.setattr(spelling, "_verified", count_and_verify)
    rng = random.Random(0)
    words = {"a" * 30 + "".join(rng.choices("bcdfghjklm", k=5)) for _ in range(20_000)}
    n_matches = (
        find_spelling_variants(occurrences(spark, words), min_count=1)
        .groupBy()
        .sum("n_near")
        .first()[0]
        / 2
    )
    assert len(words) < n_matches <= comparisons.value < 5 * n_matches


def test_very_long_words(spark):
    counts = {"a" * 100_000: 20, "a" * 100_001: 2, "a" * 50_000 + "b" + "a" * 49_999: 2}
    actual = find_spelling_variants(occurrences(spark, counts)).selectExpr(
        "length(word)", "length(root)", "n", "n_near"
    )
    assert_rows_equal(
        actual,
        [(100_000, 100_000, 20, 2), (100_001, 100_000, 2, 1), (100_000, 100_000, 2, 1)],
    )


def test_edge_case_texts_empty_input_and_invalid_dominance(spark):
    docs = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "ÉCOLE d'Été×2 ab"])
    ).selectExpr("*", "1 as word")
    words_df = explode_words(docs, min_length=3)
    expected = ["one", "one", "two", "words", "stanbul", "x" * 5000, "École", "Été×"]
    assert_rows_equal(words_df.select("word"), [(word,) for word in expected])
    assert_conflicting_columns_preserved(words_df)
    assert find_spelling_variants(explode_words(documents(spark, []))).collect() == []
    with pytest.raises(ValueError):
        find_spelling_variants(words_df, dominance=1)
