import math

import numpy as np
import pytest

from starsift.llm import linking
from starsift.llm.arrays import Ragged, splitmix64, sizes_to_offsets
from starsift.llm.minhash import (
    find_colliding_pairs,
    match_threshold,
    minhash_duplicates,
    compute_signatures,
)
from tests.llm.corpora import (
    documents,
    make_near_duplicate,
    generate_words,
    table,
    add_conflicting_columns,
)
from tests.llm.test_jaccard import brute_force_components, make_near_duplicate_corpus
from tests.support import assert_rows_equal


def test_components_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    result = minhash_duplicates(documents(spark, texts), threshold=0.85, width=3)
    expected = brute_force_components(texts, 3, 85)
    assert_rows_equal(
        result,
        [
            (doc_id, n, min_id, doc_id == min_id, size)
            for doc_id, n, min_id, size in expected
        ],
    )


def test_components_are_independent_of_query_plan(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_NODES", 4)
    texts = make_near_duplicate_corpus()
    result = minhash_duplicates(documents(spark, texts), coordinates=100)
    assert_rows_equal(result.drop("kept"), brute_force_components(texts))


def test_coordinates_collide_independently_with_jaccard_probability():
    pairs = splitmix64(
        1
        + np.arange(2000)[:, None] * 1000
        + np.append(np.arange(185), np.arange(15, 200))
    )
    signatures = compute_signatures(
        Ragged(pairs.ravel(), sizes_to_offsets([185] * 4000)), 128
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.85, abs=0.3)
    assert collisions.std() == pytest.approx(math.sqrt(128 * 0.85 * 0.15), rel=0.06)
    assert collisions.min() >= match_threshold(128, 0.85, 1e-7)


def test_match_threshold_is_binomial_quantile():
    assert [match_threshold(4, 0.5, rate) for rate in (0.06, 0.07, 0.31, 0.32)] == [
        0,
        1,
        1,
        2,
    ]
    assert match_threshold(128, 1.0, 1e-7) == 128


def test_prefix_filter_and_skip_merge_match_brute_force():
    signatures = np.random.default_rng(0).choice(
        3, (150, 70), p=[0.8, 0.15, 0.05]
    ) + 3 * np.arange(70)
    prefixes = Ragged(signatures[:, 20:41].ravel(), sizes_to_offsets([21] * 150))
    expected = (signatures[:, None] == signatures[50:]).sum(axis=2) >= 50
    assert (
        0.1 < expected.mean() < 0.9
        and (
            find_colliding_pairs(signatures, prefixes, signatures[50:], 50) == expected
        ).all()
    )


def test_large_exact_and_near_duplicate_clusters_need_few_comparisons(
    spark, monkeypatch, tile_work
):
    monkeypatch.setattr(linking, "BLOCK_NODES", 100)
    shared_quote_texts = [
        generate_words(3, 60) + generate_words(seed, 60) for seed in range(10, 510)
    ]
    texts = (
        [make_near_duplicate(generate_words(1, 200), seed, 1) for seed in range(1500)]
        + [generate_words(2, 50)] * 1500
        + shared_quote_texts
    )
    components = minhash_duplicates(documents(spark, texts)).where(
        "kept and component_size > 1"
    )
    assert_rows_equal(
        components.select("doc_id", "component_size"), [(0, 1500), (1500, 1500)]
    )
    assert sum(tile_work.rows) < 2000 and tile_work.pairs.value < 2000


def test_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (5, "A b"),
        (7, "c"),
        (7, "c"),
        (None, "d"),
        (None, None),
        (6, ""),
        (8, ""),
    ]
    assert_rows_equal(
        minhash_duplicates(add_conflicting_columns(table(spark, rows))),
        [
            (None, 1, 5, False, 2),
            (5, 1, 5, True, 2),
            *[(7, 1, 7, True, 2)] * 2,
            (None, 1, None, True, 1),
        ]
        + [(None, 0, None, True, 1), (6, 0, 6, True, 1), (8, 0, 8, True, 1)],
    )


def test_empty_table_and_invalid_parameters(spark):
    assert minhash_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        minhash_duplicates(documents(spark, ["a"]), coordinates=4)
