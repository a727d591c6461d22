import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starsift.llm import jaccard, linking
from starsift.llm.arrays import KeyMap
from starsift.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_links
from starsift.llm.shingle_sets import resolve_digest_collisions
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    make_near_duplicate,
    generate_words,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


def shingle_set(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_components(texts, width=5, threshold_pct=80):
    sets = [shingle_set(text, width) for text in texts]
    components = [{doc_id} for doc_id in range(len(texts))]
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return [
        (doc_id, len(sets[doc_id]), min(component), len(component))
        for doc_id, component in enumerate(components)
    ]


def make_near_duplicate_corpus():
    """Build exact duplicates, near duplicates around the threshold, a transitive chain, a shared quote and edge cases."""
    base = generate_words(1, 120)
    chain_words = generate_words(2, 400)
    quote = generate_words(3, 60)
    texts = [base] * 5 + [
        make_near_duplicate(base, seed, 1 + seed % 4) for seed in range(40)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts += [quote + generate_words(seed, seed % 23) for seed in range(100, 140)]
    texts += [generate_words(4, 14)[:length] for length in (11, 12, 14)] + [
        generate_words(5, 30_000),
        make_near_duplicate(generate_words(5, 30_000), 0, 300),
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    return texts


def test_components_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    assert_rows_equal(
        jaccard_components(documents(spark, texts)), brute_force_components(texts)
    )


def test_components_are_independent_of_query_plan(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard, "SLICE_SHINGLES", 2000)
    monkeypatch.setattr(jaccard, "MAX_COMMON_SHINGLES", 20)
    monkeypatch.setattr(jaccard, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(linking, "BLOCK_NODES", 4)
    texts = make_near_duplicate_corpus()
    assert_rows_equal(
        jaccard_components(documents(spark, texts), fragments=3),
        brute_force_components(texts),
    )


def test_waves_partition_shared_shingles_evenly(spark):
    texts = make_near_duplicate_corpus()
    doc_freqs = Counter(
        shingle for shingles in set(map(shingle_set, texts)) for shingle in shingles
    )
    docs = documents(spark, texts).select("text")
    no_common = KeyMap.of(*np.zeros((2, 0), np.int64))
    waves = [
        jaccard._find_shared_shingles(docs, 5, 8, no_common, [], wave).toArrow()
        for wave in range(jaccard.WAVES)
    ]
    counts = Counter(
        shingle for wave in waves for shingle in wave["shingle"].to_pylist()
    )
    assert sorted(counts.values()) == sorted(n for n in doc_freqs.values() if n > 1)
    assert max(map(len, waves)) < 1.1 * counts.total() / jaccard.WAVES


def test_links_cover_all_similar_pairs_of_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_NODES", 10)
    texts = make_near_duplicate_corpus()
    sets = [shingle_set(text, 3) for text in texts]
    canonical_ids = sorted({sets.index(shingles) for shingles in sets if shingles})
    scored = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(canonical_ids, 2)
    ]

    members, links = jaccard_links(documents(spark, texts), threshold=0.75, width=3)
    assert_rows_equal(
        links,
        [
            (a, b, overlap, overlap / union)
            for a, b, overlap, union in scored
            if 4 * overlap >= 3 * union
        ],
    )
    assert_rows_equal(
        members,
        [
            (i, len(shingles), sets.index(shingles) if shingles else i)
            for i, shingles in enumerate(sets)
        ],
    )


def test_large_near_duplicate_cluster_needs_few_comparisons(
    spark, monkeypatch, tile_work
):
    monkeypatch.setattr(linking, "BLOCK_NODES", 100)
    texts = [
        make_near_duplicate(generate_words(1, 200), seed, 1) for seed in range(1500)
    ]
    assert_rows_equal(
        jaccard_components(documents(spark, texts)).select("component_id").distinct(),
        [(0,)],
    )
    assert max(sum(tile_work.rows), tile_work.pairs.value) < 2 * len(texts)


def test_outliers_do_not_replicate_large_cluster_across_all_blocks(
    spark, monkeypatch, tile_work
):
    monkeypatch.setattr(linking, "BLOCK_NODES", 50)
    texts = [
        " ".join(
            make_near_duplicate(generate_words(1, 200), seed, 1 if seed % 30 else 5)
        )
        for seed in range(900)
    ]
    expected = brute_force_components(texts)
    assert 10 < len({row[2] for row in expected}) <= 31
    assert_rows_equal(jaccard_components(documents(spark, texts)), expected)
    assert sum(tile_work.rows) < 3 * len(texts)


def test_shared_boilerplate_produces_no_candidate_pairs(spark, tile_work):
    pages = [
        generate_words(1, 174) + [f"own{page}x{position}" for position in range(30)]
        for page in range(500)
    ]
    assert jaccard_links(
        documents(spark, pages)
    ).links.isEmpty() and tile_work.rows == [0]


def test_near_misses_are_compared_without_materializing_pairs(spark, tile_work):
    pages = [
        " ".join(
            make_near_duplicate(generate_words(1, 400), page, 7 if page % 40 else 3)
        )
        for page in range(400)
    ]
    expected = brute_force_components(pages)
    assert len({row[2] for row in expected}) == 178
    assert_rows_equal(jaccard_components(documents(spark, pages)), expected)
    assert sum(tile_work.rows) <= 8 * len(pages)


def test_sets_with_colliding_digests_are_not_merged(spark):
    rows = [(1, 0, 7, 70, 3), (2, 0, 7, 71, 3), (3, 0, 7, 70, 3), (4, 0, 8, 80, 3)]
    members, collisions = resolve_digest_collisions(
        table(spark, rows, "doc_id long, text_hash long, node long, spare long, n long")
    )
    assert collisions == [7]
    assert_rows_equal(
        members.select("doc_id", "node"), [(1, 70), (2, 71), (3, 70), (4, 8)]
    )


def test_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (5, "A b"),
        (5, "c"),
        (5, "c"),
        (None, "d"),
        (None, None),
        (6, ""),
        (6, ""),
    ]
    assert_rows_equal(
        jaccard_components(table(spark, rows)),
        [
            (None, 1, 5, 2),
            *[(5, 1, 5, 2)] * 3,
            (None, 1, None, 1),
            (None, 0, None, 1),
            *[(6, 0, 6, 1)] * 2,
        ],
    )
    deduped = drop_near_duplicates(add_conflicting_columns(table(spark, rows)))
    assert_rows_equal(
        deduped.select("doc_id", "text"),
        [(5, "A b"), (5, "c"), (None, "d"), (None, None), (6, ""), (6, "")],
    )
    assert_conflicting_columns_preserved(deduped)


def test_empty_table_and_invalid_parameters(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        jaccard_components(documents(spark, ["a"]), threshold=0)
