import math
import re

import pytest

from starsift.llm import bloom
from starsift.llm.decontamination import drop_contaminated, find_contamination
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

ITEMS_SCHEMA = "item_id long, text string"


def extract_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, containment):
    words = extract_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = extract_words(item)
        for window in (
            item[offset : offset + 10]
            for offset in range(max(len(item) - 9, bool(item)))
        ):
            width = min(3, len(window))
            ngram_offsets = range(len(window) - width + 1)
            for start in range(len(words) - len(window) + 1):
                n_matches = sum(
                    words[start + i : start + i + width] == window[i : i + width]
                    for i in ngram_offsets
                )
                if n_matches >= math.ceil(containment * len(ngram_offsets)):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


def make_corpus_and_items():
    question = generate_words(1, 30)
    other = generate_words(2, 12)
    items = [
        (1, question),
        (2, other),
        (10, question[5:20]),
        (3, ["two", "words"]),
        (4, ["one"]),
        (None, generate_words(3, 4)),
    ]
    items = [(item_id, " ".join(words)) for item_id, words in items] * 2 + [
        (5, None),
        (6, "?!"),
    ]
    texts = [
        " ".join(generate_words(4, 50) + question + generate_words(5, 50) + other),
        ",\n".join(question).upper().replace("É", "é").replace("Ñ", "ñ"),
        " ".join(question[:9] + ["gap"] + question[10:19]),
        " ".join(question[-10:]),
        " ".join(
            generate_words(6, 2000)
            + make_near_duplicate(question, 0, 1)
            + generate_words(3, 4)
        ),
        " ".join(reversed(question)),
    ]
    return (texts + EDGE_CASE_TEXTS) * 2, items


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_contamination_matches_brute_force(spark, containment):
    texts, items = make_corpus_and_items()
    result = find_contamination(
        documents(spark, texts),
        table(spark, items, ITEMS_SCHEMA),
        containment=containment,
    )
    assert_rows_equal(
        result.drop("spans"),
        [
            (i, *brute_force_contamination(text, items, containment))
            for i, text in enumerate(texts)
        ],
    )


def test_benchmark_exceeding_bloom_and_broadcast_limits_matches_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_CELLS", 1)
    texts, items = make_corpus_and_items()
    result = find_contamination(
        documents(spark, texts), table(spark, items, ITEMS_SCHEMA)
    )
    assert_rows_equal(
        result.drop("spans"),
        [
            (i, *brute_force_contamination(text, items, 1.0))
            for i, text in enumerate(texts)
        ],
    )


def test_spans_cover_consecutive_hits_with_null_and_duplicate_ids(spark):
    docs = table(spark, [(None, "a b c x a b"), (7, "x b c"), (7, "clean")])
    result = find_contamination(
        docs, table(spark, [(1, "a b c")], ITEMS_SCHEMA), window=2
    ).collect()
    assert sorted([tuple(span) for span in row.spans] for row in result) == [
        [],
        [(0, 3), (4, 6)],
        [(1, 3)],
    ]


def test_drop_contaminated_keeps_clean_rows_with_saturated_bloom_filter(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_CELLS", 1)
    texts = [f"{'leak' if i % 2 else 'fine'} {i}" for i in range(200)]
    assert_rows_equal(
        drop_contaminated(
            documents(spark, texts), table(spark, [(1, "leak")], ITEMS_SCHEMA)
        ),
        [*enumerate(texts)][::2],
    )


def test_drop_contaminated_leaves_clean_rows_unchanged(spark):
    docs = add_conflicting_columns(
        table(spark, [(1, "a b"), (1, "clean"), (1, "clean"), (None, None)])
    )
    clean_docs = drop_contaminated(docs, table(spark, [(1, "A, b!")], ITEMS_SCHEMA))
    assert_rows_equal(
        clean_docs.select("doc_id", "text"), [(1, "clean"), (1, "clean"), (None, None)]
    )
    assert_conflicting_columns_preserved(clean_docs)


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert_rows_equal(
        find_contamination(documents(spark, ["a b"]), table(spark, [], ITEMS_SCHEMA)),
        [(0, 2, 0, [], [], False)],
    )
