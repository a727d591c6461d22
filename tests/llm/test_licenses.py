import math

import pytest

from starsift.llm import licenses
from starsift.llm.license_templates import TEMPLATES, Template
from starsift.llm.licenses import NARROW, WIDE, required_lsh_bands, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_words,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_query_plan


def test_each_template_matches_only_its_license_at_correct_offset(spark):
    texts = [
        generate_words(i, i) + [template.text.upper()] + generate_words(i, i % 3)
        for i, template in enumerate(TEMPLATES)
    ]
    result = scan_licenses(documents(spark, texts))
    assert_rows_equal(
        result.selectExpr("doc_id", "inline(matches)"),
        [(i, i, template.license, 1.0) for i, template in enumerate(TEMPLATES)],
    )
    assert "Python" not in get_query_plan(
        result
    ) and "NestedLoop" not in get_query_plan(result)


def test_fuzzy_matching_agrees_with_brute_force(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_INDEX_WORDS", 130)
    template_words = [
        generate_words(seed, n_words) for seed, n_words in enumerate((7, 14, 40, 120))
    ]
    texts = [
        generate_words(100 + seed, seed)
        + make_near_duplicate(words, seed, seed % (2 + len(words) // 6))
        + generate_words(200 + seed, 5)
        for words in template_words
        for seed in range(60)
    ]
    template_bigrams = [set(zip(words, words[1:])) for words in template_words]
    containment_scores = (
        (
            doc_id,
            str(template_id),
            len(bigrams & set(zip(text, text[1:]))) / len(bigrams),
        )
        for doc_id, text in enumerate(texts)
        for template_id, bigrams in enumerate(template_bigrams)
    )
    result = scan_licenses(
        documents(spark, texts),
        [Template(str(i), " ".join(words)) for i, words in enumerate(template_words)],
    )
    assert_rows_equal(
        result.selectExpr("doc_id", "inline(matches)").drop("first_word"),
        [row for row in containment_scores if row[2] >= 0.8],
    )


def test_identifies_versions_and_short_forms_and_ignores_unknown_licenses(spark):
    expected = {
        "Released under the GNU General Public License, version 1.": ["GPL-1.0"],
        "Released under the GNU General Public License, version 4.": [],
        "Released under the GNU Affero General Public License, version 1.": [],
        "Covered by the GNU General Public License, version 2.": ["GPL-2.0"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"],
        "# SPDX-License-Identifier: BSD-4-Clause": [],
        "MIT License\n\nCopyright (c) 2020": ["MIT"],
        "CC BY-SA 3.0": ["CC-BY-SA-3.0"],
        "CC BY-SA 2.1": [],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.": [],
    }
    result = scan_licenses(documents(spark, expected))
    assert_rows_equal(result.drop("matches"), list(enumerate(expected.values())))


def test_required_lsh_bands_meets_target_collision_probability():
    bands = required_lsh_bands(100, WIDE, 0.8, 0.999)
    assert (
        1 - (1 - (7 / 9) ** 3) ** bands >= 0.999 > 1 - (1 - (7 / 9) ** 3) ** (bands - 1)
    )
    assert (
        required_lsh_bands(2, WIDE, 0.8, 0.999) == math.inf
        and required_lsh_bands(2, NARROW, 0.8, 0.999) == 1
    )


def test_edge_case_rows_long_texts_and_non_contiguous_phrases(spark):
    filler = " ".join(generate_words(0, 20_000))
    rows = [(9, text) for text in EDGE_CASE_TEXTS] + [
        (1, f"All rights {filler} rights reserved"),
        (2, f"Released under the MIT License. {filler} All rights\nreserved."),
        *[(None, "CC BY-NC 4.0")] * 2,
    ]
    assert_rows_equal(
        scan_licenses(add_conflicting_columns(table(spark, rows))).drop("matches"),
        [(9, [])] * len(EDGE_CASE_TEXTS)
        + [(1, []), (2, ["LicenseRef-All-Rights-Reserved", "MIT"])]
        + [(None, ["CC-BY-NC-4.0"])] * 2,
    )


def test_empty_table_and_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [Template("x", "two words")])
    with pytest.raises(ValueError):
        scan_licenses(
            documents(spark, []), [Template("x", "three whole words", ("whole",))]
        )
