"""Tests for PII detection and redaction. All addresses, numbers and secrets are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import tagger as network
from starsift.llm.pii import find_pii, fit_pii_tagger, redact_pii
from starsift.llm.pii_examples import (
    generate_labelled_example,
    generate_labelled_passages,
)
from starsift.llm.pii_patterns import KINDS, standard_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_pii_tagger(
        generate_labelled_passages(
            documents(
                spark,
                [generate_words(seed, 80) for seed in range(100)] + EDGE_CASE_TEXTS,
            ),
            100,
        )
    )


def plain_spans(text):
    """Find standard-format PII spans using reference regexes and explicit validation."""

    def extract_digits(value):
        return [int(char) for char in value if char in "0123456789"]

    def is_card(value):
        doubled = "".join(str(digit * 2) for digit in extract_digits(value)[-2::-2])
        return (
            16 <= len(extract_digits(value)) <= 19
            and (sum(extract_digits(doubled)) + sum(extract_digits(value)[::-2])) % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_detects_and_validates_standard_formats():
    text = "😀 a@b.c_d@e.f 1.2.3.4.5 1.2.3.256, 4111 1111-1111 1111, 4111111111111112 +1 (555) 010-0199. +1234567"
    assert [(kind, text[start:end]) for kind, start, end in standard_spans(text)] == [
        ("email", "a@b.c"),
        ("email", "_d@e.f"),
        ("ip", "1.2.3.4"),
        ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (555) 010-0199"),
    ]
    assert standard_spans("a" * 300_000 + " @ " + "7" * 300_000 + ".1.1.1") == []


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(["a", "_", "@b.c", "@", ".", "1", "1.2.", "007", "300", " "]),
        max_size=14,
    ).map("".join)
)
def test_linear_time_email_and_ip_scans_match_reference_regexes(text):
    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ips = (
        ip
        for ip in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
        if max(map(int, ip[0].split("."))) <= 255
    )
    actual = [span[1:] for span in standard_spans(text) if span.kind in ("email", "ip")]
    assert actual == [match.span() for match in (*emails, *ips)]


def test_all_standard_formats_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        "4111",
        "1111",
        "0005",
        "26",
        "7",
        "7",
        " ",
        "-",
        ".",
        ".1.",
        "+",
        "+4",
        "(",
        ")",
        "a",
        "@b.c",
        "٣",
    ]
    weights = [9, 9, 9, *[2] * (len(fragments) - 3)]
    texts = ["".join(rng.choices(fragments, weights, k=30)) for _ in range(4000)] + [
        "1.2.3.4 1.2.3.256"
    ]
    expected = list(map(plain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(KINDS[:4])
    assert list(map(standard_spans, texts)) == expected


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    symbols = rng.integers(128, size=(9, 4))
    tags = rng.integers(3, size=(9, 4))
    initial = network.Tagger(
        *(param.astype(float) for param in network.train(symbols.T, tags.T, 3, steps=0))
    )
    for name, grad in (
        network.loss_and_gradient(initial, symbols, tags)[1]._asdict().items()
    ):
        step = 1e-7 * rng.normal(size=grad.shape)
        if name == "embedding":
            step[-1] = 0
        perturbed = (
            initial._replace(**{name: getattr(initial, name) + sign * step})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            network.loss_and_gradient(model, symbols, tags)[0] for model in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * step).sum(), rel=1e-4
        ), name


def test_viterbi_is_optimal_and_unaffected_by_candidate_pruning():
    for seed in range(60):
        rng = np.random.default_rng(seed)
        transition, scores = rng.normal(size=(3, 3)), 2 * rng.normal(size=(80, 3)) + [
            4,
            0,
            0,
        ]

        def score_path(path):
            return (
                scores[range(5), path].sum() + transition[(0, *path), (*path, 0)].sum()
            )

        assert tuple(network.viterbi(transition, scores[:5])) == max(
            product(range(3), repeat=5), key=score_path
        )
        pruned_path = np.zeros(80, int)
        for start, end in network._find_candidate_ranges(
            transition, network._max_span_gains(transition, scores)
        ):
            pruned_path[start:end] = network.viterbi(transition, scores[start:end])
        assert pruned_path.tolist() == network.viterbi(transition, scores).tolist()


def test_tagger_detects_held_out_spans_without_regexes(tagger):
    examples = [
        generate_labelled_example(generate_words(seed, 60), random.Random(seed))
        for seed in range(1000, 1300)
    ]
    tagged = network.tag_spans(tagger, [text for text, _ in examples])
    expected = {(i, *span) for i, (_, spans) in enumerate(examples) for span in spans}
    predicted = {
        (i, KINDS[tag - 1], start, end)
        for i, spans in enumerate(tagged)
        for tag, start, end in spans
    }
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_detects_spans_across_window_boundaries(tagger):
    filler = " ".join(generate_words(7, 100))
    offsets = range(network.CORE - 20, network.CORE + 5)
    tagged = network.tag_spans(
        tagger,
        [f"{filler[: offset - 2]}a (415) 555-0134 {filler}" for offset in offsets],
    )
    assert tagged == [
        [(1 + KINDS.index("phone"), offset, offset + 14)] for offset in offsets
    ]


def test_fully_redacts_secrets_but_not_commit_hashes_or_placeholders(spark, tagger):
    rng = random.Random(0)
    filler = " ".join(generate_words(9, 12))
    values = [
        rng.randbytes(size).hex() for size in (16, 20, 32, 500) for _ in range(10)
    ]
    templates = ['token = "{}"', "api_key={}", "Authorization: Bearer {}"]
    secrets = [
        (f"{filler} {template} {filler}", value, "[SECRET]")
        for template in templates
        for value in values
    ]
    non_secrets = [(f"{filler} commit {{}} {filler}", value, value) for value in values]
    non_secrets.append(('token = "{}"', *["replace_me_with_your_own"] * 2))
    masked = redact_pii(
        documents(
            spark, [text.format(value) for text, value, _ in secrets + non_secrets]
        ),
        tagger,
    )
    assert_rows_equal(
        masked,
        [
            (i, text.format(expected))
            for i, (text, _, expected) in enumerate(secrets + non_secrets)
        ],
    )


def test_redaction_preserves_edge_case_rows_and_merges_overlapping_spans(spark, tagger):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    docs = add_conflicting_columns(table(spark, [*rows, (1, "root@10.0.0.1")]))
    assert_rows_equal(
        redact_pii(docs, tagger).select("doc_id", "text"), [*rows, (1, "[EMAIL]")]
    )
    assert_rows_equal(
        find_pii(docs, tagger).selectExpr("inline(pii.spans)"),
        [("email", 0, 13), ("ip", 5, 13)],
    )
    assert_conflicting_columns_preserved(find_pii(docs, tagger))


def test_detects_only_standard_formats_without_training_examples(spark):
    untrained_tagger = fit_pii_tagger(generate_labelled_passages(documents(spark, [])))
    assert (
        redact_pii(documents(spark, ["a@b.c 415-555-0134"]), untrained_tagger)
        .first()
        .text
        == "[EMAIL] 415-555-0134"
    )
    assert find_pii(documents(spark, []), untrained_tagger).collect() == []
