import hashlib
import math
import sys

import pytest
from pyspark.sql import functions as F

from starsift.functions.hashing import exact_fraction, hash_bucket, in_hash_sample
from starsift.functions.numeric import (
    zero_if_negligible,
    finite_or_null,
    truncate_decimals,
)
from starsift.functions.statistics import student_t_p_value
from starsift.functions.text import has_token, token_bigrams, strip, tokens, words
from starsift.workspace import create_small_df


def evaluate(spark, expression, values, data_type):
    return [
        row[0]
        for row in create_small_df(spark, zip(values), f"v {data_type}")
        .select(expression)
        .collect()
    ]


def test_tokens(spark):
    cases = {
        "Don't STOP, #go @me!": ["don't", "stop", ",", "#go", "@me", "!"],
        "café o'clock": ["caf", "o'clo", "ck"],
        "3.5 well-made": ["3", ".", "5", "well-made"],
        "don’t": ["don", "t"],
        "K": ["k"],
        ":) ()": [],
    }
    assert evaluate(spark, tokens("v"), cases, "string") == list(cases.values())
    assert evaluate(spark, has_token("v"), cases, "string") == [
        bool(expected) for expected in cases.values()
    ]


def test_words_and_strip_match_python(spark):
    spaces = [chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()]
    texts = [
        f"{space}Red,{space}{space}ΟΔΟΣ{space}İ{space}"
        for space in [*spaces, "\u200b", "\ufeff", "\x00"]
    ]
    assert evaluate(spark, words("v"), texts, "string") == [
        text.lower().split() for text in texts
    ]
    assert evaluate(spark, strip("v"), texts, "string") == [
        text.strip() for text in texts
    ]


def test_token_bigrams_overlap(spark):
    assert evaluate(
        spark, token_bigrams("v"), [[], ["a"], ["a", "b", "a"]], "array<string>"
    ) == [[], [], ["a b", "b a"]]


def test_truncate_decimals_tolerates_only_floating_point_error(spark):
    values = [2.9999999999999996, 2.9999, -3.0539, 1e15, None]
    assert evaluate(spark, truncate_decimals("v"), values, "double") == [
        3.0,
        2.999,
        -3.053,
        1e15,
        None,
    ]


def test_negligible_values_become_zero_and_non_finite_values_become_null(spark):
    values = [1e-10, -1e-8, math.nan, -math.inf, None]
    assert evaluate(
        spark, zero_if_negligible(finite_or_null("v")), values, "double"
    ) == [0, -1e-8, None, None, None]


@pytest.mark.parametrize(
    ("t", "dof", "p"),
    [
        (0, 5, 0.5),
        (1, 1, 0.25),
        (-2, 2, 0.0917517095),
        (2.228138852, 10, 0.025),
        (12, 397, 8.05315828e-29),
        (0.001, 10**11, math.erfc(0.001 / math.sqrt(2)) / 2),
        (60, 100_000, 0),
    ],
)
def test_student_t_p_value(spark, t, dof, p):
    assert evaluate(spark, student_t_p_value("v", F.lit(dof)), [t], "double") == [
        pytest.approx(p, rel=1e-8, abs=0)
    ]


def test_student_t_p_value_is_null_for_null_and_nan(spark):
    assert evaluate(
        spark, student_t_p_value("v", F.lit(5)), [None, math.nan], "double"
    ) == [None, None]


def test_hash_sample_uses_exact_fraction(spark):
    keys = [str(number) for number in range(2000)]
    hashes = [int(hashlib.md5(f"7:{key}".encode()).hexdigest()[:8], 16) for key in keys]
    assert evaluate(spark, hash_bucket("v", 1000, seed=7), keys, "string") == [
        value % 1000 for value in hashes
    ]
    sampled = evaluate(spark, in_hash_sample("v", 0.025, seed=7), keys, "string")
    assert sampled == [value % 1000 < 25 for value in hashes]
    assert evaluate(spark, in_hash_sample("v", 1.0), ["", None], "string") == [
        True,
        None,
    ]


@pytest.mark.parametrize("fraction", [0, -0.1, 1.01, math.nan])
def test_rejects_out_of_range_fractions(fraction):
    with pytest.raises(ValueError, match="fraction"):
        exact_fraction(fraction)
