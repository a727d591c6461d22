import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.operators.associations import (
    corpus,
    top_associations,
    within_group_associations,
    word_tests,
)
from starsift.operators.regression import (
    false_discovery_rates,
    grouped_ols,
    grouped_ols_controlled,
)
from starsift.operators.text import relative_frequency, top_vocabulary
from starsift.operators.word_sums import filter_top_word_sums, word_sums
from starsift.plans import associations
from starsift.plans.inputs import load_archive_corpus
from starsift.workspace import create_small_df
from tests.support import assert_rows_equal, build_word_matrix

REVIEWS = [
    (5, "good good good", True),
    (4, "Good value", True),
    (5, "very good !", False),
    (3, "good but bad", True),
    (1, "bad , bad", False),
    (2, "bad value", False),
    (2, "very bad !", True),
    (4, "fine", True),
]
INVALID_REVIEWS = [
    (None, "good", True),
    (1, None, True),
    (1, "good", None),
    (1, ":)", True),
]


def fit_word_regressions(spark, reviews):
    reviews_df = create_small_df(spark, reviews, "y double, text string, c boolean")
    return word_tests(word_sums(corpus(reviews_df, "text", "y", "c"), "y", "c"))


def test_word_tests_match_known_statistics(spark):
    results_df = fit_word_regressions(spark, REVIEWS + INVALID_REVIEWS).where(
        "word in ('good', 'bad')"
    )
    assert_rows_equal(
        results_df.select(
            "word",
            "model",
            "dof",
            "beta",
            "t",
            "t_textbook",
            F.round("p", 6),
            F.round("p_bonferroni", 3),
        ),
        [
            ("good", "plain", 6, 0.575727, 1.724763, 1.724763, 0.067665, 67.665),
            ("good", "controlled", 5, 0.525929, 1.460300, 1.377373, 0.102019, 102.019),
            ("bad", "plain", 6, -0.911033, -5.412040, -5.412040, 0.000823, 0.823),
            ("bad", "controlled", 5, -1.031498, -6.311252, -5.337745, 0.000735, 0.735),
        ],
        tolerance=2e-6,
    )


def test_constant_control_yields_nulls_only_for_controlled_model(spark):
    results_df = fit_word_regressions(
        spark, [(y, text, True) for y, text, _ in REVIEWS]
    )
    assert results_df.where("model = 'controlled'").select(
        "beta", "t", "p"
    ).distinct().collect() == [(None, None, None)]
    assert_rows_equal(
        results_df.where("model = 'plain'"),
        fit_word_regressions(spark, REVIEWS).where("model = 'plain'"),
    )
    assert top_associations(results_df, k=1).select("direction", "word").orderBy(
        "word"
    ).collect() == [
        ("negative", "bad"),
        ("positive", "good"),
    ]


def test_constant_perfectly_correlated_and_collinear_words(spark):
    reviews = [(5, "it is good", True), (1, "it is bad", False)] * 7
    results_df = fit_word_regressions(spark, reviews).select(
        "word", "model", "beta", "t"
    )
    assert_rows_equal(
        results_df.where("word in ('it', 'good')"),
        [
            ("it", "plain", None, None),
            ("it", "controlled", None, None),
            ("good", "plain", 1.0, None),
            ("good", "controlled", None, None),
        ],
    )


def test_regressions_on_sparse_sums_match_dense_features(spark, awkward_warehouse):
    docs = load_archive_corpus(spark, awkward_warehouse)
    dense_features = relative_frequency(docs, top_vocabulary(docs, 30), dense=True)
    sparse_fits = word_tests(
        filter_top_word_sums(word_sums(docs, "overall", "verified"), 30)
    )
    plain_fits = grouped_ols(dense_features, "word", "rel_freq", "overall").drop("n")
    controlled_fits = grouped_ols_controlled(
        dense_features, "word", "rel_freq", "overall", "verified"
    ).drop("n")
    assert_rows_equal(
        sparse_fits.where("model = 'plain'").select(plain_fits.columns), plain_fits
    )
    assert_rows_equal(
        sparse_fits.where("model = 'controlled'").select(controlled_fits.columns),
        controlled_fits,
    )


def test_controlled_fit_matches_numpy_least_squares(spark):
    points = np.random.default_rng(3).normal(size=(50, 3)) @ [
        [1, 0.5, 0.3],
        [0, 1, 0.7],
        [0, 0, 1],
    ] + [1e9, 0, 0]
    standardized = (points - points.mean(axis=0)) / points.std(axis=0)
    betas, (squared_error,), *_ = np.linalg.lstsq(
        standardized[:, :2], standardized[:, 2]
    )
    std_error = np.sqrt(
        squared_error
        / 47
        * np.linalg.inv(standardized[:, :2].T @ standardized[:, :2])[0, 0]
    )
    df = create_small_df(
        spark,
        [(0, *point) for point in points],
        "key int, x double, c double, y double",
    )
    fit = grouped_ols_controlled(df, "key", "x", "y", "c").first()
    assert (fit.beta, fit.t_textbook) == pytest.approx(
        (betas[0], betas[0] / std_error), rel=1e-5
    )


def test_false_discovery_rates_match_serial_benjamini_hochberg(spark):
    p = np.sort(np.random.default_rng(5).beta(0.5, 1, 1000).round(2))
    q = np.minimum.accumulate((p * len(p) / np.arange(1, len(p) + 1))[::-1])[::-1]
    p_values_df = create_small_df(spark, enumerate(p), "key int, p double")
    assert_rows_equal(
        false_discovery_rates(p_values_df, "key"), zip(range(len(p)), p, q)
    )


def test_within_product_betas_are_invariant_to_product_rating_offset(
    spark, awkward_warehouse
):
    docs = load_archive_corpus(spark, awkward_warehouse, ["asin"])
    shifted_docs = docs.withColumn(
        "overall", F.expr("overall + if(asin = 'p0', 100, 0)")
    )
    before = within_group_associations(docs, "overall", "asin").drop("beta_pooled")
    after = within_group_associations(shifted_docs, "overall", "asin").drop(
        "beta_pooled"
    )
    assert_rows_equal(after, before)


def test_bootstrap_standard_errors_approximate_analytic_values(spark, any_warehouse):
    x, y, _ = build_word_matrix(any_warehouse)
    z_x = (x - x.mean()) / x.std(ddof=0)
    z_y = (y - y.mean()) / y.std()
    betas = z_x.mul(z_y, axis=0).mean()
    result = associations.word_association_bootstrap(spark, any_warehouse).collect()

    expected_betas = [*betas[betas > 0].nlargest(20), *betas[betas < 0].nsmallest(20)]
    assert sorted(row.beta for row in result) == pytest.approx(sorted(expected_betas))
    for word, beta, doc_freq, std_error in result:
        assert (
            beta == pytest.approx(betas[word])
            and doc_freq == np.count_nonzero(x[word])
            and std_error >= 0
        )
        if doc_freq >= 100:
            analytic_std_error = np.linalg.norm(
                z_x[word] * z_y - beta * (z_x[word] ** 2 + z_y**2) / 2
            ) / len(y)
            assert std_error == pytest.approx(analytic_std_error, rel=0.25)
