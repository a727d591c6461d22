"""Tests that validate fitted models against brute-force implementations and held-out ratings."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starsift.models import top_items
from starsift.models.biases import fit_biases
from starsift.models.factors import (
    FactorModel,
    fit_factors,
    fit_interest,
    least_squares_factors,
)
from starsift.models.peers import predict_from_peers
from starsift.models.polarity import favorable_probability, fit_polarity
from starsift.models.ridge import predict_outcome
from starsift.models.segments import spending_segments
from starsift.models.top_items import recommend_unrated_items
from starsift.models.topics import fit_topics, topic_effects
from starsift.operators.evaluation import hit_rates, popular_items, split_by_time
from starsift.plans import associations_sql, models, ratings_sql
from starsift.plans.inputs import (
    HOLDOUT_START,
    load_archive_corpus,
    load_archive_log,
    load_archive_matrix,
    load_target_products,
)
from starsift.plans.inputs_sql import (
    PARSED_REVIEWS_CTES,
    PAYMENTS_CTE,
    corpus_ctes,
    matrix_ctes,
)
from starsift.workspace import create_small_df
from tests.support import (
    assert_rows_equal,
    run_sql,
    run_sql_to_pandas,
    build_word_matrix,
)


def rmse(pdf, prediction_col):
    return np.sqrt(((pdf[prediction_col] - pdf.actual) ** 2).mean())


def test_biases_match_serial_fit(spark, any_warehouse, as_if_large):
    matrix = run_sql_to_pandas(any_warehouse, ratings_sql.UTILITY_MATRIX)
    residual = matrix.rating - matrix.rating.mean()
    reviewer_bias = pd.Series(0.0, matrix.reviewer_id.unique())
    for _ in range(10):
        by_product = (residual - matrix.reviewer_id.map(reviewer_bias)).groupby(
            matrix.asin
        )
        product_bias = by_product.sum() / (by_product.size() + 10)
        by_reviewer = (residual - matrix.asin.map(product_bias)).groupby(
            matrix.reviewer_id
        )
        reviewer_bias = by_reviewer.sum() / (by_reviewer.size() + 10)
    expected = [
        (kind, key, n, biases[key])
        for kind, groups, biases in [
            ("product", by_product, product_bias),
            ("reviewer", by_reviewer, reviewer_bias),
        ]
        for key, n in groups.size().items()
    ]
    assert_rows_equal(models.rating_bias_model(spark, any_warehouse), expected)


def test_factor_model_outperforms_product_means_on_holdout(spark, warehouse, tmp_path):
    result = models.rating_factor_model(
        spark, warehouse, output=str(tmp_path)
    ).toPandas()
    assert len(result) >= 500 and result.predicted.between(1, 5).all()
    assert rmse(result, "predicted") < 0.93 * rmse(result, "product_mean")
    loaded_model = FactorModel.load(spark, str(tmp_path))
    assert (
        len(loaded_model.items.first().factors)
        == len(loaded_model.users.first().factors)
        == loaded_model.rank
    )


def test_factor_model_recovers_synthetic_preferences_from_edge_case_data(
    spark, awkward_warehouse
):
    result = models.rating_factor_model(spark, awkward_warehouse).toPandas()
    train = split_by_time(
        load_archive_log(spark, awkward_warehouse), HOLDOUT_START
    ).train.toPandas()
    assert result.predicted.between(train.rating.min(), train.rating.max()).all()
    assert list(result.product_mean) == pytest.approx(
        list(result.asin.map(train.groupby("item").rating.mean()))
    )
    assert rmse(result, "predicted") < 0.8 * rmse(result, "product_mean")


def test_distributed_least_squares_matches_local_solve_with_hot_key(spark):
    columns = [
        "if(id % 3 = 0, 0, id % 7) as key",
        "sin(id) as target",
        "array(cos(id), sin(id) + id % 2, 1d) as factors",
    ]
    df = spark.range(0, 30_000, 1, 16).selectExpr(*columns)
    factors_by_key = dict(least_squares_factors(df, "key", 3, 0.25).collect())
    for key, group in df.toPandas().groupby("key"):
        x = np.stack(group.factors)
        assert factors_by_key[key] == pytest.approx(
            np.linalg.solve(x.T @ x + 0.25 * len(x) * np.eye(3), x.T @ group.target)
        )


@pytest.mark.parametrize(("first_items", "fan_out"), [(0, 2), (30, 8)])
def test_factor_recommendations_match_brute_force(
    spark, any_warehouse, monkeypatch, first_items, fan_out
):
    monkeypatch.setattr(top_items, "FIRST_ITEMS", first_items)
    monkeypatch.setattr(top_items, "FAN_OUT", fan_out)
    matrix = load_archive_matrix(spark, any_warehouse)
    model = fit_factors(matrix, iterations=3)
    rated = set(matrix.select("item", "user_id").collect())
    items = model.items.collect()
    expected = []
    for user, user_bias, user_factors in model.users.collect():
        scores = {
            item: bias + np.dot(user_factors, factors)
            for item, bias, factors in items
            if (item, user) not in rated
        }
        for rank, item in enumerate(
            sorted(scores, key=scores.get, reverse=True)[:10], start=1
        ):
            expected.append((user, rank, item, model.mean + user_bias + scores[item]))
    assert_rows_equal(recommend_unrated_items(model, matrix), expected)


def test_candidates_per_user_grow_sublinearly_with_catalogue_size(spark, monkeypatch):
    candidates_per_user = []

    def search_spy(*args, original=top_items._promising_items):
        pairs_df = original(*args)
        candidates_per_user.append(pairs_df.count() / 50)
        return pairs_df

    def make_factors_df(key_col, n_rows, scale):
        factor_exprs = ", ".join(
            f"{scale} * xxhash64('{key_col}', id, {i}) / 9e18" for i in range(8)
        )
        return spark.range(n_rows).selectExpr(
            f"id as {key_col}", "0d as bias", f"array({factor_exprs}) as factors"
        )

    monkeypatch.setattr(top_items, "_promising_items", search_spy)
    for size in (2_000, 100_000):
        # Item factor norms follow a long-tailed distribution, as item popularity does.
        model = FactorModel(
            make_factors_df("item", size, "pow(id + 1, -0.5)"),
            make_factors_df("user_id", 50, 1),
            8,
            0.0,
            0.0,
            1.0,
        )
        assert (
            recommend_unrated_items(
                model, spark.range(50).selectExpr("id as item", "id as user_id")
            ).count()
            == 500
        )
    assert (
        candidates_per_user[1] < 2 * candidates_per_user[0]
        and candidates_per_user[1] < 100_000 / 100
    )


def test_interest_model_is_comparable_to_popularity_baseline_on_holdout(
    spark, warehouse
):
    train, test = split_by_time(
        load_archive_log(spark, str(Path(warehouse).with_name("sf0.1"))), HOLDOUT_START
    )
    history_df = train.join(test, "user_id", "left_semi")
    recommendations = {
        "factors": recommend_unrated_items(fit_interest(train), history_df),
        "popular": popular_items(train, history_df),
    }
    report = hit_rates(recommendations, test).toPandas().set_index("method")
    assert report.recall.factors > 10 * (10 / train.select("item").distinct().count())
    assert report.hit_rate.factors > 0.9 * report.hit_rate.popular


def test_factor_model_recommends_unrated_products_to_every_reviewer(
    spark, any_warehouse
):
    recommendations = models.factor_top_products(spark, any_warehouse).toPandas()
    reviewed = run_sql_to_pandas(
        any_warehouse, "select asin, reviewer_id from reviews"
    ).dropna()
    products = set(
        run_sql_to_pandas(
            any_warehouse, f"with {matrix_ctes()} from of_rated_products"
        ).asin
    )
    expected_counts = reviewed.groupby("reviewer_id").asin.agg(
        lambda asins: min(10, len(products - set(asins)))
    )
    assert (
        recommendations.groupby("reviewer_id").asin.nunique().to_dict()
        == expected_counts[expected_counts > 0].to_dict()
    )
    assert recommendations.merge(reviewed).empty


def test_peer_model_outperforms_bias_baseline_on_holdout(spark, warehouse):
    train, test = split_by_time(load_archive_log(spark, warehouse), HOLDOUT_START)
    targets = load_target_products(spark, warehouse)
    with_peers, biases_only = (
        predict_from_peers(train, targets, **options)
        .join(test, ["item", "user_id"])
        .toPandas()
        for options in ({}, {"shrinkage": 1e9})
    )
    assert (
        len(with_peers)
        >= 0.9 * test.join(targets.toDF("item"), "item", "left_semi").count()
    )
    assert (
        rmse(with_peers, "predicted")
        < 0.99 * rmse(biases_only, "predicted")
        < rmse(with_peers, "item_mean")
    )


def test_peer_buckets_approximate_exact_jaccard_weighting(spark, awkward_warehouse):
    matrix = load_archive_matrix(spark, awkward_warehouse)
    bias_model = fit_biases(matrix, iterations=2)
    residual_rows = (
        bias_model.predict(matrix)
        .selectExpr("item", "user_id", "rating - predicted as surprise")
        .collect()
    )
    prefs = defaultdict(set)
    for item, user, residual in residual_rows:
        prefs[user].add((item, residual > 0))

    estimates_df = predict_from_peers(matrix, ["p3"], hashes=96).withColumnRenamed(
        "predicted", "estimate"
    )
    errors = []
    for row in bias_model.predict(estimates_df).collect():
        user_prefs = prefs[row.user_id]
        votes = [
            (len(user_prefs & prefs[peer]) / len(user_prefs | prefs[peer]), r)
            for item, peer, r in residual_rows
            if item == "p3"
        ]
        weights, residuals = np.array(votes).T
        errors.append(
            row.estimate - row.predicted - weights @ residuals / (weights.sum() + 0.25)
        )
        assert row.evidence == pytest.approx(weights.sum(), rel=0.5)
    assert len(errors) > 30 and np.abs(errors).mean() < 0.1


def test_peer_model_predicts_only_unrated_targets(
    spark, awkward_warehouse, as_if_large
):
    result = models.user_based_predictions(spark, awkward_warehouse).toPandas()
    matrix = run_sql_to_pandas(awkward_warehouse, ratings_sql.UTILITY_MATRIX)
    pairs = list(zip(result.target, result.reviewer_id))
    assert set(result.target) == {"p0", "P0", "", "😀", "p3"}
    assert len(set(pairs)) == len(pairs) and set(pairs).isdisjoint(
        zip(matrix.asin, matrix.reviewer_id)
    )
    assert result.predicted.between(matrix.rating.min(), matrix.rating.max()).all()


def test_comparison_scores_all_predictors_on_the_same_pairs(spark, warehouse):
    report = (
        models.recommender_comparison(spark, warehouse).toPandas().set_index("method")
    )
    test = split_by_time(
        load_archive_log(spark, warehouse), HOLDOUT_START
    ).test.toPandas()
    test = test[test.item.isin(run_sql_to_pandas(warehouse, "from targets").asin)]
    assert (
        set(report.n_test) == {len(test)}
        and report.n_predicted.between(1, len(test)).all()
    )
    assert report.rmse.product_mean == pytest.approx(rmse(test, "item_mean"))
    assert report.rmse.factors < report.rmse.biases < report.rmse.product_mean


def test_text_ridge_matches_dense_fit_and_predicts_from_saved_model(
    spark, any_warehouse, tmp_path
):
    x, y, verified = build_word_matrix(any_warehouse)
    x = x.assign(**{"[verified]": verified})
    z = ((x - x.mean()) / x.std(ddof=0)).to_numpy()
    betas = np.linalg.solve(
        z.T @ z / len(z) + 0.1 * np.eye(z.shape[1]),
        z.T @ (y - y.mean()) / y.std() / len(z),
    )

    model_dir = str(tmp_path / "model")
    assert_rows_equal(
        models.rating_text_model(spark, any_warehouse, model_dir), zip(x.columns, betas)
    )
    docs = load_archive_corpus(spark, any_warehouse).withColumn(
        "doc", F.monotonically_increasing_id()
    )
    predicted = (
        predict_outcome(docs, ["doc"], "verified", spark.read.parquet(model_dir))
        .toPandas()
        .predicted
    )
    np.testing.assert_allclose(
        np.sort(predicted), np.sort(y.mean() + y.std() * z @ betas)
    )

    weights = y.std() * betas / x.std(ddof=0)
    intercept, weights, expected = y.mean() - weights @ x.mean(), weights.to_dict(), []
    new_reviews_sql = f"with {PARSED_REVIEWS_CTES}, {corpus_ctes('parsed_reviews')} select line_id, overall, verified, tokens from docs"
    for line_id, overall, verified, tokens in run_sql_to_pandas(
        any_warehouse, new_reviews_sql
    ).itertuples(index=False):
        text_score = sum(weights.get(token, 0) for token in tokens) / len(set(tokens))
        prediction = intercept + text_score + verified * weights["[verified]"]
        expected.append((line_id, overall, prediction, overall - prediction))
    assert_rows_equal(models.text_rating_gaps(spark, any_warehouse), expected)


def test_text_model_explains_variance_in_new_ratings(spark, warehouse):
    residuals = models.text_rating_gaps(spark, warehouse).toPandas()
    valid_reviews = run_sql_to_pandas(
        warehouse,
        f"with {PARSED_REVIEWS_CTES}, {corpus_ctes('parsed_reviews')} select line_id from docs",
    )
    assert sorted(residuals.line_id) == sorted(valid_reviews.line_id)
    assert (residuals.gap**2).mean() < 0.8 * residuals.overall.var()


def test_polarity_meets_lexicon_auc_and_is_calibrated(spark, warehouse):
    lexicon = run_sql_to_pandas(warehouse, associations_sql.LEXICON_REVIEW_SCORES)
    scores = models.review_polarity_classifier(spark, warehouse).toPandas()
    assert (
        sorted(scores.line_id) == sorted(lexicon.line_id)
        and scores.p_favorable.between(0, 1).all()
    )

    labels_sql = f"""with {PARSED_REVIEWS_CTES}
        select line_id, overall >= 4 as good from parsed_reviews where overall <= 2 or overall >= 4"""
    labeled = scores.merge(lexicon).merge(run_sql_to_pandas(warehouse, labels_sql))

    def compute_auc(score_col):
        n_positive = labeled.good.sum()
        return (
            labeled[score_col].rank()[labeled.good].mean() - (n_positive + 1) / 2
        ) / (len(labeled) - n_positive)

    assert compute_auc("p_favorable") >= compute_auc("score")
    assert ((labeled.p_favorable - labeled.good) ** 2).mean() < 0.8 * labeled.good.var()


def test_polarity_scores_edge_case_reviews_by_text_only(spark, awkward_warehouse):
    reviews = run_sql_to_pandas(
        awkward_warehouse,
        f"with {PARSED_REVIEWS_CTES} select line_id, review_text from parsed_reviews",
    )
    is_positive, is_negative = (
        reviews.review_text.str.contains(word, na=False) for word in ("Great", "BAD")
    )
    predictions = models.review_polarity_classifier(spark, awkward_warehouse).toPandas()
    scores = reviews.merge(predictions, how="left", validate="1:1").p_favorable
    assert scores[is_positive].quantile(0.05) > scores[is_negative].quantile(0.95)
    assert (
        scores[reviews.review_text.isna()].isna().all()
        and scores.groupby(reviews.review_text).nunique().max() == 1
    )


def test_polarity_handles_missing_class(spark):
    docs = create_small_df(
        spark,
        [(["good"], 5), (["fine"], 4), (["odd"], None)],
        "tokens array<string>, rating double",
    )
    assert all(
        0.5 < row.p_favorable < 1
        for row in favorable_probability(docs, fit_polarity(docs, "rating")).collect()
    )


def test_polarity_learns_from_terms_outside_frequent_vocabulary(spark):
    docs = create_small_df(
        spark,
        [(["it", "shines"], 5), (["it", "rusts"], 1)] * 30,
        "tokens array<string>, rating double",
    )
    predictions = favorable_probability(
        docs, fit_polarity(docs, "rating", n_terms=1)
    ).collect()
    assert all(
        row.p_favorable > 0.7 if row.rating == 5 else row.p_favorable < 0.3
        for row in predictions
    )


def test_topic_model_recovers_synthetic_topics_and_effects(spark):
    rng = np.random.default_rng(2)
    topic_ratings = {"ship": 2, "cook": 4}
    rows = [
        (
            [f"{topic}{word_id}" for word_id in rng.integers(12, size=15)],
            rating + rng.normal(),
            bool(rng.integers(2)),
        )
        for topic, rating in list(topic_ratings.items()) * 300
    ]
    docs = create_small_df(
        spark,
        [*rows, (["!", "the"], 3, True)],
        "tokens array<string>, y double, c boolean",
    )
    low, high = topic_effects(docs, "y", "c", n_topics=2).orderBy("beta").collect()
    assert (low.top_words.count("ship"), high.top_words.count("cook")) == (10, 10)
    assert low.beta < -0.6 and high.beta > 0.6 and high.p_bonferroni < 1e-9
    assert low.n == 601 and low.mean_share + high.mean_share == pytest.approx(1)
    mostly_hashed = (
        topic_effects(docs, "y", "c", n_topics=2, n_words=2).orderBy("beta").first()
    )
    assert (
        mostly_hashed.beta == pytest.approx(low.beta, abs=0.01)
        and mostly_hashed.n == 601
    )


def test_topic_model_trains_on_every_review(spark):
    unique_term_docs = spark.range(12_000).selectExpr("array(int(id)) as terms")
    assert fit_topics(unique_term_docs, 2, 12_000, passes=2).sum(
        axis=0
    ) == pytest.approx(np.full(12_000, 1 + 2 / 2))


def test_topic_shares_sum_to_one_on_edge_case_reviews(spark, awkward_warehouse):
    topics = models.review_topics(spark, awkward_warehouse).toPandas()
    assert sorted(topics.topic) == list(
        range(8)
    ) and topics.mean_share.sum() == pytest.approx(1)
    assert "great" in topics.top_words[topics.beta.idxmax()].split()


def test_segments_converge_with_inertia_no_worse_than_quantile_bins(
    spark, any_warehouse
):
    result = models.user_spending_segments(spark, any_warehouse)
    user_stats_sql = f"with {PAYMENTS_CTE} select user_id, count(*), avg(amount), stddev_pop(amount) from payments group by all"
    assert_rows_equal(result.drop("segment"), run_sql(any_warehouse, user_stats_sql))

    users = result.orderBy("mean", "user_id").toPandas()
    points = np.column_stack([np.log(users.n), users["mean"], users.stddev])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_sq_distances(labels):
        return np.array(
            [
                ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in range(5)
            ]
        )

    user_idx = np.arange(len(users))
    segments = users.segment.to_numpy()
    quintiles = user_idx * 5 // len(users)
    assert set(segments) == set(range(5))
    assert (compute_sq_distances(segments).argmin(axis=0) == segments).mean() >= 0.99
    assert (
        compute_sq_distances(segments)[segments, user_idx].sum()
        <= compute_sq_distances(quintiles)[quintiles, user_idx].sum()
    )


def test_segmentation_terminates_when_points_differ_only_by_rounding_error(spark):
    payments = spark.range(4000).selectExpr(
        "id as user", "if(id < 2000, 0.1d, 7d) * (1 + id % 3 * 2.3e-16) as amount"
    )
    groups = (
        spending_segments(payments, "user", "amount")
        .groupBy("segment")
        .agg(F.max("mean") - F.min("mean"))
    )
    assert all(spread < 1e-9 for _, spread in groups.collect())


@pytest.mark.parametrize("different", [1, 3, 5])
def test_segmentation_handles_few_distinct_points(spark, different):
    payments = spark.range(300).selectExpr(
        "id as user", f"0.1d * least(id + 1, {different}) as amount"
    )
    groups = (
        spending_segments(payments, "user", "amount")
        .select("mean", "segment")
        .distinct()
        .collect()
    )
    assert sorted(row.segment for row in groups) == list(range(different))
