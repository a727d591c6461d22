import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starsift.operators import catalogue, hubs
from starsift.operators.catalogue import (
    catalogue_neighbors,
    catalogue_similarity,
    item_families,
    strong_pairs,
)
from starsift.operators.components import connected_components
from starsift.operators.prediction import neighbor_ratings, predict_ratings, recommend
from starsift.operators.ratings import filter_funnel, support_core, utility_matrix
from starsift.operators.similarity import item_similarity, top_neighbors
from starsift.plans.inputs import load_archive_matrix
from starsift.workspace import materialize, create_small_df
from tests.support import assert_rows_equal

RATINGS = {
    "T": {"u1": 5, "u2": 3, "u3": 1},
    "A": {"u1": 5, "u2": 3, "u3": 2, "u4": 4, "u5": 1},
    "B": {"u1": 4, "u2": 4, "u3": 1, "u4": 2},
    "C": {"u1": 1, "u3": 5, "u5": 3, "u6": 3},
    "D": {"u6": 5},
}


@pytest.fixture
def log(spark):
    rows = [
        (item, user, rating, 2)
        for item, raters in RATINGS.items()
        for user, rating in raters.items()
    ]
    return create_small_df(
        spark,
        [*rows, ("T", "u1", 1, 1)],
        "item string, user_id string, rating double, time long",
    )


@pytest.fixture
def matrix(log):
    return utility_matrix(log, min_raters=3, min_items=2)


def test_items_are_filtered_before_users(log):
    stages = filter_funnel(log, min_raters=3, min_items=2).select("stage", "n_rows")
    assert_rows_equal(
        stages,
        [
            ("raw", 18),
            ("complete", 18),
            ("latest", 17),
            ("products", 16),
            ("reviewers", 15),
        ],
    )


def test_similarity_mean_centers_on_all_raters_and_sums_over_common_raters(matrix):
    sims = item_similarity(matrix, ["T"])
    assert_rows_equal(
        sims,
        [("T", "A", 0.948683, 3), ("T", "B", 0.852803, 3), ("T", "C", -1.0, 2)],
        tolerance=1e-6,
    )
    assert_rows_equal(
        top_neighbors(sims).select("rank", "neighbor"), [(1, "A"), (2, "B")]
    )


def test_prediction_requires_two_rated_neighbors(matrix):
    neighbors = top_neighbors(item_similarity(matrix, ["T"]))
    assert neighbor_ratings(matrix, neighbors).count() == 9
    assert_rows_equal(
        predict_ratings(matrix, neighbors).where("user_id >= 'u4'"),
        [("T", "u4", 3.053223, 2)],
        tolerance=1e-6,
    )


def test_recommend_preserves_observed_ratings_and_sorts_output(matrix):
    assert recommend(matrix, ["T", "T", "D", "unknown", None]).collect() == [
        ("T", "u1", 5, False),
        ("T", "u2", 3, False),
        ("T", "u3", 1, False),
        ("T", "u4", 3.053, True),
    ]


def test_supports_numeric_ids_and_date_typed_time_column(log):
    typed_df = log.selectExpr(
        "ascii(item)",
        "int(right(user_id, 1))",
        "int(rating)",
        "date_from_unix_date(time)",
    )
    typed_df = typed_df.toDF("part", "customer", "stars", "day")
    matrix = utility_matrix(
        typed_df, "part", "customer", "stars", "day", min_raters=3, min_items=2
    )
    assert recommend(matrix, [ord("T")]).collect()[-1] == (ord("T"), 4, 3.053, True)


@pytest.mark.parametrize(
    ("min_common", "withhold", "heavy"),
    [
        (2, 0, 0),
        (2, 1, 0),
        (2, 1, 12),
        (30, 29, 0),
        (30, 10, 11),
        (30, 29, 500),
        (5, 3, 14),
    ],
)
def test_excluding_heavy_users_from_pair_search_preserves_scores(
    spark, awkward_warehouse, min_common, withhold, heavy
):
    matrix = load_archive_matrix(spark, awkward_warehouse)
    expected = item_similarity(matrix, matrix.select("item"), min_common).where(
        "target < neighbor"
    )
    assert expected.count() > 20
    assert_rows_equal(
        catalogue_similarity(matrix, min_common, withhold, heavy), expected
    )


@pytest.fixture
def pairs_searched(monkeypatch):
    """Record the number of candidate pairs returned by each search over common raters."""
    counts = []

    def search_spy(centered_df, original=catalogue._search_pairs):
        counts.append(original(centered_df).count())
        return original(centered_df)

    monkeypatch.setattr(catalogue, "_search_pairs", search_spy)
    return counts


def test_user_who_rated_all_items_adds_no_candidate_pairs(spark, pairs_searched):
    ratings_expr = "inline(array((-1L, 5d), (id div 2, 1d))) as (user_id, rating)"
    matrix = spark.range(20_000).selectExpr("id as item", ratings_expr)
    scores = catalogue_similarity(matrix).groupBy(F.round("sim", 9), "n_common").count()
    assert scores.collect() == [(1, 2, 10_000)]
    assert pairs_searched == [10_000]


@pytest.mark.parametrize(
    ("tile", "k", "min_common"), [(1000, 50, 2), (40, 5, 2), (25, 3, 3), (6, 8, 2)]
)
def test_neighbors_are_exact_with_hubs_excluded_from_pair_search(
    spark, monkeypatch, pairs_searched, tile, k, min_common
):
    rng = random.Random(tile)
    items = ["", "é", "\uffee", "😀", *(f"p{i}" for i in range(116))]
    rating_counts = {f"bot{i}": 95 for i in range(4)} | {f"u{i}": 4 for i in range(90)}
    rows = [
        (item, user, rng.choice([3, 5]))
        for user, count in rating_counts.items()
        for item in rng.sample(items, count)
    ]
    matrix = create_small_df(spark, rows, "item string, user_id string, rating double")

    monkeypatch.setattr(hubs, "TILE_ITEMS", tile)
    expected = top_neighbors(item_similarity(matrix, items, min_common), k)
    assert_rows_equal(catalogue_neighbors(matrix, k, min_common, heavy=10), expected)
    assert len(pairs_searched) == 1 and pairs_searched[0] <= 90 * 6


def make_matrix_with_hubs(spark, n_items, n_hubs, items_per_hub):
    """Build a matrix where regular users rate disjoint item pairs and each hub rates about `items_per_hub` items."""
    regular_df = spark.range(n_items).selectExpr("id as item", "id div 2 as user_id")
    hub_df = spark.range(n_items * n_hubs).selectExpr(
        f"id div {n_hubs} as item", f"-1 - id % {n_hubs} as user_id"
    )
    pairs_df = regular_df.union(
        hub_df.where(f"pmod(xxhash64(item, user_id), {n_items}) < {items_per_hub}")
    )
    return pairs_df.withColumn(
        "rating", F.expr("double(1 + pmod(hash(item, user_id), 5))")
    )


@pytest.mark.parametrize(
    ("search", "items", "n_hubs", "hub_items", "rows_per_item"),
    [
        (catalogue_neighbors, 100_000, 3, 9_000, 3),
        (strong_pairs, 20_000, 6, 20_000, 1),
        (item_families, 20_000, 10, 20_000, 10),
    ],
)
def test_hub_pair_count_is_bounded_in_large_catalogue(
    spark, monkeypatch, pairs_searched, search, items, n_hubs, hub_items, rows_per_item
):
    def hub_pairs_spy(*args, original=hubs.hub_only_pairs):
        hub_pairs_df = materialize(original(*args))
        pairs_searched.append(hub_pairs_df.count())
        return hub_pairs_df

    monkeypatch.setattr(hubs, "hub_only_pairs", hub_pairs_spy)
    search(make_matrix_with_hubs(spark, items, n_hubs, hub_items)).count()
    assert (
        pairs_searched[0] <= items / 2 and sum(pairs_searched) <= rows_per_item * items
    )


@pytest.mark.parametrize(
    ("n_hubs", "hub_items", "min_common"),
    [(3, 40, 2), (10, 200, 10), (70, 14, 2), (70, 80, 8)],
)
def test_results_match_brute_force_for_any_hub_count(
    spark, monkeypatch, n_hubs, hub_items, min_common
):
    monkeypatch.setattr(hubs, "TILE_ITEMS", 60)
    matrix = materialize(make_matrix_with_hubs(spark, 200, n_hubs, hub_items))
    all_pairs_df = materialize(item_similarity(matrix, list(range(200)), min_common))
    strong_pairs_df = all_pairs_df.where("target < neighbor and round(sim, 9) >= 0.8")
    assert strong_pairs_df.count() > 10
    assert_rows_equal(
        catalogue_neighbors(matrix, 5, min_common, heavy=4),
        top_neighbors(all_pairs_df, 5),
    )
    assert_rows_equal(strong_pairs(matrix, min_common, 0.8, heavy=4), strong_pairs_df)
    families_df = item_families(matrix, min_common, 0.8, heavy=4).where(
        "family_size > 1"
    )
    assert_rows_equal(
        families_df, connected_components(strong_pairs_df.select("target", "neighbor"))
    )


@pytest.fixture
def hub_work(spark, monkeypatch):
    """Count the similarity scores computed by tiles (`cells`) and the shuffled item-to-block assignments (`visits`)."""
    metrics = SimpleNamespace(
        cells=spark.sparkContext.accumulator(0),
        visits=spark.sparkContext.accumulator(0),
    )
    original = hubs._strips
    cells = metrics.cells
    visits = metrics.visits

    def strips_spy(*args):
        for strip in original(*args):
            cells.add(strip.sim.size)
            visits.add(len(strip.sim))
            yield strip

    monkeypatch.setattr(hubs, "_strips", strips_spy)
    return metrics


def with_continuous_ratings(matrix, alike=0):
    """Assign pseudo-random continuous ratings, except that `alike` of every three items get identical ratings."""
    random_rating = F.expr("1 + pmod(xxhash64(user_id, item), 4000000) / 1e6")
    return matrix.withColumn(
        "rating",
        F.when(F.col("item") % 3 >= alike, random_rating).otherwise(
            F.expr("least(user_id, 0)")
        ),
    )


@pytest.mark.parametrize("alike", [0, 1])
def test_neighbor_search_scales_linearly_when_two_hubs_rate_all_items(
    spark, monkeypatch, hub_work, alike
):
    monkeypatch.setattr(hubs, "TILE_ITEMS", 200)
    # A run of identically rated items ends in a block shared with other items, so they also probe that block.
    max_visits_per_item = 1.5 + alike / 3
    cells_per_item = []
    for n_items in (2_000, 20_000):
        hub_work.cells.value = hub_work.visits.value = 0
        matrix = with_continuous_ratings(
            make_matrix_with_hubs(spark, n_items, 2, n_items), alike
        )
        assert catalogue_neighbors(matrix, k=10).count() == 10 * n_items
        assert (
            hub_work.visits.value <= max_visits_per_item * n_items
            and hub_work.cells.value <= max_visits_per_item * n_items * 200
        )
        cells_per_item.append(hub_work.cells.value / n_items)
    assert cells_per_item[1] <= 1.1 * cells_per_item[0]


def test_two_anticorrelated_hub_rated_families_have_linear_cost(
    spark, monkeypatch, hub_work
):
    monkeypatch.setattr(hubs, "TILE_ITEMS", 200)
    rating_expr = F.expr(
        "if(user_id >= 0, 3, 1 + 4 * (item % 2) + pmod(hash(item, user_id), 100) / 1000)"
    )
    families_df = item_families(
        make_matrix_with_hubs(spark, 10_000, 3, 10_000).withColumn(
            "rating", rating_expr
        ),
        min_common=3,
    )
    assert_rows_equal(families_df.drop("item").distinct(), [(0, 5000), (1, 5000)])
    assert hub_work.visits.value <= 2.5 * 10_000


@pytest.mark.parametrize(
    ("n_hubs", "hub_items", "min_common"),
    [(2, 400, 2), (4, 300, 2), (3, 250, 1), (16, 380, 12)],
)
def test_block_pruning_preserves_all_neighbors(
    spark, as_if_large, monkeypatch, n_hubs, hub_items, min_common
):
    monkeypatch.setattr(hubs, "TILE_ITEMS", 12)
    matrix = materialize(
        with_continuous_ratings(
            make_matrix_with_hubs(spark, 400, n_hubs, hub_items), alike=1
        )
    )
    expected = top_neighbors(item_similarity(matrix, list(range(400)), min_common), 4)
    assert_rows_equal(catalogue_neighbors(matrix, 4, min_common, heavy=4), expected)


def test_support_core_prunes_until_convergence(spark, as_if_large):
    core = [(item, user) for item in (-1, -2) for user in (-1, -2)]
    chain = [(item, user) for item in range(16) for user in (item - 1, item)]
    ratings = create_small_df(spark, core + chain, "item int, user_id int")
    assert_rows_equal(support_core(ratings, min_raters=2, min_items=2), core)


def test_connected_components_handles_long_chain_and_skewed_star(spark):
    chain_edges = spark.range(3000).selectExpr("id", "id + 1")
    star_edges = spark.range(5001, 8000).selectExpr("id", "9000L")
    components = (
        connected_components(chain_edges.union(star_edges))
        .groupBy("component", "size")
        .count()
    )
    assert_rows_equal(components, [(0, 3001, 3001), (5001, 3000, 3000)])
