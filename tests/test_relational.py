import math

import numpy as np
import pytest

from starsift.operators import relational
from starsift.operators.moments import (
    finish_moments,
    mean_center,
    merge_moments,
    moments,
    partial_moments,
    zscore,
)
from starsift.operators.relational import (
    collect_by_key,
    deduplicate_rows,
    flatten_entries,
    latest_per_key,
    filter_min_support,
    require_fields,
    select_keys,
)
from starsift.operators.sets import memberships, overlaps, set_difference
from starsift.workspace import create_small_df
from tests.support import assert_rows_equal


@pytest.fixture
def values(spark):
    return create_small_df(
        spark,
        [("a", 1.0), ("a", 3.0), *[("b", 0.1)] * 3, (None, 2.0)],
        "key string, v double",
    )


def test_require_fields_treats_non_finite_numbers_as_missing(spark):
    rows = [
        (1, "", 0.0),
        (2, None, 1.0),
        (3, "c", None),
        (4, "d", math.nan),
        (5, "e", -math.inf),
        (None, "f", 2.0),
    ]
    df = create_small_df(spark, rows, "id int, name string, v double")
    assert_rows_equal(
        require_fields(df, ["name", "v"], keep=["id"]), [rows[0], rows[5]]
    )


def test_select_keys_accepts_list_or_dataframe(spark, values):
    keys = ["a", "a", "B", None]
    assert_rows_equal(select_keys(values, "key", keys), [("a", 1.0), ("a", 3.0)])
    assert (
        select_keys(
            values, "key", create_small_df(spark, zip(keys), "asin string")
        ).count()
        == 2
    )
    assert select_keys(values, "key", []).count() == 0
    with pytest.raises(TypeError):
        select_keys(values, "key", "ab")


def test_filter_min_support_keeps_all_rows_of_frequent_keys(values):
    assert_rows_equal(filter_min_support(values, "key", 3), [("b", 0.1)] * 3)


def test_latest_per_key_returns_one_intact_row_per_key(spark):
    rows = [
        ("a", 1, 5, "old"),
        ("a", 2, 1, "low"),
        ("a", 2, 3, None),
        ("a", None, 9, "undated"),
        ("b", 0, 0, "only"),
    ]
    df = create_small_df(spark, rows, "key string, time int, rating int, note string")
    assert_rows_equal(
        latest_per_key(df, ["key"], "time", ties=["rating"]), [rows[2], rows[4]]
    )


@pytest.mark.parametrize("large", [False, True])
def test_deduplicate_rows_removes_duplicates(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = [(1, "a"), (2, None), (None, "c")]
    assert_rows_equal(
        deduplicate_rows(
            create_small_df(spark, rows + rows[1:] * 2, "id int, v string"), "id"
        ),
        rows,
    )


@pytest.fixture
def long_list(spark):
    return spark.range(30).selectExpr("if(id < 25, 'hot', 'cold') as key", "-id as v")


def test_collect_by_key_merges_sorted_chunks_and_enforces_record_size_limit(
    long_list, monkeypatch
):
    monkeypatch.setattr(relational, "PIECE_ENTRIES", 4)
    records = collect_by_key(long_list, "key", ["v"]).selectExpr(
        "key", "n_entries", "first_position", "entries.v"
    )
    assert_rows_equal(
        records,
        [("cold", 5, 1, list(range(-29, -24))), ("hot", 25, 1, list(range(-24, 1)))],
    )
    monkeypatch.setattr(relational, "MAX_RECORD_BYTES", 100)
    with pytest.raises(ValueError, match="split_at"):
        collect_by_key(long_list, "key", ["v"])


def test_collect_by_key_splits_long_lists_when_split_at_is_set(long_list):
    records = collect_by_key(long_list, "key", ["v"], split_at=10)
    assert_rows_equal(
        records.selectExpr("key", "n_entries", "first_position", "size(entries)"),
        [
            ("cold", 5, 1, 5),
            ("hot", 25, 1, 10),
            ("hot", 25, 11, 10),
            ("hot", 25, 21, 5),
        ],
    )
    assert_rows_equal(
        flatten_entries(records, "key"),
        flatten_entries(collect_by_key(long_list, "key", ["v"]), "key"),
    )


def test_moments_use_population_stddev(values):
    assert_rows_equal(
        moments(values.where("key = 'a'"), "v"), [(2, 4.0, 10.0, 2.0, 1.0)]
    )
    assert moments(values, "v", ["key"]).where("key = 'b'").first().stddev == 0
    assert_rows_equal(moments(values.limit(0), "v"), [(0, None, None, None, None)])


def test_merge_moments_is_numerically_stable_for_large_mean(spark):
    amounts = 1e9 + np.random.default_rng(1).normal(size=100)
    old, new = (
        partial_moments(create_small_df(spark, zip(part), "v double"), "v")
        for part in np.split(amounts, [30])
    )
    assert finish_moments(merge_moments(old, new, [])).first().stddev == pytest.approx(
        amounts.std(), rel=1e-6
    )


def test_merging_empty_moments_is_noop(values):
    non_empty = partial_moments(values, "v")
    empty = partial_moments(values.limit(0), "v")
    assert_rows_equal(merge_moments(empty, non_empty, []), non_empty)


def test_zscores_are_null_for_constant_groups(values):
    expected = [
        ("a", 1.0, -1.0),
        ("a", 3.0, 1.0),
        *[("b", 0.1, None)] * 3,
        (None, 2.0, None),
    ]
    assert_rows_equal(zscore(values, ["v"], ["key"]), expected)


def test_mean_center(values):
    expected = [
        ("a", 1.0, 2.0, -1.0),
        ("a", 3.0, 2.0, 1.0),
        *[("b", 0.1, 0.1, 0.0)] * 3,
        (None, 2.0, 2.0, 0.0),
    ]
    assert_rows_equal(mean_center(values, "v", ["key"]), expected)


def test_set_difference(spark):
    r, s, t = (
        create_small_df(spark, zip(elements), "e int")
        for elements in ([0, 1, 2, 2, 3, 5, None], [3, 4], [5])
    )
    assert_rows_equal(set_difference(r, s, t), [(0,), (1,), (2,)])
    assert_rows_equal(set_difference(r, s, t, once_only=True), [(0,), (1,)])


def test_overlaps_include_empty_sets(spark):
    rows = [("R", ["x", "x", None]), ("S", []), (None, ["x"])]
    sets_df = create_small_df(spark, rows, "label string, elements array<string>")
    assert_rows_equal(
        overlaps(memberships(sets_df)), [("R", "S", 0, 1, 0), ("S", "R", 0, 0, 1)]
    )
