import random
from functools import cache

import pytest

from starsift.llm import sharding
from starsift.llm.sharding import minimax_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    table,
    add_conflicting_columns,
)

SCHEMA = "family long, weight long, id long"


def min_shard_capacity(sizes, n_shards):
    """Minimize the largest shard size over all contiguous partitions using dynamic programming."""

    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:split]), min_capacity(split, remaining_shards - 1))
            for split in range(start, len(sizes) + 1)
        )

    return min_capacity(0, n_shards)


def place(spark, rows, n_shards):
    sharded = minimax_shards(
        table(spark, rows, SCHEMA), n_shards, "family", "weight", "id"
    ).toPandas()
    assert len(sharded) == len(rows) and sharded.shard.between(0, n_shards - 1).all()
    assert (sharded.groupby("family", dropna=False).shard.nunique() == 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded.groupby("shard").slot
    )
    return sharded.sort_values(["shard", "slot"])


@pytest.mark.parametrize("seed, runs_per_shard", [(0, 256), (1, 1), (2, 2)])
def test_minimizes_largest_shard_size(spark, monkeypatch, seed, runs_per_shard):
    monkeypatch.setattr(sharding, "RUNS_PER_SHARD", runs_per_shard)
    rng = random.Random(seed)
    sharded = place(
        spark,
        [(rng.randrange(200), int(rng.lognormvariate(3, 1.2)), n) for n in range(600)],
        5,
    )
    sizes = sharded.groupby("family").weight.sum().tolist()
    assert sharded.groupby("shard").weight.sum().max() == min_shard_capacity(sizes, 5)
    assert list(zip(sharded.family, sharded.id)) == sorted(
        zip(sharded.family, sharded.id)
    )


@pytest.mark.parametrize("hot", [0, 40, 99])
def test_hot_key_does_not_skew_other_shards(spark, hot):
    sharded = place(spark, [(hot, 10, 7)] * 50 + [(n, 10, n) for n in range(100)], 8)
    *others, largest = sorted(sharded.groupby("shard").weight.sum())
    assert largest == 510 and len(others) == 7 and others[-1] <= 1.3 * others[0]


def test_nulls_zero_sizes_and_fewer_groups_than_shards(spark):
    assert (
        place(
            spark, [(None, None, None), (None, 4, 1), (1, -3, 2), (2, 4, 2)], 16
        ).shard.nunique()
        == 3
    )
    place(spark, [(1, 0, 1), (2, 0, 2)], 2)
    assert place(spark, [], 4).empty


def test_preserves_extra_columns_and_avoids_python_udfs(spark, plans_run):
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)).selectExpr(
        "*", "'old' as shard"
    )
    sharded = minimax_shards(docs, 2, "text", "doc_id")
    assert_conflicting_columns_preserved(sharded)
    assert sharded.columns.count("shard") == 1 and {
        row.shard for row in sharded.collect()
    } == {0, 1}
    assert not any(
        operator in plan for plan in plans_run for operator in ("EvalPython", "MapIn")
    )


def test_write_shards_writes_every_document(spark, tmp_path):
    write_shards(documents(spark, EDGE_CASE_TEXTS * 2), str(tmp_path / "shards"), 3)
    stored = spark.read.parquet(str(tmp_path / "shards")).orderBy("doc_id").collect()
    assert [row.text for row in stored] == EDGE_CASE_TEXTS * 2 and {
        row.shard for row in stored
    } == {0, 1, 2}


def test_write_shards_preserves_extra_columns_and_writes_no_data_for_empty_table(
    spark, tmp_path
):
    write_shards(
        add_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)),
        str(tmp_path / "odd"),
        2,
    )
    assert_conflicting_columns_preserved(spark.read.parquet(str(tmp_path / "odd")))
    write_shards(documents(spark, []), str(tmp_path / "empty"), 2)
    assert not list((tmp_path / "empty").rglob("*.parquet"))
