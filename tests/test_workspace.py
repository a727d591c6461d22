from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starsift.session import get_conf_bytes
from starsift.workspace import (
    materialize,
    materialize_as_table,
    materialize_with_metrics,
    new_scratch_path,
    get_shared_folder,
    get_materialized_size,
    temporary_table,
)
from tests.support import get_query_plan


@pytest.mark.parametrize("keep", [materialize, materialize_as_table])
def test_materialization_records_row_count_and_byte_size(spark, keep):
    df = keep(
        spark.range(100).selectExpr("id", "'abc' as name", "array(1d, 2d) as cells")
    )
    assert get_materialized_size(df) == (100, 100 * (32 + 3 + 16))
    assert materialize(df) is df


def test_materialize_with_metrics_includes_upstream_observations(spark):
    observed_df = spark.range(100).observe("input", F.count("*").alias("n_read"))
    assert materialize_with_metrics(observed_df.where("id < 10"), last=F.max("id"))[
        1
    ] == {"last": 9, "n_read": 100}


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir", "checkpoints") in new_scratch_path(
        spark, "test"
    )
    assert new_scratch_path(spark, "test") != new_scratch_path(spark, "test")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(
    ("text", "size"),
    [("-1", -1), ("10485760b", 10 << 20), ("10MB", 10 << 20), ("2g", 2 << 30)],
)
def test_get_conf_bytes_parses_size_strings(text, size):
    assert get_conf_bytes(SimpleNamespace(conf={"name": text}), "name") == size


def test_temporary_table_supports_partition_pruning(spark):
    with temporary_table(
        spark.range(9).selectExpr("id % 3 as part", "id"), partition_by=["part"]
    ) as df:
        filtered_df = df.where("part = 1")
        assert sorted(row.id for row in filtered_df.collect()) == [1, 4, 7]
        assert "PartitionFilters: [isnotnull(part" in get_query_plan(filtered_df)
