"""Tests for the partition sizes of the polarity classifier's training data."""

from pyspark.sql import functions as F

from starsift.models import polarity


def test_large_input_partition_is_split_even_with_duplicate_texts(spark, monkeypatch):
    monkeypatch.setattr(polarity, "TASK_TOKENS", 1000)
    monkeypatch.setattr(polarity.Pipeline, "fit", lambda _, train_df: train_df)
    docs = spark.range(0, 4000, 1, 1).selectExpr(
        "split('it does what it should', ' ') as tokens", "5d as rating"
    )
    partition_sizes = (
        polarity.fit_polarity(docs, "rating")
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert partition_sizes.sum() == 4000 + 2 and 5 * partition_sizes.max() <= 1000
