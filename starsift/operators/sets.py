"""Differences and overlaps of large sets. Elements are compared exactly, and nulls are ignored."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.workspace import materialize


def set_difference(
    left: DataFrame, *others: DataFrame, once_only: bool = False
) -> DataFrame:
    """Return the elements of `left` that are in none of `others`. Each set is the first column of its table.

    With `once_only`, elements that have duplicates within `left` are also excluded.
    """
    output_col = left.columns[0]
    members = [
        df.select(F.col(df.columns[0]).alias("element"), F.lit(i).alias("label"))
        for i, df in enumerate([left, *others])
    ]
    result = exclusive_elements(reduce(DataFrame.union, members), label=0)
    return (result.where("once_only") if once_only else result).select(
        F.col("element").alias(output_col)
    )


def memberships(
    df: DataFrame, label: str = "label", elements: str = "elements"
) -> DataFrame:
    """Explode labelled arrays into label and element rows. An empty array yields one row with a null element."""
    return df.select(
        F.col(label).alias("label"), F.explode_outer(elements).alias("element")
    )


def exclusive_elements(members: DataFrame, label: object) -> DataFrame:
    """Return the elements that occur only under `label`: element, occurrences, once_only."""
    return (
        members.where(F.col("element").isNotNull())
        .groupBy("element")
        .agg(
            F.count("*").alias("occurrences"),
            F.every(F.col("label").eqNullSafe(label)).alias("exclusive"),
        )
        .where("exclusive")
        .select(
            "element", "occurrences", (F.col("occurrences") == 1).alias("once_only")
        )
    )


def overlaps(members: DataFrame) -> DataFrame:
    """Compute pairwise overlaps of labelled sets: left_label, right_label, n_both, n_left_only, n_right_only.

    Elements are first counted by label combination, that is, by region of the Venn diagram.
    Only those few regions are then exploded into label pairs, regardless of the size of the sets.
    """
    members = members.where(F.col("label").isNotNull())
    labels = F.sort_array(F.collect_set("label")).alias("labels")
    regions = materialize(
        members.groupBy("element")
        .agg(labels)
        .groupBy("labels")
        .agg(F.count("element").alias("n"))
    )
    by_label = regions.select(F.explode("labels").alias("label"), "n")
    set_sizes = by_label.groupBy("label").agg(F.sum("n").alias("size"))

    # Add a zero-count region with all labels so disjoint pairs also get rows. Rebalance to parallelize the explode.
    intersections = (
        regions.union(by_label.agg(labels, F.lit(0)))
        .withColumn("left_label", F.explode("labels"))
        .hint("rebalance")
        .withColumn("right_label", F.explode("labels"))
        .where(F.col("left_label") != F.col("right_label"))
        .groupBy("left_label", "right_label")
        .agg(F.sum("n").alias("n_both"))
    )
    return (
        intersections.join(set_sizes.toDF("left_label", "left_size"), "left_label")
        .join(set_sizes.toDF("right_label", "right_size"), "right_label")
        .select(
            "left_label",
            "right_label",
            "n_both",
            (F.col("left_size") - F.col("n_both")).alias("n_left_only"),
            (F.col("right_size") - F.col("n_both")).alias("n_right_only"),
        )
    )
