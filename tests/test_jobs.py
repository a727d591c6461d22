"""Tests for the file-based jobs and the CLI, using synthetic reviews, payments and malformed lines."""

import json
import random
from pathlib import Path

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from starsift.jobs import analyses, refresh
from starsift.jobs.export import export_matrix, read_matrix_export
from starsift.operators.moments import finish_moments
from starsift.plans import deliveries_sql
from starsift.plans.inputs import restore_landing_files, load_target_products
from starsift.sources.tables import load_table
from starsift.sources.versioned import VersionedTable
from starsift.workspace import create_small_df
from tests.support import (
    assert_rows_equal,
    write_delivery,
    make_review_line,
    run_sql_to_pandas,
)

PAYMENTS = [
    "1,x,u1,10",
    "2,x,u2,20",
    "3,x,u1,30",
    "4,x,u3,40",
    "5,x,u4,50",
    "6,x,u4,70",
]


def test_recommend_job_writes_sorted_output_and_counts_skipped_lines(
    spark, warehouse, tmp_path
):
    reviews_path = restore_landing_files(spark, warehouse, "review_lines")
    targets = load_target_products(spark, warehouse)
    outcome = analyses.recommend_from_files(
        spark, reviews_path, targets, str(tmp_path / "out")
    )
    file_stats = run_sql_to_pandas(warehouse, deliveries_sql.REVIEW_FILE_VALIDATION)
    assert (outcome.n_lines, outcome.n_skipped) == (
        file_stats.n_lines.sum(),
        file_stats.n_malformed.sum(),
    )
    output_rows = [
        row
        for file in sorted(tmp_path.glob("out/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    pairs = [(row["asin"], row["reviewer_id"]) for row in output_rows]
    assert len(pairs) > 100 and pairs == sorted(pairs)


def test_review_jobs_fail_on_missing_or_malformed_input(spark, tmp_path):
    reviews_path = write_delivery(tmp_path / "in", 1, [make_review_line(), "{broken"])
    output_path = str(tmp_path / "out")
    with pytest.raises(ValueError, match="target"):
        analyses.recommend_from_files(spark, reviews_path, [], output_path)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        analyses.associations_from_files(spark, str(tmp_path / "absent"), output_path)
    with pytest.raises(SparkRuntimeException, match="malformed JSON line: {broken"):
        analyses.recommend_from_files(
            spark, reviews_path, ["p"], output_path, strict=True
        )
    with pytest.raises(SparkRuntimeException, match="malformed JSON line: {broken"):
        analyses.associations_from_files(spark, reviews_path, output_path, strict=True)
    assert not Path(output_path).exists()


def test_lines_are_counted_when_no_records_are_valid(spark, tmp_path):
    outcome = analyses.associations_from_files(
        spark, write_delivery(tmp_path, 1, ["{}", "x"]), str(tmp_path / "out")
    )
    assert (outcome.result.count(), outcome.n_lines, outcome.n_skipped) == (0, 2, 1)


def test_late_and_replayed_deliveries_do_not_overwrite_newer_ratings(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "ratings")
    for batch_no, rating, time in [(1, 2, 20), (2, 5, 10), (3, 3, 20), (4, 1, 20)]:
        landing_path = write_delivery(
            tmp_path / "in", batch_no, [make_review_line(rating=rating, time=time)]
        )
        refresh.merge_rating_deliveries(table, landing_path)
    refresh.merge_rating_deliveries(table, str(tmp_path / "in"))
    assert (table.version, table.read().collect()) == (4, [("p", "u", 3, 20)])


def test_refresh_without_changes_does_not_publish_new_version(
    spark, awkward_warehouse, tmp_path
):
    ratings = VersionedTable(spark, tmp_path / "ratings")
    published = VersionedTable(spark, tmp_path / "published")
    refresh.store_ratings(ratings, load_table(spark, awkward_warehouse, "reviews"))
    refresh.publish_recommendations(published, ratings, ["p3", "p4"])
    refresh.merge_rating_deliveries(
        ratings, restore_landing_files(spark, awkward_warehouse, "review_lines")
    )
    changes_df = refresh.publish_recommendations(published, ratings, ["p3"])
    remaining_df = changes_df.where("change != 'removed'")
    assert_rows_equal(
        published.read(),
        remaining_df.select("item", "user_id", "new_rating", "new_predicted"),
    )

    version = published.version
    rerun_changes_df = refresh.publish_recommendations(published, ratings, ["p3"])
    assert rerun_changes_df.select("change").distinct().collect() == [("same",)]
    assert published.version == version


def test_word_sums_merge_is_idempotent(spark, tmp_path):
    reviews = [("good good", 5, True), ("bad", 1, True), ("good but bad", 3, True)]
    incremental_table = VersionedTable(spark, tmp_path / "folded")
    full_table = VersionedTable(spark, tmp_path / "whole")
    for table, rows in [(incremental_table, reviews[:1]), (full_table, reviews)]:
        refresh.store_word_sums(
            table,
            create_small_df(
                spark, rows, "review_text string, overall double, verified boolean"
            ),
        )
    for batch_no, (text, rating, _) in enumerate(reviews[1:]):
        landing_path = write_delivery(
            tmp_path / "in", batch_no, [make_review_line(text=text, rating=rating)]
        )
        refresh.merge_word_deliveries(incremental_table, landing_path)
        refresh.merge_word_deliveries(incremental_table, landing_path)
    assert_rows_equal(incremental_table.read(), full_table.read())


def test_user_moments_merge_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "moments")
    refresh.store_user_moments(
        table, create_small_df(spark, [("u", 1)], "user_id string, amount double")
    )
    landing_path = write_delivery(tmp_path / "in", 1, ["1,t,u,3"])
    refresh.merge_payment_deliveries(table, landing_path)
    refresh.merge_payment_deliveries(table, landing_path)
    assert finish_moments(table.read()).select(
        "n", "n_new", "mean", "stddev"
    ).collect() == [(2, 1, 2, 1)]


def test_merge_writes_only_affected_users(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "moments")
    refresh.store_user_moments(
        table,
        create_small_df(
            spark, [("idle", 7), ("u", 1)], "user_id string, amount double"
        ),
    )
    for batch_no, lines in enumerate([["1,t,u,2", "2,t,new,5"], ["3,t,u,6"]]):
        refresh.merge_payment_deliveries(
            table, write_delivery(tmp_path / "in", batch_no, lines)
        )
    assert pq.read_table(table.data_folders()[-1])["user_id"].to_pylist() == ["u"]
    merged_df = finish_moments(table.read()).select("user_id", "n", "n_new", "mean")
    assert_rows_equal(
        merged_df, [("idle", 1, 0, 7.0), ("new", 1, 1, 5.0), ("u", 3, 2, 3.0)]
    )


@pytest.fixture
def matrix(spark):
    return create_small_df(
        spark,
        [("p", "b", 1), ("p", "a", 2), ("q", "a", 3)],
        "item string, user_id string, rating double",
    )


@pytest.mark.parametrize("file_format", ["parquet", "json", "orc"])
def test_export_overwrites_previous_export_for_all_readers(
    spark, matrix, tmp_path, file_format
):
    export_dir = str(tmp_path / "export")
    export_matrix(matrix, export_dir)
    export_matrix(matrix.where("item = 'p'"), export_dir, file_format)
    assert [row.asin for row in spark.read.load(export_dir, file_format).collect()] == [
        "p"
    ]
    assert ds.dataset(export_dir, format=file_format).to_table()[
        "asin"
    ].to_pylist() == ["p"]
    assert_rows_equal(
        read_matrix_export(spark, export_dir),
        [("p", 1, "a", 2.0, 2), ("p", 2, "b", 1.0, 2)],
    )


def test_export_does_not_overwrite_unrelated_files(matrix, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        export_matrix(matrix, str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]
