"""Test that each stream matches its reference SQL over three batches, with a failure and restart on the second."""

from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from starsift.operators.catalogue import catalogue_neighbors
from starsift.operators.text import top_vocabulary
from starsift.plans import streams, streams_sql
from starsift.plans.inputs import (
    SAMPLE_FRACTIONS,
    load_archive_corpus,
    load_archive_matrix,
)
from starsift.sources.deliveries import stream_lines
from starsift.sources.reviews import rename_to_review_columns
from starsift.sources.tables import stream_table
from starsift.sources.versioned import VersionedTable
from starsift.streaming import payments, ratings, text
from starsift.streaming.runner import RunningStream, StreamJobContext
from starsift.workspace import materialize
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    write_delivery,
    fail_once,
)


class IncrementalSource(NamedTuple):
    """Replays a table from the edge-case warehouse in batches, as both Parquet and text files."""

    source: str
    home: StreamJobContext
    tables: Path
    files: Path
    crash: Callable[[str], None]

    def run(
        self,
        table_name: str,
        start_stream: Callable[[], RunningStream],
        crash_in: str = "table",
    ) -> DataFrame:
        source_table = pq.read_table(f"{self.source}/{table_name}.parquet")
        (self.tables / f"{table_name}.parquet").mkdir(parents=True)
        for batch_no in range(3):
            batch = source_table.take(list(range(batch_no, source_table.num_rows, 3)))
            pq.write_table(
                batch, self.tables / f"{table_name}.parquet" / f"{batch_no}.parquet"
            )
            if "line" in batch.column_names:
                write_delivery(self.files, batch_no, batch["line"].to_pylist())
            if batch_no == 1:
                self.crash(crash_in)
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    start_stream().result()
            else:
                start_stream().result()
        return start_stream().result()

    def check(self, result: DataFrame, reference_sql: str) -> None:
        assert_matches_sql(result, self.source, reference_sql)


@pytest.fixture(params=["before_commit", "after_commit"])
def feed(spark, awkward_warehouse, tmp_path, monkeypatch, request):
    def inject_failure(table_name):
        fail_once(monkeypatch, table_name, after_commit=request.param == "after_commit")

    return IncrementalSource(
        awkward_warehouse,
        StreamJobContext(spark, tmp_path / "job"),
        tmp_path / "tables",
        tmp_path / "files",
        inject_failure,
    )


def test_sample_stats(feed):
    result = feed.run(
        "transaction_lines",
        lambda: payments.start_sample_stats(feed.home, feed.files, SAMPLE_FRACTIONS),
    )
    feed.check(result, streams_sql.STREAM_SAMPLE_STATS)


def test_ingest(spark, feed):
    result = feed.run(
        "transaction_lines",
        lambda: payments.start_ingest(feed.home, feed.files),
        crash_in="quarantine",
    )
    feed.check(result, streams_sql.STREAM_TRANSACTION_INGEST)
    quarantine_df = VersionedTable(spark, f"{feed.home.folder}/quarantine").read()
    lines_df = spark.read.parquet(f"{feed.source}/transaction_lines.parquet")
    assert quarantine_df.count() + result.count() == lines_df.count()
    assert quarantine_df.join(lines_df, "line", "left_anti").isEmpty()


def test_daily_sample_stats(spark, feed):
    def start_stream():
        return payments.start_daily_sample_stats(
            feed.home, stream_table(spark, feed.tables, "transaction_log")
        )

    feed.check(
        feed.run("transaction_log", start_stream), streams_sql.STREAM_DAILY_SAMPLE_STATS
    )


def test_user_reservoir(spark, feed):
    def start_stream():
        return payments.start_user_reservoir(
            feed.home, stream_table(spark, feed.tables, "transaction_log")
        )

    reservoir_df = feed.run("transaction_log", start_stream)
    assert reservoir_df.count() == 100
    feed.check(
        payments.compute_reservoir_stats(reservoir_df),
        streams_sql.STREAM_FIXED_SIZE_USER_SAMPLE,
    )


def test_word_count(spark, feed):
    def start_stream():
        return text.start_word_count(
            feed.home, stream_table(spark, feed.tables, "documents")
        )

    result = feed.run("documents", start_stream)
    feed.check(result, streams_sql.STREAM_WORD_COUNT)


def test_word_associations(spark, feed):
    vocab = top_vocabulary(load_archive_corpus(spark, feed.source))

    def start_stream():
        return text.start_word_associations(
            feed.home, stream_lines(spark, feed.files), vocab
        )

    result = feed.run("review_lines", start_stream)
    feed.check(result, streams_sql.STREAM_WORD_ASSOCIATIONS)


def test_latest_ratings(spark, feed):
    result = feed.run(
        "review_lines",
        lambda: ratings.start_latest_ratings(
            feed.home, stream_lines(spark, feed.files)
        ),
    )
    feed.check(rename_to_review_columns(result), streams_sql.STREAM_LATEST_RATINGS)


def test_product_support(spark, feed):
    def start_stream():
        return ratings.start_product_support(
            feed.home, stream_table(spark, feed.tables, "reviews")
        )

    feed.check(
        feed.run("reviews", start_stream).drop("cohorts"),
        streams_sql.STREAM_PRODUCT_SUPPORT,
    )


def test_rating_checks(spark, feed):
    matrix = load_archive_matrix(spark, feed.source)
    neighbors = materialize(catalogue_neighbors(matrix))

    def start_stream():
        lines_df = stream_table(spark, feed.tables, "review_lines").drop("batch_no")
        return ratings.start_rating_checks(feed.home, lines_df, matrix, neighbors)

    feed.check(
        feed.run("review_lines", start_stream), streams_sql.STREAM_RATING_PREDICTIONS
    )


def test_product_support_updates_only_pairs_in_current_batch(
    spark, awkward_warehouse, tmp_path
):
    reviews = pq.read_table(f"{awkward_warehouse}/reviews.parquet")
    (tmp_path / "reviews.parquet").mkdir()
    for batch_no, batch in enumerate([reviews, reviews.drop_null()[:1]]):
        pq.write_table(batch, tmp_path / "reviews.parquet" / f"{batch_no}.parquet")
        stream = ratings.start_product_support(
            StreamJobContext(spark, tmp_path / "job"),
            stream_table(spark, tmp_path, "reviews"),
        )
        stream.result()
    (state,) = stream.query.lastProgress.stateOperators
    assert (
        state.numRowsUpdated == 1
        and state.numRowsTotal > 100
        and "rocksdbGetCount" in state.customMetrics
    )
    assert spark.read.parquet(stream.table.data_folders()[-1]).count() == 1


def test_resumed_rating_checks_reuse_model_when_archive_changes(
    spark, awkward_warehouse, tmp_path
):
    archive, lines = (
        pq.read_table(f"{awkward_warehouse}/{name}.parquet")
        for name in ("reviews", "review_lines")
    )
    (tmp_path / "review_lines.parquet").mkdir()
    for batch_no, (reviews, new_lines) in enumerate(
        [(archive, lines[:10]), (archive[:0], lines[10:])]
    ):
        pq.write_table(reviews, tmp_path / "reviews.parquet")
        pq.write_table(
            new_lines, tmp_path / "review_lines.parquet" / f"{batch_no}.parquet"
        )
        result = streams.stream_rating_predictions(
            spark, str(tmp_path), str(tmp_path / "job")
        )
    assert_matches_sql(result, awkward_warehouse, streams_sql.STREAM_RATING_PREDICTIONS)


def test_sample_stats_update_as_files_arrive_with_single_state_row(spark, tmp_path):
    input_dir = write_delivery(tmp_path / "in", 1, ["1,t,u1,10"])
    query, table = payments.start_sample_stats(
        StreamJobContext(spark, tmp_path / "job", "100 milliseconds"), input_dir, [1.0]
    )
    try:
        query.processAllAvailable()
        assert_rows_equal(table.read(), [(1.0, 1, 10.0, 0.0)])
        (Path(write_delivery(tmp_path, 2, ["2,t,u2,30"])) / "batch_no=2").rename(
            tmp_path / "in" / "batch_no=2"
        )
        query.processAllAvailable()
        assert_rows_equal(table.read(), [(1.0, 2, 20.0, 10.0)])
        assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [
            1
        ]
    finally:
        query.stop()


@pytest.mark.parametrize(
    "change", [{"seed": 7}, {"fractions": [0.2]}, {"key_index": 0}]
)
def test_resuming_sample_stats_with_changed_settings_raises(spark, tmp_path, change):
    context = StreamJobContext(spark, tmp_path / "job")
    input_dir = write_delivery(tmp_path / "in", 1, ["1,t,u1,10"])
    payments.start_sample_stats(context, input_dir, [0.5]).result()
    with pytest.raises(ValueError, match=f"another {next(iter(change))}"):
        payments.start_sample_stats(context, input_dir, **{"fractions": [0.5]} | change)
