"""Tests for parsing and storage. The malformed lines are synthetic test data."""

import json
import math
import random
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starsift.sources import versioned
from starsift.sources.deliveries import (
    list_deliveries,
    read_deliveries,
    write_deliveries,
)
from starsift.sources.payments import parse_payments, read_transactions
from starsift.sources.sinks import write_result
from starsift.sources.versioned import VersionedTable
from starsift.workspace import create_small_df
from tests.support import assert_rows_equal, write_delivery

SCHEMA = "s string, d double, n long, b boolean"

WELL_FORMED = {
    '{"b": true, "n": -7, "d": 5, "s": "caf\\u00e9\\n"}': ("café\n", 5.0, -7, True),
    ' {"s": ""}\t': ("", None, None, None),
    '\f\v{"n": 1}\u00a0\u2003': (None, None, 1, None),
    "{}": (None, None, None, None),
    '{"s": 7, "d": "5", "n": "7", "b": "true"}': (None, None, None, None),
    '{"s": ["x"], "d": true, "n": 7.0, "b": 1}': (None, None, None, None),
    '{"d": 1e999, "n": 9223372036854775808}': (None, None, None, None),
    '{"d": 2.5e-1, "n": 9223372036854775807}': (None, 0.25, 2**63 - 1, None),
    '{"s": "first", "s": "last", "d": 1, "d": null}': ("last", None, None, None),
    '{"S": "upper", "other": {"s": "nested"}, "n": 1}': (None, None, 1, None),
    '{"s": {"twice": 1, "twice": 2}, "n": 1}': (None, None, 1, None),
}
MALFORMED = [
    *["", "  ", "null", "5", '"text"', "[]", '[{"n": 1}]'],
    *['{"n": 1', "{'n': 1}", '{"n": 1,}', '{"n": 01}', '{"d": NaN}'],
    *[
        '{"n": 1} x',
        '{"n": 1}{"n": 2}',
        '{"n": 1},{"n": 2}',
        '{"n": 1}]}',
        '{"n": 1}],"more":[2',
    ],
    *[
        '{"d": [4,,], "n": 1}',
        '{"s": "\\u0", "n": 1}',
        '{"s": "raw\ttab"}',
        '{"other": "\\q", "n": 1}',
    ],
    *['{"n": 1},{"_end_mark":true}]} junk', '{"n": 1}],"_frame":[{"n": 2}'],
]
BAD_AMOUNTS = ["", "NaN", "1e999", "12d", "0x1p3", '"5"', "٥", "1 2"]


def make_lines_df(spark, lines):
    return create_small_df(spark, zip(lines), "line string")


def test_parse_payments(spark):
    null_fields = (None, None, None)
    cases = {
        " 1,2024-03-10 02:30:00, 07,memo,,\t+1.5e1 ": (
            "loaded",
            " 07",
            datetime(2024, 3, 10, 2, 30),
            15.0,
        ),
        "1,2024-02-30 10:00:00,,-.5": ("loaded", "", None, -0.5),
        '1,2024-3-1 10:00:00,"a,b",5.': ("loaded", '"a', None, 5.0),
        **dict.fromkeys(["", "1,t,5"], ("too_few_fields", *null_fields)),
        **{f"1,t,u,{amount}": ("bad_amount", *null_fields) for amount in BAD_AMOUNTS},
    }
    assert_rows_equal(
        parse_payments(make_lines_df(spark, cases)),
        [(line, *fields) for line, fields in cases.items()],
    )


def test_read_transactions_supports_custom_key_index(spark, tmp_path):
    path = write_delivery(tmp_path, 1, ["  ann,5", "bob,note,7", "9"])
    assert_rows_equal(
        read_transactions(spark, path, key_index=0),
        [("ann", None, 5.0), ("bob", None, 7.0)],
    )


def test_deliveries_round_trip(spark, tmp_path):
    rows = [(1, 1, ""), (2, 1, " tab\there "), (3, 10, "é😀 "), (4, 2, "x")]
    lines_df = create_small_df(spark, rows, "line_id long, batch_no int, line string")
    landing_dir = write_deliveries(lines_df, f"{tmp_path}/in", numbered=True)
    assert list_deliveries(spark, landing_dir) == [1, 2, 10]
    assert_rows_equal(
        read_deliveries(spark, landing_dir, only=[1, 10], numbered=True), rows[:3]
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_results_round_trip_and_are_never_overwritten(spark, tmp_path, file_format):
    rows = [(' a,"b"\n ', 0.1, True), ("", None, False), (None, -1e-30, None)]
    df = create_small_df(spark, rows, "s string, d double, b boolean")
    path = str(tmp_path / "out")
    assert_rows_equal(write_result(df, path, file_format), rows)
    with pytest.raises(AnalysisException, match="already exists"):
        write_result(df, path, file_format)


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(3), step=1)
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).where(F.assert_true(F.col("id") < 8, "stopped").isNull()),
            step=2,
        )

    reopened = VersionedTable(spark, tmp_path)
    snapshot = reopened.read()
    assert (reopened.version, reopened.marks) == (1, {"step": 1})
    table.append(spark.range(2))
    assert (snapshot.count(), reopened.read().count(), reopened.marks) == (
        3,
        5,
        {"step": 1},
    )


def test_upserts_respect_ordering_columns_and_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_UNMERGED", 3)
    table = VersionedTable(spark, tmp_path)
    for step, time in enumerate([5, 9, 2, 9, 3, 1]):
        rows = [("shared", time, -step), (f"own{step}", 0, step)]
        table.upsert(
            create_small_df(spark, rows, "key string, time int, v int"),
            ["key"],
            order=["time"],
        )
    assert len(table.data_folders()) <= 3 and table.read().count() == 7
    assert table.read(
        only=create_small_df(spark, [("shared",)], "key string")
    ).collect() == [("shared", 9, -3)]
