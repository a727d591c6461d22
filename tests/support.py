"""Helpers for building inputs and comparing results."""

import io
import json
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from starsift.plans.inputs_sql import corpus_ctes
from starsift.sources.versioned import VersionedTable


def run_sql(warehouse: str, statement: str) -> pa.Table:
    """Run a DuckDB statement over the tables of a warehouse."""
    with duckdb.connect() as connection:
        for table in Path(warehouse).glob("*.parquet"):
            connection.execute(f"create view {table.stem} as from '{table}'")
        return pa.table(connection.sql(statement))


def run_sql_to_pandas(warehouse: str, statement: str) -> pd.DataFrame:
    return run_sql(warehouse, statement).to_pandas()


def build_word_matrix(warehouse: str) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return the archive's dense document-term matrix of relative frequencies, its ratings and its verified flags."""
    docs = run_sql_to_pandas(
        warehouse, f"with {corpus_ctes()} select tokens, overall, verified from docs"
    )
    words = run_sql_to_pandas(warehouse, f"with {corpus_ctes()} from vocabulary").word
    counts = pd.DataFrame(
        [Counter(tokens) for tokens in docs.tokens], columns=words, dtype=float
    ).fillna(0)
    frequencies = counts.div([len(set(tokens)) for tokens in docs.tokens], axis=0)
    return frequencies, docs.overall.to_numpy(), docs.verified.to_numpy(float)


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows as tuples, sorted in an order that is robust to floating-point rounding errors."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [tuple(row) for row in result]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_values, [
            "" if row[i] is None else f"{row[i] + 0.0:.5e}"
            for i in sorted(float_indices)
        ]

    return sorted(rows, key=sort_key)


def assert_rows_equal(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that two results have the same rows, including duplicates, in any order. Floats use a relative tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, warehouse: str, statement: str) -> None:
    """Compare a result's column names, types and rows with those of a DuckDB statement."""
    actual = result.toArrow()
    expected = run_sql(warehouse, statement)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def write_delivery(landing_dir: Path, batch_no: int, lines: Iterable[str]) -> str:
    """Write a batch of lines to its `batch_no` partition and return the landing directory path."""
    partition_dir = landing_dir / f"batch_no={batch_no}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "lines.txt").write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(landing_dir)


def make_review_line(
    product: str = "p",
    user: str = "u",
    rating: float = 5,
    time: int = 1,
    text: str = "fine",
) -> str:
    """Return a synthetic review as a JSON line."""
    review = {
        "asin": product,
        "reviewerID": user,
        "overall": rating,
        "unixReviewTime": time,
        "reviewText": text,
    }
    return json.dumps(review | {"verified": True})


def fail_once(
    monkeypatch: pytest.MonkeyPatch, table_name: str, after_commit: bool = False
) -> None:
    """Inject a one-time failure just before or just after the named table's next non-empty commit."""
    original_commit = VersionedTable._commit

    def failing_commit(self: VersionedTable, manifest) -> None:
        if Path(self.folder).name != table_name or not manifest.folders:
            return original_commit(self, manifest)
        monkeypatch.setattr(VersionedTable, "_commit", original_commit)
        if after_commit:
            original_commit(self, manifest)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(VersionedTable, "_commit", failing_commit)


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        abs_tol = 1e-9 if a == 0 or b == 0 else 0
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=abs_tol) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
