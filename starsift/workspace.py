"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from starsift.session import setting
from starsift.sources.files import Location


class TableSize(NamedTuple):
    """The measured size of a materialized table; `bytes` is its uncompressed size in memory."""

    rows: int
    bytes: int


_materialized_sizes: WeakKeyDictionary[DataFrame, TableSize | None] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out, and it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir or urlparse(configured_dir).path.rstrip("/") in current_dir
    ):
        return current_dir
    if not configured_dir and sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starsift-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder without creating it."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, checkpoint it in the shared folder and record its size. No-op if already materialized."""
    return df if is_materialized(df) else materialize_with_metrics(df)[0]


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df`, and evaluate numeric `aggregates` over all its rows in the same pass.

    The returned metrics also include those from any named `observe` call upstream of `df`.
    """
    get_shared_folder(df.sparkSession)
    metrics = [
        *_build_size_metrics(df.schema),
        *(metric.alias(name) for name, metric in aggregates.items()),
    ]
    observed_df = df.observe("materialized", *metrics)
    result = observed_df.checkpoint()
    metric_values = _get_observed_metrics(observed_df)
    _materialized_sizes[result] = TableSize(
        metric_values.pop("_rows"), metric_values.pop("_bytes")
    )
    return result, metric_values


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table, which is compressed and supports column pruning.

    Use this instead of `materialize` for iterative self-joins. A checkpoint inherits the optimizer's
    size estimate, whose number of digits would double with every iteration.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, "table"))


@contextmanager
def temporary_table(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like `materialize_as_table`, but delete the table on exit. Intended for large, short-lived results.

    Filters on the `partition_by` columns benefit from partition pruning.
    """
    with Location(
        df.sparkSession, get_shared_folder(df.sparkSession)
    ).temporary_folder() as folder:
        yield _write_and_read(df, str(folder), partition_by)


def is_materialized(df: DataFrame) -> bool:
    return df in _materialized_sizes


def get_materialized_size(df: DataFrame) -> TableSize:
    """Return the size of a materialized DataFrame."""
    if _materialized_sizes[df] is None:
        _materialized_sizes[df] = TableSize(
            *df.agg(*_build_size_metrics(df.schema)).first()
        )
    return _materialized_sizes[df]


def rename_columns(df: DataFrame, **new_names: str) -> DataFrame:
    """Rename columns, given as old="new". The result still counts as materialized if `df` does."""
    result = df.toDF(*(new_names.get(name, name) for name in df.columns))
    if is_materialized(df):
        _materialized_sizes[result] = _materialized_sizes[df]
    return result


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from parameters or model coefficients without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _write_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to Parquet and read it back. Its shuffle files are then unneeded, so Spark deletes them eagerly."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        df.write.parquet(path, partitionBy=list(partition_by) or None)
    result = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_sizes[result] = None
    return result


def _build_size_metrics(schema: StructType) -> list[Column]:
    """Build row count and byte size aggregates. A row takes 8 bytes per field, plus its variable-length data."""
    size_exprs = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        match field.dataType:
            case ArrayType(elementType=NumericType()):
                size_exprs.append(f"8 * coalesce(array_size(`{field.name}`), 0)")
            case StringType() | BinaryType():
                size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
            case ArrayType() | MapType() | StructType():
                size_exprs.append(f"coalesce(octet_length(string(`{field.name}`)), 0)")
    return [
        F.expr("count(*) as _rows"),
        F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0) as _bytes"),
    ]


def _get_observed_metrics(executed_df: DataFrame) -> dict[str, Any]:
    """Read named observations from the finished query.

    An `Observation` object would wait for a listener event that a busy cluster may drop, and in Spark 4.1
    it leaves the session unserializable, which breaks the caller's MLlib models.
    """
    metric_values = {}
    rows = executed_df._jdf.queryExecution().observedMetrics().valuesIterator()
    while rows.hasNext():
        row = rows.next()
        metric_values |= {
            name: row.get(index) for index, name in enumerate(row.schema().fieldNames())
        }
    return metric_values
