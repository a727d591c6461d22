"""Run NumPy kernels inside Spark tasks on size-bounded chunks of Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
NUMBERS_PER_ADDER = 1 << 22
_BYTES_PER_ROW = 256


def apply_text_kernel(
    text: Column | str, kernel: Callable[[pa.Array], Sequence], schema: str
) -> Column:
    """Apply `kernel` to a text column and return a struct column. The kernel returns one array per `schema` field."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def run_kernel(texts: pa.Array) -> pa.Array:
        results = (
            pa.record_batch(list(kernel(texts[chunk_slice])), schema=arrow_schema)
            for chunk_slice in _iter_chunk_slices(texts)
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on its result.
    return run_kernel.asNondeterministic()(text)


def map_chunks(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition through a kernel that yields one array per field of `schema`.

    The first column must contain strings or lists; their sizes determine the chunk boundaries.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in _iter_chunk_slices(batch.column(0))
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(run_kernel, spark_schema)


def sum_partition_vectors(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    num_tasks: int,
) -> np.ndarray:
    """Reduce each partition to a vector of length `size` with `kernel`, and return the element-wise sum.

    `num_tasks` is the approximate partition count. Vectors are sharded and summed on the executors, so the driver
    receives one vector regardless of the task count. Integer sums are exact and independent of order.
    """
    num_shards = min(size, 1 + size * num_tasks // NUMBERS_PER_ADDER)

    def compute_shards(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        if (vector := kernel(chunks)).any():
            yield range(num_shards), [vector.dtype.str] * num_shards, [
                shard.tobytes() for shard in np.array_split(vector, num_shards)
            ]

    def sum_shards(shards: pa.Table) -> pa.Table:
        vectors = (
            np.frombuffer(shard["numbers"], shard["type"]).astype(np.float64)
            for shard in shards.to_pylist()
        )
        return pa.table(
            {"piece": shards["piece"][:1], "numbers": [sum(vectors).tobytes()]}
        )

    shards_df = map_chunks(
        df, compute_shards, "piece long, type string, numbers binary"
    )
    sums = (
        shards_df.groupBy("piece")
        .applyInArrow(sum_shards, "piece long, numbers binary")
        .toArrow()
        .sort_by("piece")
    )
    return (
        np.frombuffer(b"".join(sums["numbers"].to_pylist()))
        if len(sums)
        else np.zeros(size)
    )


def _iter_chunk_slices(column: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `CHUNK_BYTES` each, plus at most one oversized row.

    Python workers are reused across tasks, so unused Arrow memory is released after the last slice.
    """
    if pa.types.is_list(column.type):
        row_bytes = 4 * column.value_lengths().fill_null(0).to_numpy()
    else:
        row_bytes = pc.binary_length(column).fill_null(0).to_numpy()
    chunk_ids = np.cumsum(row_bytes + _BYTES_PER_ROW, dtype=np.int64) // CHUNK_BYTES
    boundaries = (np.flatnonzero(np.diff(chunk_ids)) + 1).tolist()
    yield from (
        slice(start, stop) for start, stop in pairwise([0, *boundaries, len(column)])
    )
    pa.default_memory_pool().release_unused()
