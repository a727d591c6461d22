"""Operators that run user-defined map and reduce functions.

Records are sent to Python in Arrow batches and converted to native values: nulls become None, and 64-bit
integers keep full precision. Use these operators only for logic that built-in expressions cannot express.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import attrgetter, itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructType

Mapper = Callable[..., Iterable[tuple] | None]
Reducer = Callable[[Any, Iterator], tuple | None]
Combiner = Callable[[Any, Iterator], Any]

# These limits bound the per-task memory used by the map-side combine.
COMBINER_KEYS = 400_000
_COMBINED_AT_ONCE = 8

_BATCH_ROWS = 10_000
_AWKWARD_KEYS = (FloatType, DoubleType, ArrayType, StructType)


def flat_map(df: DataFrame, mapper: Mapper, schema: str | StructType) -> DataFrame:
    """Call `mapper` with the columns of each row; it yields zero or more tuples matching `schema`."""
    schema = _as_struct(schema)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: _to_batches(_apply_mapper(batches, mapper), arrow_schema),
        schema,
    )


def reduce_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    reducer: Reducer,
    schema: str | StructType,
    combiner: Combiner | None = None,
) -> DataFrame:
    """Call `reducer(key, values)` once per key; it returns a tuple matching `schema`, or None to drop the key.

    A value consists of the non-key columns. Multi-column keys and values are passed as tuples, and
    single-column ones as scalars. Values are streamed in no particular order from rows sorted by key, so a
    group never has to fit in memory. Key equality follows `groupBy`, so NaN, array and struct keys work.

    `combiner(key, values)` merges a subset of a key's values into one value, and must be associative and
    commutative. It runs before the shuffle, which spreads the work for a hot key across all tasks.
    Without a combiner, each key is processed by a single task, as an arbitrary reducer cannot be split.
    """
    keys = [key] if isinstance(key, str) else list(key)
    pairs = df.select(*keys, *(name for name in df.columns if name not in keys))
    layout = _KeyValueLayout(pairs.schema, len(keys))
    if combiner:
        pairs = pairs.mapInArrow(
            lambda batches: layout.combine(_to_rows(batches), combiner),
            pairs.schema.toNullable(),
        )

    schema = _as_struct(schema)
    arrow_schema = to_arrow_schema(schema)

    def reduce_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_to_rows(batches), layout.group)
        results = (
            reducer(layout.key_of(group), map(layout.value, rows))
            for group, rows in groups
        )
        return _to_batches((row for row in results if row is not None), arrow_schema)

    return (
        pairs.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(reduce_groups, schema)
    )


def map_reduce(
    df: DataFrame,
    mapper: Mapper,
    pair_schema: str | StructType,
    reducer: Reducer,
    schema: str | StructType,
    combiner: Combiner | None = None,
    key_width: int = 1,
) -> DataFrame:
    """Run `flat_map`, then `reduce_by_key` on the first `key_width` columns of `pair_schema`.

    The combiner runs in the same step as the mapper, so pairs are combined before being sent to the JVM.
    """
    pair_schema = _as_struct(pair_schema)
    if combiner:
        layout = _KeyValueLayout(pair_schema, key_width)
        pairs = df.mapInArrow(
            lambda batches: layout.combine(_apply_mapper(batches, mapper), combiner),
            pair_schema,
        )
    else:
        pairs = flat_map(df, mapper, pair_schema)
    return reduce_by_key(pairs, pair_schema.names[:key_width], reducer, schema)


class _GroupKey:
    """Wrapper for keys that are unhashable or whose Python equality differs from Spark's."""

    def __init__(self, key: Any):
        self.key, self._canonical = key, _canonical(key)

    def __hash__(self) -> int:
        return hash(self._canonical)

    def __eq__(self, other: object) -> bool:
        return self._canonical == other._canonical


def _canonical(value: Any) -> Any:
    if isinstance(value, (list, tuple, dict)):
        return tuple(
            map(_canonical, value.values() if isinstance(value, dict) else value)
        )
    return "NaN" if value != value else value


class _KeyValueLayout:
    """Converts between rows and key-value pairs."""

    def __init__(self, schema: StructType, key_width: int):
        self.arrow_schema = to_arrow_schema(schema.toNullable())
        self.bare_key = key_width == 1
        self.bare_value = len(schema) - key_width == 1
        get_key = itemgetter(0 if self.bare_key else slice(key_width))
        needs_wrapper = any(
            isinstance(field.dataType, _AWKWARD_KEYS)
            for field in schema.fields[:key_width]
        )
        self.group = (lambda row: _GroupKey(get_key(row))) if needs_wrapper else get_key
        self.key_of = attrgetter("key") if needs_wrapper else lambda group: group
        self.value = itemgetter(
            key_width if self.bare_value else slice(key_width, None)
        )

    def row(self, key: Any, value: Any) -> tuple:
        return ((key,) if self.bare_key else key) + (
            (value,) if self.bare_value else tuple(value)
        )

    def combine(
        self, rows: Iterator[tuple], combiner: Combiner
    ) -> Iterator[pa.RecordBatch]:
        """Combine each key's values incrementally, flushing the buffer when it reaches `COMBINER_KEYS` keys."""
        get_group = self.group
        get_key = self.key_of
        get_value = self.value
        while True:
            buffer = defaultdict(list)
            for row in rows:
                values = buffer[group := get_group(row)]
                values.append(get_value(row))
                if len(values) == _COMBINED_AT_ONCE:
                    values[:] = [combiner(get_key(group), iter(values))]
                elif len(buffer) == COMBINER_KEYS:
                    break
            if not buffer:
                return
            combined = (
                self.row(
                    key, combiner(key, iter(values)) if len(values) > 1 else values[0]
                )
                for key, values in zip(map(get_key, buffer), buffer.values())
            )
            yield from _to_batches(combined, self.arrow_schema)


def _as_struct(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _apply_mapper(batches: Iterator[pa.RecordBatch], mapper: Mapper) -> Iterator[tuple]:
    for row in _to_rows(batches):
        yield from mapper(*row) or ()


def _to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(
        zip(*map(_to_values, batch.columns)) for batch in batches
    )


def _to_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list. NumPy is much faster, but only lossless for primitive types without nulls."""
    is_primitive = (
        pa.types.is_integer(column.type)
        or pa.types.is_floating(column.type)
        or pa.types.is_string(column.type)
    )
    return (
        column.to_numpy(zero_copy_only=False).tolist()
        if is_primitive and not column.null_count
        else column.to_pylist()
    )


def _to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        columns = zip(*chunk, strict=True)
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, schema, strict=True)
        ]
        yield pa.record_batch(arrays, schema=schema)
