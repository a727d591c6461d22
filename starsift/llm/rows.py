"""Helpers for passing input rows through an operator without column name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"


def pack(df: DataFrame, **columns: Column) -> DataFrame:
    """Select the working `columns` and nest each input row in the `ROW` struct to avoid name collisions."""
    return df.select(
        *(column.alias(name) for name, column in columns.items()),
        F.struct("*").alias(ROW)
    )


def unpack(packed: DataFrame, result_cols: Sequence[str] = ()) -> DataFrame:
    """Restore the input columns and append `result_cols`, which replace input columns of the same name."""
    input_cols = [
        name
        for name in packed.schema[ROW].dataType.names
        if name.lower() not in result_cols
    ]
    return packed.select(
        *(F.col(ROW)[name].alias(name) for name in input_cols), *result_cols
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    packed = pack(df, fields=struct)
    return unpack(
        packed.select(ROW, "fields.*"), packed.schema["fields"].dataType.names
    )


def text_digest(text: str) -> Column:
    """Return the binary SHA-256 digest of a text column as a compact key. Null is treated as an empty string."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))
