"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def once(expr: Column) -> Column:
    """Force `withColumn` to evaluate an expensive expression only once per row.

    Predicate pushdown through a projection inlines the expression into every condition that references
    it. Spark cannot inline a generator, so the expression is wrapped in one.
    """
    return F.explode(F.array(expr))
