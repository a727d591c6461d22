"""Floating-point helpers that keep results independent of summation order."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import as_column

# Sums of doubles differ in their last digits between runs. Magnitudes below this are treated as rounding error.
NOISE = 1e-9


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite, or null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value))


def zero_if_negligible(value: Column | str) -> Column:
    """Replace values whose magnitude is below `NOISE` with 0."""
    return F.when(F.abs(value) < NOISE, 0.0).otherwise(as_column(value))


def zero_negligible_columns(*names: str) -> list[Column]:
    """Apply `zero_if_negligible` to each named column, preserving its name for use in `select`."""
    return [zero_if_negligible(name).alias(name) for name in names]


def round_for_comparison(value: Column | str) -> Column:
    """Round to 9 decimals so that floating-point error does not affect rankings or threshold checks."""
    return F.rint(as_column(value) * 1e9) / 1e9


def truncate_decimals(value: Column | str) -> Column:
    """Truncate toward zero to 3 decimals, first rounding to 9 so that 2.9999999999999996 becomes 3."""
    thousandths = F.rint(as_column(value) * 1e9) / 1e6
    return F.nanvl((thousandths - thousandths % 1) / 1000, value)
