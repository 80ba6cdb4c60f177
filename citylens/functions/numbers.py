"""Numeric column expressions. Missing values are always null, never NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal notation only. A plain cast would also accept Java literals such as "12f" and "0x1p3".
DECIMAL_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or non-finite."""
    return F.when(
        text.rlike(DECIMAL_NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )


def total(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values.

    Merging partial moments introduces rounding error, so a non-zero standard deviation is not a reliable test.
    """
    return F.min(value) < F.max(value)
