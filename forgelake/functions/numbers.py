"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, lit, when


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    return when(col(denominator) > 0, col(numerator) / col(denominator)).otherwise(0.0)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit integers."""
    return call_function("div", dividend, lit(divisor))
