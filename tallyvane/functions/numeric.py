"""Floating-point helpers that represent missing values as null rather than NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above all numbers, so NaN passes ``> 0`` filters."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Return true if the value is neither infinite nor NaN."""
    return F.abs(value) < math.inf


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without raising: ``x / 0`` is infinity with the sign of x, and ``0 / 0`` is null."""
    quotient = F.when(denominator == 0, numerator * math.inf).otherwise(
        F.try_divide(numerator, denominator)
    )
    return nan_to_null(quotient)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
