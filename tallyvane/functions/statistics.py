"""Correlation and linear regression aggregates that return null, not an error, on constant input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column | str) -> Column:
    """Return true if the group has at least two distinct values.

    Unlike a variance check, this is unaffected by rounding error.
    """
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either input is constant."""
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )


def slope(x: Column | str, y: Column | str) -> Column:
    """Return the least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    return F.when(has_multiple_values(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))


def intercept(x: Column | str, y: Column | str) -> Column:
    """Return the least-squares intercept of ``y`` on ``x``, or null if ``x`` is constant."""
    return F.avg(y) - slope(x, y) * F.avg(x)
