"""Deduplication to one row per key, selected by sort order.

These use aggregations rather than ranking windows: partial aggregation reduces each partition
before the shuffle, so heavily duplicated keys do not cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the last row per key according to ``order_by``, whose values must not be null."""
    return _deduplicate(df, key_cols, order_by, F.max_by)


def keep_earliest(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key according to ``order_by``, whose values must not be null."""
    return _deduplicate(df, key_cols, order_by, F.min_by)


def _deduplicate(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str | Column],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    grouped = df.groupBy(*key_cols)
    if len(order_by) == 1:
        # Avoid structs so that fixed-width rows can use hash aggregation, which needs no sort.
        return grouped.agg(
            *[agg_func(name, order_by[0]).alias(name) for name in value_cols]
        )
    deduplicated = grouped.agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*key_cols, "_row.*")
