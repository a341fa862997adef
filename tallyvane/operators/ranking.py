"""Exact positions, quantile buckets, medians and ranks within groups of any size.

A window partitioned by fiscal year or sector would sort a large part of the market in one task.
These operators range-partition the rows instead and combine only the per-partition counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.operators.skew import skew_join


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, and the ``group_size``.

    Ties in ``order_by`` are broken by a hash of all columns, so that rows sharing a frequent
    value do not all end up in one partition.
    """
    sort_cols = [*group_by, *order_by, "_tiebreak"]
    # Range bounds are resampled on every evaluation, so checkpoint the row IDs before using them.
    numbered = scratch.checkpoint(
        df.withColumn("_tiebreak", F.xxhash64(*df.columns))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("_tiebreak")
        .withColumns(
            {
                "_group": F.struct(*group_by) if group_by else F.lit(0),
                "_slice": F.spark_partition_id(),
                "_row": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = numbered.groupBy("_slice", "_group").agg(
        F.max("_row").alias("_last_row"), F.count("*").alias("_rows")
    )
    group_window = Window.partitionBy("_group")
    last_position = F.sum("_rows").over(group_window.orderBy("_slice")) - 1
    offsets = partition_stats.select(
        "_slice",
        "_group",
        (last_position - F.col("_last_row")).alias("_offset"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    # Materialize the offsets so that Spark knows their size and can broadcast them if small.
    return numbered.join(
        scratch.materialize_to_parquet(offsets), ["_slice", "_group"]
    ).select(*df.columns, F.expr("_row + _offset").alias("position"), "group_size")


def with_quintile(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``quintile``, from 1 for the first fifth of each group to 5 for the last."""
    quintile = F.expr("cast(1 + (5 * position) div group_size as int)")
    return with_position(df, group_by, order_by).select(
        *df.columns, quintile.alias("quintile")
    )


def median_by_position(value_col: str) -> Column:
    """Return an aggregate expression for the exact median of ``value_col``.

    The rows must come from :func:`with_position`, ordered by ``value_col``.
    """
    is_middle_row = F.expr("position in ((group_size - 1) div 2, group_size div 2)")
    return F.avg(F.when(is_middle_row, F.col(value_col)))


def with_mean_rank(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Add a 1-based ``mean_rank`` by ``value_col``; tied rows get the mean of their ranks."""
    ranked = with_position(df, group_by, [value_col])
    mean_ranks = ranked.groupBy(*group_by, value_col).agg(
        F.expr("(min(position) + max(position)) / 2 + 1").alias("mean_rank")
    )
    return skew_join(ranked.select(*df.columns), mean_ranks, [*group_by, value_col])
