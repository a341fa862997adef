"""Running totals over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvane import scratch


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive per-group running total column for each named expression in ``amounts``.

    Rows are range-partitioned, so a large group spans many tasks and only one subtotal per
    partition has to be combined. ``order_by`` should order each group without ties.
    """
    # Spark resamples range bounds on every evaluation, so materialize to keep partition ids stable.
    partitioned = scratch.materialize_to_parquet(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_group": F.struct(*keys) if keys else F.lit(0),
            }
        )
    )
    preceding = Window.partitionBy("_group").orderBy("_slice")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    subtotals = partitioned.groupBy("_slice", "_group").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offset = F.struct(
        *(F.zeroifnull(F.sum(name).over(preceding)).alias(name) for name in amounts)
    )
    offsets = subtotals.select("_slice", "_group", offset.alias("_before"))
    running_window = Window.partitionBy("_slice", "_group").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        name: F.col("_before")[name] + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    with_offsets = partitioned.join(offsets, ["_slice", "_group"])
    return with_offsets.withColumns(totals).drop("_slice", "_group", "_before")
