"""Change detection: split each group's ordered rows into runs of equal values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.operators.skew import MAX_GROUP_ROWS, split_by_group_size


def find_value_runs(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    value_cols: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal ``value_cols``.

    ``order_by`` must be unique within a group, and comparisons are null-safe. Each run has the
    group columns, the ``order_by`` value of its first row, the structs ``current`` and
    ``previous`` (null for the first run), a 1-based ``run_no``, and ``next_start``, the
    ``order_by`` value at which the next run begins.
    """
    packed = df.select(*group_by, order_by, F.struct(*value_cols).alias("current"))
    small_groups, oversized_groups = split_by_group_size(
        packed, group_by, max_group_rows
    )
    runs = _find_runs_by_window(small_groups, group_by, order_by)
    if oversized_groups is None:
        return runs
    return runs.unionByName(_find_runs_by_slice(oversized_groups, group_by, order_by))


def _find_runs_by_window(
    df: DataFrame, group_by: Sequence[str], order_by: str
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(order_by)
    return (
        df.withColumn("previous", F.lag("current").over(window))
        .filter("previous is distinct from current")
        .withColumn("run_no", F.row_number().over(window).cast("bigint"))
        .withColumn("next_start", F.lead(order_by).over(window))
    )


def _find_runs_by_slice(
    df: DataFrame, group_by: Sequence[str], order_by: str
) -> DataFrame:
    """Range-partition groups into slices, find runs per slice, and merge them across boundaries."""
    slice_keys = [*group_by, "slice"]
    sliced = df.repartitionByRange(*group_by, order_by).withColumn(
        "slice", F.spark_partition_id()
    )
    runs = scratch.checkpoint(_find_runs_by_window(sliced, slice_keys, order_by))
    return (
        runs.join(
            scratch.materialize_to_parquet(
                _resolve_slice_boundaries(runs, group_by, order_by)
            ),
            slice_keys,
        )
        .filter("run_no > 1 or not continues")
        .selectExpr(
            *df.columns,
            "coalesce(previous, carried_in) as previous",
            "run_no + runs_before as run_no",
            "coalesce(next_start, later_start) as next_start",
        )
    )


def _resolve_slice_boundaries(
    runs: DataFrame, group_by: Sequence[str], order_by: str
) -> DataFrame:
    """Compute each slice's preceding value, run number offset and next run start.

    ``continues`` flags slices whose first run continues the last run of the previous slice.
    """
    slice_stats = runs.groupBy(*group_by, "slice").agg(
        F.count("*").alias("runs"),
        F.min_by(F.struct(order_by, "current", "next_start"), "run_no").alias(
            "first_run"
        ),
        F.max_by("current", "run_no").alias("carried_out"),
    )
    slice_window = Window.partitionBy(*group_by).orderBy("slice")
    later_slices = slice_window.orderBy(F.desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_new_start = F.expr(
        f"if(continues, first_run.next_start, first_run.{order_by})"
    )
    new_run_count = F.expr("runs - int(continues)")
    return (
        slice_stats.withColumn("carried_in", F.lag("carried_out").over(slice_window))
        .withColumn("continues", F.expr("carried_in <=> first_run.current"))
        .withColumn(
            "runs_before", F.sum(new_run_count).over(slice_window) - F.col("runs")
        )
        .withColumn("later_start", F.min(first_new_start).over(later_slices))
    )
