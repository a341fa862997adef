"""Reconciliation checks for financial statement totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane.operators.hierarchy import roll_up
from tallyvane.sources.schemas import LINE_KEY, STATEMENT_KEY


def find_subtotal_mismatches(lines: DataFrame) -> DataFrame:
    """Return lines that differ from the sum of their direct children, treating nulls as 0."""
    # Emit each line under its own ID and its parent's, so one aggregation replaces a self-join.
    stacked_lines = lines.selectExpr(
        *STATEMENT_KEY,
        "coalesce(value_chosen, 0) as value",
        "stack(2, tid, false, nullif(parent_tid, tid), true) as (tid, is_child)",
    )
    return (
        stacked_lines.filter("tid is not null")
        .groupBy(*LINE_KEY)
        .agg(
            F.expr("max(value) filter (where not is_child)").alias("reported"),
            F.expr("sum(value) filter (where is_child)").alias("children_total"),
            F.count_if("is_child").alias("child_count"),
        )
        .filter("reported != children_total")
        .selectExpr(
            *LINE_KEY,
            "reported",
            "children_total",
            "reported - children_total as difference",
            "child_count",
        )
    )


def roll_up_line_hierarchy(lines: DataFrame) -> DataFrame:
    """Return each line's position in the statement hierarchy and the total of its leaf lines."""
    nodes = lines.selectExpr(
        *STATEMENT_KEY,
        "tid as node",
        "parent_tid as parent",
        "coalesce(value_chosen, 0) as value",
    )
    return roll_up(nodes, STATEMENT_KEY).withColumnsRenamed(
        {"node": "tid", "root": "root_tid"}
    )
