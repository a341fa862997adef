"""Compute roots, depths and leaf totals in forests of any depth by pointer doubling.

After iteration k, each node holds its ancestor 2**k levels up and the total of the leaves fewer
than 2**k levels below it. Depth d therefore takes log2(d) iterations, with no ancestor lists.
Traversal stops when an iteration resolves no nodes: any remaining nodes are in or below a cycle.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.operators.skew import MAX_GROUP_ROWS, skew_join, split_by_group_size

_RESULT_SCHEMA = (
    "node bigint, root bigint, depth int, high bigint, low bigint, leaf_count bigint"
)
# Both strategies compute exact totals; this expression casts them to bigint or raises on overflow.
_CHECKED_TOTAL = """if(leaf_total is null, null, coalesce(
    try_cast(leaf_total as bigint),
    raise_error(concat('a leaf total of ', leaf_total, ' does not fit a bigint'))))"""


def roll_up(
    nodes: DataFrame, group_cols: Sequence[str], max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute ``root``, ``depth``, ``leaf_total`` and ``leaf_count`` for every node.

    ``nodes`` has the bigint columns ``node`` (unique in its group), ``parent`` and ``value``
    (not null). A node whose parent is not another node of the group is a root. Nodes with no
    reachable root get nulls. A total that overflows a bigint raises an error.
    """
    small_groups, oversized_groups = split_by_group_size(
        nodes, group_cols, max_group_rows
    )
    result = _roll_up_in_tasks(small_groups, group_cols)
    if oversized_groups is not None:
        result = result.unionByName(_roll_up_by_joins(oversized_groups, group_cols))
    return result.withColumn("leaf_total", F.expr(_CHECKED_TOTAL))


def _roll_up_in_tasks(nodes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up size-bounded groups with one shuffle, iterating in memory on each batch of groups."""
    member = F.struct("node", F.coalesce("parent", "node").alias("parent"), "value")
    forests = nodes.groupBy(*group_cols).agg(F.collect_list(member).alias("members"))
    schema = f"{nodes.select(*group_cols).schema.toDDL()}, {_RESULT_SCHEMA}"
    rolled_up = forests.mapInArrow(lambda batches: map(_roll_up_batch, batches), schema)
    total_expr = f"high * {2**32}BD + low as leaf_total"
    return rolled_up.selectExpr(
        *group_cols, "node", "root", "depth", total_expr, "leaf_count"
    )


def _roll_up_batch(forests: pa.RecordBatch) -> pa.RecordBatch:
    """Roll up a batch of forests on an executor.

    ``ancestor_idx`` holds the index of each node's current ancestor, or -1 once past the root.
    """
    forest_idx = forests["members"].value_parent_indices().to_numpy()
    node, parent, value = (
        field.to_numpy() for field in forests["members"].flatten().flatten()
    )
    node_lookup = pd.MultiIndex.from_arrays([forest_idx, node])
    ancestor_idx = node_lookup.get_indexer(
        pd.MultiIndex.from_arrays([forest_idx, parent])
    )
    ancestor_idx[node == parent] = -1

    leaf_count = np.ones(len(node), dtype=np.int64)
    leaf_count[ancestor_idx[ancestor_idx >= 0]] = 0
    # Sum the high and low 32 bits separately to avoid overflow.
    high, low = np.divmod(value * leaf_count, 2**32)
    root = node.copy()
    depth = np.zeros(len(node), dtype=np.int32)
    active = np.flatnonzero(ancestor_idx >= 0)
    stride = 1
    while len(active):
        ancestors = ancestor_idx[active]
        for total in (high, low, leaf_count):
            np.add.at(total, ancestors, total[active])
        root[active], depth[active] = root[ancestors], depth[ancestors] + stride
        ancestor_idx[active] = ancestor_idx[ancestors]
        is_unresolved = ancestor_idx[active] >= 0
        if is_unresolved.all():
            break
        active, stride = active[is_unresolved], stride * 2

    results = {
        "root": root,
        "depth": depth,
        "high": high,
        "low": low,
        "leaf_count": leaf_count,
    }
    return pa.record_batch(
        {
            name: forests[name].take(forest_idx)
            for name in forests.schema.names
            if name != "members"
        }
        | {"node": node}
        | {
            name: pa.array(values, mask=ancestor_idx >= 0)
            for name, values in results.items()
        }
    )


def _roll_up_by_joins(nodes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up groups too large for a single task, using two joins per iteration.

    Only internal nodes are iterated on. Leaves, which make up most nodes, are pre-aggregated into
    their parents and derive their root and depth from them afterwards.
    """
    join_keys = [*group_cols, "node"]
    initial_state = nodes.selectExpr(
        *join_keys,
        "nullif(parent, node) as up",
        "node as root",
        "0 as depth",
        # Totals keep growing within a cycle, so use a wide decimal to avoid overflow.
        "cast(value as decimal(38, 0)) as total",
        "1L as leaves",
    )
    parents = scratch.materialize_to_parquet(
        initial_state.selectExpr(*group_cols, "up as node").distinct()
    )
    leaves = skew_join(initial_state, parents, join_keys, "left_anti")
    internal = skew_join(initial_state, parents, join_keys, "left_semi")
    internal = internal.withColumns({"total": F.lit(0), "leaves": F.lit(0)})

    internal = scratch.materialize_to_parquet(
        _add_descendant_totals(leaves, internal, group_cols)
    )
    active_count = internal.where("up is not null").count()
    stride = 1
    while active_count:
        internal = scratch.materialize_to_parquet(
            _add_descendant_totals(
                internal,
                _jump_to_ancestors(internal, internal, group_cols, stride),
                group_cols,
            )
        )
        unresolved_count = internal.where("up is not null").count()
        if unresolved_count == active_count:
            break
        active_count = unresolved_count
        stride = stride * 2

    return internal.unionByName(
        _jump_to_ancestors(leaves, internal, group_cols, 1)
    ).selectExpr(
        *join_keys,
        "if(up is null, root, null) as root",
        "if(up is null, depth, null) as depth",
        "if(up is null, total, null) as leaf_total",
        "if(up is null, leaves, null) as leaf_count",
    )


def _jump_to_ancestors(
    nodes: DataFrame, ancestors: DataFrame, group_cols: Sequence[str], stride: int
) -> DataFrame:
    """Update each node's pointer, root and depth from its ancestor ``stride`` levels up, if any."""
    ancestor_state = ancestors.selectExpr(
        *group_cols, "node as up", "struct(up, root, depth) as above"
    )
    updates = {
        "up": F.col("above.up"),
        "root": F.coalesce("above.root", "root"),
        "depth": F.coalesce(F.col("above.depth") + stride, "depth"),
    }
    return (
        skew_join(nodes, ancestor_state, [*group_cols, "up"], "left")
        .withColumns(updates)
        .drop("above")
    )


def _add_descendant_totals(
    descendants: DataFrame, nodes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add to each node the totals of the ``descendants`` whose ``up`` pointer references it."""
    descendant_totals = descendants.groupBy(*group_cols, F.col("up").alias("node")).agg(
        F.struct(F.sum("total").alias("total"), F.sum("leaves").alias("leaves")).alias(
            "below"
        )
    )
    sums = {
        name: F.expr(f"{name} + coalesce(below.{name}, 0)")
        for name in ("total", "leaves")
    }
    return (
        skew_join(nodes, descendant_totals, [*group_cols, "node"], "left")
        .withColumns(sums)
        .drop("below")
    )
