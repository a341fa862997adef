"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the length of the longest path, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.operators.skew import skew_join


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to its ``component``, identified by the smallest reachable node.

    The smallest node of each component is omitted from the output.
    """
    current_edges = scratch.materialize_to_parquet(
        edges.select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .filter("high > low")
        .distinct()
    )
    while not _is_star_forest(current_edges):
        previous_edges = current_edges
        current_edges = scratch.materialize_to_parquet(
            _small_star(_large_star(current_edges))
        )
        scratch.delete_materialized(previous_edges)
    return current_edges.selectExpr("high as node", "low as component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) as low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) as high", "lowest as low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) as (node, points_down)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("any(points_down) and count(*) > 1").alias("open")
    )
    return degrees.filter("open").isEmpty()
