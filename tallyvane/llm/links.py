"""Cluster duplicates from verified links without materialising all pairs in a cluster.

Exact duplicates are compared through a single representative. Each task emits one summary row per
linked representative rather than per link, and the summaries are merged into connected components.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane.operators.components import connected_components
from tallyvane.operators.skew import skew_join

LINK_SUMMARY_SCHEMA = "id long, root long, n_links long"


def summarise_links(items: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return each linked item's local component root (the minimum id) and its link count.

    ``left`` and ``right`` are row indices into ``items``, which has ``id`` and ``copies`` columns.
    """
    ids, first, inverse = np.unique(
        items["id"].to_numpy(), return_index=True, return_inverse=True
    )
    copies = items["copies"].to_numpy()[first]
    left = inverse[left]
    right = inverse[right]
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return pa.table({"id": ids, "root": ids[root], "n_links": n_links}).filter(
        n_links > 0
    )


def label_components(
    items: DataFrame,
    representatives: DataFrame,
    summaries: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each item's ``id`` and ``carry`` columns with its ``component_id`` and ``n_links``.

    ``items`` has an ``id`` and a ``digest`` shared by exact duplicates; a null digest never links.
    ``representatives`` has the minimum ``id`` and the number of ``copies`` for each digest.
    """
    roots = connected_components(summaries, "id", "root").toDF("id", "root")
    combined = representatives.selectExpr(
        "id", "digest", "id as root", "copies - 1 as n_links"
    )
    for df in (roots, summaries.drop("root")):
        combined = combined.unionByName(df, allowMissingColumns=True)
    labels = combined.groupBy("id").agg(
        F.max("digest").alias("digest"),
        F.min("root").alias("root"),
        F.sum("n_links").alias("n_links"),
    )
    return skew_join(items, labels.drop("id"), ["digest"], "left").select(
        "id",
        *carry,
        F.coalesce("root", "id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )
