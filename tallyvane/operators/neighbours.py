"""Approximate nearest neighbour search in low dimensions using space-filling curves.

Based on Zhang, Li and Jestes, "Efficient Parallel kNN Joins for Large Data in MapReduce" (2012).
Points are sorted along several randomly rotated Z-order curves, and each curve is split into
equal-sized blocks. Nearby points share a block on most curves, so a per-block search finds them.
Blocks are assigned by position rather than hash value, so dense clusters or duplicate points
produce more blocks instead of larger ones. The cost is linear in the number of points.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyvane.operators.ranking import with_position

_BITS_PER_AXIS = 16


def nearest_neighbours(
    points: DataFrame,
    key: str,
    axes: Sequence[str],
    count: int,
    seed: int = 0,
    num_curves: int = 8,
    block_rows: int = 1024,
) -> DataFrame:
    """Find the approximate ``count`` nearest neighbours for each bigint ``key``, excluding itself.

    Coordinates must be in [-1, 1]. Returns a 1-based ``neighbour_rank``, ``neighbour`` and the
    exact Euclidean ``distance``. The search is exact for up to ``block_rows`` points; beyond
    that, more curves or larger blocks improve recall.
    """
    if block_rows <= 2 * count:
        raise ValueError(
            "a block must be more than twice as long as the number of neighbours"
        )
    axes = list(axes)
    encoded = _with_curve_codes(points.select(key, *axes), axes, num_curves, seed)
    num_blocks_sql = f"((group_size + {block_rows - 1:d}) div {block_rows:d})"
    candidates = (
        with_position(encoded, ["curve"], ["code", key])
        .selectExpr(
            key, *axes, "curve", f"position * {num_blocks_sql} div group_size as block"
        )
        .groupBy("curve", "block")
        .applyInPandas(
            lambda block: _search_block(block.sort_values(key), key, axes, count),
            f"{key} bigint, neighbour bigint, distance double",
        )
    )
    rank = F.row_number().over(Window.partitionBy(key).orderBy("distance", "neighbour"))
    return (
        candidates.repartition(key)
        .dropDuplicates([key, "neighbour"])
        .select(key, rank.alias("neighbour_rank"), "neighbour", "distance")
        .where(F.col("neighbour_rank") <= count)
    )


def _search_block(
    block: pd.DataFrame, key: str, axes: list[str], count: int
) -> pd.DataFrame:
    """Return each point's ``count`` nearest neighbours within the block. Runs on an executor."""
    keys = block[key].to_numpy()
    coords = block[axes].to_numpy()
    count = min(count, len(block) - 1)
    # Squared distance, omitting a term that is constant across all neighbours of a point.
    scores = (coords**2).sum(axis=1) - 2 * coords @ coords.T
    np.fill_diagonal(scores, np.inf)
    nearest = np.argpartition(scores, count, axis=1)[:, :count]
    distance = np.linalg.norm(coords[nearest] - coords[:, None], axis=2)
    return pd.DataFrame(
        {
            key: keys.repeat(count),
            "neighbour": keys[nearest].ravel(),
            "distance": distance.ravel(),
        }
    )


def _with_curve_codes(
    points: DataFrame, axes: list[str], num_curves: int, seed: int
) -> DataFrame:
    """Return one row per point and ``curve``, with its binary Z-order ``code`` as the sort key."""
    rng = np.random.default_rng(seed)
    max_norm = np.sqrt(len(axes))
    rotations = [
        np.linalg.qr(rng.normal(size=(len(axes), len(axes)))).Q
        for _ in range(num_curves)
    ]
    shifts = rng.uniform(max_norm, 3 * max_norm, size=(num_curves, len(axes)))
    bit_positions = np.arange(_BITS_PER_AXIS)[::-1, None]

    def encode(batches):
        for batch in batches:
            for curve, (rotation, shift) in enumerate(zip(rotations, shifts)):
                normalized = (batch[axes].to_numpy() @ rotation + shift) / (
                    4 * max_norm
                )
                cells = (normalized * 2 ** len(bit_positions)).astype(np.int64)
                # A Z-order code interleaves the bits of all axes, most significant first.
                bits = (cells[:, None, :] >> bit_positions & 1).reshape(len(batch), -1)
                yield batch.assign(
                    curve=curve, code=list(map(bytes, np.packbits(bits, axis=1)))
                )

    return points.mapInPandas(
        encode, f"{points.schema.toDDL()}, curve int, code binary"
    )
