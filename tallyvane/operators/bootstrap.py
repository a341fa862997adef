"""Distributed bootstrap of the mean, for groups too large to resample in a single task."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane.operators.ranking import with_position


def bootstrap_means(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    num_resamples: int,
    seed: int,
    block_rows: int = 2048,
) -> DataFrame:
    """Compute the ``mean`` of each ``resample`` per group; resample 0 is the original sample.

    Each resample draws exactly ``group_size`` rows with replacement. Groups are split into blocks
    that are resampled independently, and only the block totals are aggregated.
    """

    def resample_block(block: pd.DataFrame) -> pd.DataFrame:
        group_size, block_idx, group_seed = (
            int(block[c].iloc[0]) for c in ("group_size", "block", "seed")
        )
        draw_counts = _count_block_draws(
            block_idx, block_rows, group_size, num_resamples, group_seed
        )
        values = np.sort(block[value_col].to_numpy(dtype=float))
        samples = np.random.default_rng([group_seed, block_idx, block_idx + 1]).choice(
            values, draw_counts.sum()
        )
        totals = np.bincount(
            np.repeat(np.arange(num_resamples), draw_counts), samples, num_resamples
        )
        group_keys = block[[*group_cols, "group_size"]].iloc[[0] * (num_resamples + 1)]
        return group_keys.assign(
            resample=np.arange(num_resamples + 1), total=[values.sum(), *totals]
        )

    blocks = with_position(df, group_cols, [value_col]).select(
        *group_cols,
        value_col,
        "group_size",
        F.expr(f"position div {block_rows:d}").alias("block"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *group_cols), 1).alias("seed"),
    )
    schema = f"{df.select(*group_cols).schema.toDDL()}, group_size bigint, resample int, total double"
    return (
        blocks.groupBy(*group_cols, "block")
        .applyInPandas(resample_block, schema)
        .groupBy(*group_cols, "group_size", "resample")
        .agg((F.sum("total") / F.col("group_size")).alias("mean"))
    )


def _count_block_draws(
    block_idx: int, block_rows: int, group_size: int, num_resamples: int, seed: int
) -> np.ndarray:
    """Return the number of draws allocated to one block for each resample.

    Draws are allocated by bisecting the block range, with a seeded binomial split at each step.
    Every block reproduces the same splits along its path, so the counts sum to ``group_size``.
    """
    low = 0
    high = (group_size + block_rows - 1) // block_rows
    draw_counts = np.full(num_resamples, group_size)
    while high - low > 1:
        middle = (low + high) // 2
        rows_in_range = min(high * block_rows, group_size) - low * block_rows
        lower_fraction = (middle - low) * block_rows / rows_in_range
        lower_counts = np.random.default_rng([seed, low, high]).binomial(
            draw_counts, lower_fraction
        )
        if block_idx < middle:
            high, draw_counts = middle, lower_counts
        else:
            low = middle
            draw_counts = draw_counts - lower_counts
    return draw_counts
