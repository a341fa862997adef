"""Seeded random sampling with an exact sample size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyvane import scratch


def exact_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or raise if there are too few.

    Adds a 1-based ``draw_no`` and ``candidates``, the input row count. The sample depends only
    on ``seed`` and the unique ``key``, not on row order or partitioning.
    """
    if size < 1:
        raise ValueError(f"the sample size must be positive, not {size}")
    population = scratch.checkpoint(df)
    row_count = population.count()
    if row_count < size:
        raise ValueError(f"cannot draw {size} from {row_count} candidates")
    sample = (
        population.withColumn("_lot", F.xxhash64(F.lit(seed), key))
        .orderBy("_lot", key)
        .limit(size)
    )
    return sample.select(
        F.row_number().over(Window.orderBy("_lot", key)).alias("draw_no"),
        *df.columns,
        F.lit(row_count).cast("bigint").alias("candidates"),
    )
