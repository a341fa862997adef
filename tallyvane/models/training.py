"""Training data preparation that makes seeded MLlib fits reproducible on any cluster."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyvane import scratch

# Task completion order is nondeterministic, so the last digits of a fitted value vary between runs.
REPORTED_DIGITS = 6

_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 4


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort so the layout depends only on the row count and unique ``key_cols``."""
    num_partitions = max(_MIN_PARTITIONS, math.ceil(row_count / _ROWS_PER_PARTITION))
    return scratch.checkpoint(
        df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
    )
