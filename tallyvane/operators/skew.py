"""Data skew helpers that keep a hot key from overloading a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch

# A single task processes a group of this size in under a second.
MAX_GROUP_ROWS = 100_000
# Broadcasting this many keys takes a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def has_at_most(rows: DataFrame, max_rows: int) -> bool:
    """Return whether there are at most ``max_rows`` rows, without running a full count."""
    return rows.select(F.lit(1)).offset(max_rows).first() is None


def broadcast_if_small(lookup: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Add a broadcast hint if ``lookup`` has at most ``max_rows`` rows; otherwise leave it as is.

    Intended for joins on low-cardinality keys, where a shuffle would leave most tasks idle.
    """
    return F.broadcast(lookup) if has_at_most(lookup, max_rows) else lookup


def with_key_types(
    lookup: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the keys of ``lookup`` to their types in ``rows``, so equal keys have equal hashes."""
    expected = dict(rows.dtypes)
    actual = dict(lookup.dtypes)
    casts = {
        key: F.col(key).cast(expected[key])
        for key in keys
        if actual[key] != expected[key]
    }
    return lookup.withColumns(casts) if casts else lookup


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``keys`` that lets Spark split hot keys in ``rows``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides are shuffled for
    that join alone. It skips the split when one side is aggregated on the join key, or when the
    next step reuses the join's partitioning. Joining on a struct copy of the key avoids both.
    Spark still broadcasts ``lookup`` if it is small enough.
    """
    join_cols = {"_key_hash": F.xxhash64(*keys), "_key": F.struct(*keys)}
    right = with_key_types(lookup, rows, keys).withColumns(join_cols).drop(*keys)
    return (
        rows.withColumns(join_cols).join(right, list(join_cols), how).drop(*join_cols)
    )


def fan_out_join(
    rows: DataFrame, lookup: DataFrame, key: str, max_fan_out: int = 16
) -> DataFrame:
    """Perform a salted inner join whose output may be much larger than its inputs.

    AQE only sees the input sizes. Each key is therefore salted into a two-dimensional grid, sized
    so that no cell produces much more than ``max_fan_out`` times the key's row count in ``rows``.
    """
    grid_sizes = lookup.groupBy(key).agg(
        F.ceil(F.sqrt(F.count("*") / max_fan_out)).alias("_side")
    )
    # An explicit partition count stops AQE from coalescing partitions that only look small.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [key, "_row", "_column"]

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(grid_sizes, key)
            .withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), "_side"))
            .withColumn(replica_col, F.explode(F.expr("sequence(0, _side - 1)")))
            .drop("_side")
            .repartition(num_partitions, *join_keys)
        )

    joined = add_salt(rows, "_row", "_column").join(
        add_salt(lookup, "_column", "_row"), join_keys
    )
    return joined.drop("_row", "_column")


def split_by_group_size(
    rows: DataFrame, group_by: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups that fit in one task and oversized groups (None if absent).

    This lets an operator use a cheap single-shuffle method for small groups and a more expensive,
    fully distributed one only where needed. The ``group_by`` columns should not be null.
    """
    group_sizes = rows.groupBy(*group_by).count()
    hot_keys = scratch.materialize_to_parquet(
        group_sizes.filter(F.col("count") > max_rows).select(*group_by)
    )
    hot_key_count = hot_keys.count()
    if hot_key_count == 0:
        return rows, None

    def join_hot_keys(how: str) -> DataFrame:
        if hot_key_count > MAX_BROADCAST_KEYS:
            return skew_join(rows, hot_keys, group_by, how)
        return rows.join(F.broadcast(hot_keys), list(group_by), how)

    return join_hot_keys("left_anti"), join_hot_keys("left_semi")
