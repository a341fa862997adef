"""Upsert for storage formats that do not support ``MERGE INTO``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyvane.operators import skew

# Bloom filter size in 64-bit words. Limits the broadcast to a few tens of megabytes.
_FILTER_WORDS = 2**20


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    newest_by: str | None = None,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert ``source`` into ``target`` and return one row per key.

    Keys must be unique on each side. With ``newest_by``, a target row with a greater value in
    that column is kept, so batches can arrive out of order. The added ``replaced`` column flags
    source rows that replaced a target row.

    If the source keys are few enough to broadcast, no rows are shuffled. Otherwise a target row
    is shuffled only if it might match a source row on all but the last key column. Both inputs
    are scanned several times, so they should be materialized tables.

    Source rows and shuffled rows are sorted within partitions; all others keep their order. The
    shuffle scatters adjacent keys, so only the shuffled rows are passed to ``arrange``.
    """
    if skew.has_at_most(source, skew.MAX_BROADCAST_KEYS // len(keys)):
        return _merge_in_place(target, source, keys, newest_by)
    candidates, unmatched = _split_by_possible_match(target, source, keys[:-1] or keys)
    merged = arrange(_merge_by_range(candidates, source, keys, newest_by))
    return merged.unionByName(unmatched.withColumn("replaced", F.lit(False)))


def _split_by_possible_match(
    target: DataFrame, source: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``target`` into rows that may match ``source`` on ``columns`` and rows that cannot.

    Uses a bounded-size Bloom filter, so the false positive rate rises as the filter fills up.
    """
    key_hash = F.xxhash64(*columns)
    one = F.lit(1).cast("bigint")
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 46, 52)
    )
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = (
        skew.with_key_types(source, target, columns)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    probed = target.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return (
        probed.filter(may_match).select(*target.columns),
        probed.filter(~may_match).select(*target.columns),
    )


def _merge_in_place(
    target: DataFrame, source: DataFrame, keys: Sequence[str], newest_by: str | None
) -> DataFrame:
    # Structs make the key comparison null-safe and order a null version before any other.
    helper_cols = {"_key": F.struct(*keys), "_age": F.struct(newest_by or F.lit(0))}
    old = target.withColumns(helper_cols)
    new = source.withColumns(helper_cols)
    new_versions = F.broadcast(new.selectExpr("_key", "_age as _claim"))
    unchanged = old.join(new_versions, "_key", "left").filter(
        "_claim is null or _claim < _age"
    )
    old_versions = F.broadcast(
        old.join(new_versions, "_key").selectExpr("_key", "_age as _rival")
    )
    upserts = new.join(old_versions, "_key", "left").filter(
        "_rival is null or _rival <= _age"
    )
    return unchanged.select(*target.columns, F.lit(False).alias("replaced")).union(
        upserts.select(*target.columns, F.isnotnull("_rival")).sortWithinPartitions(
            *keys
        )
    )


def _merge_by_range(
    target: DataFrame, source: DataFrame, keys: Sequence[str], newest_by: str | None
) -> DataFrame:
    """Merge with a single shuffle that co-locates rows by key and leaves each partition sorted.

    Each task reads a range of hash buckets. Key ranges would need a scan to find their bounds.
    """
    combined = target.withColumn("_staged", F.lit(False)).unionByName(
        source.withColumn("_staged", F.lit(True))
    )
    precedence = [F.desc_nulls_last(newest_by)] if newest_by else []
    key_window = Window.partitionBy(*keys).orderBy(*precedence, F.desc("_staged"))
    return (
        combined.withColumns(
            {
                "_place": F.row_number().over(key_window),
                "replaced": F.col("_staged")
                & F.lead("_staged").over(key_window).isNotNull(),
            }
        )
        .filter("_place = 1")
        .drop("_place", "_staged")
    )
