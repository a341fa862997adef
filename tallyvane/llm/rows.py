"""Shared operator helpers for Arrow batch sizing, word counts, deduplication and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.llm.arrays import SLICE_BYTES
from tallyvane.operators.skew import broadcast_if_small, split_by_group_size

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES``, unless the session already sets a limit.

    A default batch of documents is tens of megabytes, and each task holds several copies off-heap.
    The setting is not restored, because Spark only reads it when an action runs.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, SLICE_BYTES)


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def deduplicate_by_key(df: DataFrame, key: Column, preference: Column) -> DataFrame:
    """Keep the row with the highest ``preference`` for each key.

    All rows with a null key are kept. Only rows with duplicate keys are shuffled.
    """
    keyed = df.select(
        key.alias("key"),
        F.struct(preference).alias("preference"),
        F.struct("*").alias("row"),
    )
    unique, duplicates = split_by_group_size(
        keyed.filter("key is not null"), ["key"], max_rows=1
    )
    if duplicates is None:
        return df
    deduplicated = duplicates.groupBy("key").agg(
        F.max_by("row", "preference").alias("row")
    )
    passthrough = unique.unionByName(keyed.filter("key is null"))
    return passthrough.select("row").union(deduplicated.select("row")).select("row.*")


def sample_per_label(df: DataFrame, rows_per_label: int) -> DataFrame:
    """Sample about ``rows_per_label`` distinct rows per ``label``, or all if a label has fewer.

    Rows are filtered by hash during the scan, so unsampled rows are never shuffled. Duplicate rows
    count once, and rows containing nulls are dropped.
    """
    df = df.dropna()
    row_hash = F.xxhash64(*df.columns)
    counts = df.groupBy("label").agg(F.count_distinct(row_hash).alias("count"))
    counts = broadcast_if_small(scratch.materialize_to_parquet(counts))
    hash_fraction = F.shiftrightunsigned(row_hash, 11) / 2**53
    sampled = df.join(counts, "label").filter(
        hash_fraction * F.col("count") < rows_per_label
    )
    return sampled.select(*df.columns).distinct()
