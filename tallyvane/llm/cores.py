"""Find cores of large near-duplicate groups: members linked without pairwise comparison.

A group of n near-duplicates has O(n^2) pairs. However, two items close enough to the same centroid
must be similar, and comparing every member with a centroid is only O(n). Pairs within such a core
can then be skipped. The bounds hold for any centroid, so a poor choice only shrinks the core and
never changes the result.

Cores are returned as link summaries: each member's ``id``, the core's minimum id as ``root``, and
``n_links``, the number of other items in the core.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.llm.arrays import matrix_to_list_array
from tallyvane.llm.links import LINK_SUMMARY_SCHEMA
from tallyvane.llm.vectors import as_matrix, normalise_rows
from tallyvane.operators.skew import skew_join
from tallyvane.sources import schemas


def shingle_cores(
    sets: DataFrame,
    skewed_blocks: DataFrame,
    threshold: Fraction,
    require_clique: bool = True,
) -> DataFrame:
    """Find cores centred on the shingles shared by most sets in each skewed block.

    Two sets containing ``a`` and ``b`` of a centroid's ``n`` shingles share at least ``a + b - n``.
    If ``require_clique`` is false, a set only has to link to the member with the highest slack.
    The cores are then larger and still connected, but ``n_links`` no longer counts direct links.
    """
    if skewed_blocks.isEmpty():
        return _empty_cores(sets)
    postings = sets.withColumn("shingle", F.explode("shingles")).drop("shingles")
    block_sizes = (
        skew_join(sets, skewed_blocks, ["block"])
        .groupBy("block")
        .agg(F.count("*").alias("n_sets"))
    )
    # Assign each shingle to the largest block, so a group spanning several gets one centroid.
    centroids = scratch.materialize_to_parquet(
        skew_join(postings, scratch.materialize_to_parquet(block_sizes), ["block"])
        .groupBy("shingle", "n_sets", "block")
        .count()
        .filter("2 * count > n_sets")
        .groupBy("shingle")
        .agg(F.max(F.struct("n_sets", "block"))["block"].alias("centre"))
    )
    overlaps = skew_join(postings, centroids, ["shingle"]).groupBy(
        "id", "size", "copies", "centre"
    )
    centroid_sizes = centroids.groupBy("centre").agg(F.count("*").alias("n"))
    numerator, denominator = threshold.as_integer_ratio()
    # Two sets are guaranteed to link if the sum of their slacks is non-negative.
    slack = F.expr(
        f"{numerator + denominator} * (2 * held - n) - {2 * numerator} * size"
    )
    members = scratch.materialize_to_parquet(
        skew_join(overlaps.agg(F.count("*").alias("held")), centroid_sizes, ["centre"])
        .groupBy("id", "copies")
        .agg(F.max(F.struct(slack.alias("slack"), "centre")).alias("nearest"))
        .select("id", "copies", "nearest.*")
    )
    if require_clique:
        return _summarise_cores(members.filter("slack >= 0"))
    max_slack = members.groupBy("centre").agg(F.max("slack").alias("best"))
    return _summarise_cores(
        skew_join(members, max_slack, ["centre"]).filter("slack + best >= 0")
    )


def find_vector_cores(
    vectors: DataFrame,
    skewed_entries: DataFrame,
    n_tables: int,
    threshold: float,
    width: int,
) -> DataFrame:
    """Find cores around the mean direction of vectors sharing skewed buckets in most LSH tables.

    ``skewed_entries`` has an ``id`` and ``block`` for each entry in a skewed bucket. Two vectors
    within half the threshold angle of a centroid are within the full angle of each other.
    """
    counted = skewed_entries.withColumn(
        "n_crowds", F.count("*").over(Window.partitionBy("id"))
    )
    candidates = scratch.materialize_to_parquet(
        counted.filter(2 * F.col("n_crowds") > n_tables).select("id", "block")
    )
    if candidates.isEmpty():
        return _empty_cores(vectors)
    block_min_ids = candidates.groupBy("block").agg(F.min("id").alias("leader"))
    centroid_id = F.mode("leader", deterministic=True).alias("centre")
    assignments = (
        skew_join(candidates, block_min_ids, ["block"]).groupBy("id").agg(centroid_id)
    )

    @F.arrow_udf("array<double>")
    def normalise_vectors(batch: pa.Array) -> pa.Array:
        return matrix_to_list_array(normalise_rows(as_matrix(batch, width)))

    members = vectors.join(assignments, "id").withColumn(
        "unit", normalise_vectors("vector")
    )
    members = scratch.materialize_to_parquet(
        members.select("id", "copies", "centre", "unit")
    )
    centroids = (
        members.select("centre", F.posexplode("unit").alias("axis", "x"))
        .groupBy("centre", "axis")
        .agg(F.sum("x").alias("x"))
        .groupBy("centre")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "x")))["x"],
            F.expr("sqrt(sum(x * x))"),
        )
        .toDF("centre", "total", "length")
    )
    dot = F.expr(
        "aggregate(zip_with(unit, total, (a, b) -> a * b), 0d, (sum, x) -> sum + x)"
    )
    # The epsilon defers cases within floating-point error to the exact comparison.
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    core_members = skew_join(members, centroids, ["centre"]).filter(
        dot > min_cosine * F.col("length")
    )
    return _summarise_cores(
        scratch.materialize_to_parquet(core_members.select("id", "copies", "centre"))
    )


def with_core(items: DataFrame, cores: DataFrame) -> DataFrame:
    """Add a ``core`` column with each item's core id, or null if it has none."""
    return items.join(cores.selectExpr("id", "root as core"), "id", "left")


def core_labels(tile: pa.Table) -> np.ndarray:
    """Label rows by core, falling back to id. Rows with the same label need no comparison."""
    return pc.coalesce(tile["core"], tile["id"]).to_numpy()


def _empty_cores(df: DataFrame) -> DataFrame:
    return schemas.empty_table(df.sparkSession, schemas.parse(LINK_SUMMARY_SCHEMA))


def _summarise_cores(members: DataFrame) -> DataFrame:
    totals = members.groupBy("centre").agg(
        F.min("id").alias("root"), F.sum("copies").alias("n")
    )
    summary = skew_join(members, totals, ["centre"])
    return scratch.materialize_to_parquet(
        summary.selectExpr("id", "root", "n - copies as n_links")
    )
