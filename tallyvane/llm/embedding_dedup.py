"""Detect near-duplicate embeddings with random-hyperplane LSH (Charikar, 2002).

Two vectors at angle theta fall on the same side of a random hyperplane with probability
1 - theta/pi. Each hash table buckets vectors by their sign bits for a set of hyperplanes. The first
pass shuffles only compact sketches, the sign bits for additional hyperplanes. Full vectors are then
shuffled only to buckets containing a similar sketch, where exact cosine similarity is computed.
Each link is counted in the first table where the pair collides. Vectors in the same core of a large
group are guaranteed to link and are not compared.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.llm.arrays import matrix_to_list_array
from tallyvane.llm.cores import core_labels, find_vector_cores, with_core
from tallyvane.llm.links import LINK_SUMMARY_SCHEMA, label_components, summarise_links
from tallyvane.llm.tiles import find_skewed_blocks
from tallyvane.llm.vectors import (
    as_matrix,
    prepare_vectors,
    pack_vector,
    normalise_rows,
)
from tallyvane.operators.skew import skew_join

# Larger buckets are split into parts of about this many vectors. Each pair of parts forms a tile.
PART_SIZE = 768
_MEAN_BUCKET_SIZE = 256
_MIN_PLANES = 8
SKETCH_BITS = 128
# Fraction of the miss rate allocated to the sketch filter; the rest goes to the LSH tables.
_SKETCH_MISS_FRACTION = 0.1


def choose_lsh_layout(
    n_vectors: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Choose the table count and planes per table to keep buckets small and meet ``miss_rate``."""
    n_planes = max(_MIN_PLANES, (n_vectors // _MEAN_BUCKET_SIZE).bit_length())
    collision_prob = (1 - math.acos(threshold) / math.pi) ** n_planes
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), n_planes


def max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the sketch Hamming distance cutoff required to meet ``miss_rate``."""
    p_flip = math.acos(threshold) / math.pi
    p_miss = 0.0
    for bits in range(SKETCH_BITS, 0, -1):
        p_miss += (
            math.comb(SKETCH_BITS, bits)
            * p_flip**bits
            * (1 - p_flip) ** (SKETCH_BITS - bits)
        )
        if p_miss > miss_rate:
            return bits
    return 0


def group_similar_embeddings(
    rows: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns each vector's integer id, ``n_links``, ``component_id`` (the minimum id in its connected
    component) and ``kept`` (whether the two ids are equal). Pairs below the threshold are never
    linked. A pair exactly at the threshold is missed with probability at most ``miss_rate``
    regardless of input size, and more similar pairs are missed less often.

    Null, empty and zero vectors, and those with null or non-finite elements, have no links. Rows
    with a null id also have no links and are kept with a null component. Duplicate ids resolve to
    the maximum vector. Shorter vectors are zero-padded. Other columns are ignored, and empty input
    produces empty output.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    vectors = prepare_vectors(rows, id_column, vector_column).withColumn(
        "digest",
        F.expr("if(usable, struct(xxhash64(vector), xxhash64(1, vector)), null)"),
    )
    representatives = scratch.materialize_to_parquet(
        vectors.groupBy("digest")
        .agg(F.min("id"), F.count_if("usable"), F.max(F.size("vector")))
        .toDF("digest", "id", "copies", "width")
        .filter("copies > 0")
    )
    n_vectors, width = representatives.agg(F.count("*"), F.max("width")).first()
    distinct = vectors.select("id", "vector").join(
        representatives.select("id", "copies"), "id"
    )
    layout = choose_lsh_layout(
        n_vectors, threshold, (1 - _SKETCH_MISS_FRACTION) * miss_rate
    )
    signed = scratch.materialize_to_parquet(
        _with_signatures(distinct, layout, width or 1, seed)
    )
    tolerance = max_hamming_distance(threshold, _SKETCH_MISS_FRACTION * miss_rate)
    buckets = _explode_buckets(signed).select("id", "block")
    skewed_entries = skew_join(
        buckets, find_skewed_blocks(buckets, F.lit(1), part_size), ["block"]
    )
    cores = find_vector_cores(signed, skewed_entries, layout[0], threshold, width)
    candidate_buckets = scratch.materialize_to_parquet(
        _find_candidate_buckets(with_core(signed, cores), tolerance, part_size)
    )
    entries = signed.join(candidate_buckets, "id").withColumn(
        "block", F.explode("blocks")
    )
    prior_signatures = F.expr("slice(signatures, 1, int(block & 65535)) as earlier")
    entries = entries.select(
        "id", "copies", "vector", "core", "block", prior_signatures
    )

    def summarise_tile_links(tile: pa.Table) -> pa.Table:
        return summarise_links(tile, *_new_links(tile, width, threshold))

    summaries = scratch.materialize_to_parquet(
        _group_into_tiles(entries, part_size).applyInArrow(
            summarise_tile_links, LINK_SUMMARY_SCHEMA
        )
    )
    scratch.delete_materialized(signed, candidate_buckets)
    return label_components(vectors, representatives, summaries.union(cores)).select(
        F.col("id").alias(id_column),
        "n_links",
        "component_id",
        F.expr("id <=> component_id").alias("kept"),
    )


def _with_signatures(
    vectors: DataFrame, layout: tuple[int, int], width: int, seed: int
) -> DataFrame:
    """Pack each vector and add its per-table LSH ``signatures`` and its ``sketch``."""
    rng = np.random.default_rng(seed)
    shapes = {"signatures": layout, "sketch": (SKETCH_BITS // 64, 64)}
    planes = [rng.standard_normal((*shape, width)) for shape in shapes.values()]

    @F.arrow_udf("signatures array<long>, sketch array<long>")
    def hash_vectors(batch: pa.Array) -> pa.Array:
        matrix = normalise_rows(as_matrix(batch, width))
        return pa.StructArray.from_arrays(
            [_sign_bits(matrix, p) for p in planes], list(shapes)
        )

    new_columns = {
        "signs": hash_vectors("vector"),
        "vector": pack_vector(F.col("vector"), width),
    }
    return vectors.withColumns(new_columns).select(*vectors.columns, "signs.*")


def _sign_bits(matrix: np.ndarray, planes: np.ndarray) -> pa.Array:
    """Pack each row's projection sign bits into one integer per group of hyperplanes."""
    bit_weights = 1 << np.arange(planes.shape[1])
    return matrix_to_list_array(
        np.column_stack([(matrix @ group.T > 0) @ bit_weights for group in planes])
    )


def _explode_buckets(signed: DataFrame) -> DataFrame:
    """Explode to one row per vector and LSH table, with the bucket id in ``block``."""
    entries = signed.select("*", F.posexplode("signatures").alias("table", "signature"))
    return entries.withColumn("block", F.expr("shiftleft(signature, 16) + table"))


def _find_candidate_buckets(
    signed: DataFrame, tolerance: int, part_size: int
) -> DataFrame:
    """For each ``id``, find the ``blocks`` containing a similar sketch, at most one per table."""
    sketch_cols = [f"sketch_{n}" for n in range(SKETCH_BITS // 64)]
    flattened = signed.withColumns(
        {name: F.col("sketch")[n] for n, name in enumerate(sketch_cols)}
    )
    entries = _explode_buckets(flattened).select("id", *sketch_cols, "core", "block")

    def filter_by_sketch(tile: pa.Table) -> pa.Table:
        words = (tile[name].to_numpy().view(np.uint64) for name in sketch_cols)
        low, high = _split_tile_indices(tile)
        distances = sum(
            np.bitwise_count(word[low, None] ^ word[high]) for word in words
        )
        labels = core_labels(tile)
        is_match = (distances <= tolerance) & (labels[low, None] != labels[high])
        candidate_indices = np.union1d(
            low[is_match.any(axis=1)], high[is_match.any(axis=0)]
        )
        return tile.select(["id", "core", "block"]).take(candidate_indices)

    candidates = _group_into_tiles(entries, part_size).applyInArrow(
        filter_by_sketch, "id long, core long, block long"
    )
    return candidates.groupBy("id", "core").agg(F.collect_set("block").alias("blocks"))


def _group_into_tiles(entries: DataFrame, part_size: int) -> GroupedData:
    """Split each ``block`` into parts and group by part pair, skipping same-``core`` pairs."""
    block_window = Window.partitionBy("block")
    n_parts = F.ceil(F.col("count") / part_size).cast("int")
    # In a skewed block, each core gets its own contiguous range of parts, as do non-core vectors.
    part_columns = {
        "parts": n_parts,
        "before": F.sum(n_parts).over(block_window.orderBy("core")) - n_parts,
        "skipped": F.when(F.isnull("core"), 0).otherwise(n_parts),
        "total": F.sum(n_parts).over(block_window).cast("int"),
        "load": F.sum("count").over(block_window),
    }
    block_stats = (
        entries.groupBy("block", "core").count().withColumns(part_columns).drop("count")
    )
    skewed_blocks = scratch.materialize_to_parquet(
        block_stats.filter(F.col("load") > part_size)
    )
    other_parts = "transform(array_repeat(0, total - skipped), (_, n) -> if(n < before, n, n + skipped))"
    return (
        skew_join(entries, skewed_blocks, ["block", "core"], "left")
        .fillna({"parts": 1, "before": 0, "skipped": 0, "total": 1})
        .withColumn("part", F.expr("before + pmod(xxhash64(id, block), parts)"))
        .withColumn("other", F.explode(F.expr(other_parts)))
        .selectExpr(
            "*", "least(part, other) as low_part", "greatest(part, other) as high_part"
        )
        .drop(*part_columns, "other")
        .groupBy("block", "low_part", "high_part")
    )


def _split_tile_indices(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of the tile's two parts, which may be the same part."""
    part = tile["part"].to_numpy()
    return [
        np.flatnonzero(part == tile[side].to_numpy())
        for side in ("low_part", "high_part")
    ]


def _new_links(
    tile: pa.Table, width: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of similar pairs that share neither a core nor an earlier LSH bucket."""
    matrix = normalise_rows(as_matrix(tile["vector"], width))
    low, high = _split_tile_indices(tile)
    labels = core_labels(tile)
    is_match = (matrix[low] @ matrix[high].T >= threshold) & (
        labels[low, None] != labels[high]
    )
    left, right = np.nonzero(
        np.triu(is_match, 1) if np.array_equal(low, high) else is_match
    )
    left, right = low[left], high[right]
    for signatures in (
        pc.list_flatten(tile["earlier"]).to_numpy().reshape(len(tile), -1).T
    ):
        no_collision = signatures[left] != signatures[right]
        left = left[no_collision]
        right = right[no_collision]
    return left, right
