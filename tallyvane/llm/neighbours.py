"""Approximate maximum inner product search on shifted space-filling curves (Liao et al., 2001).

Rows and queries are range-partitioned along several Hilbert curves. Each query is scored exactly
against the rows in a window around it on each curve, and the top-k results are merged. The window
size is calibrated as the smallest that reaches the target recall on a sample of queries, with brute
force as ground truth. Clustered vectors need only narrow windows; unstructured vectors need windows
so wide that the search costs as much as brute force. Curves are searched sequentially, so only one
shuffled copy of the vectors exists at a time, and each pass prunes rows that score below a query's
current k-th best.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.llm import arrays
from tallyvane.llm.hilbert import HilbertCurves
from tallyvane.llm.prefix_sums import with_running_totals
from tallyvane.llm.tiles import compare_in_tiles, find_skewed_blocks
from tallyvane.llm.vectors import as_matrix, prepare_vectors, pack_vector
from tallyvane.operators.union import union_by_name

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
# Neighbour lists sort by negated score and then id, which puts the nearest first.
_TOP_K_SCHEMA = "query_id long, nearest array<struct<negated: double, vec_id: long>>"


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. Samples only fit the curves and window size; every row is indexed."""

    k: int = 20
    recall: float = 0.95
    n_curves: int = 8
    sample_rows: int = 2048
    sample_queries: int = 256
    # A task scores at most this many rows at once, against about half as many queries.
    block_rows: int = 2048
    seed: int = 0

    def __post_init__(self):
        if self.k < 1 or self.n_curves < 1 or not 0 < self.recall <= 1:
            raise ValueError(
                "k and n_curves must be at least 1, and recall above 0 and at most 1"
            )


@dataclass(frozen=True)
class SearchResult:
    """The neighbours ``found``, the ``window`` radius and the recall measured on sample queries."""

    found: DataFrame
    window: int
    sample_recall: float


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> SearchResult:
    """Find each query's top ``k`` rows by inner product, excluding the row with the same id.

    ``found`` has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact inner
    product in double precision. Ties go to the smaller id. If there are fewer than ``k`` rows, all
    are returned.

    Vectors are skipped if they have a null id, are null, empty or zero, or contain a null or
    non-finite value. Duplicate ids keep the greatest vector. Shorter vectors are zero-padded.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    points = scratch.materialize_to_parquet(
        prepare_vectors(rows, id_column, vector_column)
        .withColumn("is_query", F.lit(False))
        .union(
            prepare_vectors(queries, id_column, vector_column).withColumn(
                "is_query", F.lit(True)
            )
        )
        .filter("usable")
        .drop("usable")
    )
    norm = F.expr("aggregate(vector, 0d, (norm, x) -> hypot(norm, x))")
    width, max_norm, has_queries = points.agg(
        F.max(F.size("vector")),
        F.max(F.when(~F.col("is_query"), norm)),
        F.max("is_query"),
    ).first()
    if max_norm is None or not has_queries:
        return SearchResult(
            rows.sparkSession.createDataFrame([], _RESULT_SCHEMA), 0, 1.0
        )
    sample = _sample(points.filter("not is_query"), config.sample_rows)
    curves = HilbertCurves(
        as_matrix(sample["vector"], width), max_norm, config.n_curves, config.seed
    )
    positions = scratch.materialize_to_parquet(
        _compute_curve_positions(points, curves, width)
    )
    offsets = _measure_neighbour_offsets(points, positions, width, config)
    min_window = (
        np.quantile(offsets, config.recall, method="higher") if len(offsets) else 0
    )
    window = max(int(min_window), config.k + 1)
    indexed = scratch.materialize_to_parquet(
        _with_curve_positions(points, positions, width, config.n_curves)
    )
    scratch.delete_materialized(points, positions)
    ranked = _explode_ranked_neighbours(_search_windows(indexed, window, width, config))
    return SearchResult(
        ranked, window, float(np.mean(offsets <= window)) if len(offsets) else 1.0
    )


def _sample(points: DataFrame, size: int) -> pa.Table:
    return points.orderBy(F.xxhash64("id")).limit(size).select("id", "vector").toArrow()


def _compute_curve_positions(
    points: DataFrame, curves: HilbertCurves, width: int
) -> DataFrame:
    """Compute each point's position (``place``) per curve as a running count of non-query rows."""

    @F.arrow_udf("array<long>")
    def curve_keys(vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        is_query = is_query.to_numpy(zero_copy_only=False)
        return arrays.matrix_to_list_array(
            curves.keys(as_matrix(vectors, width), is_query)
        )

    keys = points.withColumn("keys", curve_keys("vector", "is_query"))
    keys = scratch.materialize_to_parquet(keys.drop("vector"))
    exploded = keys.select("id", "is_query", F.posexplode("keys").alias("curve", "key"))
    # Sort a query before rows with the same key, next to the smallest ids, which win ties.
    sort_keys = ["key", F.desc("is_query"), "id"]
    is_row = (~F.col("is_query")).cast("int")
    positions = with_running_totals(
        exploded, ["curve"], sort_keys, {"place": is_row}
    ).drop("key")
    scratch.delete_materialized(keys)
    return positions


def _with_curve_positions(
    points: DataFrame, positions: DataFrame, width: int, n_curves: int
) -> DataFrame:
    """Add each point's per-curve positions (``places``) and pack its vector for later passes."""
    per_curve = (
        F.max(F.when(F.col("curve") == n, F.col("place"))) for n in range(n_curves)
    )
    by_point = positions.groupBy("id", "is_query").agg(
        F.array(*per_curve).alias("places")
    )
    points = points.withColumn("vector", pack_vector(F.col("vector"), width))
    return points.join(by_point, ["id", "is_query"])


def _measure_neighbour_offsets(
    points: DataFrame, positions: DataFrame, width: int, config: SearchConfig
) -> np.ndarray:
    """Return the minimum offset across curves from each sampled query to each true neighbour."""
    query_sample = _sample(points.filter("is_query"), config.sample_queries)
    query_sample = query_sample.append_column(
        "floor", pa.nulls(len(query_sample), pa.float64())
    )

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), config.block_rows):
                block = pa.table(batch.slice(start, config.block_rows))
                yield from _find_local_top_k(
                    width, config.k, block, query_sample
                ).to_batches()

    ground_truth = _merge_top_k(
        points.filter("not is_query").mapInArrow(brute_force, _TOP_K_SCHEMA), config.k
    )
    query_positions = positions.filter("is_query").selectExpr(
        "id as query_id", "curve", "place as start"
    )
    row_positions = positions.filter("not is_query").selectExpr(
        "id as vec_id", "curve", "place"
    )
    offsets = (
        _explode_ranked_neighbours(ground_truth)
        .join(query_positions, "query_id")
        .join(row_positions, ["vec_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.expr("abs(place - start)")).alias("gap"))
    )
    return offsets.toArrow()["gap"].to_numpy()


def _search_windows(
    indexed: DataFrame, window: int, width: int, config: SearchConfig
) -> DataFrame:
    """Split the curves into blocks and score each query against the blocks its windows overlap."""
    block_rows = min(config.block_rows, window // 2)
    points = indexed.withColumn("floor", F.lit(None).cast("double"))
    rows = points.filter("not is_query")
    queries = scratch.materialize_to_parquet(points.filter("is_query"))
    n_rows = rows.count()
    position = F.expr("places[curve]")
    radius = F.when(F.col("is_query"), window).otherwise(0)
    bounds = F.greatest(position - radius, F.lit(1)), F.least(
        position + radius, F.lit(n_rows)
    )
    block_range = F.sequence(*(F.floor(bound / block_rows) for bound in bounds))

    def assign_blocks(df: DataFrame, curves: list[int]) -> DataFrame:
        return (
            df.withColumn("curve", F.explode(F.lit(curves)))
            .withColumn("step", F.explode(block_range))
            .selectExpr(
                "id", "vector", "floor", f"step * {config.n_curves} + curve as block"
            )
        )

    curves = list(range(config.n_curves))
    skewed_blocks = find_skewed_blocks(
        assign_blocks(queries, curves), F.lit(2), config.block_rows
    )
    score_tile = partial(_find_local_top_k, width, config.k)
    top_k = []
    bounded_queries = queries
    for curve in curves:
        sides = assign_blocks(rows, [curve]), assign_blocks(bounded_queries, [curve])
        candidates = compare_in_tiles(*sides, skewed_blocks, score_tile, _TOP_K_SCHEMA)
        previous = top_k
        top_k = [
            scratch.materialize_to_parquet(
                _merge_top_k(union_by_name([candidates, *top_k]), config.k)
            )
        ]
        scratch.delete_materialized(*previous)
        min_scores = top_k[0].select(
            "query_id", -F.get("nearest", config.k - 1)["negated"]
        )
        bounded_queries = queries.drop("floor").join(
            min_scores.toDF("id", "floor"), "id", "left"
        )
    scratch.delete_materialized(indexed, queries, skewed_blocks)
    return top_k[0]


def _find_local_top_k(
    width: int, k: int, rows: pa.Table, queries: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` in ``rows``, using its ``floor`` as a pruning threshold."""
    row_ids = rows["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    row_matrix = as_matrix(rows["vector"], width)
    query_matrix = as_matrix(queries["vector"], width)
    query_idx, row_idx = _select_candidates(
        query_matrix, row_matrix, queries["floor"].fill_null(-np.inf).to_numpy(), k + 1
    )
    is_not_self = query_ids[query_idx] != row_ids[row_idx]
    query_idx = query_idx[is_not_self]
    row_idx = row_idx[is_not_self]
    scores = np.zeros(len(query_idx))
    for query_axis, row_axis in zip(query_matrix.T.copy(), row_matrix.T.copy()):
        scores += query_axis[query_idx] * row_axis[row_idx]
    top_k = np.lexsort((row_ids[row_idx], -scores, query_idx))[
        arrays.position_in_run(query_idx) < k
    ]
    starts = arrays.find_run_starts(query_idx[top_k])
    entries = pa.StructArray.from_arrays(
        [-scores[top_k], row_ids[row_idx[top_k]]], ["negated", "vec_id"]
    )
    nearest = pa.ListArray.from_arrays(
        np.append(starts, len(top_k)).astype(np.int32), entries
    )
    return pa.table(
        {"query_id": query_ids[query_idx[top_k[starts]]], "nearest": nearest}
    )


def _select_candidates(
    query_matrix: np.ndarray, row_matrix: np.ndarray, min_scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the pairs that may rank in a query's top ``k``."""
    # Matrix product rounding varies between blocks, so these scores are only used for pruning.
    approx_scores = query_matrix @ row_matrix.T
    error = (
        1e-15
        * query_matrix.shape[1]
        * np.abs(query_matrix).sum(axis=1)
        * np.abs(row_matrix).max(initial=0)
    )
    pruned = approx_scores < (min_scores - error)[:, None]
    if len(
        over_limit := np.flatnonzero(
            np.count_nonzero(pruned, axis=1) < len(row_matrix) - k
        )
    ):
        approx_scores = approx_scores[over_limit]
        kth_scores = np.partition(approx_scores, -k)[:, -k]
        pruned[over_limit] |= approx_scores < (kth_scores - error[over_limit])[:, None]
    return np.unravel_index(np.flatnonzero(~pruned), pruned.shape)


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidate lists into a single deduplicated top-``k`` list."""
    # A row appears at most twice: once from this curve and once from the previous top k.
    top_2k = F.slice(F.sort_array(F.flatten(F.collect_list("nearest"))), 1, 2 * k)
    top_k = F.slice(F.array_distinct(top_2k), 1, k)
    return candidates.groupBy("query_id").agg(top_k.alias("nearest"))


def _explode_ranked_neighbours(top_k: DataFrame) -> DataFrame:
    return top_k.select("query_id", F.posexplode("nearest")).selectExpr(
        "query_id", "pos + 1 as rank", "col.vec_id", "-col.negated as score"
    )
