"""Test nearest neighbour search against a brute-force baseline."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyvane.llm.hilbert import hilbert_index
from tallyvane.llm.neighbours import SearchConfig, nearest_neighbours
from tallyvane.llm.vectors import as_matrix, pack_vector
from tests.compare import rows
from tests.llm.corpora import with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def measure_search_recall(spark, vectors, config):
    """Query every tenth vector, validate ranks and scores, and return the result and true recall."""
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA).cache()
    result = nearest_neighbours(df, df.filter("vec_id % 10 = 0"), config)
    actual = np.array(rows(result.found)).reshape(-1, config.k, 4)
    query_ids = actual[:, 0, 0].astype(int)
    neighbour_ids = actual[:, :, 2].astype(int)
    assert query_ids.tolist() == list(range(0, len(vectors), 10))
    assert (actual[:, :, 1] == np.arange(1, config.k + 1)).all()
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    np.testing.assert_allclose(
        actual[:, :, 3], np.take_along_axis(scores, neighbour_ids, 1), 1e-12
    )
    assert (np.diff(actual[:, :, 3]) < 0).all()
    return result, np.mean(actual[:, :, 3] >= np.sort(scores)[:, [-config.k]] - 1e-9)


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("kind, size", [("float", 4), ("double", 8), ("int", 8)])
def test_vector_packing_is_lossless(spark, kind, size):
    df = spark.createDataFrame(
        [(1, [0.1, -3.0, 16777217.0]), (2, [7.0])], VECTOR_SCHEMA
    )
    vector = F.col("embedding").cast(f"array<{kind}>")
    original, packed = df.select(vector, pack_vector(vector, 3)).toArrow().columns
    assert np.array_equal(as_matrix(packed, 3), as_matrix(original, 3))
    assert len(packed[1].as_py()) == 3 * size and as_matrix(packed[:0], 3).shape == (
        0,
        3,
    )


def test_clustered_vectors_need_only_narrow_windows(spark):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.standard_normal((120, 32)), 25, axis=0)
    vectors = rng.permutation(vectors + 0.1 * rng.standard_normal(vectors.shape))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    result, recall = measure_search_recall(
        spark, vectors, SearchConfig(k=10, sample_queries=60)
    )
    assert recall >= 0.9 and result.window < 30


def test_windows_widen_for_unclustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.2, 3, (3000, 1))
    result, recall = measure_search_recall(
        spark, vectors, SearchConfig(sample_queries=60, block_rows=128)
    )
    assert recall >= 0.9 and abs(recall - result.sample_recall) < 0.05


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    vectors = np.random.default_rng(2).standard_normal((900, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        df, df.filter("vec_id in (3, 600)"), SearchConfig(k=3)
    ).found
    assert [row[2] for row in rows(neighbours_df)] == [0, 6, 9, 0, 3, 6]


def test_handles_edge_case_vectors_and_fewer_than_k_rows(spark):
    data = list(
        enumerate([None, [], [0.0, 0.0], [1.0, None], [math.nan], [math.inf]], start=10)
    )
    data += [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [-1.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    df = with_clashing_columns(
        spark.createDataFrame(data, VECTOR_SCHEMA), "score", "rank"
    )
    neighbours_df = nearest_neighbours(df, df.filter("vec_id != 2")).found
    assert rows(neighbours_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -2.0),
    ]
    single_id_df = df.filter("vec_id = 1")
    for corpus_df, query_df in (
        (single_id_df, single_id_df),
        (df, df.limit(0)),
        (df.limit(0), df),
    ):
        assert rows(nearest_neighbours(corpus_df, query_df).found) == []
