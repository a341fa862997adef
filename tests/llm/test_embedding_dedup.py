"""Test embedding near-deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tallyvane.llm import embedding_dedup
from tallyvane.llm.embedding_dedup import (
    SKETCH_BITS,
    group_similar_embeddings,
    max_hamming_distance,
    choose_lsh_layout,
)
from tests.compare import rows
from tests.llm.corpora import with_clashing_columns
from tests.llm.graphs import compute_components_and_degrees

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def deduplicate_brute_force(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)).tolist()
    return edges, [
        (vec_id, degree, component, vec_id == component)
        for vec_id, (component, degree) in enumerate(
            compute_components_and_degrees(len(vectors), edges)
        )
    ]


def test_groups_match_brute_force_with_skewed_bucket(spark):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((60, 32))
    # A third of the rows cluster around one centroid, with similarities straddling the threshold.
    row_centroids = centroids[
        np.concatenate([np.zeros(200, int), rng.integers(1, 60, 300)])
    ]
    vectors = row_centroids + 0.24 * rng.standard_normal(row_centroids.shape)
    vectors = rng.permutation(np.vstack([vectors, vectors[::9], 3 * vectors[::20]]))
    edges, expected = deduplicate_brute_force(vectors)
    input_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    assert len(edges) > 1000
    assert (
        rows(group_similar_embeddings(input_df, miss_rate=1e-7, part_size=40))
        == expected
    )


def test_compares_only_outliers_in_dense_clusters(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centroids = rng.standard_normal((2, 32))[np.arange(820) % 2]
    # The last 20 rows are outliers, with similarities to their centroid straddling the threshold.
    noise = np.repeat([0.02, 0.33], [800, 20])[:, None] * rng.standard_normal(
        centroids.shape
    )
    vectors = np.vstack(
        [centroids + noise, (centroids + noise)[::50], rng.standard_normal((99, 32))]
    )
    pair_count = spark.sparkContext.accumulator(0)
    original_new_links = embedding_dedup._new_links

    def new_links_spy(*args):
        left, right = original_new_links(*args)
        pair_count.add(len(left))
        return left, right

    monkeypatch.setattr(embedding_dedup, "_new_links", new_links_spy)
    input_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    edges, expected = deduplicate_brute_force(vectors)
    assert (
        rows(group_similar_embeddings(input_df, miss_rate=1e-7, part_size=100))
        == expected
    )
    assert 0 < pair_count.value <= 20 * 410 < len(edges) / 10


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    bases = np.linalg.qr(rng.standard_normal((600, 48, 2)))[0]
    cosines = 0.95 + np.resize([1e-9, -1e-9], (600, 1))
    rotated = cosines * bases[:, :, 0] + np.sqrt(1 - cosines**2) * bases[:, :, 1]
    vectors = np.vstack([bases[:, :, 0], rotated])
    result = group_similar_embeddings(
        spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    )
    assert rows(result.filter("not kept")) == [
        (n + 600, 1, n, False) for n in range(0, 600, 2)
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf],
    ]
    input_rows = list(enumerate(invalid_vectors * 2, start=10))
    input_rows += [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [1e300, 1e300, 0.0]),
        (3, [1e-300, 1e-300]),
    ]
    input_rows += [
        (4, [-1.0, -1.0]),
        (5, [1.0, 1.0]),
        (5, [9.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    result = group_similar_embeddings(
        with_clashing_columns(spark.createDataFrame(input_rows, VECTOR_SCHEMA), "kept")
    )
    assert rows(result) == [
        *[(None, 0, None, True), (1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)],
        *[(vec_id, 0, vec_id, True) for vec_id in [4, 5, *range(10, 24)]],
    ]


def test_empty_input(spark):
    assert (
        rows(group_similar_embeddings(spark.createDataFrame([], VECTOR_SCHEMA))) == []
    )


@pytest.mark.parametrize("n_vectors", [0, 10**5, 10**10])
def test_lsh_layout_meets_target_miss_rate(n_vectors):
    n_tables, n_planes = choose_lsh_layout(n_vectors, 0.95, 1e-4)
    assert (1 - (1 - math.acos(0.95) / math.pi) ** n_planes) ** n_tables <= 1e-4
    assert n_vectors / 2**n_planes <= 256


@pytest.mark.parametrize("threshold", [0.5, 0.95, 0.999])
def test_max_hamming_distance_is_tightest_bound_for_miss_rate(threshold):
    rng = np.random.default_rng(0)
    distances = rng.binomial(SKETCH_BITS, math.acos(threshold) / math.pi, 10**6)
    max_distance = max_hamming_distance(threshold, 0.01)
    assert (
        np.mean(distances > max_distance) <= 0.01 < np.mean(distances >= max_distance)
    )
