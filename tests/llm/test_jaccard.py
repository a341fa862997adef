"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from tallyvane.llm import jaccard, shingles
from tallyvane.llm.cores import shingle_cores
from tallyvane.llm.jaccard import drop_near_duplicates, group_by_jaccard
from tests.compare import rows
from tests.llm.corpora import texts, with_clashing_columns, words
from tests.llm.graphs import compute_components_and_degrees


def build_shingle_set(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(1, len(tokens) - width + 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def deduplicate_brute_force(corpus, threshold="0.8", width=5):
    sets = [build_shingle_set(text, width) for text in corpus]
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    ]
    labels = compute_components_and_degrees(len(sets), edges)
    return [(doc_id, len(sets[doc_id]), *label) for doc_id, label in enumerate(labels)]


def generate_near_duplicates(seed):
    """Generate near-duplicate clusters by successive random edits. Half share a common passage."""
    rng = random.Random(seed)
    shared_passage, corpus = words(rng, 30), []
    for cluster_id in range(40):
        members = [
            words(rng, rng.choice([3, 8, 20, 60, 150]))
            + shared_passage * (cluster_id % 2)
        ]
        for _ in range(120 if cluster_id == 1 else rng.randint(0, 8)):
            variant = list(rng.choice(members))
            edit_pos = rng.randrange(len(variant) + 1)
            variant[edit_pos : edit_pos + rng.randint(0, 2)] = words(
                rng, rng.randint(0, 2)
            )
            members.append(variant)
        corpus += map(" ".join, members)
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("threshold, width", [("0.8", 5), ("0.5", 2), ("1", 1)])
def test_matches_brute_force_with_many_small_tiles(
    spark, monkeypatch, threshold, width
):
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 2000)
    corpus = generate_near_duplicates(width)
    result = group_by_jaccard(
        texts(spark, corpus), float(threshold), width, block_load=8000
    )
    assert rows(result) == deduplicate_brute_force(corpus, threshold, width)


def test_groups_unchanged_when_count_links_is_disabled(spark):
    corpus = generate_near_duplicates(7)
    result = group_by_jaccard(texts(spark, corpus), block_load=8000, count_links=False)
    assert rows(result) == [row[:3] for row in deduplicate_brute_force(corpus)]


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(n_shingles):
        return " ".join(f"w{n}" for n in range(n_shingles + 4))

    # 64/80 and 80/100 are exactly 0.8; 51/64 is below the threshold.
    result = group_by_jaccard(
        texts(spark, [make_text(100), make_text(80), make_text(64), make_text(51)])
    )
    assert rows(result) == [(0, 100, 0, 1), (1, 80, 0, 2), (2, 64, 0, 1), (3, 51, 3, 0)]


def test_handles_edge_case_texts(spark):
    rng = random.Random(1)
    prefix = words(rng, 60_000)
    suffix = words(rng, 60_000)
    corpus = [None, None, "", " \t\n", "A\x0bb", " a  B ", "a\xa0b", "É", "é"]
    corpus += ["a b c d", "a b c d e", "a " * 9, "a " * 5, "a " * 4, "\0"]
    corpus += map(
        " ".join, [prefix + suffix, prefix + suffix[::-1], ["new", *prefix, *suffix]]
    )
    result = group_by_jaccard(with_clashing_columns(texts(spark, corpus), "n_shingles"))
    assert rows(result) == deduplicate_brute_force(corpus)


def test_keeps_one_document_per_group_with_edge_case_ids(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    long_text = " ".join(words(random.Random(2), 50))
    input_rows = [
        (max_id, long_text),
        (min_id, long_text + " more"),
        (1, "x"),
        (1, "x"),
        (2, "x"),
        (2, "z"),
        (3, "z"),
    ]
    input_rows += [(None, "x"), (None, "x"), (4, None), (5, None)]
    docs = with_clashing_columns(
        spark.createDataFrame(input_rows, "doc_id long, text string")
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text") == [
        *[(None, "x")] * 2,
        *[(min_id, long_text + " more"), (1, "x"), (2, "z"), (4, None), (5, None)],
    ]


def test_large_cluster_is_tiled_without_materializing_pairs(spark, monkeypatch):
    base_text = " ".join(words(random.Random(3), 100))
    counts = {}
    original_label_components = jaccard.label_components

    def label_components_spy(items, representatives, summaries, carry):
        counts["rows"] = summaries.count()
        return original_label_components(items, representatives, summaries, carry)

    monkeypatch.setattr(jaccard, "label_components", label_components_spy)
    # Simulate a cluster with no core to force every pair through the tiled comparison.
    monkeypatch.setattr(
        jaccard,
        "shingle_cores",
        lambda sets, _, *args: shingle_cores(sets, sets.limit(0), *args),
    )
    result = group_by_jaccard(
        texts(spark, [f"{base_text} {n}" for n in range(600)]), block_load=50_000
    )
    assert set(rows(result, "component_id", "n_links")) == {(0, 599)}
    assert 2 * 600 < counts["rows"] < 20 * 600


def test_compares_only_outliers_in_dense_cluster(spark, monkeypatch):
    base_words = words(random.Random(4), 100)
    # The truncated copies are too dissimilar to be in the cluster's core; the last has no matches.
    corpus = [" ".join([*base_words, str(n)]) for n in range(600)]
    corpus += [" ".join(base_words[:length]) for length in (88, 82, 60)]
    counts = {}
    original_compare_in_tiles = jaccard.compare_in_tiles

    def compare_in_tiles_spy(build_df, probe_df, *args):
        counts["visits"] = probe_df.count()
        return original_compare_in_tiles(build_df, probe_df, *args)

    monkeypatch.setattr(jaccard, "compare_in_tiles", compare_in_tiles_spy)
    assert rows(
        group_by_jaccard(texts(spark, corpus), block_load=10_000)
    ) == deduplicate_brute_force(corpus)
    assert counts["visits"] < 3 * 600


def test_empty_input(spark):
    assert rows(drop_near_duplicates(texts(spark, []))) == []
