"""Test source mixing against hand-computed targets and fair queueing guarantees."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyvane.llm.mixing import Corpus
from tallyvane.llm.prefix_sums import with_running_totals
from tests.compare import rows
from tests.llm.corpora import uses_python_workers, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
LARGEST = 15


@pytest.fixture(scope="module")
def docs(spark):
    """Build a 6,000-word corpus whose four sources get mixing weights 1, 2, 3 and 1, in order."""
    pairs_per_source = {"Z": 200, "a": 50, "é": 10, None: 40}
    doc_specs = [
        (s, n) for s, pairs in pairs_per_source.items() for n in [5, LARGEST] * pairs
    ]
    data = [
        (doc_id, "w\t" * size, source)
        for doc_id, (source, size) in enumerate(doc_specs)
    ]
    return spark.createDataFrame(data, DOCUMENT_SCHEMA).cache()


@pytest.fixture(scope="module")
def mix(docs):
    corpus = Corpus(docs)
    return corpus.mix(corpus.cycling_weights([1, 2, 3]))


# Source "é" is capped at three epochs (600 words); the others share the remaining 5,400.
TARGETS = {"Z": 1350, "a": 2700, "é": 600, None: 1350}


def test_redistributes_capped_budget_and_meets_targets(mix):
    usage = mix.usage()
    assert not uses_python_workers(usage)
    totals = rows(usage.groupBy("source", "target").sum("taken"))
    assert {source: target for source, target, _ in totals} == pytest.approx(TARGETS)
    assert all(abs(word_count - target) < LARGEST for _, target, word_count in totals)
    assert 6000 - LARGEST < sum(word_count for *_, word_count in totals) <= 6000
    # No document is repeated until every document in its source has been sampled.
    epochs = rows(usage.groupBy("source").agg(F.min("times"), F.max("times")))
    assert epochs == [(None, 1, 2), ("Z", 0, 1), ("a", 2, 3), ("é", 3, 3)]


def test_every_prefix_matches_target_proportions(mix):
    word_counts = Counter()
    for document in mix.documents().collect():
        word_counts[document.source] += len(document.text.split())
        for source, target in TARGETS.items():
            assert (
                abs(word_counts[source] - word_counts.total() * target / 6000)
                <= 2 * LARGEST
            )
    assert word_counts.total() == mix.usage().groupBy().sum("taken").first()[0]


def test_mix_depends_on_seed_not_partitioning(docs, mix):
    corpus = Corpus(docs.repartition(5))
    weights = corpus.cycling_weights([1, 2, 3])
    assert corpus.mix(weights).documents().collect() == mix.documents().collect()
    assert rows(corpus.mix(weights, seed=1).usage()) != rows(mix.usage())


def test_handles_edge_case_rows_and_budget_exceeding_corpus(spark):
    data = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (1, "c", "s"),
        (None, "d " * 200_000, None),
    ]
    data += [
        (2, None, "s"),
        (3, " \n", "empty"),
        (4, "e", "unweighted"),
        (5, "f", "zero"),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(data, DOCUMENT_SCHEMA), "target", "weight"
    )
    weights = [("s", 1.0), (None, 0.5), ("empty", 2.0), ("zero", 0.0), ("absent", 9.0)]
    weights = spark.createDataFrame(weights, "source string, weight double")
    mixed = Corpus(docs).mix(weights, budget=10**9, max_epochs=2)
    assert rows(mixed.usage(), "doc_id", "size", "taken") == [
        *[(None, 200_000, 400_000), (1, 1, 2), (1, 2, 4), (1, 2, 4)],
        *[(2, 0, 0), (3, 0, 0), (4, 1, 0), (5, 1, 0)],
    ]
    sampled_df = mixed.documents()
    assert sampled_df.columns == docs.columns
    assert Counter(rows(sampled_df, "doc_id", "text", "source")) == Counter(
        data[:4] * 2
    )


def test_handles_empty_input(spark):
    corpus = Corpus(spark.createDataFrame([], DOCUMENT_SCHEMA))
    mixed = corpus.mix(corpus.cycling_weights([1]))
    assert rows(mixed.usage()) == rows(mixed.documents()) == []


def test_running_totals_span_partitions_of_large_group(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    data = [(rng.choice([*"aaaab", None]), n, rng.randint(0, 9)) for n in range(500)]
    df = spark.createDataFrame(data, "name string, step int, amount int")
    actual = rows(
        with_running_totals(df, ["name"], ["step"], {"total": F.col("amount")})
    )
    for name in (None, "a", "b"):
        _, _, amounts, totals = zip(*(row for row in actual if row[0] == name))
        assert list(totals) == list(accumulate(amounts))
