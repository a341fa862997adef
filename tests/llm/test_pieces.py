"""Test subword sampling against exhaustive segmentation and the SentencePiece decoder."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from tallyvane.llm.piece_lattice import PathSampler
from tallyvane.llm.pieces import decode, encode
from tallyvane.llm.queries import PIECE_MODEL, load_vocabulary
from tests.compare import get_physical_plan, rows
from tests.llm.corpora import generate_text, texts, with_clashing_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "a\tb\r\n\0",
    "▁ x▁",
    "<s></s><0x41>",
    "ﬁ é 𝔘 🙂 漢字",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def sampler(vocabulary):
    return PathSampler(vocabulary.lattice, 0.2 * vocabulary.log_probabilities)


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def enumerate_segmentations(model, escaped_text):
    if not escaped_text:
        yield ()
    for end in range(1, len(escaped_text) + 1):
        if (piece_id := model.piece_to_id(escaped_text[:end])) != model.unk_id():
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(model, escaped_text[end:])
            )


def test_sampled_segmentations_match_exact_probabilities(vocabulary, sampler, model):
    text, num_samples = "there é  it", 200_000
    weights = {
        path: math.exp(0.2 * vocabulary.log_probabilities[list(path)].sum())
        for path in enumerate_segmentations(model, f" {text}".replace(" ", "▁"))
    }
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, num_samples)
    ids, offsets = sampler.sample(
        vocabulary.prefixed(pa.array([text] * num_samples)), seeds
    )
    counts = Counter(map(tuple, pa.ListArray.from_arrays(offsets, ids).to_pylist()))
    assert len(weights) > 100 and set(counts) <= set(weights)
    for path, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(counts[path] - expected) < 5 * math.sqrt(expected) + 2


@settings(deadline=None, database=None)
@given(values=strategies.lists(strategies.text(), min_size=1, max_size=5))
def test_arbitrary_text_round_trips(vocabulary, sampler, model, values):
    flat_ids, offsets = sampler.sample(
        vocabulary.prefixed(pa.array(values)), np.arange(len(values))
    )
    ids = pa.ListArray.from_arrays(offsets, flat_ids)
    assert vocabulary.spell(ids).cast("string").to_pylist() == values
    assert [
        model.decode(token_ids) for token_ids in ids.to_pylist() if token_ids
    ] == list(filter(None, values))


def test_edge_case_and_long_texts_round_trip(spark, vocabulary):
    values = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(0), 400_000),
        "=" * 300_000,
        "я" * 5000,
        "last",
    ]
    docs = with_clashing_columns(texts(spark, values), "token_ids", "lossless")
    encoded = encode(docs, vocabulary)
    assert encoded.columns == docs.columns
    decoded = decode(encoded.drop("text"), vocabulary)
    actual = rows(decoded, "doc_id", "text", "lossless", "token_ids")
    assert [row[:3] for row in actual] == [
        (n, text, True) for n, text in enumerate(values)
    ]
    assert (actual[0][3], actual[1][3]) == (None, [])
    assert min(actual[6][3]) > 2, "control pieces must not come from text"


def test_sampling_depends_only_on_key_and_seed(spark, vocabulary):
    text = generate_text(random.Random(1), 200)
    docs = spark.createDataFrame(
        [(key, text) for key in (1, 1, 2, None, None)], ["doc_id", "text"]
    )
    sampled = rows(encode(docs.coalesce(1), vocabulary), "doc_id", "token_ids")
    assert sampled == rows(
        encode(docs.repartition(3), vocabulary), "doc_id", "token_ids"
    )
    assert len({tuple(ids) for _, ids in sampled}) == 3
    assert (
        sampled[0] != rows(encode(docs, vocabulary, seed=1), "doc_id", "token_ids")[0]
    )


def test_encodes_empty_input_in_one_pass_without_shuffle(spark, vocabulary):
    encoded = encode(texts(spark, []), vocabulary)
    assert get_physical_plan(encoded).count(
        "sample_pieces("
    ) == 1 and "Exchange" not in get_physical_plan(encoded)
    assert rows(decode(encoded, vocabulary)) == []
