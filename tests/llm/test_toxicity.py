"""Test the string kernel against a reference implementation and the classifier on held-out data.

The insults and their obfuscated variants are synthetic.
"""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyvane.llm.sentences import MAX_WORDS, split_sentences
from tallyvane.llm.string_kernel import DECAY, DEGREE, MAX_SKIP, Landmarks, fit_svm
from tallyvane.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.compare import get_physical_plan, rows
from tests.llm.corpora import generate_text, texts, with_clashing_columns, words

INSULTS = ["blorgish", "snarfwit", "grubmuck"]
LABELLED_TEXT_SCHEMA = "text string, toxic int"


def generate_labelled_texts(seed, count):
    rng = random.Random(seed)
    for i in range(count):
        insult = rng.choice(INSULTS) if i % 4 == 0 else ""
        prefix, suffix = (
            generate_text(rng, rng.choice([2, 20, 100])) for _ in range(2)
        )
        yield f"{prefix} {insult} {suffix}", int(bool(insult))


def compute_reference_kernel(left, right):
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if max(j - i, k - j) <= MAX_SKIP + 1:
                weights[padded[i] + padded[j] + padded[k]] += DECAY ** (k - i - 2)
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    right_features = extract_features(right)
    return (
        sum(
            weight * right_features.get(key, 0)
            for key, weight in extract_features(left).items()
        )
        ** DEGREE
    )


@pytest.fixture(scope="module")
def model(spark):
    data = [*generate_labelled_texts(0, 300), (None, 1), ("", 0), (INSULTS[0], None)]
    train_df = with_clashing_columns(
        spark.createDataFrame(data * 2, LABELLED_TEXT_SCHEMA)
    )
    return fit_toxicity(
        train_df, TrainingConfig(clean_sentences=500, clean_landmarks=40)
    )


def test_kernel_and_nystrom_features_match_reference():
    landmarks = Landmarks(["a", "banana", "été", "жива", *INSULTS])
    query_words = [
        *landmarks.words,
        "bandana",
        "blorxgish",
        "漢",
        *words(random.Random(0), 1100),
    ]
    actual = np.vstack(list(landmarks.kernel(query_words)))
    expected = np.array(
        [[compute_reference_kernel(a, b) for b in landmarks.words] for a in query_words]
    )
    np.testing.assert_allclose(actual, expected, atol=1e-12)
    features = actual @ landmarks.whitening()
    np.testing.assert_allclose(
        features @ features[: len(landmarks.words)].T, expected, atol=1e-9
    )


def test_svm_finds_maximum_margin():
    points = np.array([[0.0], [1.0], [3.0], [9.0]])
    labels = np.array([-1, -1, 1, 1])
    weights, bias = fit_svm(points, labels, cost=1e6)
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-3)


def test_splits_texts_into_tokenized_sentences():
    text_indices, offsets, tokens = split_sentences(
        pa.array(
            [
                None,
                "A b-c,DÉ dé. w o r d! x",
                "",
                "y zz\nw.o.r.d 42",
                "go " * (MAX_WORDS + 1),
            ]
        )
    )
    sentences = [
        sorted(part) for part in np.split(np.array(tokens.to_pylist()), offsets[1:])
    ]
    assert list(zip(text_indices, sentences)) == [
        *[(1, ["a", "bc", "dé"]), (1, ["wordx"]), (3, ["y", "zz"]), (3, ["word"])],
        *[(4, ["go"])] * 2,
    ]


def test_classifies_all_holdout_texts_correctly(spark, model):
    scored = score_toxicity(
        spark.createDataFrame(
            list(generate_labelled_texts(1, 400)), LABELLED_TEXT_SCHEMA
        ),
        model,
    )
    assert get_physical_plan(scored).count(
        "text_features("
    ) == 1 and "Exchange" not in get_physical_plan(scored)
    assert Counter(rows(scored, "toxic", "predicted")) == {(0, 0): 300, (1, 1): 100}


def test_learns_rare_insults_alongside_many_common_ones(spark):
    rng = random.Random(3)
    insults = ["".join(rng.choices("bcdfghjlpqrsvwxyz", k=8)) for _ in range(260)]

    def make_sentence(word):
        return " ".join([*words(rng, 4), word, *words(rng, 4)])

    data = [(make_sentence(insult), 1) for insult in insults * 4 + insults[:200] * 2]
    data += [(make_sentence(""), 0) for _ in range(2000)]
    fitted_model = fit_toxicity(spark.createDataFrame(data, LABELLED_TEXT_SCHEMA))
    holdout = [(make_sentence(word), int(bool(word))) for word in insults + [""] * 100]
    scored = score_toxicity(
        spark.createDataFrame(holdout, LABELLED_TEXT_SCHEMA), fitted_model
    )
    assert Counter(rows(scored, "toxic", "predicted")) == {(0, 0): 100, (1, 1): 260}


def test_raises_when_insults_exceed_landmark_limit(spark, monkeypatch):
    monkeypatch.setattr("tallyvane.llm.toxicity.MAX_LANDMARKS", 42)
    train_df = spark.createDataFrame(
        list(generate_labelled_texts(0, 300)), LABELLED_TEXT_SCHEMA
    )
    with pytest.raises(ValueError, match="more cue words"):
        fit_toxicity(train_df, TrainingConfig(toxic_landmarks=2, clean_landmarks=40))


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "B L O R G I S H",
        "s.n.a.r.f.w.i.t",
        "grub*muck",
        "blorrgish",
        "snarxfwit",
    ]
    scored = score_toxicity(
        texts(spark, [f"kata {word} mino." for word in obfuscated]), model
    )
    assert rows(scored.filter("predicted = 0")) == []


def test_scores_and_filters_edge_case_texts(spark, model):
    long_text = generate_text(random.Random(2), 100_000)
    values = [
        None,
        "",
        "?! 12",
        "k" * 100_000,
        long_text,
        f"{long_text} {INSULTS[0]}",
        *[INSULTS[1]] * 2,
    ]
    docs = with_clashing_columns(texts(spark, values), "score", "predicted")
    actual = rows(score_toxicity(docs, model), "doc_id", "predicted", "score")
    assert [row[1] for row in actual] == [0] * 5 + [1] * 3
    assert all(0 <= row[2] <= 1 for row in actual)
    assert rows(drop_toxic(docs, model), "doc_id", "score") == [
        (n, "extra") for n in range(5)
    ]
    assert rows(score_toxicity(texts(spark, [None]), model), "predicted") == [(0,)]
    assert rows(score_toxicity(texts(spark, []), model)) == []


@pytest.mark.parametrize("given", [[], [("blorgish", 1)], [("", 1), ("kata", 0)]])
def test_keeps_all_texts_when_training_data_lacks_a_class(spark, given):
    degenerate_model = fit_toxicity(spark.createDataFrame(given, LABELLED_TEXT_SCHEMA))
    assert drop_toxic(texts(spark, [*INSULTS, None]), degenerate_model).count() == 4
