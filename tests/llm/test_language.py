"""Test language identification against reference n-gram counts and on held-out texts."""

import random
import re
from collections import Counter
from string import ascii_lowercase

import pytest

from tallyvane.llm.language import (
    gram_counts,
    identify_language,
    filter_known_languages,
    fit_profiles,
)
from tests.compare import get_physical_plan, rows
from tests.llm.corpora import SYLLABLES, generate_text, texts, with_clashing_columns

PROFILE_SIZE = 500


def count_ngrams(text):
    padded = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return Counter(
        padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
    )


def rank_ngrams(counts):
    return sorted(counts, key=lambda gram: (-counts[gram], len(gram), gram))


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    return [
        (generate_text(rng, 80, lang), lang) for lang in SYLLABLES for _ in range(20)
    ]


@pytest.fixture(scope="module")
def profiles(spark, examples):
    ignored_rows = [
        (None, "xa"),
        ("123", "digits"),
        ("unlabelled", None),
        *examples[:5],
    ]
    docs = spark.createDataFrame(examples + ignored_rows, "text string, lang string")
    return fit_profiles(with_clashing_columns(docs), PROFILE_SIZE)


@pytest.mark.parametrize("text", ["a", "Abab, AB1ab!", " où\nЖИВА 🙂 漢字漢 "])
def test_gram_counts_match_reference(text):
    decoded_counts = {
        gram.to_bytes(8, signed=True).decode("utf-16-be").lstrip("\0"): count
        for gram, count in zip(*(part.tolist() for part in gram_counts(text)))
    }
    assert decoded_counts == count_ngrams(text)


def test_scores_use_out_of_place_distance(spark, examples, profiles):
    top_ngrams = {
        lang: rank_ngrams(
            sum((count_ngrams(t) for t, label in examples if label == lang), Counter())
        )[:PROFILE_SIZE]
        for lang in SYLLABLES
    }
    rng = random.Random(1)
    holdout = [
        (generate_text(rng, n, lang), lang) for lang in SYLLABLES for n in (3, 30, 300)
    ]
    result = identify_language(
        texts(spark, [text for text, _ in holdout]), profiles, 100
    )
    assert get_physical_plan(result).count(
        "nearest_language("
    ) == 1 and "Exchange" not in get_physical_plan(result)
    for (text, lang), (*_, predicted, score) in zip(holdout, rows(result), strict=True):
        doc_ngrams, profile = rank_ngrams(count_ngrams(text))[:100], top_ngrams[lang]
        distance = sum(
            abs(profile.index(g) - rank) if g in profile else PROFILE_SIZE
            for rank, g in enumerate(doc_ngrams)
        )
        assert (predicted, score) == (
            lang,
            pytest.approx(1 - distance / (PROFILE_SIZE * len(doc_ngrams))),
        )


def test_identifies_and_filters_edge_case_texts(spark, profiles):
    rng = random.Random(2)
    mostly_xb = generate_text(rng, 2000, "xa") + " " + generate_text(rng, 200_000, "xb")
    docs = texts(spark, [None, "", "12 ?! 🙂", "ποτέ ξανά", "𝔘𝔘", mostly_xb, mostly_xb])
    docs = with_clashing_columns(docs, "score", "lang_pred")
    actual = rows(identify_language(docs, profiles), "doc_id", "lang_pred", "score")
    assert [row[1:] for row in actual[:3]] == [("und", 0.0)] * 3
    assert [row[1] for row in actual[3:]] == ["xa", "xa", "xb", "xb"]
    filtered_df = filter_known_languages(docs, profiles)
    assert rows(filtered_df, "doc_id", "score") == [(5, "extra"), (6, "extra")]


@pytest.mark.parametrize("learned", [["de", "en", "fr"], ["fr"]])
def test_drops_unknown_language_in_same_script(spark, samples, learned):
    docs = spark.read.parquet(str(samples / "sf0.01" / "documents.parquet"))
    train_df = docs.filter(docs.lang.isin(learned))
    profiles = fit_profiles(train_df)
    unknown_df = docs.filter("lang = 'es' and n_chars > 300")
    assert (
        filter_known_languages(unknown_df, profiles).count() < 0.05 * unknown_df.count()
    )
    known_df = train_df.selectExpr(
        "explode(array(text, substring_index(text, ' ', 4))) as text"
    )
    known_df = known_df.filter(known_df.text.rlike(r"\p{L}"))
    assert filter_known_languages(known_df, profiles).count() == known_df.count()
    # Synthetic random-letter text should be dropped too.
    rng = random.Random(3)
    noise = [
        "".join(rng.choices(ascii_lowercase + " " * 5, k=n)) for n in (600, 2000, 6000)
    ]
    assert rows(filter_known_languages(texts(spark, noise), profiles)) == []


def test_keeps_all_texts_when_language_has_two_labels(spark):
    rng = random.Random(4)
    data = [
        (generate_text(rng, 80), label)
        for label in ("xa", "xa-north")
        for _ in range(20)
    ]
    profiles = fit_profiles(spark.createDataFrame(data, "text string, lang string"))
    holdout = texts(spark, [generate_text(rng, n) for n in (1, 3, 30, 300, 3000)])
    assert filter_known_languages(holdout, profiles).count() == 5


def test_handles_empty_profiles_and_empty_input(spark, profiles):
    empty_profiles = fit_profiles(spark.createDataFrame([], "text string, lang string"))
    docs = texts(spark, ["word", "1"])
    assert rows(identify_language(docs, empty_profiles), "lang_pred") == [("und",)] * 2
    assert rows(filter_known_languages(docs, empty_profiles)) == [(0, "word")]
    assert rows(identify_language(texts(spark, []), profiles)) == []
