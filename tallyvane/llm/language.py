"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks a language's most frequent character n-grams of length one to four. Each document is
assigned the language whose profile has the smallest out-of-place distance to its top n-grams.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.llm import arrays
from tallyvane.llm.rows import sample_per_label, use_small_batches

UNDETERMINED = "und"
# Every task receives all profiles, so the number of languages is capped.
MAX_LANGUAGES = 250

# Approximate score of a text that only shares its alphabet with a language.
_BASELINE_SCORE = 0.2
# Cap thresholds at this fraction of the median score, even for very similar languages.
_TYPICAL_SCORE_FRACTION = 0.8
# A text with n distinct n-grams may miss the threshold by this value divided by sqrt(n).
_SCORE_TOLERANCE = 3.0

_SPACE = 0x20
_SUPPLEMENTARY = re.compile("[\U00010000-\U0010ffff]")


def _build_case_fold_table() -> np.ndarray:
    """Map each UTF-16 code unit to its lower case, or to a space for non-word characters."""
    word_categories = ("L", "M", "Cs")
    folded = (
        (
            ord(char.lower()[0])
            if unicodedata.category(char).startswith(word_categories)
            else _SPACE
        )
        for char in map(chr, range(1 << 16))
    )
    return np.fromiter(folded, np.uint16)


_CASE_FOLD_TABLE = _build_case_fold_table()


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams, as UTF-16 code units packed into integers, and their counts.

    The text is lower-cased and space-padded, and runs of non-word characters collapse to one space.
    """
    encoded = f" {text} ".encode("utf-16-le")
    if len(encoded) > 2 * len(text) + 4:
        text = _SUPPLEMENTARY.sub(
            lambda match: match[0] if match[0].isalpha() else " ", text
        )
        encoded = f" {text} ".encode("utf-16-le")
    units = _CASE_FOLD_TABLE.take(np.frombuffer(encoded, np.uint16))
    in_word = units != _SPACE
    units = np.concatenate(
        [units[:1], units[1:][in_word[1:] | in_word[:-1]], np.zeros(3, "u2")]
    )
    # Sorting the 4-grams at every offset also groups their prefixes, the shorter n-grams.
    four_grams = np.ndarray(len(units) - 3, ">u8", units.astype(">u2"), strides=(2,))
    grams = np.sort(four_grams.astype(np.uint64))
    bounds = np.arange(len(four_grams) + 1)
    distinct_grams, counts = [], []
    for _ in range(4):
        starts = arrays.find_run_starts(grams)
        grams = grams[starts]
        bounds = np.append(bounds[starts], len(four_grams))
        distinct_grams.append(grams)
        counts.append(bounds[1:] - bounds[:-1])
        grams = grams >> 16
    distinct_grams = np.concatenate(distinct_grams[::-1])
    counts = np.concatenate(counts[::-1])
    is_complete = distinct_grams & 0xFFFF != 0
    return distinct_grams[is_complete].view(np.int64), counts[is_complete]


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram ranks and score thresholds for a set of languages.

    ``ranks[i, j]`` is the rank of ``grams[i]`` in ``languages[j]``, or ``size`` if absent.
    ``boundaries`` maps each language to ascending distinct n-gram counts and, for each count, the
    score threshold that separates texts in that language from texts in other languages.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int
    boundaries: dict[str, np.ndarray] = field(default_factory=dict)

    def nearest(
        self, text: str | None, document_grams: int
    ) -> tuple[str, float, float]:
        """Return the best-matching language, its score and the acceptance threshold."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, 0.0
        grams, counts = gram_counts(text)
        scores = self.scores(grams, counts, document_grams)
        language = self.languages[scores.argmax()]
        return language, max(0.0, scores.max()), self.needed_score(language, len(grams))

    def needed_score(self, language: str, n_grams: int) -> float:
        """Return the interpolated threshold, minus a tolerance that is larger for shorter texts."""
        if language not in self.boundaries:
            return 0.0
        return (
            np.interp(n_grams, *self.boundaries[language])
            - _SCORE_TOLERANCE / n_grams**0.5
        )

    def scores(
        self, grams: np.ndarray, counts: np.ndarray, document_grams: int
    ) -> np.ndarray:
        """Score each language as 1 minus the normalised out-of-place distance."""
        by_count = np.sort((-counts << 32) + np.arange(len(counts)))[:document_grams]
        top_grams = grams[by_count & 0xFFFFFFFF]
        gram_idx = np.minimum(
            np.searchsorted(self.grams, top_grams), len(self.grams) - 1
        )
        matched_idx = np.flatnonzero(self.grams[gram_idx] == top_grams)
        ranks = self.ranks[gram_idx[matched_idx]]
        out_of_place = np.where(
            ranks < self.size, np.abs(ranks - matched_idx[:, None]), self.size
        )
        distances = out_of_place.sum(axis=0) + self.size * (
            len(top_grams) - len(matched_idx)
        )
        return 1 - distances / (self.size * len(top_grams))


def fit_profiles(
    docs: DataFrame,
    profile_size: int = 2000,
    docs_per_language: int = 2000,
    text_column: str = "text",
    language_column: str = "lang",
    document_grams: int = 400,
) -> LanguageProfiles:
    """Fit an n-gram profile for each language on about ``docs_per_language`` full texts.

    Rows with no language or no letters are ignored, and texts are deduplicated. Frequency ties are
    broken deterministically. Empty input produces no profiles. The same sample calibrates the
    thresholds for :func:`filter_known_languages`, which are specific to this ``document_grams``.
    """
    use_small_batches(docs.sparkSession)
    examples = docs.select(text_column, F.col(language_column).cast("string")).toDF(
        "text", "label"
    )
    sample = sample_per_label(
        examples.filter(F.col("text").rlike(r"\p{L}")), docs_per_language
    )
    sample = scratch.materialize_to_parquet(sample)
    counts = sample.mapInArrow(_count_grams, "label string, gram long, count long")
    rank_window = Window.partitionBy("label").orderBy(F.desc("count"), "gram")
    top_grams = (
        counts.groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", F.row_number().over(rank_window) - 1)
        .filter(F.col("rank") < profile_size)
        .limit(MAX_LANGUAGES * profile_size + 1)
        .toArrow()
    )
    if len(top_grams) > MAX_LANGUAGES * profile_size:
        raise ValueError(
            f"{language_column} has more than {MAX_LANGUAGES} different values"
        )
    languages, language_idx = np.unique(
        top_grams["label"].to_numpy(), return_inverse=True
    )
    grams, gram_idx = np.unique(top_grams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full(
        (len(grams), len(languages)), profile_size, np.min_scalar_type(profile_size)
    )
    ranks[gram_idx, language_idx] = top_grams["rank"].to_numpy()
    profiles = LanguageProfiles(list(languages), grams, ranks, profile_size)
    thresholds = _fit_score_thresholds(sample, profiles, document_grams)
    scratch.delete_materialized(sample)
    return replace(profiles, boundaries=thresholds)


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    document_grams: int = 400,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, overwriting those columns if they exist.

    N-grams are counted over the full text, and the ``document_grams`` most frequent are compared.
    Null texts and texts without letters get ``und`` and 0, as do all texts if ``profiles`` is
    empty. Ties go to the language that sorts first. Rows are scored independently with no shuffle,
    so duplicates are preserved and empty input produces empty output.
    """
    use_small_batches(docs.sparkSession)
    prediction = _nearest_language(F.col(text_column), profiles, document_grams)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.2,
    document_grams: int = 400,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows whose text contains letters and matches a known language.

    The score must meet both ``min_score`` and the threshold fitted for the predicted language and
    text length. If ``profiles`` is empty, every text that contains a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(F.col(text_column).rlike(r"\p{L}"))
    use_small_batches(docs.sparkSession)
    prediction = _nearest_language(F.col(text_column), profiles, document_grams)
    meets_threshold = prediction["score"] >= F.greatest(
        prediction["needed"], F.lit(min_score)
    )
    return docs.filter((prediction["language"] != UNDETERMINED) & meets_threshold)


def _nearest_language(
    text: Column, profiles: LanguageProfiles, document_grams: int
) -> Column:
    @F.arrow_udf("language string, score double, needed double")
    def nearest_language(texts: pa.Array) -> pa.Array:
        predictions = [profiles.nearest(text.as_py(), document_grams) for text in texts]
        fields = {
            "language": pa.string(),
            "score": pa.float64(),
            "needed": pa.float64(),
        }
        return pa.array(predictions, pa.struct(fields))

    return nearest_language(text)


def _fit_score_thresholds(
    sample: DataFrame, profiles: LanguageProfiles, document_grams: int
) -> dict[str, np.ndarray]:
    """Fit a score threshold for each language and text length.

    Each threshold is the capped midpoint of the scores for the labelled language and the best other
    language. Medians make the thresholds robust to noisy texts and mislabelled rows.
    """

    def score_prefixes(text: str, label: str) -> Iterator[dict]:
        language_idx = profiles.languages.index(label)
        # Use prefixes to simulate short texts, which the sample may lack.
        while any(map(str.isalpha, text)):
            grams, counts = gram_counts(text)
            scores = profiles.scores(grams, counts, document_grams).tolist()
            label_score = scores.pop(language_idx)
            other_score = max([_BASELINE_SCORE, *scores])
            yield {
                "label": label,
                "n_grams": len(grams),
                "own": label_score,
                "other": other_score,
            }
            text = text[: len(text) // 4]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if records := [
                record for row in batch.to_pylist() for record in score_prefixes(**row)
            ]:
                yield pa.RecordBatch.from_pylist(records)

    own, other = F.median("own"), F.median("other")
    medians = (
        sample.mapInArrow(
            score_batches, "label string, n_grams long, own double, other double"
        )
        .groupBy("label", F.floor(F.log2("n_grams")))
        .agg(
            F.median("n_grams"),
            F.least((own + other) / 2, _TYPICAL_SCORE_FRACTION * own),
        )
    )
    points_by_label = {}
    for label, _, n_grams, threshold in sorted(medians.collect()):
        points_by_label.setdefault(label, []).append((n_grams, threshold))
    return {label: np.transpose(points) for label, points in points_by_label.items()}


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in arrays.iter_text_slices(batch["text"]):
            grams, counts = zip(*map(gram_counts, batch["text"][rows].to_pylist()))
            labels = batch["label"][rows].take(
                np.repeat(range(len(grams)), list(map(len, grams)))
            )
            per_doc_counts = pa.table(
                {
                    "label": labels,
                    "gram": np.concatenate(grams),
                    "count": np.concatenate(counts),
                }
            )
            sums = per_doc_counts.group_by(["label", "gram"], use_threads=False)
            sums = sums.aggregate([("count", "sum")]).rename_columns(
                {"count_sum": "count"}
            )
            yield from sums.to_batches()
