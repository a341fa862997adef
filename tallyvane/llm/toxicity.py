"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

The kernel of two sentences is the sum of the string kernels of their words. Its Nystrom landmarks
are single words: toxic terms and the clean words most similar to them. A sentence's margin is
therefore a sum over its words, so each distinct word only needs to be scored once. A second SVM
scores each text from its maximum sentence score, its total toxicity and its length.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass, replace
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.llm import arrays
from tallyvane.llm.rows import sample_per_label, use_small_batches
from tallyvane.llm.sentences import Sentences, split_sentences
from tallyvane.llm.string_kernel import Landmarks, fit_svm

THRESHOLD = 0.7
# Training builds a dense sentence-by-landmark matrix, so the landmark count is capped.
MAX_LANDMARKS = 4096
# Margins are scaled by this factor before the sigmoid converts them to scores.
_SIGMOID_SLOPE = 5.0
_STEM_LENGTHS = (3, 4, 5, 6)
# A cue needs this much evidence, and this fraction of the highest evidence in some toxic text.
_MIN_EVIDENCE = 3
_MIN_FRACTION_OF_BEST = 0.3
# A cue with this much evidence is kept even if it always co-occurs with a stronger one.
_STRONG_EVIDENCE = 10
_WORD_CACHE_SIZE = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits. Only the selected sentences and landmarks are collected to the driver."""

    texts_per_label: int = 4000
    toxic_sentences: int = 1500
    # Hard negatives added per pass: the clean sentences that the current model scores highest.
    clean_sentences: int = 2500
    passes: int = 2
    # Number of top cue words always used as landmarks. More are added to cover the toxic texts.
    toxic_landmarks: int = 192
    clean_landmarks: int = 192
    cost: float = 20.0

    def __post_init__(self):
        if self.toxic_landmarks + self.clean_landmarks > MAX_LANDMARKS:
            raise ValueError(f"there can be at most {MAX_LANDMARKS} landmarks")


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's margin is ``bias`` plus the sum of :meth:`word_terms` over its words.

    A text's margin is ``text_bias`` plus its :meth:`text_features` weighted by ``text_weights``.
    """

    landmarks: Landmarks | None = None
    coefficients: np.ndarray | None = None
    bias: float = -1.0
    text_weights: tuple[float, ...] = (2.0, 0.0, 0.0)
    text_bias: float = -1.0

    def word_terms(self, words: pa.Array) -> np.ndarray:
        """Return each word's contribution to the sentence margin."""
        if self.landmarks is None:
            return np.zeros(len(words))
        return self.landmarks.weighted_sums(
            words.to_numpy(zero_copy_only=False), self.coefficients
        )

    def text_features(
        self, sentences: Sentences, terms: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Return each text's max sentence score, log total toxicity and length-scaled max score."""
        sums = np.add.reduceat(
            terms[sentences.words.indices.to_numpy()], sentences.starts
        )
        scores = (1 + np.tanh(_SIGMOID_SLOPE * (sums + self.bias) / 2)) / 2
        max_score = np.zeros(n_texts)
        np.maximum.at(max_score, sentences.texts, scores)
        total_score = np.bincount(
            sentences.texts, np.where(scores > 0.1, scores, 0), n_texts
        )
        length = np.bincount(sentences.texts, minlength=n_texts)
        return np.column_stack(
            [max_score, np.log1p(total_score), max_score * np.log1p(length)]
        )


def fit_toxicity(
    labelled: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on sentences or whole documents labelled 1 for toxic and 0 for clean.

    Every sentence of a clean text is treated as clean. In a toxic text, sentences containing a cue
    word are treated as toxic and the rest are excluded. Rows with a null text or any other label
    are ignored, and duplicates count once. If either label is absent, nothing is predicted toxic.

    The strongest cue word of every toxic text is learned, however rare it is. If that would exceed
    ``MAX_LANDMARKS``, raises ``ValueError`` instead of dropping cue words.
    """
    use_small_batches(labelled.sparkSession)
    examples = labelled.select(text_column, F.col(label_column).cast("int")).toDF(
        "text", "label"
    )
    sample = sample_per_label(
        examples.filter("label in (0, 1)"), config.texts_per_label
    )
    sample = scratch.materialize_to_parquet(
        sample.withColumn("example", F.xxhash64("text", "label"))
    )
    label_counts = dict(sample.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return ToxicityModel()
    tokenised = sample.mapInArrow(
        _iter_sentence_batches, "example long, label int, words array<string>"
    )
    sentences = scratch.materialize_to_parquet(
        tokenised.withColumn("words", F.sort_array("words"))
    )
    model = _fit_sentence_model(sentences, label_counts[1] / label_counts[0], config)
    if model.landmarks is not None:
        model = _fit_text_model(sample, model)
    scratch.delete_materialized(sample, sentences)
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` columns, replacing any with the same names.

    ``predicted`` is 1 when the score is at least ``threshold``. Long texts are not truncated. Null
    texts and texts without words score as clean. Rows are scored independently and without a
    shuffle, so duplicates are preserved and empty input gives empty output.
    """
    use_small_batches(docs.sparkSession)
    score = _toxicity_score(F.col(text_column), model)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Drop rows that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    use_small_batches(docs.sparkSession)
    return docs.filter(_toxicity_score(F.col(text_column), model) < threshold)


def _toxicity_score(text: Column, model: ToxicityModel) -> Column:
    features = _text_features(text, model)
    margin = sum(features[i] * weight for i, weight in enumerate(model.text_weights))
    # Shift the sigmoid so that the SVM decision boundary maps to the default threshold.
    return 1 / (
        1 + (1 / THRESHOLD - 1) * F.exp(-_SIGMOID_SLOPE * (margin + model.text_bias))
    )


def _text_features(text: Column, model: ToxicityModel) -> Column:
    @F.arrow_udf("array<double>")
    def text_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Words recur, so each task caches their contributions in a fixed-size hash table.
        cache_keys = np.zeros(_WORD_CACHE_SIZE, np.uint64)
        cache_values = np.zeros(_WORD_CACHE_SIZE)
        for texts in (
            batch[rows] for batch in batches for rows in arrays.iter_text_slices(batch)
        ):
            sentences = split_sentences(texts)
            hashes = arrays.hash_strings(sentences.words.dictionary)
            slots = hashes % _WORD_CACHE_SIZE
            terms = cache_values[slots]
            is_miss = cache_keys[slots] != hashes
            terms[is_miss] = model.word_terms(
                sentences.words.dictionary.filter(is_miss)
            )
            cache_keys[slots], cache_values[slots] = hashes, terms
            yield arrays.matrix_to_list_array(
                model.text_features(sentences, terms, len(texts))
            )

    return text_features(text)


def _iter_sentence_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in arrays.iter_text_slices(batch["text"]):
            text_indices, starts, words = split_sentences(batch["text"][rows])
            offsets = np.append(starts, len(words)).astype(np.int32)
            word_lists = pa.ListArray.from_arrays(offsets, words.dictionary_decode())
            parent_rows = batch[rows].select(["example", "label"]).take(text_indices)
            yield parent_rows.append_column("words", word_lists)


def _find_cue_words(
    toxic_words: DataFrame, vocabulary: DataFrame, class_ratio: float
) -> DataFrame:
    """Return the words that indicate toxicity, with their ``evidence`` scores.

    From each toxic text, select the words or prefixes whose evidence is close to the highest in
    that text. This excludes rare words that merely co-occur with a toxic term.
    """
    evidence = F.col("toxic") / (1 + 4 * class_ratio * F.col("clean"))
    stems = [
        F.concat("word", F.lit(" ")),
        *(F.left("word", F.lit(n)) for n in _STEM_LENGTHS),
    ]
    stemmed = vocabulary.withColumn(
        "stem", F.explode(F.array_distinct(F.array(*stems)))
    )
    toxic_stems = (
        stemmed.groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select("stem", evidence.alias("stem_evidence"))
        .filter(F.col("stem_evidence") >= _MIN_EVIDENCE)
    )
    candidates = scratch.materialize_to_parquet(
        stemmed.filter(evidence >= 0.5).join(toxic_stems, "stem")
    )
    max_evidence = F.max("stem_evidence").over(Window.partitionBy("family"))
    cue_stems = (
        toxic_words.join(candidates, "word")
        .withColumn("best", max_evidence)
        .filter(F.col("stem_evidence") >= _MIN_FRACTION_OF_BEST * F.col("best"))
    )
    return candidates.join(cue_stems, "stem", "left_semi").select(
        "word", evidence.alias("evidence")
    )


def _select_toxic_terms(
    toxic_words: DataFrame, cues: DataFrame, config: TrainingConfig
) -> list[str]:
    """Select the top cue words, all strong cues, and the strongest cue of every toxic text.

    The rest are weak and only co-occur with stronger cues. Training on them causes false positives.
    """
    cues = cues.distinct()
    top_cues = _collect_top_values(
        cues, "word", F.col("evidence"), config.toxic_landmarks
    )
    if len(top_cues) < config.toxic_landmarks:
        return top_cues
    required = (
        toxic_words.join(cues, "word")
        .withColumn("strongest", F.max("evidence").over(Window.partitionBy("family")))
        .filter(F.col("evidence") >= F.least("strongest", F.lit(_STRONG_EVIDENCE)))
        .select("word", "evidence")
        .distinct()
    )
    limit = MAX_LANDMARKS - config.clean_landmarks
    toxic_terms = list(
        dict.fromkeys(
            top_cues
            + _collect_top_values(required, "word", F.col("evidence"), limit + 1)
        )
    )
    if len(toxic_terms) > limit:
        raise ValueError(
            f"the toxic texts have more cue words than the {limit} landmarks for them"
        )
    return toxic_terms


def _fit_text_model(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit the text-level SVM, which weighs sentence scores against text length."""
    features = sample.select(
        "example", "label", _text_features(F.col("text"), model).alias("x")
    )
    features = features.toArrow().sort_by("example")
    labels = 2 * features["label"].to_numpy() - 1
    weights, bias = fit_svm(np.stack(features["x"].to_numpy()), labels, cost=1.0)
    return replace(model, text_weights=tuple(weights.tolist()), text_bias=bias)


def _fit_sentence_model(
    sentences: DataFrame, class_ratio: float, config: TrainingConfig
) -> ToxicityModel:
    # Near-duplicates usually share their minimum sentence hash, so group by it to count them once.
    min_hash = F.min(F.when(F.size("words") > 3, F.xxhash64("words")))
    dedup_key = F.coalesce(
        min_hash.over(Window.partitionBy("label", "example")), "example"
    )
    words = sentences.withColumn("family", dedup_key)
    words = words.select("family", "label", F.explode("words").alias("word")).distinct()
    vocabulary = scratch.materialize_to_parquet(
        words.groupBy("word").agg(
            F.expr("sum(label) as toxic"), F.expr("sum(1 - label) as clean")
        )
    )
    toxic_words = words.filter("label = 1")
    toxic_terms = _select_toxic_terms(
        toxic_words, _find_cue_words(toxic_words, vocabulary, class_ratio), config
    )
    if not toxic_terms:
        return ToxicityModel()
    positives = _build_toxic_examples(
        sentences.filter("label = 1"), toxic_terms, config.toxic_sentences
    )
    clean_sentences = sentences.filter("label = 0").select("words").distinct()
    clean_words = vocabulary.filter("clean > 0").select(F.array("word").alias("words"))
    # The initial model scores a sentence by the similarity of its words to the toxic terms.
    model = ToxicityModel(Landmarks(toxic_terms), np.ones(len(toxic_terms)))
    negatives = _collect_top_values(
        clean_sentences, "words", F.xxhash64("words"), config.clean_sentences
    )
    for _ in range(config.passes):
        score, n_landmarks = (
            _sum_of_terms(model),
            config.clean_landmarks // config.passes,
        )
        negatives += _collect_top_values(
            clean_sentences, "words", score, config.clean_sentences
        )
        similar_words = [
            word
            for (word,) in _collect_top_values(clean_words, "words", score, n_landmarks)
        ]
        landmarks = Landmarks(dict.fromkeys(model.landmarks.words + similar_words))
        model = _solve(landmarks, positives, negatives, config.cost)
    return model


def _build_toxic_examples(
    sentences: DataFrame, toxic_terms: list[str], limit: int
) -> list[list[str]]:
    """Sample sentences evenly per toxic term, adding copies with a letter inserted into the term.

    Other toxic terms are removed from each sentence, so each term must reach the margin on its own.
    """
    row_number = F.row_number().over(
        Window.partitionBy("insult").orderBy(F.xxhash64("rest"))
    )
    sampled = (
        sentences.select(
            F.explode(F.array_intersect("words", F.lit(toxic_terms))).alias("insult"),
            F.array_except("words", F.lit(toxic_terms)).alias("rest"),
        )
        .withColumn("place", row_number)
        .filter(F.col("place") <= max(1, limit // len(toxic_terms)))
    )
    rng, examples = random.Random(0), []
    for term, context, _ in sorted(sampled.collect()):
        position = rng.randint(1, max(1, len(term) - 1))
        letter = rng.choice([term[position - 1], rng.choice(ascii_lowercase)])
        examples += [
            [term, *context],
            [term[:position] + letter + term[position:], *context],
        ]
    return examples


def _sum_of_terms(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def sum_of_terms(sentences: pa.Array) -> pa.Array:
        words = sentences.flatten().dictionary_encode()
        terms = model.word_terms(words.dictionary)[words.indices.to_numpy()]
        return pa.array(
            np.bincount(sentences.value_parent_indices(), terms, len(sentences))
        )

    return sum_of_terms("words")


def _collect_top_values(df: DataFrame, column: str, score: Column, limit: int) -> list:
    top_rows = (
        df.select(column, score.alias("merit"))
        .orderBy(F.desc("merit"), column)
        .limit(limit)
    )
    return [row[column] for row in top_rows.collect()]


def _solve(
    landmarks: Landmarks,
    positives: list[list[str]],
    negatives: list[list[str]],
    cost: float,
) -> ToxicityModel:
    sentences = positives + negatives
    sentence_indices = np.repeat(np.arange(len(sentences)), list(map(len, sentences)))
    kernels = np.zeros((len(sentences), len(landmarks.words)))
    for block in landmarks.kernel(
        [word for sentence in sentences for word in sentence]
    ):
        starts = arrays.find_run_starts(sentence_indices[: len(block)])
        kernels[sentence_indices[starts]] += np.add.reduceat(block, starts)
        sentence_indices = sentence_indices[len(block) :]
    whitening = landmarks.whitening()
    labels = np.repeat([1, -1], [len(positives), len(negatives)])
    weights, bias = fit_svm(kernels @ whitening, labels, cost)
    return ToxicityModel(landmarks, whitening @ weights, bias)
