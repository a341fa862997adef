"""Queries that run each corpus operator on a full table from a data directory."""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.llm import (
    embedding_dedup,
    jaccard,
    language,
    licenses,
    mixing,
    neighbours,
    pieces,
    toxicity,
    url_filter,
)
from tallyvane.llm.rows import sample_per_label
from tallyvane.operators.skew import MAX_BROADCAST_KEYS, broadcast_if_small, skew_join

PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
LISTED_URL_RULES = [
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(model_path: str | None = None) -> pieces.Vocabulary:
    """Load the given SentencePiece model, or the default model from ``TOKENIZER_DIR``."""
    return pieces.Vocabulary(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: toxicity.TrainingConfig = toxicity.TrainingConfig(),
) -> toxicity.ToxicityModel:
    """Train on the labelled documents, treating a document as toxic if any of its labels is toxic.

    Labels are sampled before the join so they can be broadcast, avoiding a shuffle of ``docs``.
    """
    targets = (
        labels.filter("toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    sampled_labels = scratch.materialize_to_parquet(
        sample_per_label(targets, config.texts_per_label)
    )
    sampled_labels = broadcast_if_small(sampled_labels, MAX_BROADCAST_KEYS)
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return toxicity.fit_toxicity(labelled, config, label_column="label")


def sampled_pieces(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample a segmentation of each document and flag whether it decodes losslessly."""
    encoded = pieces.encode(
        read_table(spark, sf_dir, "documents"), load_vocabulary(model_path)
    )
    return encoded.selectExpr(
        "doc_id", "token_ids", "array_size(token_ids) as n_tokens", "lossless"
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on 5-word shingles."""
    return jaccard.group_by_jaccard(
        read_table(spark, sf_dir, "documents"), threshold=0.8, width=5
    )


def duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group embeddings using a cosine threshold of 0.95 and flag the one to keep per group."""
    return embedding_dedup.group_similar_embeddings(
        read_table(spark, sf_dir, "embeddings"), threshold=0.95
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document usage for a corpus-sized data mix, capped at three epochs."""
    corpus = mixing.Corpus(read_table(spark, sf_dir, "documents"))
    return corpus.mix(corpus.cycling_weights(SOURCE_WEIGHT_CYCLE), max_epochs=3).usage()


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect common licences that match a whole document or one of its paragraphs or lines."""
    docs = read_table(spark, sf_dir, "documents")
    return licenses.scan_licenses(docs, licenses.common_licenses(spark))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    profiles = language.fit_profiles(docs.filter("not held_out"))
    predictions = language.identify_language(docs, profiles)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` third from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    result = neighbours.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0")
    )
    return result.found.withColumn("sample_recall", F.lit(result.sample_recall))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to rules mined from labels.

    A numeric last path segment, ignoring any extension, is the page's ``doc_id``. The page is
    ``unwanted`` if that document is labelled toxic or low quality.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        url_filter.extract_path(F.col("url")), r"/(\d+)(\.\w+|/)?$", 1
    )
    labels = read_table(spark, sf_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        F.expr("any(toxic = 1 or quality = 0)").alias("unwanted")
    ).dropna()
    labelled = skew_join(
        pages.withColumn("doc_id", doc_id.try_cast("long")), labels, ["doc_id"]
    )
    listed_rules = spark.createDataFrame(pa.Table.from_pylist(LISTED_URL_RULES))
    classified = url_filter.classify_urls(
        pages, listed_rules, url_filter.mine_rules(labelled)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
