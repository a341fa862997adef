"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input schema. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyvane import scratch
from tallyvane.llm import jaccard, language, mixing, pieces, queries, toxicity
from tallyvane.session import build_session


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return language.filter_known_languages(docs, language.fit_profiles(docs))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic sentence, using a model trained on the labelled documents.

    Null and empty texts are kept. If the labels have no toxic examples, nothing is dropped.
    """
    model = queries.train_toxicity_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group.

    Rows with no id or no words are always kept.
    """
    return jaccard.drop_near_duplicates(docs, threshold=0.8, width=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by weight, using each document that contains words up to 3 times."""
    corpus = mixing.Corpus(docs)
    return corpus.mix(
        corpus.cycling_weights(queries.SOURCE_WEIGHT_CYCLE), max_epochs=3
    ).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with sampled, round-trip-checked ``token_ids``, preserving nulls."""
    return pieces.encode(docs, queries.load_vocabulary()).drop("text")


STAGES = [
    ("language", filter_language),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result to shared storage."""
    source_docs = docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = scratch.materialize_to_parquet(stage(spark, docs, sf_dir))
        if previous is not source_docs:
            scratch.delete_materialized(previous)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and labels"
    )
    parser.add_argument("output", help="a new Parquet folder for the encoded mix")
    paths = parser.parse_args()
    run(build_session(), paths.data_dir).write.parquet(paths.output)
