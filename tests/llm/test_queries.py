"""Test the corpus queries on the sample tables."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyvane.llm import definitions, queries
from tests.compare import assert_tables_equal


@pytest.fixture(scope="module")
def folder(samples):
    return samples / "sf0.01"


def run_reference_sql(sql, data_dir, table_name):
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / f"{table_name}.parquet")).to_view(
            table_name
        )
        return connection.sql(sql).to_arrow_table()


def join_holdout_with_labels(result, data_dir, table_name, fold, of):
    """Check that the result flags the fold as held out, then join those rows to the ground truth."""
    result_pdf = result.toPandas()
    assert len(result_pdf) == pq.read_metadata(data_dir / "documents.parquet").num_rows
    assert result_pdf.score.between(0, 1).all()
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % key) % of == fold for key in result_pdf.doc_id
    ]
    return result_pdf[result_pdf.held_out].merge(
        pq.read_table(data_dir / f"{table_name}.parquet").to_pandas()
    )


def test_document_groups_match_reference_sql(spark, folder):
    actual = queries.similar_documents(spark, str(folder)).toArrow()
    assert_tables_equal(
        actual, run_reference_sql(definitions.SHINGLE_GROUPS_SQL, folder, "documents")
    )
    assert max(actual["n_links"].to_pylist()) > 1


def test_embedding_groups_match_reference_sql(spark, folder, tmp_path):
    # The sample has no near-duplicate vectors, so generate some by adding Gaussian noise.
    original = np.stack(
        pq.read_table(folder / "embeddings.parquet")["embedding"].to_numpy()
    )
    perturbed = original + np.random.default_rng(0).normal(
        0, 0.04, original.shape
    ).astype(np.float32)
    vectors = pa.table(
        {"vec_id": range(2 * len(original)), "embedding": [*original, *perturbed]}
    )
    pq.write_table(vectors, tmp_path / "embeddings.parquet")
    actual = queries.duplicate_embeddings(spark, str(tmp_path)).toArrow()
    assert_tables_equal(
        actual, run_reference_sql(definitions.COSINE_GROUPS_SQL, tmp_path, "embeddings")
    )
    assert 0.2 < np.mean(actual["n_links"].to_numpy()) < 0.8


def test_language_accuracy_on_holdout(spark, folder):
    result = queries.document_languages(spark, str(folder))
    holdout = join_holdout_with_labels(result, folder, "documents", fold=2, of=4)
    assert (holdout.lang_pred == holdout.lang).mean() > 0.97


def test_toxicity_precision_and_recall_on_holdout(spark, folder):
    result = queries.document_toxicity(spark, str(folder))
    holdout = join_holdout_with_labels(result, folder, "labels", fold=1, of=3)
    assert (holdout.predicted == (holdout.score >= 0.7)).all()
    true_positives = (holdout.predicted & holdout.toxic).sum()
    assert (
        true_positives >= 0.8 * holdout.toxic.sum()
        and true_positives >= 0.8 * holdout.predicted.sum()
    )
