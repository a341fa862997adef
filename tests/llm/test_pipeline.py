"""Test the pipeline on a synthetic corpus with cases targeting each stage."""

import random

import pytest

import corpus_pipeline
from tallyvane import scratch
from tallyvane.llm.pieces import decode
from tallyvane.llm.queries import load_vocabulary
from tests.compare import rows
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text, with_clashing_columns

CLEAN = range(120)
TOXIC = range(200, 240)
UNREADABLE = range(300, 304)
COPIES = range(400, 403)


@pytest.fixture(scope="module")
def given():
    rng = random.Random(0)

    def make_document(doc_id, extra_word=""):
        lang = rng.choice(["xa", "xb"])
        source = rng.choice(["s", "s", "t", None])
        text = f"{generate_text(rng, 60, lang)} {extra_word} {generate_text(rng, 40, lang)}"
        return doc_id, text, lang, source

    docs = [
        *map(make_document, CLEAN),
        *(make_document(doc_id, "blorgish") for doc_id in TOXIC),
    ]
    edge_cases = [*zip(UNREADABLE, [None, "", "1 2 3", "ποτέ ξανά"])]
    edge_cases += zip(
        COPIES, [docs[0][1], docs[1][1] + " kata", docs[2][1].replace(" ", "\n")]
    )
    return [
        *docs,
        *((*row, None, None) for row in edge_cases),
        docs[3],
        make_document(None),
    ]


def write_labels(spark, data_dir, labels):
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")


def test_each_stage_removes_only_expected_documents(spark, given, tmp_path):
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN[::2], *TOXIC[::2]]]
    write_labels(spark, tmp_path, [*labels, labels[0], (None, 1), (1, None)])
    stage_dfs = [
        with_clashing_columns(
            spark.createDataFrame(given, DOCUMENT_SCHEMA).coalesce(2), "score"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(
            scratch.materialize_to_parquet(stage(spark, stage_dfs[-1], str(tmp_path)))
        )
    ids = [[doc_id for (doc_id,) in rows(df, "doc_id")] for df in stage_dfs]

    removed = [set(before) - set(after) for before, after in zip(ids, ids[1:4])]
    assert removed == [set(UNREADABLE), set(TOXIC), set(COPIES)]
    assert ids[3] == [None, *CLEAN]
    input_words, mixed_words = (
        sum(len(text.split()) for (text,) in rows(df, "text")) for df in stage_dfs[3:5]
    )
    assert 0 <= input_words - mixed_words < 100 and len(set(ids[4])) < len(ids[4])
    decoded = decode(stage_dfs[5], load_vocabulary())
    assert rows(decoded, "doc_id", "text", "score") == rows(
        stage_dfs[4], "doc_id", "text", "score"
    )


def test_handles_empty_input(spark, tmp_path):
    write_labels(spark, tmp_path, [])
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result.columns and rows(result) == []
