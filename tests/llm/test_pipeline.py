"""Test the corpus pipeline on edge-case rows and empty input. The insults are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.made_up import documents, make_edge_case_documents, generate_text
from tests.llm.test_toxicity import generate_toxic_text
from tests.made_up import create_df
from tillroll.llm.tables import SCHEMAS

ITEM = generate_text(700, 40)
PASSAGE = generate_text(701, 60)
CLEAN_TEXTS = {n: generate_text(n, 63) for n in range(200) if n % 5}
TOXIC_TEXTS = {n: generate_toxic_text(n) for n in range(0, 200, 5)}


def write_corpus(spark, data_dir, texts: dict[int, str | None]) -> str:
    tables = {
        "documents": [
            (n, text, None, "web", len(text or "")) for n, text in texts.items()
        ],
        "labels": [(n, 1, int(n in TOXIC_TEXTS)) for n in range(200)],
        "benchmark": [(0, ITEM)],
    }
    for name, rows in tables.items():
        create_df(spark, SCHEMAS[name], rows).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES[:-1])
def test_stage_preserves_columns_of_edge_case_rows(spark, tmp_path, name, stage):
    docs = documents(spark, make_edge_case_documents()).selectExpr(
        "*", "bigint(null) AS n_chars"
    )
    result_df = stage(spark, docs, write_corpus(spark, tmp_path, CLEAN_TEXTS))
    assert result_df.dtypes == docs.dtypes
    assert (
        result_df.where("doc_id = 1101 AND n_words = 'n_words' AND row = 'row'").count()
        == 2
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).isEmpty()
