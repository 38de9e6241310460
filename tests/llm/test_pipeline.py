"""Test the five-stage pipeline end to end on synthetic documents with injected defects."""

import pytest

import corpus_pipeline
from barograph.llm.frames import materialise
from tests.llm.corpus import EDGE_CASE_ROWS, make_near_duplicate, generate_text
from tests.support import collect_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONTAMINATED_TEXT = generate_text("leak", 14)


@pytest.fixture
def data_folder(table, tmp_path):
    table("item_id bigint, text string", [(1, CONTAMINATED_TEXT)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def add_metadata_columns(rows):
    return [
        (doc_id, text, "xx", None, text and len(text) or None) for doc_id, text in rows
    ]


def test_each_stage_removes_only_its_target_defect(spark, documents, data_folder):
    original = generate_text("original", 3000)
    passage = generate_text("passage", 51)
    clean_texts = {n: generate_text(n, 100) for n in range(20)} | {20: original}
    defective_texts = {
        30: "12345",
        31: original,
        32: make_near_duplicate(original, 1),
        33: f"{generate_text('a', 50)}<{passage}>",
        34: f"[{passage}]{generate_text('b', 50)}",
        35: f"{generate_text('c', 50)} ({CONTAMINATED_TEXT})",
    }
    expected_changes = [
        {30: None},
        {31: None, 32: None},
        {33: f"{generate_text('a', 50)}<>", 34: f"[]{generate_text('b', 50)}"},
        {35: f"{generate_text('c', 50)} ()"},
    ]
    texts = clean_texts | defective_texts
    docs_df = source_df = documents(add_metadata_columns(texts.items()), SCHEMA)
    for (_, stage), change in zip(corpus_pipeline.STAGES, expected_changes):
        docs_df, texts = materialise(stage(spark, docs_df, data_folder)), {
            i: text for i, text in (texts | change).items() if text
        }
        assert docs_df.dtypes == source_df.dtypes
        assert sorted(row[:5] for row in collect_rows(docs_df)) == add_metadata_columns(
            texts.items()
        )

    source_df.write.parquet(f"{data_folder}/documents.parquet")
    assert {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, data_folder).collect()
    } == texts.keys()


def test_pipeline_handles_empty_input_and_edge_case_rows(spark, documents, data_folder):
    documents([], SCHEMA).write.parquet(f"{data_folder}/documents.parquet")
    assert corpus_pipeline.run(spark, data_folder).isEmpty()

    documents(add_metadata_columns(EDGE_CASE_ROWS), SCHEMA).write.mode(
        "append"
    ).parquet(f"{data_folder}/documents.parquet")
    chunks_df = corpus_pipeline.run(spark, data_folder).orderBy("doc_id")
    assert [chunk.doc_id for chunk in chunks_df.collect()] == [None, 9004, 9005, 9005]
