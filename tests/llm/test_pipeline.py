"""Tests that each corpus pipeline stage removes only the content it targets."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from spokewise.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.made_up import (
    collect_by_id,
    make_random_text,
    with_conflicting_columns,
    with_substitutions,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = make_random_text(100, 60)
OTHER_PASSAGE = make_random_text(101, 60)
QUESTION = make_random_text(102, 20)

# All documents, including the insult, are synthetic test data.
TEXTS = {
    0: make_random_text(0, 100),
    1: None,
    2: "",
    3: f"{make_random_text(3, 50)}. You idiot.",
    4: with_substitutions(make_random_text(0, 100), [50]),
    5: f"{make_random_text(5, 80)} 1{PASSAGE}",
    6: f"{OTHER_PASSAGE}2 {make_random_text(6, 80)}",
    7: PASSAGE + OTHER_PASSAGE,
    8: f"{make_random_text(8, 50)} {with_substitutions(QUESTION, [9])}",
    9: make_random_text(9, 20000),
}
CLEANED_TEXTS = {n: TEXTS[n] for n in (0, 1, 2, 9)} | {
    5: f"{make_random_text(5, 80)} 1",
    6: f"2 {make_random_text(6, 80)}",
}


def make_document_row(doc_id: int | None, text: str | None) -> tuple:
    return (doc_id, text, None, "web", None if text is None else len(text))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        make_document_row(*document)
        for document in [*TEXTS.items(), (9, TEXTS[9]), (None, "no id")]
    ]
    tables = {
        "documents": with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)),
        "labels": spark.createDataFrame(
            [(0, 0), (3, 1), (9, None)], "doc_id long, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_export_removes_targeted_content_and_packs_cleaned_documents(
    spark, folder, tmp_path
):
    corpus_pipeline.export(spark, folder, str(tmp_path))
    cleaned_df = spark.read.parquet(str(tmp_path / "documents"))
    assert collect_by_id(cleaned_df) == {
        doc_id: make_document_row(doc_id, text)
        for doc_id, text in CLEANED_TEXTS.items()
    }

    packing_plan = corpus_pipeline.pack(spark, cleaned_df, folder).collect()
    sequences = collect_by_id(
        spark.read.parquet(str(tmp_path / "sequences")), "sequence_id"
    )
    assert {piece.doc_id for piece in packing_plan} == set(CLEANED_TEXTS)
    for piece in packing_plan:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        assert (
            zlib.crc32(ids[piece.offset : piece.offset + piece.length])
            == piece.ids_crc32
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_accepts_empty_input_with_conflicting_columns(spark, folder, name, stage):
    result_df = stage(
        spark, with_conflicting_columns(spark.createDataFrame([], SCHEMA)), folder
    )
    assert result_df.count() == 0
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS or stage is corpus_pipeline.pack
