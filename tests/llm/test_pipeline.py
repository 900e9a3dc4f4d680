"""Tests for the five pipeline stages, individually and end to end."""

import sentencepiece

import corpus_pipeline
from shelfmark.llm.queries import PIECE_MODEL
from tests.llm.corpora import (
    DOCUMENTS,
    EDGE_CASE_ROWS,
    random_text,
    make_document_rows,
    table,
    with_conflicting_columns,
)
from tests.support import write_table


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer_dir):
    # The password is fake test data.
    originals = [
        f"{random_text(150, n)} The password: madeup{n:04} is old." for n in range(40)
    ]
    near_duplicates = [f"Well. {text}" for text in originals]
    low_quality = [random_text(80, n).replace(" ", " | ") for n in range(100, 110)]
    texts = (
        [f"Home | Shop | Help\n{text}" for text in originals]
        + near_duplicates
        + low_quality
    )
    write_table(tmp_path / "documents.parquet", make_document_rows(texts), DOCUMENTS)

    result_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    model = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / PIECE_MODEL)
    )
    assert len(result_rows) > len({row.doc_id for row in result_rows}) > 15
    for row in result_rows:
        assert row.round_trip
        assert (
            model.decode(row.ids)
            == f"{random_text(150, row.doc_id)} The [SECRET] is old."
        )


def test_each_stage_handles_edge_case_rows_and_extra_columns(spark):
    input_df = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    results = {
        name: stage(spark, input_df, "") for name, stage in corpus_pipeline.STAGES
    }
    row_counts = {name: len(df.collect()) for name, df in results.items()}
    assert row_counts.pop("source_mix") > 0
    assert row_counts == {
        "quality_rules": 5,
        "near_dedup": 7,
        "secret_scan": 10,
        "sentencepiece": 10,
    }
    assert all(df.dtypes == input_df.dtypes[:5] for df in list(results.values())[:-1])


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_table(tmp_path / "documents.parquet", [], DOCUMENTS)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
