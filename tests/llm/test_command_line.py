"""Tests for the corpus CLI."""

from shelfmark.llm import __main__ as command_line
from tests.llm.corpora import DOCUMENTS, EDGE_CASE_ROWS
from tests.support import assert_rows_equal, write_table


def test_command_writes_result_to_target(spark, tmp_path, target, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    write_table(tmp_path / "documents.parquet", EDGE_CASE_ROWS, DOCUMENTS)
    command_line.main(["fingerprints", f"--tables={tmp_path}", f"--target={target}"])
    output_df = spark.read.parquet(target).selectExpr("doc_id", "size(anchors) > 0")
    assert_rows_equal(
        output_df, *((doc_id, bool(text)) for doc_id, text, *_ in EDGE_CASE_ROWS)
    )
