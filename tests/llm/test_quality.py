"""Tests for line and document quality rules against hand-written cases and reference SQL."""

from pyspark.sql.functions import col

from shelfmark.llm import queries
from shelfmark.llm.quality import (
    apply_quality_rules,
    first_failed_rule,
    text_statistics,
)
from shelfmark.llm.specs import QUALITY_VERDICTS_SQL
from tests.llm.corpora import (
    DOCUMENTS,
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_in_doc_order,
    random_text,
    make_document_rows,
)
from tests.support import assert_matches_sql, write_table

LINES = {
    "The tide came in early.": None,
    "She asked: “Is it late?”": None,
    "It was late. And then": None,
    "潮が満ちた。": None,
    "Prices rose by 5% & more in a year or two.": None,
    " \t": None,
    f"{random_text(60, 1)} The privacy policy was never read.": None,
    "Copyright 2020. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "Home | Shop | About us | Help.": "navigation",
    "News > World > Weather": "navigation",
    "« Previous page": "navigation",
    "a heading without an end": "punctuation",
    "see example.org for version 1.2": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.": "punctuation",
}


def test_reports_first_failed_rule_for_each_line(spark):
    result_df = make_documents_df(spark, LINES).withColumn(
        "rule", first_failed_rule(col("text"))
    )
    assert dict(zip(LINES, collect_in_doc_order(result_df, "rule"))) == LINES


def test_removes_failing_lines_and_rejects_documents_losing_over_half(spark):
    body = random_text(60, 1)
    at_limit = "x" * len(body)
    over_limit = "x" * (len(body) + 1)
    with_boilerplate = f"Home | Shop | Help\n{body}\n\nAll rights reserved."
    texts = [with_boilerplate, f"{body}\n{at_limit}", f"{body}\n{over_limit}"]
    result_df = apply_quality_rules(make_documents_df(spark, texts))
    assert collect_in_doc_order(result_df, "clean_text") == [f"{body}\n", body, body]
    assert collect_in_doc_order(result_df, "kept") == [True, True, False]


def test_rejects_short_or_repetitive_texts_even_if_lines_pass(spark):
    texts = [random_text(49, 1), random_text(50, 1), f"{random_text(20, 2)} " * 3]
    result_df = apply_quality_rules(make_documents_df(spark, texts))
    assert collect_in_doc_order(result_df, "base_failed") == [True, False, True]
    assert collect_in_doc_order(result_df, "kept") == [False, True, False]


def test_text_statistics_match_known_values():
    assert text_statistics("a b c x\n \n \na b c é\u00a0#\na b c x") == (
        12,
        14,
        1,
        1,
        11,
    )
    assert text_statistics("a a a a") == (4, 4, 0, 0, 4)
    assert text_statistics("a a a") == (3, 3, 0, 0, 0)


def test_query_matches_reference_sql(spark, data_dir, tmp_path):
    write_table(
        tmp_path / "documents.parquet",
        EDGE_CASE_ROWS + make_document_rows(LINES),
        DOCUMENTS,
    )
    for tables_dir in (tmp_path, data_dir / "sf0.01"):
        result_df = queries.quality_verdicts(spark, str(tables_dir))
        assert_matches_sql(result_df, tables_dir, QUALITY_VERDICTS_SQL)
