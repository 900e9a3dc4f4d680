"""Tests for all operators on nulls, empty or long texts, duplicates, name conflicts and no rows."""

import re

import pytest
from pyspark.sql.functions import expr

from shelfmark.llm import queries
from shelfmark.llm.fingerprints import fingerprint_documents
from shelfmark.llm.language import identify_languages, train_language_filters
from shelfmark.llm.mixing import mix_sources
from shelfmark.llm.near_duplicates import drop_near_duplicates
from shelfmark.llm.pieces import decode_pieces, encode_pieces
from shelfmark.llm.quality import apply_quality_rules
from shelfmark.llm.secret_scan import scan_secrets
from shelfmark.llm.sharding import assign_shards, text_size
from shelfmark.llm.token_counts import count_tokens
from shelfmark.llm.urls import filter_urls
from tests.llm.corpora import DOCUMENTS, EDGE_CASE_ROWS, table, with_conflicting_columns
from tests.support import to_multiset, get_physical_plan

# Each operator, paired with the column values it should add when the text is null.
ANNOTATORS = {
    "quality": (apply_quality_rules, {"n_words": 0, "kept": False, "clean_text": ""}),
    "urls": (
        lambda df: filter_urls(df, df, url="text"),
        {"host": "", "verdict": "allow"},
    ),
    "shards": (
        lambda df: assign_shards(
            df, 1, size=text_size(), group=df.text, order=df.doc_id
        ),
        {"shard": 0},
    ),
    "tokens": (
        lambda df: count_tokens(df, queries.COUNTING_TOKENIZER),
        {"n_tokens": 0},
    ),
    "languages": (
        lambda df: identify_languages(df, train_language_filters(df)),
        {"lang_pred": "und", "score": 0.0},
    ),
    "pieces": (
        lambda df: decode_pieces(
            encode_pieces(df, queries.PIECE_MODEL), queries.PIECE_MODEL
        ),
        {"ids": [], "decoded": ""},
    ),
    "secrets": (lambda df: scan_secrets(df, queries.SECRET_VOCABULARY), {"spans": []}),
    "fingerprints": (fingerprint_documents, {"anchors": []}),
}
OPERATORS = {
    **{name: operator for name, (operator, _) in ANNOTATORS.items()},
    "mix": lambda df: mix_sources(df, queries.SOURCE_WEIGHTS),
    "near_duplicates": drop_near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_values_and_extra_columns(spark, name):
    input_df = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    result_df = OPERATORS[name](input_df)
    result_rows = result_df.collect()

    columns = [column.lower() for column in result_df.columns]
    assert len(columns) == len(set(columns)) and {
        c.lower() for c in input_df.columns
    } <= set(columns)
    assert result_rows and all(
        row["a.b"] == {"k": 1} and row["row"] == "extra" for row in result_rows
    )
    document_rows = to_multiset(
        [row[column] for column in DOCUMENTS.names] for row in result_rows
    )
    assert set(document_rows) <= set(EDGE_CASE_ROWS)
    if name in ANNOTATORS:
        assert document_rows == to_multiset(EDGE_CASE_ROWS)
        for row in (row for row in result_rows if not row.text):
            assert ANNOTATORS[name][1].items() <= row.asDict().items()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](table(spark, [])).collect() == []


@pytest.mark.parametrize("name", ["shards", "mix", "fingerprints"])
def test_native_operators_avoid_python_udfs(spark, name):
    plan = get_physical_plan(OPERATORS[name](table(spark, EDGE_CASE_ROWS)))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["quality", "tokens", "pieces", "secrets"])
def test_row_wise_operators_avoid_shuffle_and_handle_invalid_utf8(spark, name):
    # The bytes are deliberately invalid UTF-8.
    input_df = table(spark, EDGE_CASE_ROWS[:1]).withColumn(
        "text", expr("string(X'61FF20C3')")
    )
    result_df = OPERATORS[name](input_df).drop("text")
    assert "Exchange" not in get_physical_plan(result_df)
    assert len(result_df.collect()) == 1
