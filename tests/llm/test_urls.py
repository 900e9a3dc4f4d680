"""Tests for URL parsing, host rules and the blocklist. All URLs are fake test data."""

import pytest
from pyspark.sql.functions import col

from shelfmark.llm import bloom
from shelfmark.llm.urls import UrlRule, canonical_url, filter_urls
from tests.llm.corpora import make_documents_df, collect_in_doc_order
from tests.support import assert_rows_equal, get_physical_plan

URL_NORMALIZATION_CASES = {
    "HTTPS://user:pw@WWW.Shop.Example.:443//a/./b/": "shop.example/a/b",
    "http://shop.example/?z=1&utm_source=x&a=2#top": "shop.example?a=2&z=1",
    "http://shop.example/%7Ea+b%2": "shop.example/%7Ea+b%2",
    "http://shop.example:8080/%7Ea+B?": "shop.example:8080/~a+B",
    "http://shop.example#a?b": "shop.example",
    "file:///etc": None,
    "shop.example/a": None,
    None: None,
}


def test_normalizes_urls(spark):
    normalized_df = make_documents_df(spark, URL_NORMALIZATION_CASES).withColumn(
        "canonical", canonical_url(col("text"))
    )
    assert (
        dict(
            zip(
                URL_NORMALIZATION_CASES,
                collect_in_doc_order(normalized_df, "canonical"),
            )
        )
        == URL_NORMALIZATION_CASES
    )


def test_longest_matching_rule_applies_and_overrides_blocklist(spark):
    rules = [
        UrlRule("block", "test"),
        UrlRule("allow", "a.test", "/en/"),
        UrlRule("allow", "test"),
    ]
    cases = [
        ("http://X.A.TEST/en/1?q=/", "x.a.test", "/en/1", "a.test/en/", "allow"),
        ("http://a.test/EN/1", "a.test", "/EN/1", "test/", "block"),
        ("http://ba.test/en/1", "ba.test", "/en/1", "test/", "block"),
        ("http://a.test?next=x://b.test/", "a.test", "", None, "allow"),
        ("http://É.contest/", "É.contest", "/", None, "allow"),
        ("https://www.bad.example/x/#top", "www.bad.example", "/x/", None, "block"),
        ("a.test/", "", "", None, "allow"),
    ]
    blocklist_df = make_documents_df(
        spark, ["http://bad.example/x"] * 2 + [cases[0][0], None, ""]
    )
    result_df = filter_urls(
        make_documents_df(spark, [case[0] for case in cases]),
        blocklist_df,
        rules,
        url="text",
    )
    assert_rows_equal(
        result_df.select("text", "host", "path", "rule", "verdict"), *cases
    )


@pytest.mark.parametrize(
    "blocks, false_positives", [(1 << 20, range(30)), (1, range(900, 4001))]
)
def test_exact_join_removes_bloom_filter_false_positives(
    spark, monkeypatch, as_if_huge, blocks, false_positives
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", blocks)
    # The last third of the pages share a single blocklisted URL.
    pages_df = spark.range(6000).selectExpr(
        "if(id < 4000, id, 0) n", "'http://a.test/' || n url"
    )
    result_df = filter_urls(pages_df, pages_df.filter("n % 4 = 0"))
    result_rows = result_df.collect()
    assert len(result_rows) == 6000 and all(
        row.listed == (row.n % 4 == 0) for row in result_rows
    )
    assert (
        sum(row.possible_hit and not row.listed for row in result_rows)
        in false_positives
    )
    assert "ShuffledHashJoin" in get_physical_plan(result_df)
