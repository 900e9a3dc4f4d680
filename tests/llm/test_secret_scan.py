"""Tests for secret detection and redaction. All credentials are fake test data."""

import base64
import hashlib
import random
import uuid

import pytest

from shelfmark.llm import queries
from shelfmark.llm.secret_scan import (
    MAX_CHARS_PER_TOKEN,
    find_secrets,
    load_encoding,
    scan_secrets,
)
from tests.llm.corpora import (
    DOCUMENTS,
    LONG_TEXT,
    make_documents_df,
    collect_in_doc_order,
    make_document_rows,
)
from tests.support import assert_rows_equal, write_table

FAKE_SECRET = "q7Zp2XvK9wLr4TbN8mYc3HdF"


@pytest.fixture(scope="module")
def find(tokenizer_dir):
    encoding = load_encoding((tokenizer_dir / queries.SECRET_VOCABULARY).read_bytes())
    return lambda text: find_secrets(text, encoding, MAX_CHARS_PER_TOKEN)


@pytest.mark.parametrize(
    "text, spans",
    [
        ('😀 "Api_Key" : "madeup-value" x', [("assign", 3, 27)]),
        ("token=short token = exactly8", [("assign", 12, 28)]),
        ("token=secret: madeupvalue", []),
        ("ſecret=madeupvalue", []),
        ("AKIA" + "A" * 11, []),
        ("xAKIA" + "A" * 12, [("access", 1, 17)]),
        ("0" * 31 + " " + "0" * 32, [("hex", 32, 64)]),
        (f"passwd={FAKE_SECRET}", [("assign", 0, 31), ("random", 7, 31)]),
    ],
)
def test_finds_expected_spans(find, text, spans):
    assert find(text) == spans


def test_detects_random_keys_of_unknown_format(find):
    rng = random.Random(0)
    keys = [
        base64.b64encode(rng.randbytes(rng.randint(15, 60))).decode()
        for _ in range(500)
    ]
    assert (
        sum(find(f"use {key}.") == [("random", 4, 4 + len(key))] for key in keys) >= 495
    )


@pytest.mark.parametrize(
    "text",
    [
        hashlib.sha256(b"").hexdigest().upper(),
        "sha512-" + base64.b64encode(hashlib.sha512(b"").digest()).decode(),
        f"orders/{uuid.uuid5(uuid.NAMESPACE_DNS, 'example.org')}/items",
        "AbstractSingletonProxyFactoryBean",
        "x86_64-pc-linux-gnu-gcc-12",
        "Donaudampfschifffahrtsgesellschaft",
        "12345678901234567890123",
    ],
)
def test_ignores_digests_and_identifiers(find, text):
    assert find(text) == []


def test_redaction_merges_overlapping_spans_and_covers_long_texts(spark):
    texts = [
        f"a secret={FAKE_SECRET} b {FAKE_SECRET} c",
        "nothing here",
        f"{LONG_TEXT} {FAKE_SECRET}",
    ]
    scanned_df = scan_secrets(
        make_documents_df(spark, texts), queries.SECRET_VOCABULARY
    )
    expected = ["a [SECRET] b [SECRET] c", None, f"{LONG_TEXT} [SECRET]"]
    assert collect_in_doc_order(scanned_df, "redacted") == expected


def test_query_digest_includes_only_known_secret_types(spark, tmp_path):
    write_table(
        tmp_path / "documents.parquet",
        make_document_rows([f"passwd={FAKE_SECRET}", None]),
        DOCUMENTS,
    )
    assert_rows_equal(
        queries.secret_spans(spark, str(tmp_path)),
        (
            0,
            1,
            0,
            0,
            hashlib.sha256(b"assign:0:31").hexdigest(),
            "assign:0:31,random:7:31",
        ),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    )
