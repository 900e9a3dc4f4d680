"""Tests for the compiled tokenizer against the ``tokenizers`` library it replaces."""

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmark.llm import queries, token_counts
from shelfmark.llm.transducer import Transducer
from tests.llm.corpora import LONG_TEXT, make_documents_df
from tests.support import to_multiset

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u3000'!.<|>019astdmrevlAé漢😀\u0301²",
    *(
        "  ",
        "'s",
        "'re",
        "'ll",
        " the",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "aaaa",
        "----",
    ),
]
PARTS = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXTS = st.lists(PARTS, max_size=40).map("".join)


@pytest.fixture(scope="module")
def machine(tokenizer_dir):
    return Transducer((tokenizer_dir / queries.COUNTING_TOKENIZER).read_bytes())


@pytest.fixture(scope="module")
def library_counts(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.COUNTING_TOKENIZER))
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=10), chunk_bytes=st.integers(1, 9))
def test_counts_are_independent_of_chunk_boundaries(
    machine, library_counts, texts, chunk_bytes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "CHUNK_BYTES", chunk_bytes)
        patch.setattr(token_counts, "CHUNKS_PER_SCAN", 50)
        assert token_counts.token_counts(machine, texts).tolist() == library_counts(
            texts
        )


def test_scan_propagates_state_across_long_repeated_runs(machine, library_counts):
    texts = [
        "b" + "a" * 50_001,
        "!" + "-" * 30_003,
        "x" + " " * 9_000 + "y",
        "t" + "ab" * 7_001,
    ]
    texts += ["\n" * 4_001, "漢" * 3_000, "<|endoftext|>" * 500, LONG_TEXT]
    assert token_counts.token_counts(machine, texts).tolist() == library_counts(texts)


def test_transition_cache_eviction_mid_text_preserves_counts(
    machine, library_counts, monkeypatch
):
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 10)
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 16)
    texts = [LONG_TEXT[:30_000]]
    assert token_counts.token_counts(machine, texts).tolist() == library_counts(texts)


def test_query_matches_library_counts_on_sample_corpus(spark, data_dir, library_counts):
    sample = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pydict()
    reference_rows = zip(
        sample["doc_id"], sample["text"], library_counts(sample["text"])
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 1024) for doc_id, text, n in reference_rows
    ]
    assert to_multiset(
        queries.token_counts(spark, str(data_dir / "sf0.01"))
    ) == to_multiset(expected)


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_tokens(
            make_documents_df(spark, []), str(tokenizer_dir / "word_bpe_49k.json")
        )
