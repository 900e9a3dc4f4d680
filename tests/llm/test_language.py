"""Tests for language identification on held-out documents and against exact n-gram sets."""

import random
import string

import numpy as np
import pytest

from shelfmark.llm import queries
from shelfmark.llm.language import (
    NUM_CELLS,
    NUM_HASHES,
    LanguageFilters,
    identify_languages,
    train_language_filters,
)
from tests.llm.corpora import (
    make_documents_df,
    collect_in_doc_order,
    table,
    random_words,
)


def make_synthetic_text(language_id: int, seed: int) -> str:
    """Generate text in a synthetic language whose syllables are seeded by ``language_id``."""
    rng = random.Random(language_id)
    syllables = ["".join(rng.choices(string.ascii_lowercase, k=2)) for _ in range(20)]
    return " ".join(random_words(150, seed, syllables))


def char_ngrams(text: str) -> list[str]:
    padded = f" {text} "
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def test_identifies_language_of_held_out_documents(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    predictions_df = queries.predicted_languages(spark, tables_dir).filter("held_out")
    held_out = predictions_df.join(queries.load(spark, tables_dir), "doc_id").collect()
    assert len(held_out) > 200 and all(0 <= row.score <= 1 for row in held_out)
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.98


def test_score_matches_known_ngram_fraction_for_many_languages(spark):
    training_rows = [
        (n, make_synthetic_text(n, 0), f"l{n}", None, None) for n in range(20)
    ]
    filters = train_language_filters(table(spark, training_rows))
    held_out_df = make_documents_df(
        spark, [make_synthetic_text(n, 1) for n in range(20)]
    )
    for row in identify_languages(held_out_df, filters).collect():
        known_ngrams = set(char_ngrams(make_synthetic_text(row.doc_id, 0)))
        assert row.lang_pred == f"l{row.doc_id}"
        assert row.score == pytest.approx(
            np.mean([g in known_ngrams for g in char_ngrams(row.text)]), abs=0.01
        )


def test_score_corrects_for_false_positive_rate():
    cells = (np.random.default_rng(0).random((NUM_CELLS, 1)) < 0.8).astype(np.uint8)
    filters = LanguageFilters(["full"], cells, np.array([0.8**NUM_HASHES]), 4)
    noise = "".join(random.Random(0).choices(string.ascii_lowercase, k=20_000))
    assert filters.predict(noise)[1] < 0.03


def test_texts_without_letters_are_undetermined_and_ties_break_by_training_size(spark):
    training_rows = [
        (0, "same", "small", None, None),
        (1, "same same", "large", None, None),
    ]
    docs_df = make_documents_df(spark, ["same", "ж", "12 + 3!", "\u0301", "", None])
    predictions_df = identify_languages(
        docs_df, train_language_filters(table(spark, training_rows))
    )
    assert (
        collect_in_doc_order(predictions_df, "lang_pred")
        == ["large", "large"] + ["und"] * 4
    )
    untrained_df = identify_languages(docs_df, train_language_filters(table(spark, [])))
    assert collect_in_doc_order(untrained_df, "lang_pred") == ["und"] * 6
