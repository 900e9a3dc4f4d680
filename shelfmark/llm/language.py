"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its common n-grams. The filters share their hash functions and
are interleaved with one bit per language in every cell, so ANDing an n-gram's cells gives a bitmask
of the languages that contain it. The predicted language is the one with the highest hit rate after
correcting for its filter's false positive rate.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat,
    desc,
    lit,
    lower,
    regexp_replace,
    when,
)

from shelfmark.llm.columns import with_struct_fields, named, sanitize_text
from shelfmark.llm.workers import (
    MAX_SLICE_BYTES,
    map_text_batches,
    prepare_workers,
    broadcast_model,
    iter_text_slices,
)
from shelfmark.schemas import DOUBLE, TEXT, schema
from shelfmark.sources.scratch import materialize

UNDETERMINED = "und"
# The filters use NUM_CELLS bits per language, so at most 128 MB is broadcast.
MAX_LANGUAGES = 1024
NUM_HASHES = 3

_CELL_BITS = 20
NUM_CELLS = 1 << _CELL_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """A trained model: languages by descending training text size, and a bitmask per cell."""

    languages: Sequence[str]
    cells: np.ndarray
    false_positive_rates: np.ndarray
    gram_bytes: int

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language for normalized text and its corrected n-gram hit rate."""
        if not text.strip() or not self.languages:
            return UNDETERMINED, 0.0
        hits, total = 0, 0
        for ngrams in _iter_ngrams(text, self.gram_bytes):
            masks = np.bitwise_and.reduce(
                self.cells.take(_hash_to_cells(ngrams), axis=0)
            )
            hits = hits + _popcounts(masks, len(self.languages))
            total = total + len(ngrams)
        scores = (hits / total - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        scores = scores.clip(0, 1)
        return self.languages[scores.argmax()], float(scores.max())


def train_language_filters(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    *,
    gram_bytes: int = 4,
    min_share: float = 1e-5,
) -> LanguageFilters:
    """Count the n-grams in the labelled texts and build a Bloom filter for each language.

    An n-gram is ``gram_bytes`` UTF-8 bytes (at most 8) of the lowercased words. It is added to a
    language's filter if its relative frequency is at least ``min_share``. This excludes quoted
    foreign text and limits each language to ``1 / min_share`` n-grams; no others are collected to
    the driver. Rows with a null language or no letters are ignored, duplicate rows count each time,
    and empty input gives a model with no languages.
    """

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            ngrams_by_language = defaultdict(list)
            for row in batch.to_pylist():
                ngrams_by_language[row["lang"]].extend(
                    _iter_ngrams(row["text"], gram_bytes)
                )
            for language, ngrams in ngrams_by_language.items():
                values, counts = pc.value_counts(
                    pa.chunked_array(ngrams, pa.int64())
                ).flatten()
                columns = [pa.repeat(language, len(values)), values, counts]
                yield pa.record_batch(columns, ["lang", "gram", "count"])

    prepare_workers(labelled.sparkSession)
    valid_df = labelled.filter(
        named(lang).isNotNull() & sanitize_text(text).rlike(r"\p{L}")
    )
    counts = materialize(
        valid_df.select(
            named(lang).cast("string").alias("lang"),
            _normalize_words(text).alias("text"),
        )
        .mapInArrow(count_ngrams, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    ranked_languages = (
        totals.orderBy(desc("total"), "lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(ranked_languages) > MAX_LANGUAGES:
        raise ValueError(f"The column {lang} has more than {MAX_LANGUAGES} languages")
    common_ngrams = counts.join(broadcast(totals), "lang").filter(
        f"count >= total * {min_share}"
    )
    return _build_filters(
        [row.lang for row in ranked_languages],
        common_ngrams.select("lang", "gram").toArrow(),
        gram_bytes,
    )


def identify_languages(
    documents: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), based only on each document's full text.

    Null text and text without letters get ``und`` with score 0, as does every text if the model
    had no training data. Ties go to the language with more training text.
    Duplicate rows get the same result, empty input gives empty output, and other columns are
    preserved unless an output column has the same name.
    """
    broadcast_filters = broadcast_model(documents.sparkSession, filters)

    def predict(texts: list[str]) -> list[tuple[str, float]]:
        return list(map(broadcast_filters.value.predict, texts))

    output_schema = schema(lang_pred=TEXT, score=DOUBLE)
    return with_struct_fields(
        documents, map_text_batches(predict, output_schema, _normalize_words(text))
    )


def _build_filters(
    languages: list[str], common_ngrams: pa.Table, gram_bytes: int
) -> LanguageFilters:
    cells = np.zeros((NUM_CELLS, len(languages) // 8 + 1), np.uint8)
    for index, language in enumerate(languages):
        ngrams = common_ngrams.filter(pc.field("lang") == language)["gram"].to_numpy()
        cells[_hash_to_cells(ngrams), index // 8] |= 1 << index % 8
    fill_ratios = _popcounts(cells, len(languages)) / NUM_CELLS
    return LanguageFilters(languages, cells, fill_ratios**NUM_HASHES, gram_bytes)


def _normalize_words(text: str) -> Column:
    """Return lowercased words separated and padded by single spaces, or empty if no letters."""
    sanitized = sanitize_text(text)
    padded = concat(lit(" "), lower(sanitized), lit(" "))
    words = regexp_replace(padded, r"[^\p{L}\p{M}]+", " ")
    return when(sanitized.rlike(r"\p{L}"), words).otherwise("")


def _iter_ngrams(text: str, width: int) -> Iterator[np.ndarray]:
    """Yield all ``width``-byte n-grams as integers, in bounded chunks. Short text is padded."""
    text_bytes = text.encode().ljust(width)
    ngrams = np.ndarray(
        len(text_bytes) - width + 1, "<i8", text_bytes + bytes(8 - width), strides=1
    )
    for start in range(0, len(ngrams), MAX_SLICE_BYTES // 8):
        yield ngrams[start : start + MAX_SLICE_BYTES // 8] << 64 - 8 * width


def _hash_to_cells(ngrams: np.ndarray) -> np.ndarray:
    """Return each n-gram's cell indices, with one row per hash function."""
    hashes = ngrams.view(np.uint64)
    for _ in range(2):
        hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER
    shifts = 64 - _CELL_BITS * np.arange(1, NUM_HASHES + 1)
    return hashes.view(np.int64) >> shifts[:, None] & NUM_CELLS - 1


def _popcounts(masks: np.ndarray, num_languages: int) -> np.ndarray:
    """Count the rows of ``masks`` in which each language's bit is set."""
    counts = [np.bincount(column, minlength=256) @ _BYTE_TO_BITS for column in masks.T]
    return np.concatenate(counts)[:num_languages]
