"""TF-IDF weighted word shingles, weighted MinHash signatures, and weighted Jaccard similarity."""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from shelfmark.llm.workers import prepare_workers, iter_text_slices

# Document frequencies are counted in this many hash cells, which caps the broadcast size at 4 MB.
# Collisions add (shingles per document) / NUM_CELLS to a shingle's relative document frequency:
# about 0.05% for web pages at any corpus size, far below the IDF smoothing term.
NUM_CELLS = 1 << 20

_NUM_SEGMENTS = 256
_SEGMENT_SCHEMA = "segment bigint, counts binary"
_POOL_BITS = 12
_SHINGLE_BATCH_SIZE = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Hash each text's shingles of ``width`` lowercased words, preserving their order.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    text_offsets = np.frombuffer(padded.buffers()[1], np.int32, len(texts) + 1)
    starts, hashes = _hash_words(padded.buffers()[2][: text_offsets[-1]].to_pybytes())
    ngrams = _hash_ngrams(hashes, width)
    word_offsets = starts.searchsorted(text_offsets).tolist()
    return [
        (
            ngrams[start : end - width + 1]
            if end - start >= width
            else _hash_ngrams(hashes[start:end], width)
        )
        for start, end in pairwise(word_offsets)
    ]


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return each word's start offset and hash."""
    codes = np.frombuffer(data, np.uint8)
    in_word = (codes != 0x20) & (codes - 0x09 > 0x0D - 0x09)
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    # Nearly all words fit in two 64-bit loads, which are vectorized across words.
    windows = np.ndarray(len(data) + 8, "<u8", data + bytes(15), strides=1)
    lengths = ends - starts
    hashes = _mix_hashes(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    hashes[long_words] = _mix_hashes(hashes[long_words]) ^ windows[ends[long_words] - 8]
    for index in np.flatnonzero(lengths > 16):
        hashes[index] = xxh3_64_intdigest(data[starts[index] : ends[index]])
    return starts, _mix_hashes(hashes)


def _hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    ngrams = hashes
    for offset in range(1, min(width, len(hashes))):
        ngrams = ngrams[:-1] * _HASH_MULTIPLIER + hashes[offset:]
    return _mix_hashes(ngrams)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _HASH_MULTIPLIER
    return values ^ values >> np.uint64(29)


def _cell_indices(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (NUM_CELLS - 1)


def document_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Count, for each hash cell, the rows whose ``text`` has a shingle in that cell.

    Each task builds one table of partial counts and shuffles it in compressed segments, so the
    driver collects a single table regardless of the number of tasks.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(NUM_CELLS, np.int64)
        for batch in iter_text_slices(batches):
            for shingles in hash_shingles(batch["text"], width):
                # NumPy increments a repeated index only once, so a document counts once per cell.
                table[_cell_indices(shingles)] += 1
        return _compress_segments(table)

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compress_segments(
            _sum_segments(row for batch in batches for row in batch.to_pylist())
        )

    prepare_workers(texts.sparkSession)
    partial_counts = texts.mapInArrow(count_partition, _SEGMENT_SCHEMA)
    return _sum_segments(
        partial_counts.repartition("segment")
        .mapInArrow(merge_counts, _SEGMENT_SCHEMA)
        .collect()
    )


def _compress_segments(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    segments = table.reshape(_NUM_SEGMENTS, -1)
    nonzero_indices = np.flatnonzero(segments.any(axis=1))
    counts = pa.array(
        [zlib.compress(segments[index], 1) for index in nonzero_indices], pa.binary()
    )
    yield pa.record_batch({"segment": nonzero_indices, "counts": counts})


def _sum_segments(segments: Iterable) -> np.ndarray:
    table = np.zeros((_NUM_SEGMENTS, NUM_CELLS // _NUM_SEGMENTS), np.int64)
    for row in segments:
        table[row["segment"]] += np.frombuffer(zlib.decompress(row["counts"]), np.int64)
    return table.ravel()


@dataclass(frozen=True)
class WeightedShingles:
    """A text's sparse vector of sorted shingle hashes and their weights."""

    shingles: np.ndarray
    weights: np.ndarray
    total: float

    def similarity(self, other: "WeightedShingles") -> float:
        """Return the weighted Jaccard similarity: sum of minimum weights over sum of maximums."""
        if not (self.total and other.total):
            return 0.0
        indices = other.shingles.searchsorted(self.shingles) % len(other.shingles)
        is_shared = other.shingles[indices] == self.shingles
        intersection = np.minimum(
            self.weights[is_shared], other.weights[indices[is_shared]]
        ).sum()
        return intersection / (self.total + other.total - intersection)


class WeightedMinHashSampler:
    """Weights shingles by TF-IDF and applies improved consistent weighted sampling (Ioffe, 2010).

    A shingle's weight is its term frequency times ``1 + ln((1 + s) / (f + s))``, where ``f`` is its
    relative document frequency and ``s`` is the smoothing term. The IDF depends only on relative
    frequencies, so results do not drift as the corpus grows, and a large cluster of near-duplicates
    is not split by rare edits in its members.
    """

    def __init__(
        self, relative_freqs: np.ndarray, smoothing: float, width: int, samples: int
    ) -> None:
        self._width = width
        log_inverse_freqs = np.log(
            (1 + smoothing) / (np.minimum(relative_freqs, 1) + smoothing)
        )
        self._idf = (1 + log_inverse_freqs).astype(np.float32)
        # Separate bits of a shingle's hash select its r, c and beta from three precomputed pools.
        rng = np.random.default_rng(0)
        shape = (1 << _POOL_BITS, samples)
        self._r = rng.gamma(2, size=shape).astype(np.float32)
        self._log_c = np.log(rng.gamma(2, size=shape)).astype(np.float32)
        self._beta = rng.random(shape, np.float32)

    def weigh(self, texts: pa.Array) -> Iterator[WeightedShingles]:
        """Yield the TF-IDF vector of each text."""
        for hashes in hash_shingles(texts, self._width):
            shingles, counts = np.unique(hashes, return_counts=True)
            weights = counts * self._idf[_cell_indices(shingles)]
            yield WeightedShingles(shingles, weights, float(weights.sum()))

    def signature(self, vector: WeightedShingles) -> np.ndarray:
        """Compute the weighted MinHash signature of a TF-IDF vector.

        Two texts match on a sample with probability equal to their weighted Jaccard similarity.
        Each sample is stored as its minimum ``ln a``, which depends only on the selected shingle
        and its step ``t``, and therefore identifies that pair.
        """
        min_log_a = np.full(self._r.shape[1], np.inf, np.float32)
        log_weights = np.log(vector.weights).astype(np.float32)[:, None]
        shifts = 64 - _POOL_BITS * np.array([[1], [2], [3]])
        pool_indices = vector.shingles.view(np.int64) >> shifts & (1 << _POOL_BITS) - 1
        for start in range(0, len(log_weights), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            pools = zip((self._r, self._log_c, self._beta), pool_indices[:, batch])
            r, log_c, beta = (pool.take(indices, axis=0) for pool, indices in pools)
            # Compute t = floor(ln(weight) / r + beta) and ln a = ln c - r (t - beta + 1) in place.
            t = log_weights[batch] / r
            np.floor(np.add(t, beta, out=t), out=t)
            t -= beta
            t += 1
            log_c -= np.multiply(t, r, out=t)
            np.minimum(min_log_a, log_c.min(axis=0), out=min_log_a)
        return min_log_a


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH bucket key for each band of a signature."""
    keys = map(xxh3_64_intdigest, signature.reshape(num_bands, -1), range(num_bands))
    return np.fromiter(keys, np.uint64, num_bands).view(np.int64)
