"""Compute exact token counts with a compiled tokenizer, without materializing the tokens.

Texts are split into fixed-size chunks at arbitrary byte offsets. Each chunk becomes a state map
from the transducer's possible entry states to an exit state and an emitted token count. Map
composition is associative, so a prefix scan yields the running count at every chunk. Processing is
vectorized across the chunks of a batch, so one huge text is as fast as many small ones. Requires
no shuffle.
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, struct

from shelfmark.llm.columns import with_struct_fields, sanitize_text
from shelfmark.llm.transducer import END, START, Transducer, read_tokenizer
from shelfmark.llm.workers import map_text_batches, read_vocabulary, broadcast_model
from shelfmark.schemas import BIGINT

CHUNK_BYTES = 256
CHUNKS_PER_SCAN = 8192
# Running over this many preceding bytes almost always predicts a chunk's entry state correctly.
LOOK_BACK_BYTES = 24
# About 150 MB per worker. Above this the transition cache is cleared, which only affects speed.
MAX_TRANSITIONS = 500_000

_UNUSED = -1


def count_tokens(
    documents: DataFrame, tokenizer_file: str, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, matching the ``tokenizers`` library's counts.

    ``tokenizer_file`` must be a byte-level BPE ``.json`` file; other types raise ``ValueError``. No
    special tokens, truncation or padding are applied, and a special token in the text counts as one
    token. Null or empty text has zero bytes and tokens, and long text is counted in full.

    Duplicate rows get identical results and empty input yields empty output. Other columns are
    preserved unless they share a name with an output column.
    """
    content = read_vocabulary(documents.sparkSession, tokenizer_file)
    read_tokenizer(content)
    tokenizer_broadcast = broadcast_model(documents.sparkSession, content)
    sanitized_text = sanitize_text(text)
    token_count = map_text_batches(
        lambda texts: token_counts(_get_transducer(tokenizer_broadcast.value), texts),
        BIGINT,
        sanitized_text,
    )
    return with_struct_fields(
        documents,
        struct(
            octet_length(sanitized_text).cast("bigint").alias("n_bytes"),
            token_count.alias("n_tokens"),
        ),
    )


@lru_cache(maxsize=1)
def _get_transducer(content: bytes) -> Transducer:
    """Return this worker's cached transducer, so compiled transitions are reused across tasks."""
    return Transducer(content)


def token_counts(transducer: Transducer, texts: Sequence[str]) -> np.ndarray:
    """Return the number of tokens in each text."""
    encoded = [text.encode() for text in texts]
    chunks_per_text = [len(text) // CHUNK_BYTES + 1 for text in encoded]
    padded = (
        text.ljust(n * CHUNK_BYTES, bytes([END]))
        for text, n in zip(encoded, chunks_per_text)
    )
    chunks = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, CHUNK_BYTES)

    totals = np.zeros(len(chunks) + 1, np.int64)
    state = START
    for start in range(0, len(chunks), CHUNKS_PER_SCAN):
        state = transducer.trim(MAX_TRANSITIONS, state)
        running_counts, state = _prefix_scan(
            transducer, chunks[start : start + CHUNKS_PER_SCAN], state
        )
        totals[start + 1 : start + 1 + len(running_counts)] = (
            totals[start] + running_counts
        )
    return np.diff(totals[np.cumsum([0, *chunks_per_text])])


def _prefix_scan(
    transducer: Transducer, chunks: np.ndarray, state: int
) -> tuple[np.ndarray, int]:
    """Compose state maps by doubling and return per-chunk running counts and the final state."""
    entry_states, exit_states, counts = _build_state_maps(transducer, chunks, state)
    # Map each exit state to its index among the next chunk's entry states. The last chunk uses the
    # identity mapping.
    next_indices = (exit_states[:-1, :, None] == entry_states[1:, None, :]).argmax(
        axis=2
    )
    next_indices = np.vstack([next_indices, np.arange(entry_states.shape[1])])
    stride = 1
    while stride < len(chunks):
        gather_indices = next_indices[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], gather_indices, axis=1
        )
        next_indices[stride:] = np.take_along_axis(
            next_indices[stride:], gather_indices, axis=1
        )
        stride *= 2
    return counts[:, 0], int(exit_states[-1, next_indices[-1, 0]])


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, state: int
) -> np.ndarray:
    """Return entry states, exit states and token counts, each with one row per chunk.

    Each map starts with one predicted entry state and grows until it covers every exit state of the
    previous chunk. Identical chunks share a map, so a long run of one character converges in a few
    iterations.
    """
    predicted_states, _ = transducer.run(
        np.full(len(chunks) - 1, START), chunks[:-1, -LOOK_BACK_BYTES:]
    )
    predicted_states = np.concatenate([[state], predicted_states])
    map_ids, first_indices = _factorize_rows(
        np.hstack([predicted_states[:, None].view(np.uint8), chunks])
    )

    state_maps = np.empty((3, len(first_indices), 0), np.int64)
    pending_states = predicted_states[first_indices]
    while (active_ids := np.flatnonzero(pending_states != _UNUSED)).size:
        column = np.full((3, len(first_indices)), _UNUSED)
        column[:, active_ids] = pending_states[active_ids], *transducer.run(
            pending_states[active_ids], chunks[first_indices[active_ids]]
        )
        state_maps = np.dstack([state_maps, column])

        exit_states = state_maps[1, map_ids[:-1]]
        entry_states = state_maps[0, map_ids[1:]]
        is_covered = (exit_states[:, :, None] == entry_states[:, None, :]).any(
            axis=2
        ) | (exit_states == _UNUSED)
        pending_states = np.full(len(first_indices), _UNUSED)
        pending_states[map_ids[1:][np.nonzero(~is_covered)[0]]] = exit_states[
            ~is_covered
        ]
    return state_maps[:, map_ids]


def _factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a byte matrix, returning each row's code and each code's first row index."""
    values = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
    )
    codes = values.dictionary_encode().indices.to_numpy()
    return codes, np.unique(codes, return_index=True)[1]
