"""Compile a byte-level BPE tokenizer into a deterministic transducer that emits token counts.

The transducer consumes UTF-8 bytes. It is the product of two state machines: a pre-tokenizer, which
finds special tokens and pieces (words, numbers, punctuation, whitespace), and a merger, which
applies BPE merges within a piece. Each transition is annotated with the number of tokens it
finalizes. The product is finite but large, so transitions are compiled lazily.
"""

import codecs
import json
import math
from collections.abc import Sequence
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# End-of-text sentinel. This byte never occurs in UTF-8 and resets any state to START.
END = 0xFF
START = 0

# Suffixes that the byte-level pre-tokenization regex splits into separate pieces.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Kind of the current piece. LEAD is a single leading space that any non-whitespace may follow.
CLOSED, LEAD, LETTER, NUMBER, SPACE, OTHER = range(6)

_CACHE_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A token that may still merge to the right: its bytes, the rank at which it would merge with its
# left neighbour instead, the bytes read after it, and the number of unemitted tokens before it.
Pending = tuple[bytes, float, bytes, int]
# The pending tokens, and the number of tokens left to emit if the piece ended here.
MergeState = tuple[tuple[Pending, ...], int]
# The current piece's kind, the bytes buffered for lookahead, and the merge state.
State = tuple[int, bytes, MergeState]

_EMPTY_MERGE_STATE: MergeState = ((), 0)
_INITIAL_STATE: State = (CLOSED, b"", _EMPTY_MERGE_STATE)


def read_tokenizer(content: bytes) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Validate a byte-level BPE ``tokenizers`` file and return ranked merges and special tokens."""
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers can be compiled")

    # These files store printable bytes as is and map the rest to code points starting at U+0100.
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(escaped_bytes, 0x100))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
        for pair in pairs
    ]

    vocabulary = {bytes([byte]) for byte in range(256)}
    for left, right in merges:
        if (
            left not in vocabulary
            or right not in vocabulary
            or left + right in vocabulary
        ):
            raise ValueError("Each merge must make a new token from two earlier ones")
        vocabulary.add(left + right)
    return merges, [token["content"] for token in added_tokens]


@cache
def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers`` itself to avoid Unicode version mismatches."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for kind, example in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return kind
    return SPACE


class PreTokenizer:
    """Finds piece and special token boundaries using bounded lookahead."""

    def __init__(self, special_tokens: Sequence[str]) -> None:
        self.specials = tuple(sorted(special_tokens, key=len, reverse=True))
        self._unfinished = {
            token[:n] for token in special_tokens for n in range(1, len(token))
        }

    def take(
        self, kind: int, buffer: str, at_end: bool
    ) -> tuple[str, bool, int | None] | None:
        """Return the next unambiguous text, whether it starts a piece, and that piece's kind.

        Special tokens have kind ``None``. Returns ``None`` if more input is needed.
        """
        plain_text, is_complete = buffer, at_end
        for offset in range(len(buffer)):
            if not at_end and buffer[offset:] in self._unfinished:
                plain_text = buffer[:offset]
                break
            if buffer.startswith(self.specials, offset):
                if offset == 0:
                    return next(filter(buffer.startswith, self.specials)), True, None
                plain_text, is_complete = buffer[:offset], True
                break
        return self._take_plain(kind, plain_text, is_complete) if plain_text else None

    @staticmethod
    def _take_plain(
        kind: int, text: str, is_complete: bool
    ) -> tuple[str, bool, int] | None:
        first_char = text[0]
        char_kind = _classify_character(text[0])
        if char_kind == SPACE:
            if len(text) == 1 and not is_complete:
                return None
            # The last whitespace character before non-whitespace is split from its run.
            if len(text) > 1 and _classify_character(text[1]) != SPACE:
                return first_char, True, LEAD if first_char == " " else CLOSED
            return first_char, kind != SPACE, SPACE
        starts_piece = kind not in (char_kind, LEAD)
        if starts_piece and first_char == "'":
            if text.startswith(CONTRACTIONS):
                return next(filter(text.startswith, CONTRACTIONS)), True, CLOSED
            if not is_complete and any(
                suffix.startswith(text) for suffix in CONTRACTIONS
            ):
                return None
        return first_char, starts_piece, char_kind


class BpeMerger:
    """Applies BPE merges incrementally from left to right.

    The encoding of each prefix is the encoding of a shorter prefix plus one new token.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        # Maps (left token, prefix) to the best merge rank among right tokens that strictly extend
        # the prefix.
        self._best_ahead: dict[tuple[bytes, bytes], int] = {}
        for rank, (left, right) in enumerate(merges):
            for length in range(len(right)):
                self._best_ahead.setdefault((left, right[:length]), rank)

    def step(self, state: MergeState, byte_value: int) -> tuple[MergeState, int]:
        """Consume one byte of a piece and return the new state and number of finalized tokens."""
        pending, prefix_count = state
        last_token = byte = bytes([byte_value])
        new_pending, old_pending = [], []
        for token, rank_limit, suffix, tokens_before in pending:
            suffix += byte
            old_pending.append((token, rank_limit, suffix, tokens_before))
            if (
                suffix == last_token
                and (rank := self._ranks.get((token, last_token), math.inf))
                < rank_limit
            ):
                new_pending.append((last_token, rank, b"", prefix_count))
                last_token, prefix_count = token + last_token, tokens_before
        mergeable = [
            (token, rank_limit, suffix, count)
            for token, rank_limit, suffix, count in (
                *new_pending,
                (last_token, math.inf, b"", prefix_count),
                *old_pending,
            )
            if self._best_ahead.get((token, suffix), math.inf) < rank_limit
        ]
        num_finalized = min([prefix_count + 1, *(count for *_, count in mergeable)])
        rebased = tuple(
            (*fields, count - num_finalized) for *fields, count in mergeable
        )
        return (rebased, prefix_count + 1 - num_finalized), num_finalized


class Transducer:
    """Product state machine with integer state IDs, vectorized over many byte sequences."""

    def __init__(self, content: bytes) -> None:
        merges, special_tokens = read_tokenizer(content)
        self._merger = BpeMerger(merges)
        self._splitter = PreTokenizer(special_tokens)
        self._clear()

    def _clear(self) -> None:
        self._states: list[State] = [_INITIAL_STATE]
        self._numbers: dict[State, int] = {_INITIAL_STATE: START}
        # Maps (state, byte) to (next state, count), each pair packed into one integer. The array
        # is a direct-mapped cache of the dictionary for vectorized lookups.
        self._transitions: dict[int, int] = {}
        self._cache = np.full((1 << _CACHE_BITS, 2), -1, np.int64)

    def trim(self, max_transitions: int, state_id: int) -> int:
        """Clear compiled transitions if they exceed the limit and return the state's current ID."""
        if len(self._transitions) <= max_transitions:
            return state_id
        state = self._states[state_id]
        self._clear()
        return self._number(state)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of ``chunks`` from its state and return final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(chunks.T):
            keys = states << 8 | column
            slots = (
                keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _CACHE_BITS)
            ).view(np.int64)
            entries = self._cache.take(slots, axis=0)
            misses = np.flatnonzero(entries[:, 0] != keys)
            if misses.size:
                entries[misses] = [
                    (key, self._transition(key)) for key in keys[misses].tolist()
                ]
                self._cache[slots[misses]] = entries[misses]
            states = entries[:, 1] >> 16
            counts += entries[:, 1] & 0xFFFF
        return states, counts

    def _transition(self, key: int) -> int:
        if key not in self._transitions:
            state, num_emitted = self._compile(self._states[key >> 8], key & 0xFF)
            self._transitions[key] = self._number(state) << 16 | num_emitted
        return self._transitions[key]

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _compile(self, state: State, byte: int) -> tuple[State, int]:
        kind, byte_buffer, merge_state = state
        at_end = byte == END
        byte_buffer += b"" if at_end else bytes([byte])
        # A speculative run may start mid-character, so skip any leftover continuation bytes.
        text_buffer, num_consumed = codecs.utf_8_decode(byte_buffer, "ignore", at_end)
        num_emitted = 0
        while segment := self._splitter.take(kind, text_buffer, at_end):
            text, starts_piece, kind = segment
            text_buffer = text_buffer[len(text) :]
            if starts_piece:
                merge_state, num_emitted = (
                    _EMPTY_MERGE_STATE,
                    num_emitted + merge_state[1],
                )
            if kind is None:
                kind, num_emitted = CLOSED, num_emitted + 1
                continue
            for byte_value in text.encode():
                merge_state, num_finalized = self._merger.step(merge_state, byte_value)
                num_emitted += num_finalized
        if at_end:
            return _INITIAL_STATE, num_emitted + merge_state[1]
        return (
            kind,
            text_buffer.encode() + byte_buffer[num_consumed:],
            merge_state,
        ), num_emitted
