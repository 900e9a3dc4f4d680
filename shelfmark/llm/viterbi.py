"""Streaming Viterbi segmentation of text into vocabulary pieces.

Each character boundary stores one backpointer: the last piece on the best path to it. The sliding
window only retains boundaries from which a piece can still extend to the next character, so its
size is bounded by the longest piece. Once all active paths converge on one boundary, the pieces
before it are final and are emitted.

For a unigram model, the best path maximizes the sum of scores. BPE scores are merge priorities, so
their sum is meaningless. The BPE encoding is instead the unique path on which every adjacent pair,
re-encoded in isolation, yields the same two pieces; all other transitions have infinite cost.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

# Unigram penalty for an out-of-vocabulary character, subtracted from the lowest piece score.
UNKNOWN_PENALTY = 10.0
MAX_CACHED_PAIRS = 1 << 18

# Field indices of a boundary. Lists are used as they are several times faster to create than objects.
_POSITION, _PIECE, _SCORE, _BACK = range(4)

Boundary = list
# A trie node maps a character to a child node, and the empty string to the piece that ends there.
TrieNode = dict
Window = list[tuple[Boundary, TrieNode]]


class Segmenter:
    """Splits text into pieces. Each out-of-vocabulary character becomes a separate piece."""

    def __init__(self, scores: Mapping[str, float], bpe: bool) -> None:
        self._scores = scores
        self._trie: TrieNode = {}
        for piece in scores:
            node = self._trie
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = piece
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._choose = self._choose_bpe if bpe else self._choose_unigram
        self._stay_apart = lru_cache(MAX_CACHED_PAIRS)(self._merges_keep_apart)

    def stream(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces as the window advances, once later input can no longer change them."""
        trie, set_backpointer = self._trie, self._choose
        current = window_start = committed = [0, "", 0.0, None]
        window = [(current, trie)]
        for position, character in enumerate(characters, 1):
            window = [
                (start, node[character]) for start, node in window if character in node
            ]
            current = [position, character, 0.0, current]
            set_backpointer(current, window)
            window.append((current, trie))
            if window[0][0] is not window_start:
                window_start = window[0][0]
                if (ancestor := _find_common_ancestor(window)) is not committed:
                    yield from _flush_path(committed := ancestor)
        yield from _flush_path(current)

    def _choose_unigram(self, end: Boundary, window: Window) -> None:
        """Update ``end`` from its default single-character transition to the best-scoring one."""
        end[_SCORE] = end[_BACK][_SCORE] + self._scores.get(
            end[_PIECE], self._unknown_score
        )
        for start, node in reversed(window):
            if (
                "" in node
                and (score := start[_SCORE] + self._scores[node[""]]) >= end[_SCORE]
            ):
                end[_PIECE:] = node[""], score, start

    def _choose_bpe(self, end: Boundary, window: Window) -> None:
        """Give ``end`` its only valid BPE transition: a longer piece if any, else one character."""
        for start, node in window:
            if (
                "" in node
                and start is not end[_BACK]
                and self._stay_apart(start[_PIECE], node[""])
            ):
                end[_PIECE], end[_BACK] = node[""], start
                return

    def _merges_keep_apart(self, left: str, right: str) -> bool:
        """Return whether the BPE encoding of ``left + right`` has ``right`` as its last piece."""
        parts = list(left + right)
        while len(parts) > 1:
            priorities = [
                self._scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])
            ]
            if (best_priority := max(priorities)) == -math.inf:
                break
            merge_index = priorities.index(best_priority)
            parts[merge_index] += parts.pop(merge_index + 1)
        return parts[-1] == right


def _find_common_ancestor(window: Window) -> Boundary:
    """Return the latest boundary shared by all active paths."""
    ancestor = window[0][0]
    for boundary, _ in window:
        while boundary is not ancestor:
            if boundary[_POSITION] > ancestor[_POSITION]:
                boundary = boundary[_BACK]
            else:
                ancestor = ancestor[_BACK]
    return ancestor


def _flush_path(end: Boundary) -> list[str]:
    """Return the pieces from the last committed boundary to ``end`` and clear its backpointer."""
    pieces, boundary = [], end
    while boundary[_BACK] is not None:
        pieces.append(boundary[_PIECE])
        boundary = boundary[_BACK]
    end[_BACK] = None
    return pieces[::-1]
