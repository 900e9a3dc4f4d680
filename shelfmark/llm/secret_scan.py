"""Detect and redact secrets using known patterns and a characters-per-token heuristic.

A vocabulary trained on natural language encodes real words as a few long tokens. A random key
splits into tokens of one or two characters, regardless of its format.
"""

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from shelfmark.llm.columns import with_struct_fields, sanitize_text
from shelfmark.llm.workers import map_text_batches, read_vocabulary, broadcast_model
from shelfmark.schemas import BIGINT, TEXT, schema

# Span kinds, in tie-breaking order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")
PLACEHOLDER = "[SECRET]"
# Base64 keys average about 1.4 characters per token, hex keys 1.8, and words 3 or more.
MAX_CHARS_PER_TOKEN = 2.0
# Long foreign words come close to that threshold, so lower it for word-like strings.
PLAIN_WORD_FACTOR = 0.9

# Pre-tokenization regex for byte-level rank files.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ENCODE_CHUNK_CHARS = 1024

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_CHARS = 8
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")
_CANDIDATE = re.compile("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")

# Strings that look random but are public: MD5, SHA-1 and SHA-2 digests, and UUIDs.
_DIGEST = re.compile(
    r"(0x)?([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|(md5|sha\d+)-.+"
    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    re.IGNORECASE,
)
# An identifier or path component: a number, or a word or camelCase words with an optional short
# numeric suffix.
_NAME_PART = re.compile(r"\d*+|([A-Z]{1,19}+|[a-z]{0,19}+([A-Z][a-z]{2,18}+)*+)\d{0,4}")
_PLAIN_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

_SCAN_RESULT_SCHEMA = schema(
    spans=ArrayType(schema(kind=TEXT, start=BIGINT, end=BIGINT)), redacted=TEXT
)

Span = tuple[str, int, int]


def scan_secrets(
    documents: DataFrame,
    vocabulary_file: str,
    text: str = "text",
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Scan each text in full for secrets and add ``spans`` and ``redacted`` columns.

    ``vocabulary_file`` is a ``.tiktoken`` rank file. Each span has a ``start`` and an exclusive
    ``end`` in code points, and one of the following kinds. Spans of different kinds may overlap.

    * ``assign``: a value of 8 or more characters assigned to a password, secret, token or API key.
    * ``access``: an access key ID.
    * ``hex``: 32 or more lowercase hexadecimal digits.
    * ``random``: 20 or more Base64 characters with a low characters-per-token ratio, excluding
      digests, UUIDs and identifiers.

    Overlapping spans are merged for redaction. Text without secrets, including null or empty text,
    gets no spans and a null ``redacted``, meaning no change is needed. Requires no shuffle.

    Duplicate rows get identical results and empty input yields empty output. Other columns are
    preserved unless they share a name with an output column.
    """
    vocabulary_broadcast = broadcast_model(
        documents.sparkSession, read_vocabulary(documents.sparkSession, vocabulary_file)
    )

    def scan_batch(texts: list[str]) -> list[tuple[list[Span], str | None]]:
        encoding = load_encoding(vocabulary_broadcast.value)
        results = (
            (text, find_secrets(text, encoding, max_chars_per_token)) for text in texts
        )
        return [
            (spans, redact(text, spans) if spans else None) for text, spans in results
        ]

    return with_struct_fields(
        documents,
        map_text_batches(scan_batch, _SCAN_RESULT_SCHEMA, sanitize_text(text)),
    )


@lru_cache(maxsize=1)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """Build a tiktoken encoding from the contents of a rank file."""
    lines = filter(None, map(bytes.split, ranks.splitlines()))
    token_ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "secrets",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=token_ranks,
        special_tokens={},
    )


def find_secrets(
    text: str, encoding: tiktoken.Encoding, max_chars_per_token: float
) -> list[Span]:
    """Return all secret spans in the text, sorted by start offset and then by kind."""
    spans = list(_match_known_patterns(text))
    for match in _CANDIDATE.finditer(text):
        candidate = match[0]
        threshold = max_chars_per_token * (
            PLAIN_WORD_FACTOR if _PLAIN_WORD.fullmatch(candidate) else 1
        )
        if (
            not _is_digest_or_path(candidate)
            and _chars_per_token(candidate, encoding) < threshold
        ):
            spans.append(("random", *match.span()))
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def redact(text: str, spans: list[Span]) -> str:
    """Replace spans with the placeholder, merging overlaps. Spans must be sorted by start."""
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _match_known_patterns(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_CHARS:
            yield "assign", *match.span()
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX)):
        yield from ((kind, *match.span()) for match in pattern.finditer(text))


def _is_digest_or_path(candidate: str) -> bool:
    """Return whether a string is a digest or a path made up of digests and identifiers."""

    def is_digest_or_identifier(segment: str) -> bool:
        parts = re.split("[-_+=]", segment)
        return bool(_DIGEST.fullmatch(segment)) or all(map(_NAME_PART.fullmatch, parts))

    return bool(_DIGEST.fullmatch(candidate)) or all(
        map(is_digest_or_identifier, candidate.split("/"))
    )


def _chars_per_token(text: str, encoding: tiktoken.Encoding) -> float:
    chunks = (
        text[start : start + _ENCODE_CHUNK_CHARS]
        for start in range(0, len(text), _ENCODE_CHUNK_CHARS)
    )
    return len(text) / sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)
