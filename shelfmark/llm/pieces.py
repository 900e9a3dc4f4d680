"""SentencePiece encoding and decoding that matches the reference library's output.

The library supplies the vocabulary and its normalizer. Segmentation uses the streaming Viterbi
search in ``viterbi``. Neither encoding nor decoding requires a shuffle.
"""

import codecs
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, struct
from pyspark.sql.types import ArrayType
from sentencepiece import SentencePieceProcessor

from shelfmark.llm.columns import with_struct_fields, named, sanitize_text
from shelfmark.llm.viterbi import Segmenter
from shelfmark.llm.workers import (
    map_text_batches,
    read_vocabulary,
    broadcast_model,
    slice_by_bytes,
)
from shelfmark.schemas import INT, TEXT, schema

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"
# A full cache uses about 80 MB per worker.
MAX_CACHED_SEGMENTS = 300_000
MAX_CACHED_CHARS = 40

# Protobuf field numbers and enum values used in the model file.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TYPE, _USER_DEFINED, _UNUSED = 3, 4, 5
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_SPACE_AS_SUFFIX_FIELD = 24
_ADDS_PREFIX, _TRIMS_SPACES = 3, 4

_DECODE_ERROR_HANDLER = "shelfmark-replace-each-byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))


def encode_pieces(
    documents: DataFrame, model_path: str, text: str = "text", *, verify: bool = False
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each full text, without BOS or EOS tokens.

    ``model_path`` is a unigram or BPE ``.model`` file. Models with user-defined or unused pieces,
    whitespace as a suffix, or a denormalizer raise ``ValueError``. A null or empty text has no ids.
    Unigram ties are broken by the longer last piece, and BPE ties by the leftmost merge. If
    ``verify`` is set, the same pass also decodes the ids into a ``decoded`` column.

    Duplicate rows get identical results, empty input produces empty output, and other columns are
    preserved unless an output column has the same name.
    """
    model_broadcast = _broadcast_model(documents.sparkSession, model_path)
    output_schema = schema(ids=ArrayType(INT), **({"decoded": TEXT} if verify else {}))

    def encode(texts: list[str]) -> pa.StructArray:
        codec = _get_codec(model_broadcast.value)
        ids = codec.encode(texts)
        columns = [ids, codec.decode(ids)] if verify else [ids]
        return pa.StructArray.from_arrays(columns, output_schema.names)

    return with_struct_fields(
        documents, map_text_batches(encode, output_schema, sanitize_text(text))
    )


def decode_pieces(encoded: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text for each list of ids.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids decode as the
    unknown piece. Each byte piece that is not part of a valid UTF-8 sequence decodes to U+FFFD.
    Rows and other columns are handled as in ``encode_pieces``.
    """
    model_broadcast = _broadcast_model(encoded.sparkSession, model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                _get_codec(model_broadcast.value).decode,
                slice_by_bytes(batch, batch.value_lengths()),
            )

    id_lists = coalesce(named(ids).cast("array<bigint>"), F.array())
    return with_struct_fields(
        encoded, struct(arrow_udf(decode, TEXT)(id_lists).alias("decoded"))
    )


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    content = read_vocabulary(spark, model_path)
    _get_codec(content)
    return broadcast_model(spark, content)


class PieceCodec:
    """Encodes and decodes batches with a single SentencePiece model."""

    def __init__(self, content: bytes) -> None:
        fields = list(_iter_protobuf_fields(content))
        sections = dict(fields)
        trainer, normalizer = (
            dict(_iter_protobuf_fields(sections.get(n, b"")))
            for n in (_TRAINER, _NORMALIZER)
        )
        piece_types = {
            dict(_iter_protobuf_fields(piece)).get(_PIECE_TYPE)
            for n, piece in fields
            if n == _PIECES
        }
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or piece_types & {_USER_DEFINED, _UNUSED}
            or trainer.get(_SPACE_AS_SUFFIX_FIELD)
            or sections.get(_DENORMALIZER)
        ):
            raise ValueError("Only plain unigram and BPE models are supported")
        self._adds_prefix = normalizer.get(_ADDS_PREFIX, True)
        self._trims_spaces = normalizer.get(_TRIMS_SPACES, True)

        self._model = model = SentencePieceProcessor(model_proto=content)
        self._unknown = model.unk_id()
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if model.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                self._ids[piece] = piece_id
                surfaces.append(piece.encode())
        self._surfaces = pa.array(surfaces)
        self._spaced = {
            piece_id for piece, piece_id in self._ids.items() if piece.startswith(" ")
        }
        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self.segmenter = Segmenter(scores, bpe=model_type == _BPE)

        self._never_joined = np.ones((256, 256), bool)
        for piece in map(str.encode, self._ids):
            self._never_joined[list(piece[:-1]), list(piece[1:])] = False
        self._cached_stretch = lru_cache(MAX_CACHED_SEGMENTS)(self._encode_stretch)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of piece ids.

        Every segmentation has a boundary between two bytes that are never adjacent in any piece.
        The segments between these boundaries, roughly words, are therefore independent, and each
        distinct segment is encoded only once.
        """
        normalized = [
            self._model.normalize(text).replace(SPACE_MARK, " ").encode()
            for text in texts
        ]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_offsets = _offsets(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary[1:-1] = self._never_joined.take(byte_pairs) & (
            data[1:] & 0xC0 != 0x80
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.string(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        packed_ids = [
            (
                self._cached_stretch
                if len(segment) <= MAX_CACHED_CHARS
                else self._encode_stretch
            )(segment)
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        values = np.frombuffer(b"".join(packed_ids), np.int32)
        encoded = pa.ListArray.from_arrays(_offsets(packed_ids) // 4, values).take(
            segments.indices
        )
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[boundaries.searchsorted(text_offsets)]

        # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
        repeats = (
            np.flatnonzero((ids[1:] == self._unknown) & (ids[:-1] == self._unknown)) + 1
        )
        repeats = np.setdiff1d(repeats, offsets)
        return pa.ListArray.from_arrays(
            offsets - repeats.searchsorted(offsets), np.delete(ids, repeats)
        )

    def _encode_stretch(self, segment: str) -> bytes:
        ids = []
        for piece in self.segmenter.stream(segment):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(
                    self._byte_ids.get(byte, self._unknown) for byte in piece.encode()
                )
        return array("i", ids).tobytes()

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        texts = [
            text[self._added_spaces(ids[start:end]) :].decode(
                errors=_DECODE_ERROR_HANDLER
            )
            for text, start, end in zip(joined.to_pylist(), offsets, offsets[1:])
        ]
        return pa.array(texts, pa.string())

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that are a dummy prefix rather than part of the text."""
        num_spaces = 0
        for piece_id in ids:
            has_leading_space = piece_id in self._spaced
            surface = self._surfaces[piece_id].as_py()
            num_spaces += has_leading_space and bool(
                self._adds_prefix or self._trims_spaces
            )
            if surface and not (
                self._trims_spaces and has_leading_space and surface == b" "
            ):
                break
        return num_spaces


@lru_cache(maxsize=1)
def _get_codec(content: bytes) -> PieceCodec:
    """Return the per-process codec, so that its caches are reused across tasks."""
    return PieceCodec(content)


def _offsets(parts: Sequence[bytes]) -> np.ndarray:
    return np.cumsum([0, *map(len, parts)], dtype=np.int32)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    stream = iter(message)

    def read_varint() -> int:
        value = 0
        for index, byte in enumerate(stream):
            value |= (byte & 0x7F) << 7 * index
            if byte < 0x80:
                break
        return value

    while tag := read_varint():
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, bytes(
                islice(stream, {1: 8, 5: 4}.get(wire_type) or read_varint())
            )
