"""Byte-level BPE using a SentencePiece model serialized directly from a ranked vocabulary.

SentencePiece merges the adjacent pair whose combined piece scores highest, leftmost first. Mapping
each byte to a character, using negated ranks as scores and disabling normalization makes this
equivalent to rank-based byte-level BPE. No training is required.
"""

import base64
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from moodwire.llm.columns import to_valid_utf8

# Pre-tokens: contractions; words, numbers and punctuation with their leading space; whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Byte b maps to U+0100 + b. None of these characters has a special meaning in SentencePiece.
BYTE_LETTERS = "".join(chr(0x100 + byte) for byte in range(256))
ID_BYTES = 4
# Per-task cache limits: maximum number of entries and maximum pre-token length.
CACHED_PRE_TOKENS = 400_000
CACHED_LENGTH = 64

# Field numbers and enum values from the SentencePiece model's protobuf schema.
MODEL_PIECES = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT = 1
PIECE_SCORE = 2
PIECE_TYPE = 3
TYPE_UNKNOWN = 2
TRAINER_MODEL_TYPE, MODEL_TYPE_BPE = 3, 2
NORMALIZER_NAME = 1
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
ESCAPE_SPACES = 5


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer. A token's vocabulary index is both its id and its merge rank.

    Encoding and decoding are column expressions that need no shuffle, so duplicate rows, empty
    tables and other columns of any name are handled as they are with built-in functions.
    """

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not {bytes([byte]) for byte in range(256)} <= set(self.tokens):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")

    @classmethod
    def from_ranks(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a vocabulary from a local file with one base64 token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if tokens_by_rank.keys() != set(range(len(tokens_by_rank))):
            raise ValueError(f"the ranks in {path} must count from 0 without gaps")
        return cls(
            tuple(tokens_by_rank[rank] for rank in range(len(tokens_by_rank))), pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text without truncation or special tokens. Null or empty text yields no ids."""
        model, pattern = self.model_proto(), self.pattern

        @arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _encode(model, pattern, batches)

        return encode_texts(to_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to bytes. Return null if the array is null or any id is null or unknown."""
        vocab = pa.array(self.tokens, pa.binary())

        @arrow_udf("binary")
        def decode_lists(id_lists: pa.Array) -> pa.Array:
            return _decode(vocab, id_lists)

        return decode_lists(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""
        model, pattern = self.model_proto(), self.pattern
        vocab = pa.array(self.tokens, pa.binary())

        @arrow_udf("struct<ids: array<int>, decoded: binary>")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in _encode(model, pattern, batches):
                yield pa.StructArray.from_arrays(
                    [ids, _decode(vocab, ids)], ["ids", "decoded"]
                )

        return encode_and_decode(to_valid_utf8(text))

    def model_proto(self) -> bytes:
        """Build the serialized SentencePiece model, using merge ranks as token ids."""
        # Pieces must be non-empty, so an empty token gets a placeholder that no input can match.
        pieces = [
            _encode_protobuf_field(
                PIECE_TEXT, (_bytes_to_unicode(token) or f"<{rank}>").encode()
            )
            + _encode_protobuf_field(PIECE_SCORE, float(-rank))
            for rank, token in enumerate(self.tokens)
        ]
        pieces.append(
            _encode_protobuf_field(PIECE_TEXT, b"<unk>")
            + _encode_protobuf_field(PIECE_TYPE, TYPE_UNKNOWN)
        )
        disabled_flags = (ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES)
        normalizer_spec = _encode_protobuf_field(
            NORMALIZER_NAME, b"identity"
        ) + b"".join(_encode_protobuf_field(flag, 0) for flag in disabled_flags)
        return (
            b"".join(_encode_protobuf_field(MODEL_PIECES, piece) for piece in pieces)
            + _encode_protobuf_field(
                MODEL_TRAINER,
                _encode_protobuf_field(TRAINER_MODEL_TYPE, MODEL_TYPE_BPE),
            )
            + _encode_protobuf_field(MODEL_NORMALIZER, normalizer_spec)
        )


def _encode(
    model: bytes, pattern: str, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    pre_tokenize = regex.compile(pattern).findall
    lookup_ids = _PreTokenIdCache(model).__getitem__
    for texts in batches:
        packed_ids, offsets = bytearray(), [0]
        for text in texts:
            packed_ids += b"".join(map(lookup_ids, pre_tokenize(text.as_py())))
            offsets.append(len(packed_ids) // ID_BYTES)
        yield pa.ListArray.from_arrays(offsets, np.frombuffer(packed_ids, np.int32))


def _decode(vocab: pa.Array, id_lists: pa.Array) -> pa.Array:
    flat_ids = id_lists.flatten()
    in_vocab = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocab)))
    pieces = vocab.take(pc.if_else(in_vocab, flat_ids, None))
    offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces, mask=id_lists.is_null()), b""
    )


class _PreTokenIdCache(dict):
    """Lazily populated cache mapping pre-tokens to their ids, packed as 32-bit integers."""

    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._unknown = self._processor.unk_id()

    def __missing__(self, pre_token: str) -> bytes:
        piece = _bytes_to_unicode(pre_token.encode())
        # A pre-token in the vocabulary maps directly to its id, even if no merges produce it.
        piece_id = self._processor.piece_to_id(piece)
        ids = self._processor.encode(piece) if piece_id == self._unknown else [piece_id]
        packed_ids = struct.pack(f"{len(ids)}i", *ids)
        if len(self) >= CACHED_PRE_TOKENS:
            self.clear()
        if len(pre_token) <= CACHED_LENGTH:
            self[pre_token] = packed_ids
        return packed_ids


def _bytes_to_unicode(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_LETTERS)


def _encode_protobuf_field(number: int, value: int | float | bytes) -> bytes:
    """Encode a protobuf field as its tag (field number and wire type) followed by its value."""
    if isinstance(value, bytes):
        return _encode_varint(number << 3 | 2) + _encode_varint(len(value)) + value
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
