"""Byte-level BPE on top of SentencePiece. SentencePiece merges characters, so each byte is mapped to one."""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
import sentencepiece

from askalike.kernels.arrays import list_lengths, starts
from askalike.llm.kernels.text import (
    flat_bytes,
    slices_by_weight,
    rebatch_by_bytes,
    to_binary,
)

# Byte b maps to U+0100 + b. Unlike spaces and NUL, these characters have no special meaning to SentencePiece.
_LETTER_OF_BYTE = "".join(chr(0x100 + byte) for byte in range(256))

# Letters and digits added after Unicode 16, the version that tiktoken's patterns use.
_NEWER_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_LETTER = re.compile(
    re.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{_NEWER_LETTERS}]")
)
_BEYOND_CYRILLIC = re.compile("[^\0-\u052f]")
# Not a letter, digit or whitespace in any Unicode version.
_SENTINEL_CHAR = "\ufdd0"

_CHUNK_BYTES = 1 << 20
_MAX_CACHE_ENTRIES = 200_000
_MAX_CACHED_LENGTH = 64


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a SentencePiece ``ModelProto`` in which piece ``i`` is ``tokens[i]`` with score ``-i``.

    SentencePiece merges the highest-scoring pair first, leftmost on ties, which is equivalent to BPE by rank.
    The numbers below are the field numbers and enum values of its published protobuf schema.
    """
    normal, unknown, control, bpe = 1, 2, 3, 2

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return _encode_field(
            1,
            _encode_field(1, text.encode())
            + _encode_field(2, score)
            + _encode_field(3, piece_type),
        )

    pieces = [
        (
            encode_piece(_bytes_to_unicode(token), float(-rank), normal)
            if token
            else encode_piece(f"<gap{rank}>", 0.0, control)
        )
        for rank, token in enumerate(tokens)
    ]
    trainer = _encode_field(3, bpe)
    # No character map, no dummy prefix, and whitespace is neither collapsed nor escaped.
    normaliser = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    return b"".join(
        [
            *pieces,
            encode_piece("<unk>", 0.0, unknown),
            _encode_field(2, trainer),
            _encode_field(3, normaliser),
        ]
    )


def encode_batches(
    batches: Iterable[pa.RecordBatch], model: bytes, pattern: str
) -> Iterator[pa.RecordBatch]:
    """Tokenise ``doc_id, text`` batches into ``doc_id, ids``."""
    get_packed_ids = _PreTokenCache(model).__getitem__
    splitter = regex.compile(pattern)
    for batch in rebatch_by_bytes(batches, _CHUNK_BYTES):
        encoded = [
            b"".join(map(get_packed_ids, pre_tokenize(splitter, text)))
            for text in batch["text"].to_pylist()
        ]
        offsets = starts(np.array([len(ids) // 4 for ids in encoded])).astype(np.int32)
        ids = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), np.int32)
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def pre_tokenize(splitter: regex.Pattern, text: str) -> list[str]:
    """Split text into pre-tokens, with the pattern's letter and digit classes pinned to Unicode 16."""
    if (
        text.isascii()
        or not _BEYOND_CYRILLIC.search(text)
        or not _NEWER_LETTER.search(text)
    ):
        return splitter.findall(text)
    return [
        text[slice(*match.span())]
        for match in splitter.finditer(_NEWER_LETTER.sub(_SENTINEL_CHAR, text))
    ]


def decode_batches(
    batches: Iterable[pa.RecordBatch], tokens: Sequence[bytes]
) -> Iterator[pa.RecordBatch]:
    """Decode ``ids`` to bytes and append them as the ``decoded`` column."""
    vocabulary = pa.array(tokens, pa.binary())
    for input_batch in batches:
        for row_slice in slices_by_weight(
            list_lengths(input_batch["ids"]), _CHUNK_BYTES
        ):
            batch = input_batch[row_slice]
            data, offsets = flat_bytes(
                vocabulary.take(batch["ids"].flatten()).fill_null(b"")
            )
            yield batch.append_column(
                "decoded", to_binary(data, offsets[starts(list_lengths(batch["ids"]))])
            )


def piece_bytes(model: bytes) -> list[bytes]:
    """Return the bytes of each piece in a serialised model by inverting the byte-to-character mapping."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    return [
        b"" if piece.startswith("<") else bytes(ord(char) - 0x100 for char in piece)
        for piece in pieces
    ]


class _PreTokenCache(dict):
    """A bounded cache mapping recent pre-tokens to their packed token ids."""

    def __init__(self, model: bytes):
        super().__init__()
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._unknown = self._processor.unk_id()

    def __missing__(self, pre_token: str) -> bytes:
        """Encode a pre-token. If it is in the vocabulary, it becomes a single token even if no merges produce it."""
        chars = _bytes_to_unicode(pre_token.encode())
        token_id = self._processor.piece_to_id(chars)
        packed = array(
            "i",
            self._processor.encode(chars) if token_id == self._unknown else [token_id],
        ).tobytes()
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(chars) <= _MAX_CACHED_LENGTH:
            self[pre_token] = packed
        return packed


def _bytes_to_unicode(data: bytes) -> str:
    return data.decode("latin-1").translate(_LETTER_OF_BYTE)


def _encode_field(number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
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
