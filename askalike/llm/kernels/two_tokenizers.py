"""Encoding texts with two tokenizers: A, a byte-level BPE, and B, a sentencepiece model that adds a leading space."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from askalike.kernels.arrays import starts
from askalike.llm.kernels.text import (
    flat_bytes,
    slices_by_weight,
    rebatch_by_bytes,
    to_binary,
)

_CHUNK_BYTES = 6 << 20
_BYTES_PER_CALL = 1 << 16
_WORDS_PER_LINE = 32


class Vocabularies(NamedTuple):
    """The two serialised tokenizers and the bytes of their tokens.

    ``twins`` has for each A id the B id with the same bytes, or -1. ``by_words`` says that neither tokenizer
    looks across a space that follows something else.
    """

    a_json: str
    b_model: bytes
    a_bytes: pa.Array
    b_bytes: pa.Array
    twins: np.ndarray
    by_words: bool

    @property
    def id_type(self) -> np.dtype:
        """The narrowest integers for the ids, which are stored packed."""
        return np.min_scalar_type(max(len(self.a_bytes), len(self.b_bytes)) - 1)


def encode_batches(
    batches: Iterable[pa.RecordBatch], vocabularies: Vocabularies
) -> Iterator[pa.RecordBatch]:
    """``doc_id, text`` to ``doc_id, a, b``, the packed ids. A text is empty or begins with a space."""
    encoder = _Encoder(vocabularies)
    for batch in rebatch_by_bytes(batches, _CHUNK_BYTES):
        a, b = (
            vocabularies.by_words and encoder.by_words(batch["text"])
        ) or encoder.whole(batch["text"])
        yield pa.record_batch({"doc_id": batch["doc_id"], "a": a, "b": b})


class _Encoder:
    def __init__(self, vocabularies: Vocabularies):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = tokenizers.Tokenizer.from_str(vocabularies.a_json)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.b_model)
        self._spellings = (vocabularies.a_bytes, vocabularies.b_bytes)
        self._id_type = vocabularies.id_type

    def whole(self, texts: pa.Array) -> list[pa.Array]:
        """The packed A and B ids of each text; none of either if one tokenizer does not give its bytes back."""
        texts, parts = texts.cast(pa.binary()), []
        for part in slices_by_weight(
            1 + pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            strings = texts[part].cast(pa.string()).to_pylist()
            a = [
                encoding.ids
                for encoding in self._a.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            parts.append(
                (
                    self._pack(a),
                    self._pack(
                        self._b.encode([text[1:] for text in strings], num_threads=1)
                    ),
                )
            )
        sides = [pa.concat_arrays(side) for side in zip(*parts)]
        faithful = pc.and_(
            *(
                pc.equal(self._spell(*side), texts)
                for side in zip(sides, self._spellings)
            )
        )
        return [pc.if_else(faithful, side, b"") for side in sides]

    def by_words(self, texts: pa.Array) -> list[pa.Array] | None:
        """The same, encoding each distinct word once; ``None`` if there is no word or one is not given back."""
        data, offsets = flat_bytes(texts)
        is_cut = _word_starts(data)
        # B cannot be asked for a lone space, so one that ends a text stays with the word before it.
        is_cut[offsets[1:] - 1], is_cut[offsets] = False, True
        cuts = np.flatnonzero(is_cut)
        words = to_binary(data, cuts).dictionary_encode()
        sides = self._distinct_words(words.dictionary) if len(words) else None
        first_word = np.searchsorted(cuts, offsets)
        return sides and [
            _concat_pieces(side.take(words.indices), first_word) for side in sides
        ]

    def _distinct_words(self, words: pa.Array) -> list[pa.Array] | None:
        """Calls cost more than words do, so words are encoded in lines and their tokens told apart by offset."""
        data, offsets = flat_bytes(words)
        begins_line = ~_word_starts(data)[offsets]
        begins_line[::_WORDS_PER_LINE] = True
        sides = []
        for lines, spellings in zip(
            self.whole(to_binary(data, offsets[begins_line])), self._spellings
        ):
            packed = flat_bytes(lines)[0]
            reached = starts(
                pc.binary_length(spellings).to_numpy()[packed.view(self._id_type)]
            )
            if reached[-1] != len(data):
                return None
            sides.append(
                to_binary(
                    packed, np.searchsorted(reached, offsets) * self._id_type.itemsize
                )
            )
        return sides

    def _pack(self, lists: list[list[int]]) -> pa.Array:
        ids = np.fromiter(chain.from_iterable(lists), self._id_type)
        return to_binary(
            ids.view(np.uint8),
            starts(np.array([len(part) for part in lists])) * ids.itemsize,
        )

    def _spell(self, packed: pa.Array, spellings: pa.Array) -> pa.Array:
        ids, offsets = flat_bytes(packed)
        return _concat_pieces(
            spellings.take(ids.view(self._id_type)), offsets // self._id_type.itemsize
        )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """For every position and the end: whether a space follows a character that surely is no white space.

    In UTF-8, all white space beyond ASCII begins with the byte C2, E1, E2 or E3.
    """
    at = np.flatnonzero((data[1:] == 0x20) & (data[:-1] > 0x20)) + 1
    second_last = data.take(at - 2, mode="clip")
    third_last = data.take(at - 3, mode="clip")
    found = np.zeros(len(data) + 1, bool)
    found[at] = (second_last != 0xC2) & ((third_last < 0xE1) | (third_last > 0xE3))
    return found


def _concat_pieces(pieces: pa.Array, first: np.ndarray) -> pa.Array:
    data, offsets = flat_bytes(pieces)
    return to_binary(data, offsets[first])
