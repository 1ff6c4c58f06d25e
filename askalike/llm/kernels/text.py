"""Vectorised word splitting and hashing for texts stored in one flat byte array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askalike.kernels.arrays import chunk_by_size, expand_ranges, starts

_BYTES_PER_ROW = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Ordered byte ranges of ``data``. The spans of text ``i`` are at indices ``first[i]:first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch holds about ``size`` bytes of ``column``. Oversized texts are not split."""

    def row_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return pc.binary_length(batch[column]).to_numpy() + _BYTES_PER_ROW

    chunks = (
        batch[rows]
        for batch in batches
        for rows in slices_by_weight(row_sizes(batch), max(1, size // 4))
    )
    return map(
        pa.concat_batches,
        chunk_by_size(chunks, lambda chunk: row_sizes(chunk).sum(), size),
    )


def slices_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Return consecutive slices whose weights each sum to about ``target_weight``."""
    boundaries = np.flatnonzero(
        run_start_mask(starts(weights)[:-1] // target_weight)
    ).tolist()
    return [slice(*bounds) for bounds in pairwise([*boundaries, len(weights)])]


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from its previous value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets: each text's start, then the final end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)


def words(texts: pa.Array) -> Spans:
    """Split texts on ASCII whitespace and lowercase ASCII letters. A separator space is appended to each text."""
    data, offsets = flat_bytes(texts)
    data = np.insert(fold_case(data), offsets[1:], 0x20)
    start, end = find_true_runs(~is_space(data))
    return Spans(
        data, start, end, np.searchsorted(start, offsets + np.arange(len(offsets)))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    values *= _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position, including ``len(data)``, as a zero-padded little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range."""
    blocks = uint64_windows(data)
    lengths = end - start

    def hash_block(pos: np.ndarray, n_left: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[pos] & _LOW_BYTE_MASKS[np.minimum(n_left, 8)])
            + n_left.astype(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = hash_block(start, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    span_idx, block_idx = expand_ranges(
        np.ones(len(long_spans), np.int64), (lengths[long_spans] + 7) // 8
    )
    span_idx = long_spans[span_idx]
    np.add.at(
        hashes,
        span_idx,
        hash_block(start[span_idx] + 8 * block_idx, lengths[span_idx] - 8 * block_idx),
    )
    return hashes


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each ``width``-word shingle. A shorter, non-empty text yields one shingle."""
    n_words = np.diff(offsets)
    text_idx, word_idx = expand_ranges(
        offsets[:-1], offsets[:-1] + np.maximum(n_words - width + 1, n_words > 0)
    )
    combined = np.zeros(len(word_idx), np.uint64)
    stop = offsets[1:][text_idx]
    for step in range(width):
        combined = mix64(
            combined
            + hashes.take(word_idx + step, mode="clip") * (word_idx + step < stop)
        )
    return text_idx, combined


def distinct_per_text(
    text_idx: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values of each text. Each text's values must be contiguous."""
    values = values.copy()
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(text_idx)).tolist(), len(text_idx)]
    ):
        values[start:end].sort()
    is_first = run_start_mask(text_idx, values)
    return text_idx[is_first], values[is_first]
