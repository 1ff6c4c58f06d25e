"""Helpers for Arrow list columns and variable-length segments of flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def chunk_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group consecutive items until their total size reaches ``target_size``; never yield a chunk of size 0."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if size:
        yield chunk


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, treating null as empty."""
    return lists.value_lengths().fill_null(0).to_numpy()


def owners(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def starts(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes)])


def expand_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, stop)`` ranges into flat arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(start)), stop - start)
    return (
        range_idx,
        np.arange(len(range_idx)) + (start - starts(stop - start)[:-1])[range_idx],
    )


def to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
