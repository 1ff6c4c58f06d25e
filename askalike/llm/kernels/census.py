"""Count the document frequency of each shingle and collect each text's shared shingles, rarest first."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from askalike.kernels.arrays import chunk_by_size, starts
from askalike.llm.kernels.packs import bucket_of, groups, pack, records, unpack
from askalike.llm.kernels.text import (
    distinct_per_text,
    shingles,
    rebatch_by_bytes,
    words,
)

POSTING = np.dtype([("shingle", "i8"), ("node", "i8"), ("holders", "i2")])
# Sentinel values for ``holders``, the document frequency. One record per text stores its set size in ``shingle``.
_SET_SIZE, _COMMON = -1, np.iinfo(np.int16).max

_HASHED_BYTES = 1 << 18
# Python workers are reused and retain much of their allocated memory, so limit a chunk's arrays to a few MB each.
_POSTINGS_PER_CHUNK = 400_000
_HOT_SHINGLE_THRESHOLD = 32


def partition_postings(
    batches: Iterable[pa.RecordBatch], shingle_size: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Build postings for the distinct shingles of each ``node, text`` row and pack them into buckets by shingle.

    A shingle that occurs in many texts of one chunk is a hot key and needs no exact count. One posting goes to its
    bucket to flag it, and the rest are partitioned by text, so no bucket receives more than a few postings per
    shingle and chunk. The hot-key threshold decreases as the number of chunks grows.
    """
    posting_batches = (
        _build_postings(batch, shingle_size)
        for batch in rebatch_by_bytes(batches, _HASHED_BYTES)
    )
    for chunk in chunk_by_size(posting_batches, len, _POSTINGS_PER_CHUNK):
        postings = np.concatenate(chunk)
        chunk.clear()
        yield pack(
            postings, bucket_of(_salted_keys(postings, buckets), buckets), buckets
        )


def count_document_frequencies(packed: pa.Table, buckets: int) -> pa.Table:
    """Count document frequencies in one bucket, drop shingles found in only one text, and pack the rest by text."""
    postings = unpack(packed, POSTING)
    doc_freqs = postings["holders"]
    shingle_hashes = postings["shingle"].copy()
    order = np.argsort(shingle_hashes)
    order = order[doc_freqs[order] != _SET_SIZE]
    group_ids, _, group_sizes = groups(shingle_hashes[order])
    group_sizes[group_ids[doc_freqs[order] == _COMMON]] = _COMMON
    doc_freqs[order] = np.minimum(group_sizes, _COMMON)[group_ids]
    shared_postings = postings.compress(doc_freqs != 1)
    return pa.table(
        pack(shared_postings, bucket_of(shared_postings["node"], buckets), buckets)
    )


def collect_shingle_sets(packed: pa.Table, threshold_percent: int) -> pa.Table:
    """Return ``node, size, rarity, shared`` for each text in one bucket.

    ``shared`` is left empty if it covers less than ``threshold_percent`` of the shingle set, since such a text
    cannot match any other. ``rarity`` is the mean of 1 / document frequency over the set.
    """
    postings = unpack(packed, POSTING)
    postings = postings.take(
        np.lexsort((postings["shingle"], postings["holders"], postings["node"]))
    )
    group_ids, group_starts, group_sizes = groups(postings["node"])
    set_sizes = postings["shingle"][group_starts]
    num_shared = group_sizes - 1
    is_shingle = postings["holders"] != _SET_SIZE
    is_candidate = 100 * num_shared >= threshold_percent * set_sizes
    shared_shingles = postings["shingle"][is_shingle & is_candidate[group_ids]]
    return pa.table(
        {
            "node": postings["node"][group_starts],
            "size": set_sizes,
            "rarity": (
                np.bincount(group_ids, is_shingle / postings["holders"])
                + set_sizes
                - num_shared
            )
            / np.maximum(set_sizes, 1),
            "shared": pa.ListArray.from_arrays(
                starts(num_shared * is_candidate).astype(np.int32), shared_shingles
            ),
        }
    )


def _salted_keys(postings: np.ndarray, buckets: int) -> np.ndarray:
    """Return each posting's partition key, marking this chunk's hot shingles as ``_COMMON`` in place."""
    is_shingle = postings["holders"] != _SET_SIZE
    sorted_shingles = postings["shingle"][is_shingle]
    sorted_shingles.sort()
    shifted = sorted_shingles[
        min(_HOT_SHINGLE_THRESHOLD, 2 + _POSTINGS_PER_CHUNK // buckets) :
    ]
    hot_shingles = np.unique(shifted[shifted == sorted_shingles[: len(shifted)]])
    keys = np.where(is_shingle, postings["shingle"], postings["node"])
    if len(hot_shingles):
        hot_idx = np.flatnonzero(
            is_shingle
            & (
                hot_shingles.take(np.searchsorted(hot_shingles, keys), mode="clip")
                == keys
            )
        )
        postings["holders"][hot_idx] = _COMMON
        salted_idx = np.delete(hot_idx, np.unique(keys[hot_idx], return_index=True)[1])
        keys[salted_idx] = postings["node"][salted_idx]
    return keys


def _build_postings(batch: pa.RecordBatch, shingle_size: int) -> np.ndarray:
    word_spans = words(batch["text"])
    nodes = batch["node"].to_numpy()
    row_idx, shingle_hashes = distinct_per_text(
        *shingles(word_spans.hashes(), word_spans.first, shingle_size)
    )
    set_sizes = np.bincount(row_idx, minlength=len(nodes))
    size_records = records(
        POSTING, len(nodes), shingle=set_sizes, node=nodes, holders=_SET_SIZE
    )
    return np.concatenate(
        [
            records(POSTING, len(row_idx), shingle=shingle_hashes, node=nodes[row_idx]),
            size_records,
        ]
    )
