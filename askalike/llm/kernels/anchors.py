"""Route candidate passages to the same index without missing any duplicate substring.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* is the minimum hash of its
n-grams (winnowing, Schleimer et al. 2003), so equal windows have equal anchors. A *segment* is a maximal run of
windows with the same anchor. Segments whose anchor occurs in no other document are dropped. The rest become
*requests* to send their bytes to a route (a shuffle key), where they are indexed or streamed against the index:

* a segment that also occurs in an earlier document is routed by that document, as are its neighbours in a long copy;
* the remaining segments of an anchor share a route keyed by that anchor;
* if these span too many documents, the anchor is a hot key (``_CROWDED``), and each window is routed individually.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from askalike.kernels.arrays import chunk_by_size, expand_ranges, starts
from askalike.llm.kernels.packs import bucket_of, groups, pack, records, unpack
from askalike.llm.kernels.text import (
    flat_bytes,
    uint64_windows,
    slices_by_weight,
    run_start_mask,
    mix64,
    rebatch_by_bytes,
    to_binary,
)

# ``key`` is the hash of a segment's windows, or the route of a request. ``size`` is the number of windows.
_FIELDS = [
    ("key", "i8"),
    ("doc_id", "i8"),
    ("start", "i4"),
    ("size", "i4"),
    ("role", "i1"),
]
_SEGMENT = np.dtype([("anchor", "i8"), *_FIELDS])
# A 32-bit anchor is enough within a bucket: a collision only sends two extra passages to an index.
SHUFFLED_SEGMENT = np.dtype([("anchor", "i4"), *_FIELDS])
REQUEST = np.dtype(_FIELDS)
_UNDECIDED = 0
INDEXED = 1
STREAMED = 2
_CROWDED = 4

_HASHED_BYTES = 1 << 15
_SEGMENTS_PER_CHUNK = 500_000
_SOURCE_BYTES_PER_ROUTE = 1 << 14
_COPIED_BYTES = 1 << 20
_ID_MODULUS = 2**31 - 1
_ID_MULTIPLIER = 1_327_217_885


def document_bucket_sql(buckets: int) -> str:
    """Return the SQL expression for the bucket that holds the requests for ``doc_id``."""
    return f"int(pmod(doc_id, {_ID_MODULUS}) * {_ID_MULTIPLIER} % {_ID_MODULUS} % {buckets})"


def deal_segments(
    batches: Iterable[pa.RecordBatch], window: int, crowd: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Split ``doc_id, text`` rows into segments and pack them into buckets by anchor.

    Duplicates and hot anchors within a chunk are resolved map-side and partitioned by document, so a chunk sends
    only a few segments to any one anchor; the limit decreases as the number of chunks grows. The first segment of
    a hot anchor is still partitioned by anchor, to flag that anchor as hot.
    """
    chunk_hot_threshold = min(crowd // 8, 2 + _SEGMENTS_PER_CHUNK // buckets)
    segment_batches = (
        _build_segments(batch, window)
        for batch in rebatch_by_bytes(batches, _HASHED_BYTES)
    )
    for segments in map(
        np.concatenate, chunk_by_size(segment_batches, len, _SEGMENTS_PER_CHUNK)
    ):
        is_unique = _is_unique(segments["anchor"])
        requests, originals = _route_duplicates_to_sources(
            segments.compress(~is_unique), crowd
        )
        originals, doc_freqs = _sort_by_anchor(originals)
        originals["role"][doc_freqs > chunk_hot_threshold] = _CROWDED
        send_to_anchor = (originals["role"] == _UNDECIDED) | run_start_mask(
            originals["anchor"]
        )
        by_anchor = np.concatenate(
            [segments.compress(is_unique), originals.compress(send_to_anchor)]
        )
        resolved = np.concatenate([requests, originals.compress(~send_to_anchor)])
        yield pack(
            by_anchor.astype(SHUFFLED_SEGMENT),
            bucket_of(by_anchor["anchor"], buckets),
            buckets,
        )
        yield _pack_by_document(resolved, SHUFFLED_SEGMENT, buckets)


def settle_anchors(packed: pa.Table, crowd: int, buckets: int) -> pa.Table:
    """Convert the segments in one anchor bucket into requests, packed by document.

    ``crowd`` is the document frequency above which an anchor is treated as hot.
    """
    segments = unpack(packed, _SEGMENT)
    is_undecided = segments["role"] == _UNDECIDED
    hot_anchors = np.unique(segments["anchor"][segments["role"] == _CROWDED])
    requests, originals = _route_duplicates_to_sources(
        segments.compress(is_undecided & ~_is_unique(segments["anchor"])), crowd
    )
    originals, doc_freqs = _sort_by_anchor(originals)
    (group_ids, group_starts, group_sizes), doc_ids = (
        groups(originals["anchor"]),
        originals["doc_id"],
    )
    role = INDEXED * (
        doc_ids < doc_ids[group_starts + group_sizes - 1][group_ids]
    ) + STREAMED * (doc_ids > doc_ids[group_starts][group_ids])
    originals["role"] = np.where(
        (doc_freqs > crowd) | np.isin(originals["anchor"], hot_anchors), _CROWDED, role
    )
    originals["key"] = originals["anchor"]
    requests = np.concatenate(
        [
            segments.compress(~is_undecided),
            requests,
            originals.compress(originals["role"] > 0),
        ]
    )
    return pa.table(_pack_by_document(requests, REQUEST, buckets))


def cut_passages(documents: pa.Table, packed: pa.Table, window: int) -> pa.Table:
    """Extract the requested passages from one bucket of ``row_key, doc_id, text`` rows.

    Return ``route, role, row_key, start, passage``.
    """
    documents = documents.sort_by("doc_id")
    doc_ids, (data, offsets) = documents["doc_id"].to_numpy(), flat_bytes(
        documents["text"].combine_chunks()
    )

    # Apply each request to every text with its document id, and convert ``start`` to an offset into ``data``.
    requests = unpack(packed, REQUEST)
    request_idx, row_idx = expand_ranges(
        np.searchsorted(doc_ids, requests["doc_id"]),
        np.searchsorted(doc_ids, requests["doc_id"], "right"),
    )
    requests = requests.take(request_idx)
    requests["start"] += offsets[row_idx]
    requests["size"] = np.minimum(
        requests["size"], offsets[row_idx + 1] - window + 1 - requests["start"]
    )
    requests = requests.compress(requests["size"] > 0)

    is_hot = requests["role"] == _CROWDED
    window_requests = (
        _merge_adjacent_requests(chunk, offsets, window)
        for chunk in _route_windows(requests.compress(is_hot), data, window)
    )
    requests = np.concatenate(
        [
            _merge_adjacent_requests(requests.compress(~is_hot), offsets, window),
            *window_requests,
        ]
    )
    start = requests["start"].astype(np.int64)
    size = requests["size"] + window - 1
    passages = [
        to_binary(
            data[expand_ranges(start[chunk], start[chunk] + size[chunk])[1]],
            starts(size[chunk]),
        )
        for chunk in slices_by_weight(size, _COPIED_BYTES)
    ]
    row_idx = np.searchsorted(offsets, start, "right") - 1
    return pa.table(
        {
            "route": requests["key"].copy(),
            "role": requests["role"].copy(),
            "row_key": documents["row_key"].take(row_idx),
            "start": (start - offsets[row_idx]).astype(np.int32),
            "passage": pa.chunked_array(passages, pa.binary()),
        }
    )


def _build_segments(batch: pa.RecordBatch, window: int) -> np.ndarray:
    data, offsets = flat_bytes(batch["text"])
    anchors, window_hashes = _window_hashes(data, window)
    stop = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = run_start_mask(anchors)
    is_boundary[offsets], is_boundary[stop] = True, True
    boundaries = np.flatnonzero(is_boundary)
    start = boundaries[:-1]
    row_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    return records(
        _SEGMENT,
        len(start),
        anchor=anchors[start],
        key=np.add.reduceat(window_hashes, boundaries)[:-1],
        doc_id=batch["doc_id"].to_numpy()[row_idx],
        start=start - offsets[row_idx],
        size=np.diff(boundaries),
    ).compress(start < stop[row_idx])


def _window_hashes(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the anchor and hash of the window at every offset up to the end of ``data``, padding with zeros."""
    ngram_size = max(8, window // 2 - 1)
    ngram_hashes = _extend_hashes(
        mix64(uint64_windows(np.append(data, np.zeros(window - 8, np.uint8)))),
        8,
        ngram_size,
    )
    min_hashes = ngram_hashes
    covered_bytes = ngram_size
    while covered_bytes < window:
        step = min(covered_bytes - ngram_size + 1, window - covered_bytes)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_bytes = covered_bytes + step
    return min_hashes, mix64(
        _extend_hashes(ngram_hashes, ngram_size, window) + np.uint64(1)
    )


def _extend_hashes(
    hashes: np.ndarray, input_width: int, output_width: int
) -> np.ndarray:
    """Combine the hashes of all ``input_width``-byte substrings into hashes of all ``output_width``-byte substrings."""
    combined = hashes[output_width - input_width :].copy()
    multiplier = mix64(np.array([output_width], np.uint64))[0] | np.uint64(1)
    for offset in range(0, output_width - input_width, input_width):
        combined *= multiplier
        combined += hashes[offset : offset + len(combined)]
    return combined


def _is_unique(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    is_unique = np.empty(len(keys), bool)
    is_run_start = run_start_mask(keys[order])
    is_unique[order] = is_run_start & np.roll(is_run_start, -1)
    return is_unique


def _sort_by_anchor(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments sorted by anchor and document, and the document frequency of each segment's anchor."""
    segments = segments.take(np.lexsort((segments["doc_id"], segments["anchor"])))
    group_ids = groups(segments["anchor"])[0]
    return (
        segments,
        np.bincount(group_ids, run_start_mask(group_ids, segments["doc_id"]))[
            group_ids
        ],
    )


def _route_duplicates_to_sources(
    segments: np.ndarray, crowd: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return requests that co-locate each duplicate with its earliest source, and the non-duplicate segments.

    Duplicates may be long, so a source is replicated across salted routes once it has ``crowd // 8`` of them.
    """
    segments = segments.take(np.lexsort((segments["doc_id"], segments["key"])))
    group_ids, group_starts, group_sizes = groups(segments["key"])
    is_duplicate = segments["doc_id"] > segments["doc_id"][group_starts][group_ids]
    duplicates = segments.compress(is_duplicate)
    group_ids = group_ids[is_duplicate]
    sources = segments.take(group_starts[group_ids])
    num_salts = np.exp2(
        np.ceil(np.log2(np.maximum(group_sizes[group_ids] / max(1, crowd // 8), 1)))
    ).astype(np.uint64)
    salt = mix64(duplicates["doc_id"].astype(np.uint64)) % num_salts
    source_block = (sources["start"] // _SOURCE_BYTES_PER_ROUTE).astype(np.uint64)
    duplicates["key"] = sources["key"] = (
        mix64(mix64(sources["doc_id"].astype(np.uint64)) + source_block) + salt
    )
    duplicates["role"], sources["role"] = STREAMED, INDEXED
    _, unique_idx = np.unique(
        2 * group_starts[group_ids] + salt.astype(np.int64), return_index=True
    )
    return np.concatenate([duplicates, sources.take(unique_idx)]), segments.compress(
        ~is_duplicate
    )


def _route_windows(
    hot_requests: np.ndarray, data: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield single-window requests. Within a chunk, a window is routed by its hash only for its earliest document."""
    for chunk in slices_by_weight(hot_requests["size"] + window, _COPIED_BYTES):
        start, size, doc_ids = (
            hot_requests[name][chunk].astype(np.int64)
            for name in ("start", "size", "doc_id")
        )
        request_idx, positions = expand_ranges(start, start + size + window - 1)
        hashes = _window_hashes(data[positions], window)[1][:-1]
        windows = records(
            REQUEST,
            len(positions),
            key=hashes,
            doc_id=doc_ids[request_idx],
            start=positions,
            size=1,
            role=INDEXED | STREAMED,
        )
        yield np.concatenate(
            _route_duplicates_to_sources(
                windows.compress(positions < (start + size)[request_idx]),
                8 * len(positions),
            )
        )


def _merge_adjacent_requests(
    requests: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Merge requests with the same route and role whose byte ranges overlap or are adjacent within a text."""
    requests = requests.take(
        np.lexsort((requests["start"], requests["role"], requests["key"]))
    )
    start = requests["start"].astype(np.int64)
    start += (
        groups(
            requests["key"], requests["role"], np.searchsorted(offsets, start, "right")
        )[0]
        << 32
    )
    max_end = np.maximum.accumulate(start + requests["size"])
    is_run_start = start >= np.append(-window, max_end)[:-1] + window
    merged = requests.compress(is_run_start)
    merged["size"] = max_end[np.roll(is_run_start, -1)] - start[is_run_start]
    return merged


def _pack_by_document(
    requests: np.ndarray, dtype: np.dtype, buckets: int
) -> pa.RecordBatch:
    requests = requests.take(np.lexsort((requests["start"], requests["doc_id"])))
    projected = records(
        dtype, len(requests), **{name: requests[name] for name in REQUEST.names}
    )
    bucket = projected["doc_id"] % _ID_MODULUS * _ID_MULTIPLIER % _ID_MODULUS % buckets
    return pack(projected, bucket.astype(np.min_scalar_type(buckets)), buckets)
