"""Deletion neighbourhoods of lines (Bocek et al. 2007) as hashed keys.

A *variant* is a line with up to k characters deleted and k gap markers added: one at each deleted position,
and the rest anywhere. Two lines are within edit distance k if and only if they share a variant, because each
gap marks a position where they may differ by one edit. All lines sharing a variant therefore match each other,
so each only needs to be paired with the earliest one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from askalike.kernels.arrays import chunk_by_size, expand_ranges, starts
from askalike.llm.kernels.packs import bucket_of, groups, pack, records, unpack
from askalike.llm.kernels.text import mix64

VARIANT = np.dtype([("key", "i8"), ("doc_id", "i8"), ("line_no", "i4")])

# A lone surrogate, which cannot occur in valid text.
_GAP_MARKER = "\ud800"
_CHARACTERS_PER_CHUNK = 400_000
_HASH_BASE = np.uint64(0xD1342543DE82EF95)


def partition_variants(
    batches: Iterable[pa.RecordBatch], max_edits: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Generate all variants of each ``doc_id, line_no, line`` row and pack them into buckets by key."""
    lines = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    gapped = (
        (doc_id, line_no, text)
        for doc_id, line_no, line in lines
        for text in _generate_gap_variants(line, max_edits - 1)
    )
    for chunk in chunk_by_size(
        gapped, lambda row: len(row[2]) + 8, _CHARACTERS_PER_CHUNK
    ):
        ids, line_nos, texts = zip(*chunk)
        text_idx, keys = _hashes_with_one_gap(texts)
        variants = records(
            VARIANT,
            len(keys),
            key=keys,
            doc_id=np.array(ids)[text_idx],
            line_no=np.array(line_nos)[text_idx],
        )
        yield pack(variants, bucket_of(keys, buckets), buckets)


def earliest_partners(packed: pa.Table) -> pa.Table:
    """Pair each ``doc_id, line_no`` in a bucket with the earliest line of each shared variant, excluding self-pairs."""
    variants = unpack(packed, VARIANT)
    order = np.argsort(variants["key"])
    group_idx, _, group_sizes = groups(variants["key"][order])
    variants = variants.take(order[group_sizes[group_idx] > 1])
    variants = variants.take(
        np.lexsort((variants["line_no"], variants["doc_id"], variants["key"]))
    )
    group_idx, group_starts, _ = groups(variants["key"])
    earliest = variants.take(group_starts[group_idx])
    lines = variants.compress(variants != earliest)
    matches = earliest.compress(variants != earliest)
    columns = [
        side[name].copy() for side in (lines, matches) for name in ("doc_id", "line_no")
    ]
    return pa.table(columns, ["doc_id", "line_no", "other_id", "other_no"])


def within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Check in linear time whether the edit distance is at most ``max_edits``. Spark's ``levenshtein`` is quadratic."""
    if abs(len(a) - len(b)) > max_edits or not max_edits:
        return a == b
    prefix_len = len(commonprefix([a, b]))
    suffix_pairs = (
        (a[prefix_len + i :], b[prefix_len + j :]) for i, j in ((1, 1), (1, 0), (0, 1))
    )
    return prefix_len == min(len(a), len(b)) or any(
        within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs
    )


def _generate_gap_variants(line: str, n_gaps: int, start: int = 0) -> Iterator[str]:
    if not n_gaps:
        yield line
        return
    for pos in range(start, len(line) + 1):
        for suffix in {line[pos:], line[pos + 1 :]}:
            yield from _generate_gap_variants(
                line[:pos] + _GAP_MARKER + suffix, n_gaps - 1, pos + 1
            )


def _hashes_with_one_gap(texts: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and polynomial hash of every variant with one added gap, each in O(1) via prefix sums."""
    sizes = np.array([len(text) + 1 for text in texts])
    codes = np.frombuffer(
        "".join(text + _GAP_MARKER for text in texts).encode(
            "utf-32-le", "surrogatepass"
        ),
        np.uint32,
    )
    (text_idx, pos), offsets = expand_ranges(np.zeros_like(sizes), sizes), starts(sizes)
    power = np.cumprod(np.full(sizes.max(), _HASH_BASE))[pos]
    term = mix64(codes.astype(np.uint64) + np.uint64(1)) * power
    gap_term = mix64(np.array([ord(_GAP_MARKER) + 1], np.uint64)) * power
    prefix_sum = np.cumsum(term) - term
    prefix_sum -= prefix_sum[offsets[:-1]][text_idx]
    full_hash = prefix_sum[offsets[1:] - 1][text_idx]
    keys = np.column_stack(
        [
            prefix_sum + gap_term + (full_hash - prefix_sum) * _HASH_BASE,
            full_hash - term + gap_term,
        ]
    )
    is_valid = np.column_stack([np.ones(len(pos), bool), pos < sizes[text_idx] - 1])
    return np.repeat(np.arange(len(sizes)), 2 * sizes - 1), keys[is_valid]
