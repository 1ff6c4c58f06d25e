"""Pack small records for a shuffle: one row per bucket, with an array for each field.

A shuffled row costs Spark about a microsecond and some 30 bytes of framing, which is too much overhead for
one record per word of a corpus. Spark still partitions, shuffles and groups the packed rows.

The bucket count grows with the corpus while the chunk size is fixed, so rows would shrink to single records. Above
a maximum fan-out, a row therefore covers a range of buckets, and ``dealing.group_by_bucket`` adds a second level.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askalike.kernels.arrays import chunk_by_size, list_lengths, owners
from askalike.llm.kernels.text import slices_by_weight, run_start_mask, mix64

MOST_ROWS_PER_CHUNK = 8192
MESSAGE_SCHEMA = "part bigint, place bigint, arrays array<binary>"

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"part": pa.int64(), "place": pa.int64(), "arrays": pa.list_(pa.binary())}
)
_HEADER_FORMAT = "<cQ"
_RECORDS_PER_REPACK = 500_000
_SQL_TYPES = {1: "tinyint", 2: "smallint", 4: "int", 8: "bigint"}


def pack_schema(kind: np.dtype, buckets: int, tight: bool = False) -> str:
    """Return the Spark schema of packed rows. Fields are compressed binary if ``tight``, else signed integer arrays."""
    fields = [
        f"{name} {'binary' if tight else f'array<{_SQL_TYPES[kind[name].itemsize]}>'}"
        for name in kind.names
    ]
    return ", ".join(
        [
            "bucket int",
            *fields,
            *(["within array<int>"] if range_width(buckets) > 1 else []),
        ]
    )


def records(kind: np.dtype, count: int, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array of ``count`` records. Omitted fields default to zero."""
    result = np.zeros(count, kind)
    for name, values in fields.items():
        result[name] = values
    return result


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(keys.astype(np.uint64)) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )


def range_width(buckets: int) -> int:
    """Return the number of buckets per first-level row. The square root gives both levels the same fan-out."""
    return 1 if buckets <= MOST_ROWS_PER_CHUNK else math.isqrt(buckets)


def pack(
    items: np.ndarray | dict, bucket: np.ndarray, buckets: int, tight: bool = False
) -> pa.RecordBatch:
    """Pack records into one row per non-empty bucket or bucket range, preserving their order to help compression.

    ``items`` is a structured array or a dict of columns. ``tight`` compresses fields to about half the size that
    Spark achieves on its own.
    """
    columns = (
        items
        if isinstance(items, dict)
        else {name: items[name] for name in items.dtype.names}
    )
    width = range_width(buckets)
    target = bucket - bucket % width if width > 1 else bucket
    order = np.argsort(target, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(target[order]))
    offsets = np.append(run_starts, len(order)).astype(np.int32)

    def encode_column(values: np.ndarray, tight: bool) -> pa.Array:
        if tight:
            return pa.array(
                [
                    squeeze(values[start:stop])
                    for start, stop in pairwise(offsets.tolist())
                ],
                pa.binary(),
            )
        return pa.ListArray.from_arrays(offsets, values)

    fields = {
        name: encode_column(column[order], tight) for name, column in columns.items()
    }
    within = (
        {"within": encode_column((bucket[order] % width).astype(np.int32), False)}
        if width > 1
        else {}
    )
    return pa.record_batch(
        {"bucket": target[order[run_starts]].astype(np.int32), **fields, **within}
    )


def unpack_columns(rows: pa.Table, kind: np.dtype) -> dict[str, np.ndarray]:
    """Unpack rows into one flat array per field."""
    return {name: _decode_column(rows[name]) for name in kind.names}


def unpack(rows: pa.Table, kind: np.dtype) -> np.ndarray:
    items = np.empty(len(_decode_column(rows[kind.names[0]])), kind)
    for name in kind.names:
        items[name] = _decode_column(rows[name])
    return items


def repack_by_bucket(
    batches: Iterable[pa.RecordBatch], kind: np.dtype, tight: bool
) -> Iterator[pa.RecordBatch]:
    """Repack bucket-range rows into per-bucket rows. Rows of the same range should be contiguous."""
    slices = (
        batch[part]
        for batch in batches
        for part in slices_by_weight(list_lengths(batch["within"]), _RECORDS_PER_REPACK)
    )
    for chunk in chunk_by_size(
        slices, lambda batch: list_lengths(batch["within"]).sum(), _RECORDS_PER_REPACK
    ):
        rows = pa.concat_batches(chunk)
        bucket = (
            rows["bucket"].to_numpy()[owners(rows["within"])]
            + rows["within"].flatten().to_numpy()
        )
        yield pack(unpack_columns(pa.table(rows), kind), bucket, 1, tight)


def squeeze(values: np.ndarray) -> bytes:
    """Compress an array with zstd.

    Narrow integers tend to share high bytes, so they are split into byte planes. Wide values tend to repeat whole.
    """
    data = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    if _uses_byte_planes(values.dtype):
        data = data.reshape(-1, values.itemsize).T.ravel()
    header = struct.pack(_HEADER_FORMAT, values.dtype.char.encode(), len(data))
    return header + pa.Codec("zstd", 1).compress(data, asbytes=True)


def unsqueeze(squeezed: bytes) -> np.ndarray:
    """Decompress the output of :func:`squeeze` into a one-dimensional array."""
    type_code, size = struct.unpack_from(_HEADER_FORMAT, squeezed)
    decompressed = pa.decompress(
        squeezed[struct.calcsize(_HEADER_FORMAT) :], size, "zstd", asbytes=True
    )
    dtype = np.dtype(type_code.decode())
    data = np.frombuffer(decompressed, np.uint8)
    return (
        np.column_stack(data.reshape(dtype.itemsize, -1)).ravel()
        if _uses_byte_planes(dtype)
        else data
    ).view(dtype)


def parcel(part: int, place: int, arrays: Iterable[np.ndarray]) -> pa.RecordBatch:
    """Build one ``MESSAGE_SCHEMA`` row of compressed arrays, addressed to position ``place`` in partition ``part``."""
    return pa.record_batch(
        [[part], [place], [list(map(squeeze, arrays))]], schema=_MESSAGE_ARROW_SCHEMA
    )


def decode_messages(messages: pa.Table | pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    return (list(map(unsqueeze, arrays.as_py())) for arrays in messages["arrays"])


def group_messages_by_part(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, list[list[np.ndarray]]]]:
    """Yield each ``part`` with its decoded messages. Rows with the same ``part`` must be contiguous."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["part"].to_pylist(), decode_messages(batch))
    )
    return (
        (part, [arrays for _, arrays in group])
        for part, group in groupby(rows, itemgetter(0))
    )


def groups(*sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of equal keys. Return each item's run index, and each run's start offset and length."""
    is_run_start = run_start_mask(*sorted_keys)
    run_starts = np.flatnonzero(is_run_start)
    return (
        np.cumsum(is_run_start) - 1,
        run_starts,
        np.diff(run_starts, append=len(is_run_start)),
    )


def _decode_column(column: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_binary(column.type):
        return np.concatenate([unsqueeze(compressed.as_py()) for compressed in column])
    return pc.list_flatten(column).to_numpy()


def _uses_byte_planes(kind: np.dtype) -> bool:
    return kind.kind in "iu" and 1 < kind.itemsize < 8
