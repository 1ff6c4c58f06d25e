"""Kernels that split texts into word pieces, partition the pieces into blocks and aggregate their scores per text.

A text is encoded as each word followed by a space, plus a final space as the end-of-text marker. A *piece* is one such
word, or a 16-byte chunk of a longer one. It carries all the context available to the predictors: its ``stem``, a hash
of the word's earlier pieces, and its ``history``, the previous word with the last four bytes verbatim and the rest
hashed. A *pair* is a piece together with its history. Identical pairs have the same bit cost, so each is evaluated only
once per block. A *link* is a pair whose piece is truncated to its first byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from askalike.kernels.arrays import expand_ranges, starts
from askalike.llm.kernels.packs import (
    bucket_of,
    unpack_columns,
    pack,
    parcel,
    group_messages_by_part,
)
from askalike.llm.kernels.text import (
    uint64_windows,
    slices_by_weight,
    run_start_mask,
    mix64,
    rebatch_by_bytes,
    words,
)

PIECE_BYTES = 16
# A part ID holds the block ID in its high bits and the part's index within the block in this many low bits.
PART_BITS = 20
# ``row`` identifies the text and is odd for training texts. Only the end-of-text marker carries the ``doc_id``.
PIECE = np.dtype(
    [
        *((name, "u8") for name in ("low", "high", "stem", "history")),
        ("row", "i8"),
        ("doc_id", "i8"),
    ]
)
LINK = np.dtype([("history", "u8"), ("stem", "u8"), ("initial", "u1"), ("n", "i4")])
_WIDE_SUMS = ("doc_id", "bits", "log_counts")
_NARROW_SUMS = ("n_tokens", "n_known", "n_bytes")
ROW_TOTALS = np.dtype(
    [
        *((name, "i8") for name in ("row", *_WIDE_SUMS)),
        *((name, "i4") for name in _NARROW_SUMS),
    ]
)
# Fixed-point scale factors. Summing integers makes the result independent of aggregation order.
BIT_UNITS, LOG_UNITS = 2**16, 2**36

# Indexed by piece half and prefix length: the mask that selects the prefix, and the space that follows it.
PREFIX_MASKS = (
    (np.tri(PIECE_BYTES + 1, PIECE_BYTES, -1, np.uint8) * 0xFF).view(np.uint64).T.copy()
)
_SPACE_AFTER = (
    (np.eye(PIECE_BYTES + 1, PIECE_BYTES, dtype=np.uint8) * 0x20)
    .view(np.uint64)
    .T.copy()
)

_CHUNK_BYTES = 6 << 20
_SCANNED_BYTES = 1 << 18


class BlockPartitioner(NamedTuple):
    """Assigns pairs to blocks: ``edges`` maps each initial byte to a block range, and the history selects a block in it.

    This keeps the number of distinct words per block low and co-locates each *cell* (all pairs with the same history
    and initial byte). ``hot`` is a sorted array of oversized cells, which are salted across their range to avoid skew.
    """

    edges: np.ndarray
    hot: np.ndarray

    @property
    def n_blocks(self) -> int:
        return round(self.edges[-1])

    def is_hot(self, cells: np.ndarray) -> np.ndarray:
        if not len(self.hot):
            return np.zeros(len(cells), bool)
        return self.hot.take(np.searchsorted(self.hot, cells), mode="clip") == cells

    def blocks(self, pieces: dict[str, np.ndarray]) -> np.ndarray:
        hashes = cell_of(pieces["history"], pieces["low"])
        initials = (pieces["low"] & 0xFF).view(np.int64)
        hot_idx = np.flatnonzero(self.is_hot(hashes))
        hashes[hot_idx] = mix64(
            mix64(pieces["row"][hot_idx].view(np.uint64)) + hot_idx.view(np.uint64)
        )
        positions = self.edges.take(initials) + np.diff(self.edges).take(initials) * (
            (hashes & 0xFFFFFFFF) / 2**32
        )
        return np.minimum(positions, self.n_blocks - 1).astype(
            np.min_scalar_type(self.n_blocks)
        )


class Pairs(NamedTuple):
    """Distinct pairs, sorted by history and then by piece.

    ``letters`` and ``stems`` hold the sorted distinct pieces, and ``followers`` holds the number of pairs per history.
    For each pair, ``piece`` is its piece index, ``n`` is its count in the training texts, and ``shared`` is true if
    other parts may contain pairs from the same cell.

    Blocks are partitioned by initial byte, so training on a block's own links would bias the model towards always
    predicting that byte. Links are therefore counted and trained on in separate parts, partitioned by history alone.
    In those parts, ``only_links`` is set and applies to every pair.
    """

    letters: np.ndarray
    stems: np.ndarray
    histories: np.ndarray
    followers: np.ndarray
    piece: np.ndarray
    n: np.ndarray
    shared: np.ndarray
    only_links: np.ndarray = np.False_


def cell_of(history: np.ndarray, low: np.ndarray) -> np.ndarray:
    return mix64(mix64(history) + (low & 0xFF)).view(np.int64)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning an integer code per element and the unique values the codes index."""
    codes, uniques = pd.factorize(values)
    return codes.astype(np.int32), uniques


def factorize_small_ints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Faster :func:`factorize` for small non-negative integers. Codes are assigned in ascending order of value."""
    is_present = np.zeros(values.max(initial=0) + 1, bool)
    is_present[values] = True
    return (np.cumsum(is_present, dtype=np.int32) - 1).take(values), np.flatnonzero(
        is_present
    )


def representative_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each code."""
    indices = np.empty(codes.max() + 1, np.int64)
    indices[codes] = np.arange(len(codes))
    return indices


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast counts to int32, or to int64 if their sum would overflow int32."""
    return counts.astype(np.int32 if counts.sum() < 2**31 else np.int64)


def piece_sizes(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's length in bytes and whether it is the last piece of its word."""
    is_space = letters.view(np.uint8).reshape(-1, PIECE_BYTES) == 0x20
    ends_word = is_space.any(axis=1)
    return (
        np.where(ends_word, is_space.argmax(axis=1) + 1, PIECE_BYTES).astype(np.int8),
        ends_word,
    )


def common_prefix_lengths(
    letters: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Return how many leading bytes each distinct piece shares with the previous one, or -1 where ``is_group_start``."""
    rows = letters.view(np.uint8).reshape(-1, PIECE_BYTES)
    return np.where(
        is_group_start, -1, (rows != np.roll(rows, 1, axis=0)).argmax(axis=1)
    ).astype(np.int8)


def sample_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``initial, cell`` for a seeded sample of the pieces in ``row, doc_id, text``, at per-text rate ``chance``."""
    for batch in rebatch_by_bytes(batches, _SCANNED_BYTES):
        pieces, text_idx = _extract_pieces(batch)
        mask = (
            np.random.default_rng(batch["row"][0].as_py()).random(len(text_idx))
            < batch["chance"].to_numpy()[text_idx]
        )
        low = pieces["low"][mask]
        yield pa.record_batch(
            {
                "initial": (low & 0xFF).view(np.int64),
                "cell": cell_of(pieces["history"][mask], low),
            }
        )


def deal_pieces(
    batches: Iterable[pa.RecordBatch], layout: BlockPartitioner
) -> Iterator[pa.RecordBatch]:
    """Split ``row, doc_id, text`` batches into pieces and pack them by target block."""
    for chunk in rebatch_by_bytes(batches, _CHUNK_BYTES):
        extracted = [
            _extract_pieces(batch)[0]
            for batch in rebatch_by_bytes([chunk], _SCANNED_BYTES)
        ]
        blocks = np.concatenate(list(map(layout.blocks, extracted)))
        pieces = {
            name: np.concatenate([columns.pop(name) for columns in extracted])
            for name in PIECE.names
        }
        yield pack(pieces, blocks, layout.n_blocks, tight=True)


def digest_block(
    packed: pa.Table, layout: BlockPartitioner, most_prefixes: int
) -> pa.Table:
    """Deduplicate a block's pairs and return two messages for each *part* of the block.

    The message with ``place`` -1 holds the part's :class:`Pairs`, and the one with -2 maps them to the texts they occur
    in. A block is split into multiple parts only if its pieces have more than ``most_prefixes`` distinct prefixes, as
    happens with random strings.
    """
    pieces = unpack_columns(packed, PIECE)
    piece_idx = factorize(
        mix64(mix64(pieces["low"] + pieces["stem"]) + pieces["high"])
    )[0]
    unique_idx = representative_indices(piece_idx)
    low, high, stems = (
        pieces.pop(name)[unique_idx] for name in ("low", "high", "stem")
    )
    sort_idx = np.lexsort((high.byteswap(), low.byteswap(), stems))
    letters, stems, piece_idx = (
        np.column_stack([low, high])[sort_idx],
        stems[sort_idx],
        np.argsort(sort_idx).take(piece_idx),
    )
    history_idx, histories = pd.factorize(pieces.pop("history"), sort=True)

    pair_order, keys = _sort_with_indices(history_idx * len(stems) + piece_idx)
    bounds = np.append(np.flatnonzero(run_start_mask(keys)), len(keys))
    history_idx, piece_idx = np.divmod(keys[bounds[:-1]], len(stems))
    is_text_start = run_start_mask(pieces["row"])
    row_ids = pieces["row"][is_text_start]
    text_idx = (np.cumsum(is_text_start, dtype=np.int32) - 1).take(pair_order)
    counts = downcast_counts(np.diff(starts((row_ids & 1).take(text_idx)).take(bounds)))

    sizes = piece_sizes(letters)[0].astype(np.int64)
    n_parts = (
        1
        + (sizes - common_prefix_lengths(letters, run_start_mask(stems))).sum()
        // most_prefixes
    )
    parts = slices_by_weight(sizes[piece_idx], 1 + sizes[piece_idx].sum() // n_parts)
    shared = layout.is_hot(cell_of(histories[history_idx], letters[piece_idx, 0]))
    shared |= np.isin(history_idx, [history_idx[part.start] for part in parts[1:]])

    def build_messages(part_idx: int, part: slice) -> Iterator[pa.RecordBatch]:
        part_id = packed["bucket"][0].as_py() << PART_BITS | part_idx
        span = slice(bounds[part.start], bounds[part.stop])
        (piece_codes, piece_ids), (text_codes, text_ids) = factorize_small_ints(
            piece_idx[part]
        ), factorize_small_ints(text_idx[span])
        n_pairs = np.bincount(history_idx[part]).astype(np.int32)
        history_ids = np.flatnonzero(n_pairs)
        pairs = Pairs(
            letters[piece_ids],
            stems[piece_ids],
            histories[history_ids],
            n_pairs[history_ids],
            piece_codes,
            counts[part],
            shared[part],
        )
        doc_ids = np.zeros(len(text_ids), np.int64)
        if pieces["doc_id"].any():
            np.add.at(doc_ids, text_codes, pieces["doc_id"].take(pair_order[span]))
        yield parcel(part_id, -1, pairs)
        yield parcel(
            part_id,
            -2,
            [
                np.diff(bounds)[part].astype(np.int32),
                text_codes,
                row_ids[text_ids],
                doc_ids,
            ],
        )

    return pa.Table.from_batches(
        message
        for indexed_part in enumerate(parts)
        for message in build_messages(*indexed_part)
    )


def deal_links(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Extract the links from each part's training pairs and pack them into buckets by history."""
    for _, (arrays,) in group_messages_by_part(batches):
        pairs = Pairs(*arrays)
        stem = pairs.stems.take(pairs.piece)
        initial = pairs.letters[::2].astype(np.uint8).take(pairs.piece)
        links = _aggregate_links(
            pairs.histories.repeat(pairs.followers), stem, initial, pairs.n
        )
        yield pack(
            dict(zip(LINK.names, links)),
            bucket_of(links[0], buckets),
            buckets,
            tight=True,
        )


def gather_links(packed: pa.Table, first_block: int, most_links: int) -> pa.Table:
    """Aggregate one bucket's links and split them into parts, with block IDs offset by ``first_block``."""
    columns = unpack_columns(packed, LINK)
    order, _ = _sort_with_indices(
        256 * pd.factorize(columns["history"], sort=True)[0] + columns["initial"]
    )
    links = _aggregate_links(*(column.take(order) for column in columns.values()))

    def to_pairs(
        history: np.ndarray, stem: np.ndarray, initial: np.ndarray, n: np.ndarray
    ) -> Pairs:
        (histories, n_pairs), (stem, stems) = np.unique(
            history, return_counts=True
        ), pd.factorize(stem, sort=True)
        codes, pieces = pd.factorize(256 * stem + initial, sort=True)
        letters = np.column_stack([pieces % 256, 0 * pieces]).astype(np.uint64)
        return Pairs(
            letters,
            stems[pieces // 256],
            histories,
            downcast_counts(n_pairs),
            codes.astype(np.int32),
            n,
            n > 0,
            np.True_,
        )

    parts = enumerate(
        slices_by_weight(np.ones(len(links[0]), int), most_links),
        first_block + packed["bucket"][0].as_py() << PART_BITS,
    )
    return pa.Table.from_batches(
        parcel(part_id, -1, to_pairs(*(column[part] for column in links)))
        for part_id, part in parts
    )


def credit_texts(
    batches: Iterable[pa.RecordBatch], smoothing: float, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Compute per-text partial sums from each part's pair occurrences and bit costs, and pack them by text."""
    for _, (
        (n_occurrences, text_idx, row_ids, doc_ids),
        (bits, piece_idx, sizes, ends_word, counts),
    ) in group_messages_by_part(batches):
        log_counts = np.rint(np.log10(counts + smoothing) * LOG_UNITS) * ends_word
        per_piece = {
            "log_counts": log_counts,
            "n_tokens": ends_word,
            "n_known": ends_word & (counts > 0),
            "n_bytes": sizes,
        }
        per_pair = {
            "bits": bits,
            **{
                name: values.astype(ROW_TOTALS[name]).take(piece_idx)
                for name, values in per_piece.items()
            },
        }
        sums = {name: np.zeros(len(row_ids), ROW_TOTALS[name]) for name in per_pair}
        text_idx = text_idx.astype(np.intp)
        for name, values in per_pair.items():
            np.add.at(
                sums[name],
                text_idx,
                np.repeat(values.astype(ROW_TOTALS[name]), n_occurrences),
            )
        # Keep adjacent rows in the same bucket for better compression.
        yield pack(
            {"row": row_ids, "doc_id": doc_ids, **sums},
            bucket_of(row_ids >> 8, buckets),
            buckets,
            tight=True,
        )


def sum_credits(packed: pa.Table) -> pa.Table:
    """Aggregate the partial sums into one ``ROW_TOTALS`` row per text."""
    by_text = pa.table(unpack_columns(packed, ROW_TOTALS)).group_by(
        "row", use_threads=False
    )
    return by_text.aggregate(
        [(name, "sum") for name in ROW_TOTALS.names[1:]]
    ).rename_columns(ROW_TOTALS.names)


def _extract_pieces(batch: pa.RecordBatch) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the ``PIECE`` columns in text order, and the index of the text each piece belongs to."""
    spans = words(batch["text"])
    start, size = (
        np.insert(column, spans.first[1:], 0)
        for column in (spans.start, spans.end - spans.start)
    )
    word_idx, piece_no = expand_ranges(np.zeros_like(size), size // PIECE_BYTES + 1)
    size = size.take(word_idx)
    offset = PIECE_BYTES * piece_no
    start, n_bytes = start.take(word_idx) + offset, np.minimum(
        size - offset, PIECE_BYTES
    )
    windows = uint64_windows(np.pad(spans.data, 8))
    low, high = (
        windows[start + 8 + 8 * i] & PREFIX_MASKS[i].take(n_bytes)
        | _SPACE_AFTER[i].take(n_bytes)
        for i in (0, 1)
    )
    suffix = windows[start + n_bytes] & PREFIX_MASKS[0].byteswap().take(
        size, mode="clip"
    )

    long_idx = np.flatnonzero(size > 8)
    stem = np.zeros(len(size), np.uint64)
    hashes = mix64(
        mix64(mix64(piece_no[long_idx].view(np.uint64)) + low[long_idx])
        + high[long_idx]
        + np.uint64(1)
    )
    prefix_sums = np.cumsum(hashes) - hashes
    stem[long_idx] = (
        prefix_sums - prefix_sums[np.arange(len(long_idx)) - piece_no[long_idx]]
    )
    suffix[long_idx] ^= (stem[long_idx] + hashes) >> 32

    end_markers = np.flatnonzero(size == 0)
    doc_id = np.zeros(len(size), np.int64)
    doc_id[end_markers], text_idx = batch["doc_id"].to_numpy(), np.repeat(
        np.arange(len(batch)), np.diff(end_markers, prepend=-1)
    )
    columns = (
        low,
        high,
        stem,
        np.roll(suffix, 1),
        batch["row"].to_numpy().take(text_idx),
        doc_id,
    )
    return dict(zip(PIECE.names, columns)), text_idx


def _aggregate_links(
    history: np.ndarray, stem: np.ndarray, initial: np.ndarray, n: np.ndarray
) -> list[np.ndarray]:
    """Sum the counts over each run of identical links and return the ``LINK`` columns, dropping zero counts."""
    run_starts = np.flatnonzero(run_start_mask(history, stem, initial))
    n = np.add.reduceat(n, run_starts, dtype=np.int64)
    return [
        *(column.take(run_starts[n > 0]) for column in (history, stem, initial)),
        downcast_counts(n[n > 0]),
    ]


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and the sorted keys.

    When the keys are small enough, the indices are packed into their low bits, as sort is 3x faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed_keys = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed_keys & (1 << index_bits) - 1, packed_keys >> index_bits
