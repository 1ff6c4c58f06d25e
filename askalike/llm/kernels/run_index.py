"""A run-length BWT index (Gagie, Navarro and Prezza 2020) with streaming matching statistics (Boucher et al. 2021)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from askalike.kernels.arrays import expand_ranges, starts
from askalike.llm.kernels.anchors import INDEXED, STREAMED
from askalike.llm.kernels.text import (
    flat_bytes,
    uint64_windows,
    run_start_mask,
    find_true_runs,
    rebatch_by_bytes,
)

_NO_OWNER = np.iinfo(np.int64).max
_END_SYMBOL = -1
_BYTE_POPCOUNT = np.array([byte.bit_count() for byte in range(256)])
_WINDOWS_PER_LANE = 400
_STREAMED_BYTES = 1 << 21


class RunIndex:
    """A run-length encoded Burrows-Wheeler transform (BWT), with the suffix array sampled only at run boundaries.

    ``doc_ids`` maps each position to the document containing the ``window`` bytes that start there. The index
    stores the minimum document ID among identical windows, also run-length encoded.
    """

    def __init__(self, text: np.ndarray, doc_ids: np.ndarray, window: int):
        self.window = window
        self._rows = len(text) + 1
        self._text = _sliding_windows(text, window)
        suffix_array, rank, window_class = _build_suffix_array(text, window)

        bwt = np.append(text.astype(np.int16), np.int16(_END_SYMBOL)).take(
            suffix_array - 1
        )
        is_run_start = run_start_mask(bwt)
        self._first = np.flatnonzero(is_run_start)
        self._last = np.append(self._first[1:], self._rows) - 1
        self.symbols = bwt[self._first]
        self._first_sample, self._last_sample = (
            suffix_array[self._first],
            suffix_array[self._last],
        )
        self._step_left = (rank.take(self._first_sample - 1) - self._first).astype(
            np.int32
        )

        self._head_bits = np.packbits(is_run_start, bitorder="little")
        self._heads_before = starts(_BYTE_POPCOUNT[self._head_bits]).astype(np.int32)
        self._by_symbol = np.argsort(self.symbols, kind="stable")
        self._symbol_order = (self.symbols * np.int64(self._rows) + self._first)[
            self._by_symbol
        ]

        min_doc_ids = np.full(self._rows, _NO_OWNER)
        np.minimum.at(min_doc_ids, window_class[:-1], doc_ids)
        min_doc_ids = min_doc_ids.take(window_class)
        self._owner_from = np.flatnonzero(run_start_mask(min_doc_ids))
        self._owner = min_doc_ids[self._owner_from]

    def earliest_owner(self, positions: np.ndarray) -> np.ndarray:
        return self._owner[np.searchsorted(self._owner_from, positions, "right") - 1]

    def matching_statistics(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length (capped at the window size) and text position of the longest match at each pattern byte.

        Patterns are scanned from right to left and split into overlapping lanes that advance in lockstep.
        """
        pattern_idx, lane_idx = expand_ranges(
            np.zeros_like(offsets[1:]), -(-np.diff(offsets) // _WINDOWS_PER_LANE)
        )
        lane_starts = offsets[pattern_idx] + lane_idx * _WINDOWS_PER_LANE
        lane_sizes = np.minimum(
            offsets[pattern_idx + 1] - lane_starts, _WINDOWS_PER_LANE + self.window - 1
        )
        lane_starts = lane_starts[np.argsort(-lane_sizes)]
        lane_sizes = np.sort(lane_sizes)

        (lengths, positions), lookahead = np.zeros(
            (2, len(data)), np.int32
        ), _sliding_windows(data, self.window)
        state = np.zeros((3, len(lane_starts)), np.int64)
        state[1] = self._rows - 1
        for step in range(lane_sizes.max(initial=0) - 1, -1, -1):
            n_active = len(lane_sizes) - np.searchsorted(lane_sizes, step, "right")
            (row, position, length), cursor = (
                state[:, :n_active],
                lane_starts[:n_active] + step,
            )
            run = self._run_of(row)
            if len(mismatch := np.flatnonzero(self.symbols[run] != data[cursor])):
                self._jump(
                    mismatch,
                    data[cursor[mismatch]],
                    lookahead[cursor[mismatch] + 1],
                    run,
                    row,
                    position,
                    length,
                )
            row += self._step_left[run]
            position -= 1
            position[position < 0] += self._rows
            np.minimum(length + 1, self.window, out=length)
            if step < _WINDOWS_PER_LANE:
                lengths[cursor], positions[cursor] = length, position
        return lengths, positions

    def _run_of(self, row: np.ndarray) -> np.ndarray:
        byte_idx = row >> 3
        return (
            self._heads_before[byte_idx]
            + _BYTE_POPCOUNT[self._head_bits[byte_idx] & ((2 << (row & 7)) - 1)]
            - 1
        )

    def _jump(self, lanes, symbol, lookahead, run, row, position, length) -> None:
        """Move ``lanes`` to the nearest boundary of the previous or next run of their symbol, whichever matches longer.

        If a lane's symbol does not occur in the text, the lane keeps its row and its match length is reset.
        """
        next_idx = np.searchsorted(
            self._symbol_order, symbol * np.int64(self._rows) + row[lanes]
        )
        prev_length, length[lanes] = length[lanes], -1
        for offset, bounds, samples in (
            (-1, self._last, self._last_sample),
            (0, self._first, self._first_sample),
        ):
            target = self._by_symbol.take(next_idx + offset, mode="clip")
            lcp = self._common_prefix(samples[target], lookahead, prev_length)
            longer = (self.symbols[target] == symbol) & (lcp > length[lanes])
            moved, target = lanes[longer], target[longer]
            run[moved], row[moved], position[moved], length[moved] = (
                target,
                bounds[target],
                samples[target],
                lcp[longer],
            )

    def _common_prefix(
        self, position: np.ndarray, lookahead: np.ndarray, max_length: np.ndarray
    ) -> np.ndarray:
        is_mismatch = self._text[position] != lookahead
        is_mismatch[:, -1] = True
        return np.minimum(
            np.minimum(is_mismatch.argmax(axis=1), max_length),
            self._rows - 1 - position,
        )


def mark_repeats(shard: pa.Table, window: int) -> pa.Table:
    """Return ``row_key, start, end`` for spans of streamed passages that duplicate an earlier indexed passage."""
    indexed, streamed = _filter_matchable_passages(shard)
    text, offsets = flat_bytes(indexed["passage"].combine_chunks())
    doc_ids = np.repeat(indexed["doc_id"].to_numpy(), np.diff(offsets))
    doc_ids[expand_ranges(offsets[1:] - window + 1, offsets[1:])[1]] = _NO_OWNER
    index = RunIndex(text, doc_ids, window)

    schema = pa.schema(
        [shard.field("row_key"), ("start", pa.int64()), ("end", pa.int64())]
    )
    span_batches = []
    for batch in rebatch_by_bytes(streamed.to_batches(), _STREAMED_BYTES, "passage"):
        data, offsets = flat_bytes(batch["passage"])
        lengths, positions = index.matching_statistics(data, offsets)
        is_later_doc = np.repeat(
            batch["doc_id"].to_numpy(), np.diff(offsets)
        ) > index.earliest_owner(positions)
        start, stop = find_true_runs((lengths == window) & is_later_doc)
        passage_idx = np.searchsorted(offsets, start, "right") - 1
        shift = batch["start"].to_numpy()[passage_idx] - offsets[passage_idx]
        columns = [
            batch["row_key"].take(passage_idx),
            start + shift,
            stop + shift + window - 1,
        ]
        span_batches.append(pa.record_batch(columns, schema))
    return pa.Table.from_batches(span_batches, schema)


def _sliding_windows(data: np.ndarray, window: int) -> np.ndarray:
    """Return a view of the zero-padded window starting at each position, including ``len(data)``."""
    return sliding_window_view(np.append(data, np.zeros(window, np.uint8)), window)


def _filter_matchable_passages(shard: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the indexed passages with a later document on their route, and the streamed ones with an earlier one."""
    role = shard["role"].to_numpy()
    ids = shard["doc_id"].to_numpy()
    routes, route = np.unique(shard["route"].to_numpy(), return_inverse=True)
    min_id = np.full(len(routes), _NO_OWNER)
    max_id = np.full(len(routes), -_NO_OWNER - 1)
    np.minimum.at(min_id, route, ids)
    np.maximum.at(max_id, route, ids)
    indexed = (role & INDEXED > 0) & (ids < max_id[route])
    streamed = (role & STREAMED > 0) & (ids > min_id[route])
    return shard.filter(indexed), shard.filter(streamed)


def _build_suffix_array(
    text: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffix array (empty suffix first), its inverse, and a class ID shared by identical windows.

    Uses prefix doubling, re-sorting only the suffixes that are still tied. Each initial sort key holds
    seven bytes of the suffix, plus an eighth byte encoding how many of them lie inside the text.
    """
    n_rows, depth = len(text) + 1, 7
    keys = uint64_windows(text).byteswap() | np.uint64(0xFF)
    keys[-depth:] -= np.arange(1, depth + 1, dtype=np.uint64)[-n_rows:]
    suffix_array = np.empty(n_rows, np.int32)
    rank = np.empty(n_rows, np.int32)
    tied_suffixes = tied_rows = np.arange(n_rows)
    while True:
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys.take(order))
        tied_suffixes = tied_suffixes.take(order)
        group_rank = np.maximum.accumulate(tied_rows * is_run_start)
        suffix_array[tied_rows], rank[tied_suffixes] = tied_suffixes.astype(
            np.int32
        ), group_rank.astype(np.int32)
        if depth <= window:
            window_class = rank.copy()
        unresolved = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        if not len(unresolved):
            return suffix_array, rank, window_class
        tied_suffixes = tied_suffixes.take(unresolved)
        tied_rows = tied_rows.take(unresolved)
        step = min(depth, window - depth) if depth < window else depth
        keys = group_rank.take(unresolved) * n_rows + rank.take(tied_suffixes + step)
        depth = depth + step
