"""Banded edit distance for long texts, doubling the band around the diagonal until it is wide enough.

A path of at most d edits stays within d cells of the diagonal (Ukkonen 1985). Each column of the band is stored as
two bit vectors, ``vp`` and ``vn``, marking positive and negative vertical deltas (Myers 1999; Hyyrö 2003).
Likewise, ``hp`` and ``hn`` mark horizontal deltas, and ``d0`` marks zero diagonal deltas.

Short texts need no band. They are vectorized across the batch, column by column, with 64 rows per machine word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askalike.kernels.arrays import starts

_INITIAL_BOUND = 64
_WORD_ROWS = 64


def edit_distances(
    left: pa.Array, right: pa.Array, max_full_table_cells: int
) -> pa.Array:
    """Return the edit distance of each pair, or null if either text is null.

    A pair uses the banded algorithm if the square of its longer length exceeds ``max_full_table_cells``.
    """
    max_len = pc.max_element_wise(
        pc.utf8_length(left), pc.utf8_length(right), skip_nulls=False
    )
    max_len = max_len.fill_null(-1).to_numpy().astype(np.int64)
    differs = pc.not_equal(left, right).fill_null(False)
    unequal_idx = pc.indices_nonzero(differs).to_numpy()
    distances = np.zeros(len(left), np.int32)
    is_short = max_len[unequal_idx] ** 2 <= max_full_table_cells
    short_idx = unequal_idx[is_short]
    long_idx = unequal_idx[~is_short]
    distances[short_idx] = _full_table_distances(
        left.take(short_idx).to_pylist(), right.take(short_idx).to_pylist()
    )
    distances[long_idx] = list(
        map(
            banded_distance,
            left.take(long_idx).to_pylist(),
            right.take(long_idx).to_pylist(),
        )
    )
    return pa.array(distances, mask=max_len < 0)


def banded_distance(a: str, b: str, bound: int = _INITIAL_BOUND) -> int:
    """Return the minimum number of character insertions, deletions and substitutions to turn ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    bound = max(bound, len(b) - len(a))
    while (distance := _distance_within(a, b, bound)) is None:
        bound *= 2
    return distance


def _distance_within(a: str, b: str, bound: int) -> int | None:
    """Return the edit distance, or ``None`` as soon as it is known to exceed ``bound``.

    Rows correspond to ``a``, the shorter text. The band shifts down once every ``bound`` columns.
    ``top_distance`` is the distance in the row above the band.
    """
    band_start = band_end = top_distance = vp = vn = distance = 0
    match_masks: dict[str, int] = {}

    def distance_at(row: int) -> int:
        prefix_mask = (1 << row - band_start) - 1
        return (
            top_distance
            + (vp & prefix_mask).bit_count()
            - (vn & prefix_mask).bit_count()
        )

    for col_start in range(0, len(b), bound):
        shift, new_chars = (
            max(0, col_start - bound) - band_start,
            a[band_end : col_start + 2 * bound],
        )
        top_distance, band_start = distance_at(band_start + shift), band_start + shift
        overlap = band_end - band_start
        band_end = band_end + len(new_chars)
        band_mask = (1 << band_end - band_start) - 1
        vp, vn = vp >> shift | band_mask >> overlap << overlap, vn >> shift
        match_masks = {
            char: mask >> shift for char, mask in match_masks.items() if mask >> shift
        }
        for row, char in enumerate(new_chars, overlap):
            match_masks[char] = match_masks.get(char, 0) | 1 << row

        columns = b[col_start : col_start + bound]
        for char in columns:
            matches = match_masks.get(char, 0)
            d0 = (matches & vp) + vp ^ vp | matches | vn
            hp = (vn | (d0 | vp) ^ band_mask) << 1 | 1
            vp, vn = (
                (d0 & vp) << 1 | (d0 | hp) ^ band_mask
            ) & band_mask, d0 & hp & band_mask
        top_distance += len(columns)

        # Distances never decrease along a diagonal, so checking the final cell's diagonal allows an early exit.
        if (
            distance := distance_at(max(0, col_start + len(columns) - len(b) + len(a)))
        ) > bound:
            return None
    return distance


def _full_table_distances(left: list[str], right: list[str]) -> np.ndarray:
    """Compute edit distances over full matrices, with one row per character of the left text.

    Rows are processed in blocks, each carrying the horizontal deltas of its last row into the next.
    """
    (a, a_offsets), (b, b_offsets) = _letters(left), _letters(right)
    heights = np.diff(a_offsets)
    widths = np.diff(b_offsets)
    one = np.uint64(1)
    distances = widths.copy()
    widest_first = np.argsort(-widths)
    hp_carry = np.ones(len(b), np.uint64)
    hn_carry = np.zeros(len(b), np.uint64)
    for block_start in range(0, heights.max(initial=0), _WORD_ROWS):
        pairs = widest_first[heights[widest_first] > block_start]
        rows = block_start + np.arange(_WORD_ROWS)
        block = a.take(a_offsets[pairs, None] + rows, mode="clip")
        col_offsets = b_offsets[pairs]
        all_vp = ~np.zeros(len(pairs), np.uint64)
        all_vn = np.zeros(len(pairs), np.uint64)
        for column, n_active in enumerate(
            np.searchsorted(-widths[pairs], -np.arange(widths[pairs[0]]))
        ):
            idx = col_offsets[:n_active] + column
            vp = all_vp[:n_active]
            vn = all_vn[:n_active]
            matches = (
                np.packbits(block[:n_active] == b[idx, None], bitorder="little").view(
                    "<u8"
                )
                | hn_carry[idx]
            )
            d0 = (matches & vp) + vp ^ vp | matches | vn
            hp, hn = vn | ~(d0 | vp), d0 & vp
            hp_shifted = hp << one | hp_carry[idx]
            hn_shifted = hn << one | hn_carry[idx]
            hp_carry[idx], hn_carry[idx] = hp >> np.uint64(
                _WORD_ROWS - 1
            ), hn >> np.uint64(_WORD_ROWS - 1)
            vp[:], vn[:] = hn_shifted | ~(d0 | hp_shifted), d0 & hp_shifted
        for sign, deltas in (1, all_vp), (-1, all_vn):
            bits = np.unpackbits(
                deltas.astype("<u8").view(np.uint8), bitorder="little"
            ).reshape(len(pairs), -1)
            distances[pairs] += sign * np.count_nonzero(
                bits & (rows < heights[pairs, None]), axis=1
            )
    return distances


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points in the smallest dtype that fits, and the offset of each text."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return codes.astype(np.min_scalar_type(codes.max(initial=0))), starts(
        np.fromiter(map(len, texts), int)
    )
