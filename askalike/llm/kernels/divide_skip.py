"""T-occurrence search with DivideSkip (Li, Lu and Lu 2008), used to link similar sets within a tile."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import accumulate
from math import inf, log2

import numpy as np
import pyarrow as pa

from askalike.kernels.arrays import list_lengths, owners
from askalike.llm.kernels.text import mix64

# Cost of a binary search probe relative to merging, as estimated in the paper.
_PROBE_COST = 0.0085
_MIN_TILE_SIZE_TO_FILTER = 16

InvertedList = tuple[list[int], int]


def divide_skip(
    lists: Sequence[InvertedList],
    min_overlap: int,
    required_overlap: Callable[[int], float],
    start: int,
) -> Iterator[int]:
    """Yield, in order, the records from ``start`` whose total list weight is at least ``required_overlap(record)``.

    ``min_overlap`` is a lower bound on that threshold. ``lists`` holds (sorted postings, weight) pairs, longest first.
    The long lists alone cannot reach it, so only the short ones are merged and the long ones are probed per candidate.
    """
    if not lists:
        return
    cum_weights = [0, *accumulate(weight for _, weight in lists)]
    num_long = (
        bisect_right(
            cum_weights,
            min(
                min_overlap - 1,
                min_overlap / (_PROBE_COST * log2(len(lists[0][0])) + 1),
            ),
        )
        - 1
    )
    for record, overlap in merge_skip(
        lists[num_long:], min_overlap - cum_weights[num_long], start
    ):
        slack = overlap + cum_weights[num_long] - required_overlap(record)
        for i in range(num_long - 1, -1, -1):
            if slack < 0:
                break
            postings, weight = lists[i]
            if postings[bisect_right(postings, record) - 1] != record:
                slack -= weight
        if slack >= 0:
            yield record


def merge_skip(
    lists: Sequence[InvertedList], min_overlap: int, start: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(record, weight)`` for each record from ``start`` whose total list weight is at least ``min_overlap``.

    If the combined weight of the lists at the top of the heap is below the threshold, none of them can contain a
    match before the next record in the heap, so they all skip ahead to it.
    """
    heap = [
        (postings[bisect_left(postings, start)], i)
        for i, (postings, _) in enumerate(lists)
        if postings[-1] >= start
    ]
    heapify(heap)
    while heap:
        record, popped, weight = heap[0][0], [], 0
        while heap and (
            heap[0][0] == record or weight + lists[heap[0][1]][1] < min_overlap
        ):
            popped.append(heappop(heap)[1])
            weight += lists[popped[-1]][1]
        if weight >= min_overlap:
            yield record, weight
        elif not heap:
            return
        target = record + 1 if weight >= min_overlap else heap[0][0]
        for i in popped:
            if (postings := lists[i][0])[-1] >= target:
                heappush(heap, (postings[bisect_left(postings, target)], i))


def link_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Link the similar sets in a tile and return ``pivot, node, label``, where connected sets share a label.

    Input rows are ``pivot, node, size, shared`` plus the current ``label``. Query sets (``asks``) are matched against
    the ``indexed`` sets. Only connectivity matters, so pairs already in the same component are skipped. Sets in the
    pivot's component are searched last, since one match among them makes the rest redundant.
    """
    pivot = tile["pivot"][0].as_py()
    components = _UnionFind(tile["pivot"][0].as_py())
    nodes = tile["node"].to_numpy()
    is_query = tile["asks"].to_numpy()
    for node, label in zip(nodes.tolist(), tile["label"].to_pylist()):
        components.join(node, label)
    if (is_query & (nodes == pivot)).any():
        _search_links(
            tile.take(np.argsort(nodes != pivot, kind="stable")),
            1,
            inf,
            components,
            threshold_pct,
        )
    linked_to_pivot = np.array(
        [components.find(node) == pivot for node in nodes.tolist()]
    )
    if len(tile) >= _MIN_TILE_SIZE_TO_FILTER and not linked_to_pivot.all():
        is_candidate = _candidate_mask(
            tile,
            is_query & ~linked_to_pivot,
            np.array(list(map(components.find, nodes.tolist()))),
            threshold_pct,
        )
        tile = tile.filter(is_candidate)
        linked_to_pivot = linked_to_pivot[is_candidate]
    if num_unlinked := int((~linked_to_pivot).sum()):
        _search_links(
            tile.take(np.lexsort((tile["indexed"].to_numpy(), linked_to_pivot))),
            num_unlinked,
            num_unlinked,
            components,
            threshold_pct,
        )
    return pa.table(
        {
            "pivot": [pivot] * len(nodes),
            "node": nodes,
            "label": list(map(components.find, nodes.tolist())),
        }
    )


class _UnionFind:
    """A union-find structure in which the pivot is always the root of its component."""

    def __init__(self, pivot: int):
        self.pivot, self._parent = pivot, {}

    def find(self, node: int) -> int:
        while (parent := self._parent.get(node, node)) != node:
            self._parent[node] = node = self._parent.get(parent, parent)
        return node

    def join(self, left: int, right: int) -> None:
        parent, child = sorted(
            (self.find(left), self.find(right)),
            key=lambda root: (root != self.pivot, root),
        )
        self._parent[child] = parent


def _candidate_mask(
    tile: pa.Table, is_query: np.ndarray, labels: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Apply size and bitmap filters (Sandes et al. 2017) to find the sets that may still link and need searching.

    Each shingle flips one bit, so the Hamming distance of two bitmaps is a lower bound on their sets' symmetric
    difference. This prunes nearly all pages that share a template, whose inverted lists are too similar to skip.
    """
    sets = tile["shared"].combine_chunks()
    sizes = tile["size"].to_numpy()
    is_indexed = tile["indexed"].to_numpy()
    num_shared = list_lengths(sets)
    width = 64 + 2 * int(num_shared.mean())
    bitmaps = np.ones(len(sets) * width, np.float32)
    np.multiply.at(
        bitmaps,
        owners(sets) * width + sets.flatten().to_numpy() % width,
        np.float32(-1),
    )
    bitmaps = bitmaps.reshape(len(sets), width)
    min_distance = np.maximum(
        (width - bitmaps[is_query] @ bitmaps[is_indexed].T) / 2,
        abs(num_shared[is_query, None] - num_shared[is_indexed]),
    )
    # Each set's contribution to the maximum symmetric difference of a match, minus the shingles unique to that set.
    budget = (
        sizes * (100 - threshold_pct) / (100 + threshold_pct)
        - (sizes - num_shared)
        + 0.25
    )
    candidate_pairs = (min_distance <= budget[is_query, None] + budget[is_indexed]) & (
        labels[is_query, None] != labels[is_indexed]
    )
    is_candidate = np.zeros(len(sets), bool)
    is_candidate[is_query] = candidate_pairs.any(axis=1)
    is_candidate[is_indexed] |= candidate_pairs.any(axis=0)
    return is_candidate


def _search_links(
    tile: pa.Table,
    query_end: int,
    linked_start: float,
    components: _UnionFind,
    threshold_pct: int,
) -> None:
    """Match each query row before ``query_end`` against the indexed rows after it, merging components on a match."""
    nodes = tile["node"].to_pylist()
    sizes = tile["size"].to_pylist()
    lists_by_set = _inverted_lists(
        tile["shared"].combine_chunks(), tile["indexed"].to_numpy()
    )
    for query in np.flatnonzero(tile["asks"].to_numpy()[:query_end]).tolist():

        def required_overlap(candidate: int, query: int = query) -> float:
            if components.find(nodes[query]) == components.find(nodes[candidate]):
                return inf
            return -(
                -threshold_pct
                * (sizes[query] + sizes[candidate])
                // (100 + threshold_pct)
            )

        for match in divide_skip(
            lists_by_set[query],
            -(-threshold_pct * sizes[query] // 100),
            required_overlap,
            query + 1,
        ):
            components.join(nodes[query], nodes[match])
            if match >= linked_start:
                break


def _inverted_lists(
    sets: pa.ListArray, is_indexed: np.ndarray
) -> list[list[InvertedList]]:
    """For each set, return the inverted lists of the indexed sets that contain its shingles, longest first.

    Shingles that occur in exactly the same sets, such as those of one passage, share a list weighted by their count.
    """
    set_ids = owners(sets)
    shingles, shingle_ids = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    signatures = np.zeros(len(shingles), np.uint64)
    np.add.at(
        signatures,
        shingle_ids,
        mix64(np.arange(1, len(sets) + 1, dtype=np.uint64))[set_ids],
    )
    _, representatives, weights = np.unique(
        signatures, return_index=True, return_counts=True
    )
    inverted_index = {
        shingle: ([], weight)
        for shingle, weight in zip(representatives.tolist(), weights.tolist())
    }
    is_representative = np.isin(shingle_ids, representatives, kind="table")
    lists_by_set = [[] for _ in range(len(sets))]
    indexed_flags = is_indexed.tolist()
    for shingle, record in zip(
        shingle_ids[is_representative].tolist(), set_ids[is_representative].tolist()
    ):
        lists_by_set[record].append(inverted_index[shingle])
        if indexed_flags[record]:
            inverted_index[shingle][0].append(record)
    return [
        sorted((entry for entry in lists if entry[0]), key=lambda entry: -len(entry[0]))
        for lists in lists_by_set
    ]
