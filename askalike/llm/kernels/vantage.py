"""A vantage-point tree (Yianilos 1993) for batched nearest-neighbour search over one shard of vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from askalike.kernels.arrays import chunk_by_size, to_matrix
from askalike.llm.kernels.text import run_start_mask

_LEAF_ROWS = 128
_TRIAL_QUERIES = 64
# Floating-point tolerances for distances and inner products, both assuming vector norms of at most 1.
DISTANCE_TOLERANCE = 1e-6
_PRODUCT_TOLERANCE = 1e-12


class VantageNode(NamedTuple):
    """A vantage point, its near and far subtrees, and each subtree's range of distances from the point."""

    point: np.ndarray
    shells: tuple[tuple[float, float], tuple[float, float]]
    halves: tuple[VantageNode | np.ndarray, VantageNode | np.ndarray]


class VantagePointTree:
    """An index that reduces maximum inner product search to nearest-neighbour search on the unit sphere.

    Vectors are divided by the maximum norm and augmented with one coordinate that gives each unit length. Queries
    are normalised and augmented with a zero, so distance decreases as the inner product increases.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        norms = np.linalg.norm(vectors, axis=1)
        self.scale = norms.max()
        self._points = np.column_stack(
            [vectors / self.scale, np.sqrt(1 - (norms / self.scale) ** 2)]
        )
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> VantageNode | np.ndarray:
        """Build a subtree, splitting on the point farthest from the centroid for the widest spread of distances."""
        if len(rows) <= _LEAF_ROWS:
            return rows
        points = self._points[rows]
        vantage_point = points[np.argmin(points @ points.mean(axis=0))].copy()
        distances = chord_distance(points @ vantage_point)
        halves = np.array_split(np.argsort(distances, kind="stable"), 2)
        bounds = tuple((distances[half[0]], distances[half[-1]]) for half in halves)
        return VantageNode(
            vantage_point, bounds, tuple(self._grow(rows[half]) for half in halves)
        )


class TopKSearch:
    """The top-k ``rows`` of a tree and their ``scores`` for each query, padded with -1 and -inf respectively.

    A subtree is pruned if ``relax`` times its distance lower bound exceeds the current k-th best distance.
    ``compared`` counts the inner products computed after pruning.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relax: float,
    ):
        self._tree = tree
        self._ids = ids
        self._queries = queries
        self._relax = relax
        norms = np.linalg.norm(queries, axis=1)
        self._points = np.column_stack([queries / norms[:, None], np.zeros(len(ids))])
        self._scale = norms * tree.scale
        self._home = np.full(len(ids), -1)
        self.rows = np.full((len(ids), k), -1)
        self.scores = np.full((len(ids), k), -np.inf)
        self.compared = 0
        self._descend(tree.root, np.arange(len(ids)))
        self._sweep(tree.root, np.arange(len(ids)))

    def _descend(self, node: VantageNode | np.ndarray, active: np.ndarray) -> None:
        """Search the leaf that would contain each active query first, to tighten its pruning bound early."""
        if not isinstance(node, VantageNode):
            self._home[active] = node[0]
            self._compare(node, active)
        elif len(active):
            is_near = (
                chord_distance(self._points[active] @ node.point)
                <= (node.shells[0][1] + node.shells[1][0]) / 2
            )
            self._descend(node.halves[0], active[is_near])
            self._descend(node.halves[1], active[~is_near])

    def _sweep(self, node: VantageNode | np.ndarray, active: np.ndarray) -> None:
        if not isinstance(node, VantageNode):
            self._compare(node, active[self._home[active] != node[0]])
        elif len(active):
            distance = chord_distance(self._points[active] @ node.point)
            for (min_distance, max_distance), subtree in zip(node.shells, node.halves):
                lower_bound = (
                    np.maximum(min_distance - distance, distance - max_distance)
                    - DISTANCE_TOLERANCE
                )
                search_radius = chord_distance(
                    self.scores[active, -1] / self._scale[active]
                )
                self._sweep(subtree, active[self._relax * lower_bound <= search_radius])

    def _compare(self, leaf: np.ndarray, active: np.ndarray) -> None:
        """Select candidates by matrix product, then rescore them in a fixed summation order so equal vectors tie."""
        self.compared += len(leaf) * len(active)
        threshold = self.scores[active, -1] - _PRODUCT_TOLERANCE * self._scale[active]
        is_candidate = (
            self._queries[active] @ self._tree.vectors[leaf].T >= threshold[:, None]
        )
        query_idx, row_idx = np.nonzero(
            is_candidate & (self._ids[active, None] != self._tree.ids[leaf])
        )
        if not len(query_idx):
            return
        scores = np.zeros(len(query_idx))
        for query_coords, leaf_coords in zip(
            self._queries[active].T, self._tree.vectors[leaf].T
        ):
            scores += query_coords[query_idx] * leaf_coords[row_idx]
        updated = active[query_idx[run_start_mask(query_idx)]]
        k = self.rows.shape[1]
        query_keys = np.concatenate([np.repeat(updated, k), active[query_idx]])
        rows = np.append(self.rows[updated], leaf[row_idx])
        scores = np.append(self.scores[updated], scores)
        order = np.lexsort((rows, -scores, query_keys))
        top_k = order[
            np.searchsorted(query_keys[order], updated)[:, None] + np.arange(k)
        ]
        self.rows[updated], self.scores[updated] = rows[top_k], scores[top_k]


def search_shards(
    batches: Iterable[pa.RecordBatch],
    k: int,
    relax: float,
    min_recall: float,
    values_per_search: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's top-k ``query_id, vec_id, score`` per query. Input must be sorted by ``shard, asks``."""
    for (_, is_query), runs in groupby(_split_shard_runs(batches), itemgetter(0)):
        slices = map(itemgetter(1), runs)
        if not is_query:
            tree = VantagePointTree(
                *ids_and_vectors(pa.concat_batches(list(slices)).sort_by("vec_id"))
            )
            factor = None
            continue
        for chunk in chunk_by_size(
            slices, len, max(_TRIAL_QUERIES, values_per_search // tree.vectors.shape[1])
        ):
            ids, queries = ids_and_vectors(pa.concat_batches(chunk))
            sample = ids[:_TRIAL_QUERIES], queries[:_TRIAL_QUERIES]
            factor = factor or _calibrate_relaxation(
                tree, *sample, k, relax, min_recall
            )
            result = TopKSearch(tree, ids, queries, k, factor)
            query_idx, rank = np.nonzero(result.rows >= 0)
            neighbour_ids = tree.ids[result.rows[query_idx, rank]]
            scores = result.scores[query_idx, rank]
            yield pa.record_batch(
                {"query_id": ids[query_idx], "vec_id": neighbour_ids, "score": scores}
            )


def ids_and_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and vector matrix of a non-empty batch. All rows must have the same ``width``."""
    return batch["vec_id"].to_numpy(), to_matrix(
        batch["vector"], batch["width"][0].as_py()
    )


def _calibrate_relaxation(
    tree: VantagePointTree,
    ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    relax: float,
    min_recall: float,
) -> float:
    """Lower ``relax`` towards 1 until the queries reach ``min_recall`` against a brute-force search."""
    products = np.where(ids[:, None] == tree.ids, -np.inf, queries @ tree.vectors.T)
    top_k = np.sort(products, axis=1)[:, -k:]
    threshold = top_k[:, :1] - _PRODUCT_TOLERANCE * tree.scale * np.linalg.norm(
        queries, axis=1, keepdims=True
    )
    while relax > 1:
        if (
            TopKSearch(tree, ids, queries, k, relax).scores > threshold
        ).sum() >= min_recall * np.isfinite(top_k).sum():
            return relax
        relax /= 1.5
    return 1.0


def _split_shard_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        shard = batch["shard"].to_numpy()
        is_query = batch["asks"].to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(shard, is_query)), len(batch)]
        ):
            yield (shard[start], is_query[start]), batch[start:stop]


def chord_distance(cosine: np.ndarray) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between two points on the unit sphere."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))
