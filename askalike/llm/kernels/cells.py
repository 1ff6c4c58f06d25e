"""Coarse partitioning for nearest-neighbour search: assign vectors to cells and select the cells each query probes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askalike.llm.kernels.text import slices_by_weight
from askalike.llm.kernels.vantage import (
    DISTANCE_TOLERANCE,
    chord_distance,
    ids_and_vectors,
)

_KMEANS_ITERATIONS = 5
_VALUES_PER_CHUNK = 1 << 21


class CellIndex(NamedTuple):
    """Sampled vectors of the same dimension, the cell centroids (``centres``), and each sampled vector's cell."""

    ids: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, sample: pa.RecordBatch, num_cells: int) -> CellIndex:
        """Build an index from a sample using k-means with farthest-point initialization."""
        ids, vectors = ids_and_vectors(sample)
        sq_norms = (vectors**2).sum(axis=1)
        seed_idx = [0]
        min_sq_distances = np.inf
        for _ in range(num_cells - 1):
            min_sq_distances = np.minimum(
                min_sq_distances,
                sq_norms
                - 2 * (vectors @ vectors[seed_idx[-1]])
                + sq_norms[seed_idx[-1]],
            )
            seed_idx.append(min_sq_distances.argmax())
        centroids = vectors[seed_idx]
        for _ in range(_KMEANS_ITERATIONS):
            cell_ids = _nearest_centroids(vectors, centroids)
            centroids = np.array(
                [
                    vectors[cell_ids == cell_id].mean(axis=0)
                    for cell_id in np.unique(cell_ids)
                ]
            )
        return cls(ids, vectors, centroids, _nearest_centroids(vectors, centroids))

    def visits(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        radii: np.ndarray,
        k: int,
        relaxation: float,
    ) -> np.ndarray:
        """Return a query-by-cell mask of the cells to probe.

        A cell is probed if it may contain a vector ``relaxation`` times closer than the k-th nearest sampled vector.
        Distances are measured on the sphere, as in the vantage-point trees. The relaxation is capped so that it never
        prunes one of those k sampled neighbours, which adapts it to data where it would hurt recall.
        """
        if len(self.ids) <= k:
            return np.ones((len(query_ids), len(radii)), bool)
        scale = (np.linalg.norm(self.centres, axis=1) + radii).max()
        directions = queries / (scale * np.linalg.norm(queries, axis=1, keepdims=True))
        lower_bounds = chord_distance(directions @ self.centres.T + radii / scale)
        dot_products = np.where(
            query_ids[:, None] == self.ids, -np.inf, directions @ self.vectors.T
        )
        top_k_idx = np.argpartition(dot_products, -k, axis=1)[:, -k:]
        kth_distance = chord_distance(
            np.take_along_axis(dot_products, top_k_idx, axis=1).min(axis=1)
        )
        min_search_radius = np.take_along_axis(
            lower_bounds, self.cells[top_k_idx], axis=1
        ).max(axis=1)
        return (
            lower_bounds
            <= np.maximum(kth_distance / relaxation, min_search_radius)[:, None]
            + DISTANCE_TOLERANCE
        )


def split_by(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(value, rows)`` for each distinct value of ``column`` in each batch."""
    for batch in batches:
        for value in batch[column].unique():
            yield value.as_py(), batch.filter(pc.equal(batch[column], value))


def assign_cells(
    batches: Iterable[pa.RecordBatch], centroids_by_dim: Mapping[int, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Add each vector's ``cell`` and its distance to the centroid as ``radius``.

    Vectors whose dimension was not sampled share a single cell for that dimension.
    """
    for dim, rows in split_by(batches, "width"):
        centroids = centroids_by_dim.get(dim, np.zeros((1, dim)))
        vectors = ids_and_vectors(rows)[1]
        cell_ids = _nearest_centroids(vectors, centroids)
        radii = np.linalg.norm(vectors - centroids[cell_ids], axis=1)
        yield rows.append_column("cell", pa.array(cell_ids, pa.int32())).append_column(
            "radius", pa.array(radii)
        )


def route_queries(
    batches: Iterable[pa.RecordBatch],
    indexes_by_dim: Mapping[int, tuple],
    cells: pa.Table,
    k: int,
    relaxation: float,
) -> Iterator[pa.RecordBatch]:
    """Replicate each query for every ``cell`` it probes, adding that cell's number of ``shards`` from ``cells``."""
    for dim, rows in split_by(batches, "width"):
        dim_cells = cells.filter(pc.equal(cells["width"], dim))
        cell_ids = dim_cells["cell"].to_numpy()
        shard_counts = dim_cells["shards"].to_numpy()
        cell_index = CellIndex(*indexes_by_dim[dim]) if dim in indexes_by_dim else None
        values_per_query = dim * len(dim_cells) + (
            len(cell_index.ids) if cell_index else 1
        )
        for chunk in slices_by_weight(
            np.full(len(rows), values_per_query), _VALUES_PER_CHUNK
        ):
            queries = rows[chunk]
            probe_mask = np.ones((len(queries), len(dim_cells)), bool)
            if cell_index:
                radii = np.bincount(
                    cell_ids, dim_cells["radius"].to_numpy(), len(cell_index.centres)
                )
                probe_mask = cell_index.visits(
                    *ids_and_vectors(queries), radii, k, relaxation
                )[:, cell_ids]
            query_pos, cell_pos = np.nonzero(probe_mask)
            routed_queries = queries.take(query_pos).append_column(
                "cell", pa.array(cell_ids[cell_pos])
            )
            yield routed_queries.append_column(
                "shards", pa.array(shard_counts[cell_pos])
            )


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = slices_by_weight(np.full(len(vectors), len(centroids)), _VALUES_PER_CHUNK)
    return np.concatenate(
        [
            (vectors[chunk] @ centroids.T - half_sq_norms).argmax(axis=1)
            for chunk in chunks
        ]
    )
