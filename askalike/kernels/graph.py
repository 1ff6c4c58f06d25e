"""Connected components and shortest paths over a bounded set of edges."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from math import inf
from random import Random

import numpy as np
import pyarrow as pa

from askalike.kernels.arrays import chunk_by_size

EDGES_PER_CHUNK = 2_000_000


def local_leaders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges ``a, b``, yield every ``node`` with the ``leader`` of its local connected component.

    The leader is the node with the lowest priority value (``lot_a``, ``lot_b``), which is returned as ``lot``.
    """
    for edges in map(
        pa.Table.from_batches, chunk_by_size(batches, len, EDGES_PER_CHUNK)
    ):
        nodes = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        priorities = np.concatenate(
            [edges["lot_a"].to_numpy(), edges["lot_b"].to_numpy()]
        )
        priorities, first_idx, inverse_idx = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        labels = _min_component_labels(*np.split(inverse_idx, 2), len(priorities))
        yield pa.record_batch(
            [nodes[first_idx], nodes[first_idx][labels], priorities[labels]],
            ["node", "leader", "lot"],
        )


def shortest_chains(edges: pa.Table, ends: pa.Table) -> pa.Table:
    """Return the shortest path length of each pair as ``a, b, hops``, with null ``hops`` if there is no path.

    ``edges`` has columns ``u, v, hops``. ``ends`` lists each side's start nodes as ``a, b, from_a, node, depth``.
    Consecutive pairs with the same source nodes and depths reuse the forward search.
    """
    adjacency = defaultdict(dict)
    start_nodes = defaultdict(lambda: ([], []))
    for u, v, hops in zip(*(edges[name].to_pylist() for name in ("u", "v", "hops"))):
        adjacency[u][v] = adjacency[v][u] = hops
    for a, b, from_a, node, depth in zip(
        *(ends[name].to_pylist() for name in ("a", "b", "from_a", "node", "depth"))
    ):
        start_nodes[a, b][not from_a].append((node, depth))
    contracted = _contract_nodes(adjacency)
    rows = []
    cached_sources = None
    forward = None
    for (a, b), (sources, targets) in sorted(start_nodes.items()):
        if sorted(sources) != cached_sources:
            cached_sources = sorted(sources)
            forward = _DijkstraSearch(adjacency, contracted, sources)
        rows.append(
            {
                "a": a,
                "b": b,
                "hops": _bidirectional_search(
                    forward, _DijkstraSearch(adjacency, contracted, targets)
                ),
            }
        )
    return pa.Table.from_pylist(
        rows, pa.schema([("a", pa.int64()), ("b", pa.int64()), ("hops", pa.int32())])
    )


def _contract_nodes(adjacency: dict[int, dict[int, int]]) -> set[int]:
    """Contract nodes of degree at most two in place and return them. They keep only their outgoing edges.

    Random ordering leaves each node of a path with only logarithmically many contracted ancestors.
    """
    contracted, pending = set(), sorted(adjacency)
    while pending:
        if len(pending) > 8:
            Random(0).shuffle(pending)
        candidates, pending = pending, []
        for node in (
            node
            for node in candidates
            if len(adjacency[node]) <= 2 and node not in contracted
        ):
            contracted.add(node)
            for neighbour in adjacency[node]:
                del adjacency[neighbour][node]
                pending.append(neighbour)
            if len(adjacency[node]) == 2:
                u, v = adjacency[node]
                adjacency[u][v] = adjacency[v][u] = min(
                    sum(adjacency[node].values()), adjacency[u].get(v, inf)
                )
    return contracted


class _DijkstraSearch:
    """Incremental Dijkstra search. Reachable contracted nodes are expanded first, during initialization."""

    def __init__(
        self,
        adjacency: dict[int, dict[int, int]],
        contracted: set[int],
        start: list[tuple[int, int]],
    ):
        self._arcs = adjacency
        self._contracted = contracted
        self._queue = []
        self.depths = {}
        self._offer(start, 0)
        while self._queue and not self._queue[0][0]:
            self.step()

    def horizon(self) -> float:
        return self._queue[0][1] if self._queue else inf

    def next_cost(self) -> int:
        return len(self._arcs[self._queue[0][2]])

    def step(self) -> list[int]:
        """Relax the edges of the nearest queued node and return the nodes whose depth decreased."""
        _, depth, node = heappop(self._queue)
        return (
            self._offer(self._arcs[node].items(), depth)
            if depth == self.depths[node]
            else []
        )

    def _offer(self, out_edges: Iterable[tuple[int, int]], depth: int) -> list[int]:
        updates = {
            node: depth + hops
            for node, hops in out_edges
            if depth + hops < self.depths.get(node, inf)
        }
        self.depths.update(updates)
        for node, new_depth in updates.items():
            heappush(self._queue, (node not in self._contracted, new_depth, node))
        return list(updates)


def _bidirectional_search(
    forward: _DijkstraSearch, backward: _DijkstraSearch
) -> int | None:
    """Return the shortest path length, or ``None`` if there is no path.

    Each step advances the search with the lower total cost, so the two meet at a high-degree node without expanding it.
    """
    costs, shortest, updated = {forward: 0, backward: 0}, inf, backward.depths
    while True:
        shortest = min(
            [
                shortest,
                *(
                    forward.depths.get(node, inf) + backward.depths.get(node, inf)
                    for node in updated
                ),
            ]
        )
        if forward.horizon() + backward.horizon() + 1 >= shortest:
            return shortest if shortest < inf else None
        next_search = min(costs, key=lambda search: costs[search] + search.next_cost())
        costs[next_search] += next_search.next_cost()
        updated = next_search.step()


def _min_component_labels(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    labels = np.arange(n_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
        is_unmerged = labels[a] != labels[b]
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
    return labels
