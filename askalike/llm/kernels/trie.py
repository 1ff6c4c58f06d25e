"""Build trie nodes from one sorted shard of paths, keeping only the current branch and its children in memory.

A path is a sequence of steps, each the digest of one turn. In sorted order, the paths under a node are contiguous.
A node that spans two shards therefore contains the splitter between them, and so belongs to the *splitter trie*.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby
from math import inf
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa

from askalike.kernels.arrays import chunk_by_size

STEP_BYTES = 16
# ``below`` is null, or the child, leaf and saved-token counts that deeper levels add to a path's last node.
PATH_FIELDS = ("path", "conv_id", "sizes", "first_depth", "below")
SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NUMERIC_COLUMNS = (
    "joint",
    "parent_joint",
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_chars",
    *SUM_COLUMNS,
)

_VALUES_PER_BATCH = 20_000


class SplitterTrie(NamedTuple):
    """The trie of splitter (shard boundary) paths. Each node has a ``joint`` ID, starting from 0 at the root.

    To avoid double counting, once-per-node values are added only by the node's owner: the last shard with its paths.
    """

    children: dict[tuple[int, bytes], int]
    owners: list[int]

    @classmethod
    def of(cls, paths: list[bytes]) -> SplitterTrie:
        """Build the trie from sorted paths, each of which starts a shard. Shard 0 precedes them all."""
        children, owners = {}, {0: len(paths)}
        for shard, path in enumerate(paths, 1):
            node_id = 0
            for step in _split_path(path):
                node_id = children.setdefault((node_id, step), len(children) + 1)
                owners[node_id] = shard
        return cls(children, list(owners.values()))


@dataclass(slots=True)
class _Node:
    """A node, or one shard's part of a splitter node. Buffers finished children until its min ``conv_id`` is known."""

    step: bytes
    joint: int | None
    parent_joint: int | None
    depth: int
    n_chars: int
    conv_id: float = inf
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    waiting: list[_Node] = field(default_factory=list)


def shard_nodes(
    batches: Iterable[pa.RecordBatch], splitters: SplitterTrie
) -> Iterator[pa.RecordBatch]:
    """Yield ``NUMERIC_COLUMNS`` and ``ends`` per node from rows of ``shard, *PATH_FIELDS``, sorted in that order."""
    shards = groupby(_rows(batches), itemgetter(0))
    nodes = (
        node for shard, rows in shards for node in _walk_trie(rows, shard, splitters)
    )
    for chunk in chunk_by_size(
        nodes, lambda node: 1 + len(node.ends), _VALUES_PER_BATCH
    ):
        columns = {
            name: pa.array([getattr(node, name) for node in chunk], pa.int64())
            for name in NUMERIC_COLUMNS
        }
        yield pa.record_batch(
            {
                **columns,
                "ends": pa.array([node.ends for node in chunk], pa.list_(pa.int64())),
            }
        )


def digest_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash sorted ``conv_id, depth, ids`` runs into one ``ends_sha256`` per node, streaming one run at a time."""

    def compute_digest(runs: Iterable[tuple]) -> str:
        hasher = sha256()
        for i, (*_, ids) in enumerate(runs):
            hasher.update(b"," * bool(i) + ids.encode())
        return hasher.hexdigest()

    digests = (
        (*node_key, compute_digest(runs))
        for node_key, runs in groupby(_rows(batches), itemgetter(0, 1))
    )
    for chunk in chunk_by_size(digests, len, _VALUES_PER_BATCH):
        yield pa.record_batch(
            list(zip(*chunk)), names=["conv_id", "depth", "ends_sha256"]
        )


def _walk_trie(
    rows: Iterable[tuple], shard: int, splitters: SplitterTrie
) -> Iterator[_Node]:
    stack = [_Node(b"", 0, None, 0, 0)]

    def pop_node() -> Iterator[_Node]:
        node = stack.pop()
        # Longer paths sort last, so a splitter node with no children in its last shard has none in any shard.
        is_owner = node.joint is None or splitters.owners[node.joint] == shard
        node.n_leaves += is_owner and node.n_convs == len(node.ends)
        node.saved_tokens += (node.n_convs - is_owner) * node.n_chars
        while node.waiting:
            node.waiting[-1].parent_conv_id = node.conv_id
            yield node.waiting.pop()
        if stack:
            parent = stack[-1]
            parent.conv_id = min(parent.conv_id, node.conv_id)
            parent.n_convs += node.n_convs
            parent.n_children += is_owner
            parent.n_leaves += node.n_leaves
            parent.saved_tokens += node.saved_tokens
        if stack and node.parent_joint is None:
            stack[-1].waiting.append(node)
        else:
            yield node

    for _, path, conv_id, sizes, first_depth, subtree_counts in rows:
        steps, prefix_len = _split_path(path), 0
        while (
            prefix_len < min(len(steps), len(stack) - 1)
            and stack[prefix_len + 1].step == steps[prefix_len]
        ):
            prefix_len += 1
        while len(stack) > prefix_len + 1:
            yield from pop_node()
        for step, size in zip(steps[prefix_len:], sizes[prefix_len:]):
            parent_id = stack[-1].joint
            stack.append(
                _Node(
                    step,
                    splitters.children.get((parent_id, step)),
                    parent_id,
                    first_depth + len(stack) - 1,
                    size,
                )
            )
        last_node = stack[-1]
        last_node.ends.append(conv_id)
        last_node.conv_id, last_node.n_convs = last_node.ends[0], last_node.n_convs + 1
        if subtree_counts:
            last_node.n_children += subtree_counts[0]
            last_node.n_leaves += subtree_counts[1]
            last_node.saved_tokens += subtree_counts[2]
    while stack:
        yield from pop_node()


def _split_path(path: bytes) -> list[bytes]:
    return [
        path[offset : offset + STEP_BYTES] for offset in range(0, len(path), STEP_BYTES)
    ]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
