"""Train the duplicate classifier with gradient boosting that resumes from a stored margin per pair.

Pairs are binned once and stored in blocks along with their margins (the sum of their leaf values so far). For each tree
level, every task builds gradient and Hessian histograms over its blocks, and Spark aggregates these small histograms.
Passes never shuffle pairs, no tree is grown twice, and a lost executor costs one pass over its blocks.

When scheduling overhead dominates, a pass also speculatively builds histograms for the top levels of the next trees,
using margins that are stale by a tree or two. These only predict which nodes a tree will need, so that one exact pass
can serve all its levels. A misprediction costs an extra pass and never changes a tree.

Multiple fits on the same pairs share passes instead: each block keeps a margin per fit, and a pass serves the current
level of every fit.

MLlib's boosting is unsuitable: it has no L1 penalty, weights child nodes by row count and cannot warm-start.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Generator, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from askalike.functions.numbers import log_cell
from askalike.kernels.trees import (
    BINS,
    BLOCK_SCHEMA,
    LEAF,
    NODE,
    Request,
    Route,
    Rules,
    advance_block,
    block_histograms,
    grow_tree,
    grow_trees,
    growing,
    likely_routes,
    pack_blocks,
    read_blocks,
)
from askalike.operators.array_sums import sum_arrays
from askalike.operators.classifier import INPUTS, Classifier, empty_trees
from askalike.operators.features import FEATURES
from askalike.runtime.parallel import concurrently
from askalike.runtime.scratch import materialize, release

# Up to this many pairs, scheduling overhead dominates a pass, so a single task grows the same trees sequentially.
TASK_PAIRS_SETTING = "spark.askalike.localTrainingRows"
DEFAULT_TASK_PAIRS = 250_000

_MAX_DEPTH = 12
# Every pass applies the trees missing from the cached margins, so refresh the cache once this many accumulate.
_MAX_UNCACHED_TREES = 8
# A lost cache is rebuilt from the stored margins, so rewrite them once they are this many trees behind.
_MAX_PENDING_TREES = 128
# Speculate this many trees ahead, unless there are enough pairs per core for compute to outweigh scheduling overhead.
_TREES_AHEAD, _BUSY_CORE_PAIRS = 2, 200_000
# Once every core has a task, tasks grow up to this multiple of the minimum worthwhile task size.
_MAX_TASK_LOAD = 16
# Candidate thresholds come from counts on a logarithmic grid with this many cells per factor of e.
_CELLS_PER_LOG = 512


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. The defaults replace the nominal 5,000 rounds at 0.01 with 500 rounds at 0.1.

    Let G and H be a node's gradient and Hessian sums, and S be G soft-thresholded by ``l1_penalty``. The leaf value is
    ``-learning_rate * S / (H + l2_penalty)``. A split must increase the sum of ``S**2 / (H + l2_penalty)``, by at least
    ``min_gain``, and give each child an H of at least ``min_child_weight``. Duplicate pairs are weighted by
    ``positive_weight``. Each tree's row and feature samples depend only on ``seed``, the round and the pair ids.
    """

    rounds: int = 500
    learning_rate: float = 0.1
    max_depth: int = 3
    min_child_weight: float = 1.0
    min_gain: float = 0.0
    l1_penalty: float = 0.05
    l2_penalty: float = 1.0
    positive_weight: float = 1.0
    row_sample: float = 0.8
    feature_sample: float = 0.7
    seed: int = 27
    features: tuple[str, ...] = FEATURES

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= _MAX_DEPTH:
            raise ValueError(f"max_depth must be between 1 and {_MAX_DEPTH}")
        if (
            min(self.l2_penalty, self.positive_weight, self.row_sample) <= 0
            or min(self.l1_penalty, self.rounds) < 0
        ):
            raise ValueError(
                "l2_penalty, positive_weight and row_sample must be above 0, l1_penalty and rounds not below"
            )


class TrainingSet:
    """Scaled rows with ``id`` and ``is_duplicate``, validated and binned for reuse across fits.

    The same rows produce bit-identical trees, regardless of storage layout or core count.
    """

    def __init__(self, scaled: DataFrame):
        all_finite = " AND ".join(
            f"abs({name}) < double('Infinity')" for name in FEATURES
        )
        self.size, n_valid, self.duplicate_share = scaled.selectExpr(
            "count(1)", f"count_if({all_finite})", "avg(is_duplicate)"
        ).first()
        if n_valid < self.size:
            raise ValueError(
                f"{self.size - n_valid} training rows have a missing or infinite feature"
            )
        self.edges = _compute_bin_edges(scaled)
        rows = scaled.selectExpr("xxhash64(id)", "is_duplicate", *INPUTS)
        self.blocks = materialize(
            rows.mapInArrow(partial(pack_blocks, edges=self.edges), BLOCK_SCHEMA)
        )

    def fit(self, params: Boosting) -> Classifier:
        """Train a classifier for all configured rounds."""
        with Booster(self, params) as booster:
            return booster.grow(params.rounds)

    def fit_all(self, param_sets: Sequence[Boosting]) -> list[Classifier]:
        """Run :meth:`fit` for each parameter set, using only as many passes as the longest fit needs."""
        if self.size <= self.task_pairs or len(param_sets) < 2:
            return concurrently(
                self.blocks.sparkSession,
                *(partial(self.fit, params) for params in param_sets),
            )
        trees_by_fit: list[list[np.ndarray]] = [[] for _ in param_sets]
        margins = _Margins(self, [[] for _ in param_sets])

        def generate_requests(
            fit_index: int,
        ) -> Generator[Request | None, np.ndarray, None]:
            rules = _rules(param_sets[fit_index], self.size)
            for round_no in range(1, param_sets[fit_index].rounds + 1):
                sample, histograms = rules.lottery(round_no), None
                tree_builder = growing(sample[0], rules)
                try:
                    while True:
                        histograms = yield Request(
                            fit_index,
                            rules.weights,
                            [(sample, tree_builder.send(histograms))],
                        )
                except StopIteration as stop:
                    trees_by_fit[fit_index].append(stop.value)
                    margins.pending[fit_index].append(stop.value)
            yield None

        with closing(margins):
            fits = [
                generate_requests(fit_index) for fit_index in range(len(param_sets))
            ]
            requests = [next(fit) for fit in fits]
            while requests := [request for request in requests if request]:
                requests = [
                    fits[request.fit].send(histograms)
                    for request, histograms in zip(requests, margins.sums(requests))
                ]
        return [
            Classifier(
                _bins_to_thresholds(np.array(trees), self.edges)
                if trees
                else empty_trees()
            )
            for trees in trees_by_fit
        ]

    @property
    def task_pairs(self) -> int:
        """Maximum number of pairs for single-task training."""
        return int(
            self.blocks.sparkSession.conf.get(
                TASK_PAIRS_SETTING, str(DEFAULT_TASK_PAIRS)
            )
        )


class Booster:
    """Incremental trainer that starts from scratch or from an ``initial_model`` fitted on the same training set.

    Use it as a context manager; the stored margins are released on exit.
    """

    def __init__(
        self,
        training: TrainingSet,
        params: Boosting,
        initial_model: Classifier | None = None,
    ):
        self.classifier = initial_model or Classifier(empty_trees())
        self._training = training
        self._rules = _rules(params, training.size)
        self._margins = _Margins(
            training, [list(_thresholds_to_bins(self.classifier.trees, training.edges))]
        )
        self._last_round = params.rounds if training.size else 0
        self._foreseen: defaultdict[int, dict[Route, np.ndarray]] = defaultdict(dict)

    def __enter__(self) -> Booster:
        return self

    def __exit__(self, *_: object) -> None:
        self._margins.close()

    @property
    def is_finished(self) -> bool:
        return self.classifier.n_trees >= self._last_round

    @property
    def takes_passes(self) -> bool:
        """Whether the training set is too large for a single task, so that every tree needs distributed passes."""
        return self._training.size > self._training.task_pairs

    def grow(self, count: int) -> Classifier:
        """Add ``count`` trees to ``classifier``, capped at the remaining rounds, and return the new trees."""
        rounds = range(
            self.classifier.n_trees + 1,
            min(self.classifier.n_trees + count, self._last_round) + 1,
        )
        if not rounds:
            return Classifier(empty_trees())
        binned = (
            list(map(self._in_passes, rounds))
            if self.takes_passes
            else self._in_one_task(rounds)
        )
        added = Classifier(_bins_to_thresholds(np.array(binned), self._training.edges))
        self.classifier = self.classifier.followed_by(added)
        return added

    def _in_passes(self, round_no: int) -> np.ndarray:
        rules = self._rules
        exact_histograms = {}
        sc = self._training.blocks.sparkSession.sparkContext
        is_compute_bound = (
            self._training.size > _BUSY_CORE_PAIRS * sc.defaultParallelism
        )
        lookahead_end = (
            round_no
            if is_compute_bound
            else min(round_no + _TREES_AHEAD, self._last_round)
        )
        samples = {r: rules.lottery(r) for r in range(round_no, lookahead_end + 1)}

        def get_histograms(routes: Sequence[Route]) -> np.ndarray:
            if not exact_histograms.keys() >= set(routes):
                rounds = [round_no] if exact_histograms else samples
                routes_by_round = {
                    r: likely_routes(self._foreseen[r], samples[r][0], rules)
                    for r in rounds
                }
                routes_by_round[round_no] = list(
                    {*routes, *routes_by_round[round_no]} - exact_histograms.keys()
                )
                queries = [
                    (samples[r], round_routes)
                    for r, round_routes in routes_by_round.items()
                ]
                for (r, round_routes), histograms in zip(
                    routes_by_round.items(),
                    self._margins.sums([Request(0, rules.weights, queries)]),
                ):
                    self._foreseen[r].update(zip(round_routes, histograms))
                exact_histograms.update(
                    {
                        route: self._foreseen[round_no][route]
                        for route in routes_by_round[round_no]
                    }
                )
            return np.array([exact_histograms[route] for route in routes])

        tree = grow_tree(get_histograms, samples[round_no][0], rules)
        self._margins.pending[0].append(tree)
        del self._foreseen[round_no]
        return tree

    def _in_one_task(self, rounds: range) -> np.ndarray:
        (blocks, pending), rules = self._margins.stored(), self._rules

        def train_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {
                    "trees": [
                        grow_trees(
                            read_blocks(batches, pending), rules, rounds
                        ).tobytes()
                    ]
                }
            )

        ((serialized,),) = (
            blocks.coalesce(1).mapInArrow(train_partition, "trees binary").collect()
        )
        trees = np.frombuffer(serialized, NODE).reshape(len(rounds), -1)
        self._margins.pending[0].extend(trees)
        return trees


class _Margins:
    """Training blocks with the margins of one or more fits. Each fit appends its new trees to ``pending``."""

    def __init__(self, training: TrainingSet, pending: list[list[np.ndarray]]):
        self.pending = pending
        self._training = training
        self._blocks = training.blocks
        # Cached copies of the blocks, newest last, each with the number of pending trees already applied per fit.
        self._cached: list[tuple[RDD, list[int]]] = []

    def close(self) -> None:
        self._use(self._training.blocks)

    def sums(self, requests: Sequence[Request]) -> list[np.ndarray]:
        """Compute the histograms for each ``sample, routes`` of each request in a single pass over all pairs."""
        blocks, pending = self._in_memory()
        flat = sum_arrays(
            blocks, partial(block_histograms, pending=pending, requests=requests)
        )
        shapes = [
            (len(routes), 3, len(sample[0]), BINS)
            for request in requests
            for sample, routes in request.asked
        ]
        return list(
            map(np.reshape, np.split(flat, np.prod(shapes, axis=1).cumsum()), shapes)
        )

    def stored(self) -> tuple[DataFrame, list[list[np.ndarray]]]:
        """Return the materialized blocks and the trees not yet applied to their margins."""
        if max(map(len, self.pending)) >= _MAX_PENDING_TREES:
            pending, self.pending = self.pending, [[] for _ in self.pending]

            def update_margins(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                return (block.packed() for block in read_blocks(batches, pending))

            self._use(
                materialize(self._blocks.mapInArrow(update_margins, BLOCK_SCHEMA))
            )
        return self._blocks, [list(trees) for trees in self.pending]

    def _in_memory(self) -> tuple[RDD, list[np.ndarray]]:
        """Return the cached blocks and their unapplied trees. Using an RDD avoids query planning on every pass."""
        stored, pending = self.stored()
        if self._cached:
            blocks, applied_counts = self._cached[-1]
        else:
            max_tasks = math.ceil(
                max(3, len(pending))
                * self._training.size
                / max(3, self._training.task_pairs)
            )
            blocks, applied_counts = _distribute_blocks(stored, max_tasks), [0] * len(
                pending
            )
        unapplied = [
            np.array(trees[count:]) for trees, count in zip(pending, applied_counts)
        ]
        if self._cached and max(map(len, unapplied)) < _MAX_UNCACHED_TREES:
            return blocks, unapplied
        # Keep the previous cached copy, because the next pass reads it to populate the new one.
        self._uncache(keep=1)
        blocks = blocks.map(partial(advance_block, pending=unapplied)).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._cached.append((blocks, [len(trees) for trees in pending]))
        return blocks, [trees[:0] for trees in unapplied]

    def _uncache(self, keep: int = 0) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0)[0].unpersist()

    def _use(self, blocks: DataFrame) -> None:
        self._uncache()
        if self._blocks is not self._training.blocks:
            release(self._blocks)
        self._blocks = blocks


def _distribute_blocks(blocks: DataFrame, max_tasks: int) -> RDD:
    """Partition blocks round-robin into full waves of tasks, since a pass takes as long as its busiest core."""
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_tasks = (
        max_tasks
        if max_tasks <= cores
        else cores * math.ceil(max_tasks / (cores * _MAX_TASK_LOAD))
    )
    indexed = blocks.rdd.zipWithIndex().map(lambda item: (item[1], tuple(item[0])))
    return indexed.partitionBy(min(n_tasks, blocks.count()), int).values()


def _rules(params: Boosting, n_pairs: int) -> Rules:
    """Build ``Rules`` with the finest fixed-point unit that fits task sums in a double's 53 bits and totals in 63."""
    settings = {
        name: value for name, value in asdict(params).items() if name in Rules._fields
    }
    bits = min(32, 62 - n_pairs.bit_length()) - math.ceil(
        math.log2(max(1, params.positive_weight))
    )
    return Rules(
        **settings | {"features": tuple(map(FEATURES.index, params.features))},
        unit=2.0**-bits,
    )


def _compute_bin_edges(scaled: DataFrame) -> np.ndarray:
    """Compute each feature's bin edges: midpoints between values at evenly spaced quantiles, padded with infinity.

    All rows are counted, on a grid whose size is independent of the row count. Values are rounded first, so that
    floating-point summation order in a feature cannot shift a threshold.
    """
    rounded = ", ".join(f"rint({name} * 1e9) / 1e9" for name in FEATURES)
    values = scaled.selectExpr(f"posexplode(array({rounded})) AS (feature, value)")
    cell = expr(log_cell("value * 1e9", _CELLS_PER_LOG)).alias("cell")
    aggregates = (
        expr("count(1) AS n"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    )
    cells = (
        values.groupBy("feature", cell)
        .agg(*aggregates)
        .toArrow()
        .to_pandas()
        .sort_values("cell")
    )
    edges = np.full((len(FEATURES), BINS - 1), np.inf)
    for feature, group in cells.groupby("feature"):
        midpoints = (group.high.to_numpy()[:-1] + group.low.to_numpy()[1:]) / 2
        ranks = group.n.to_numpy().cumsum()
        if len(midpoints) >= BINS:
            midpoints = np.unique(
                midpoints.take(
                    np.searchsorted(ranks, np.arange(1, BINS) * (ranks[-1] / BINS)),
                    mode="clip",
                )
            )
        edges[feature, : len(midpoints)] = midpoints
    return edges


def _bins_to_thresholds(binned: np.ndarray, edges: np.ndarray) -> np.ndarray:
    trees = binned.copy()
    splits = binned["feature"] > LEAF
    trees["threshold"][splits] = edges[
        binned["feature"][splits], binned["threshold"][splits].astype(int) - 1
    ]
    return trees


def _thresholds_to_bins(trees: np.ndarray, edges: np.ndarray) -> np.ndarray:
    binned = trees.copy()
    for feature, feature_edges in enumerate(edges):
        splits = trees["feature"] == feature
        if not np.isin(trees["threshold"][splits], feature_edges).all():
            raise ValueError("the trees to continue from were grown on other pairs")
        binned["threshold"][splits] = np.searchsorted(
            feature_edges, trees["threshold"][splits], "right"
        )
    return binned
