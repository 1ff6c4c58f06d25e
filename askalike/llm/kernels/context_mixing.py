"""Logistic context mixing (Mahoney 2005): predict a text bit by bit from several hashed contexts.

Each predictor derives a logit for each bit from its counts. The mixer sums the logits with weights selected by a gate,
and a calibration curve refines the result. Weights and curves are trained online with AdaGrad to minimise coding cost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from askalike.llm.kernels.context_counts import (
    NUM_PREDICTORS,
    STAGE_AT_DEPTH,
    Level,
    Part,
    response_indices,
    count_opposite_bits,
)
from askalike.llm.kernels.packs import parcel, group_messages_by_part
from askalike.llm.kernels.text import run_start_mask
from askalike.llm.kernels.word_pieces import (
    BIT_UNITS,
    Pairs,
    factorize_small_ints,
    piece_sizes,
)

LEARNING_RATE = 0.12
PRIOR_COUNT = 0.2
LOGIT_RANGE = 12
NUM_KNOTS = 2 * LOGIT_RANGE + 2

_WORD_CONFIDENCES, _PAIR_CONFIDENCES = 16, 4
_NUM_LINK_GATES = _WORD_CONFIDENCES * _PAIR_CONFIDENCES
_NUM_GATES = (max(STAGE_AT_DEPTH) + 1) * _NUM_LINK_GATES
_CASES_PER_STEP, _RUNS_PER_STEP = 4096, 128
_MIN_STEPS = 256
# Costs are computed two bits at a time, and the product of the two inverse probabilities must not overflow a float32.
_MAX_NATS = 44
# A context with a single key and a count below this is *trivial*: its prediction depends only on that count.
_LOW_COUNT_THRESHOLD = 4

_BIT_SIGNS = (2 * (np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1) - 1).astype(
    np.float32
)
# Calibration curve index for each bit of each byte, determined by the preceding bits.
_CURVE_INDICES = (256 + np.arange(256)[:, None]) >> np.arange(8, 0, -1)
_KNOT_OFFSETS = (_CURVE_INDICES * NUM_KNOTS).astype(np.float32)
_LATER_BITS_MASK = np.tri(8, k=-1, dtype=np.float32)
_PREDICTOR_SUM_MATRIX = np.tile(np.eye(8, dtype=np.float32), (NUM_PREDICTORS, 1))


class Mixer(NamedTuple):
    """Parameters for combining the predictors' logits.

    ``weights`` is indexed by gate, predictor and bit. The gate encodes the position in the word and the confidence of
    the last two predictors. ``refinement`` corrects the mixed logit with one calibration curve per partial byte; links
    (bytes at depth 0) use the second set of curves.
    """

    weights: np.ndarray
    refinement: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray) -> Mixer:
        """Build a mixer from views into a flat array with the layout of ``initial_parameters``."""
        weights, refinement = np.split(parameters, [_NUM_GATES * NUM_PREDICTORS * 8])
        return cls(
            weights.reshape(_NUM_GATES, NUM_PREDICTORS, 8), refinement.reshape(2, -1)
        )


class _PredictionBuffer:
    """Preallocated storage for ``capacity`` keys: the logit in favour of each bit, and the context's confidence."""

    def __init__(self, capacity: int, left_out: int):
        self.logits = np.empty((capacity, 8), np.float32)
        self.confidence = np.empty(capacity, np.uint8)
        self._size, self._left_out = 0, left_out

    def add(self, counts: np.ndarray, opposite_counts: np.ndarray) -> np.ndarray:
        """Append predictions for keys with the given counts and return their row indices."""
        start, self._size = self._size, self._size + len(counts)
        for offset in range(0, len(counts), _CASES_PER_STEP):
            adjusted = np.maximum(
                counts[offset : offset + _CASES_PER_STEP].astype(np.float32)
                - self._left_out,
                0,
            )
            opposite = opposite_counts.reshape(-1, 8)[offset : offset + len(adjusted)]
            rows = slice(start + offset, start + offset + len(adjusted))
            matching = opposite @ _LATER_BITS_MASK + adjusted.repeat(8).reshape(-1, 8)
            np.log(
                (matching + PRIOR_COUNT) / (opposite + PRIOR_COUNT),
                out=self.logits[rows],
            )
            self.confidence[rows] = np.minimum(
                np.ceil(np.log(1 + matching[:, 0] + opposite[:, 0])),
                _WORD_CONFIDENCES - 1,
            )
        return np.arange(start, self._size, dtype=np.int32)


class Cases:
    """A partition's bytes, deduplicated by their predictions. ``occurs`` is each case's count in the training texts.

    Each case has an entry in ``symbols`` and ``gates``, and a row of indices in ``places`` that point into
    ``opinions``, the logits in favour of each of its bits. With ``left_out=1``, each byte is excluded from its own
    counts (leave-one-out). ``messages`` holds the partition's pairs followed by its responses, and is emptied in place.
    """

    def __init__(self, messages: list[list[np.ndarray]], fan_out: int, left_out: int):
        self.part = part = Part(Pairs(*messages.pop(0)))
        key_rows = response_indices(part.keys, fan_out)
        self.of_heads = []
        self.word_counts = np.concatenate([counts for counts, _ in messages]).take(
            key_rows.take(part.places[part.last, -1])
        )
        num_nontrivial = sum(
            np.count_nonzero(~_is_trivial_context(level)) for level in part.levels
        )
        buffer = _PredictionBuffer(
            len(key_rows) + _LOW_COUNT_THRESHOLD + num_nontrivial, left_out
        )
        while messages:
            buffer.add(*messages.pop(0))
        state_ids, pair_rows, self.occurs = map(
            np.concatenate,
            zip(*self._tell_apart(buffer, key_rows[part.first_shared :])),
        )

        self.places = np.pad(key_rows.take(part.places), [(0, 0), (0, 1)]).take(
            state_ids, axis=0
        )
        self.places[:, -1], self.symbols, self.opinions = (
            pair_rows,
            part.symbols.take(state_ids),
            buffer.logits,
        )
        word_gates = _WORD_CONFIDENCES * part.stages.astype(
            np.uint16
        ) + buffer.confidence.take(key_rows.take(part.places[:, -1]))
        pair_confidence = np.minimum(
            buffer.confidence.take(pair_rows), _PAIR_CONFIDENCES - 1
        )
        self.gates = _PAIR_CONFIDENCES * word_gates.take(state_ids) + pair_confidence

    def mix(self, mixer: Mixer, case_ids: np.ndarray) -> tuple:
        """Compute the calibrated logit of a 1 for each bit of the given cases, which must be all links or no links.

        Also returns the predictor logits, the bits as signs, the lower knot indices and the interpolation fractions.
        """
        predictor_logits = self.opinions.take(
            self.places.take(case_ids, axis=0), axis=0
        )
        symbols = self.symbols.take(case_ids)
        weighted = mixer.weights.take(self.gates.take(case_ids), axis=0)
        signs = _BIT_SIGNS.take(symbols, axis=0)
        weighted *= predictor_logits
        logits = weighted.reshape(len(case_ids), -1) @ _PREDICTOR_SUM_MATRIX * signs
        fraction = np.clip(logits, -LOGIT_RANGE, LOGIT_RANGE) + LOGIT_RANGE
        segment = np.floor(fraction)
        fraction -= segment
        knots = (
            (segment + _KNOT_OFFSETS.take(symbols, axis=0))
            .astype(np.int32)
            .astype(np.intp)
        )
        curves = mixer.refinement[int(self.gates[case_ids[0]] < _NUM_LINK_GATES)]
        logits += curves.take(knots, mode="wrap") + fraction * np.diff(curves).take(
            knots, mode="wrap"
        )
        return logits, predictor_logits, signs, knots, fraction

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the case IDs of each mini-batch, sorted by gate, with their sample weights.

        A case with count n is split into sqrt(n) samples, and every mini-batch draws evenly from all samples. Samples
        are drawn in short runs for cache locality, since neighbouring cases have adjacent logits in memory.
        """
        order = np.argsort(self.gates, kind="stable")
        counts = self.occurs.take(order).astype(np.float32)
        repeats = np.floor(np.sqrt(counts))
        samples, sample_weights = (
            values.repeat(repeats.astype(np.intp))
            for values in (order, counts / np.maximum(repeats, 1))
        )
        num_steps = max(min(len(samples), _MIN_STEPS), len(samples) // _CASES_PER_STEP)
        run_length = 1 + len(samples) // (max(1, num_steps) * _RUNS_PER_STEP)
        base_indices = (
            np.arange(0, len(samples), max(1, num_steps) * run_length)[:, None]
            + np.arange(run_length)
        ).ravel()
        for offset in run_length * np.random.default_rng(0).permutation(num_steps):
            indices = (
                base_indices[: np.searchsorted(base_indices, len(samples) - offset)]
                + offset
            )
            yield samples.take(indices), sample_weights.take(indices)

    def _tell_apart(
        self, buffer: _PredictionBuffer, shared_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Group each level's heads into cases, yielding their state IDs, last-predictor buffer rows and counts."""
        trivial_rows = buffer.add(
            np.arange(_LOW_COUNT_THRESHOLD),
            np.zeros((_LOW_COUNT_THRESHOLD, 8), np.float32),
        )
        num_cases = 0
        for level, state_offset in zip(self.part.levels, self.part.first_situations):
            is_trivial = _is_trivial_context(level)
            trivial, shared, local = map(
                np.flatnonzero, (is_trivial, level.shared, ~(is_trivial | level.shared))
            )
            counts = level.n.take(local)
            symbols = self.part.symbols.take(level.situation.take(local))
            rows = np.append(
                shared_rows[: len(shared)],
                buffer.add(
                    counts,
                    count_opposite_bits(symbols, level.opens.take(local), counts),
                ),
            )
            nontrivial = np.append(shared, local)
            case_ids = np.empty(len(level.n), np.int32)
            case_ids[nontrivial], num_cases = num_cases + np.arange(
                len(nontrivial)
            ), num_cases + len(nontrivial)
            yield level.situation.take(nontrivial), rows, level.n.take(nontrivial)

            group_ids, group_keys = factorize_small_ints(
                _LOW_COUNT_THRESHOLD * (level.situation.take(trivial) - state_offset)
                + level.n.take(trivial)
            )
            state_ids, low_counts = np.divmod(
                group_keys.astype(np.int32), _LOW_COUNT_THRESHOLD
            )
            case_ids[trivial] = num_cases + group_ids
            yield state_offset + state_ids, trivial_rows.take(
                low_counts
            ), low_counts * np.bincount(group_ids).astype(np.int32)
            self.of_heads.append(case_ids)
            shared_rows = shared_rows[len(shared) :]
            num_cases = num_cases + len(group_keys)


class OnlineTrainer:
    """Trains in one online pass over any number of partitions, carrying parameters and AdaGrad state between them."""

    def __init__(self):
        self.parameters = initial_parameters()
        self._travel = Mixer.of(np.ones_like(self.parameters))

    def learn(self, cases: Cases) -> None:
        mixer = Mixer.of(self.parameters)
        curve_set = int(cases.part.pairs.only_links.item())
        for case_ids, sample_weights in cases.steps():
            logits, predictor_logits, signs, knots, fraction = cases.mix(
                mixer, case_ids
            )
            errors = (np.tanh(logits / 2) - signs) * (sample_weights / 2).repeat(
                8
            ).reshape(-1, 8)
            predictor_logits *= np.tile(errors * signs, NUM_PREDICTORS).reshape(
                predictor_logits.shape
            )
            gates = cases.gates.take(case_ids)
            gate_starts = np.flatnonzero(run_start_mask(gates))
            _descend(
                mixer.weights,
                self._travel.weights,
                gates[gate_starts],
                np.add.reduceat(predictor_logits, gate_starts),
            )

            total_grad, upper_grad = (
                np.bincount(knots.ravel(), values.ravel(), 256 * NUM_KNOTS)
                for values in (errors, errors * fraction)
            )
            _descend(
                mixer.refinement,
                self._travel.refinement,
                curve_set,
                total_grad - np.diff(upper_grad, prepend=0),
            )


def initial_parameters() -> np.ndarray:
    """Return a flat array of uniform weights followed by all-zero (no-op) calibration curves."""
    return np.append(
        np.full(_NUM_GATES * NUM_PREDICTORS * 8, 1 / NUM_PREDICTORS),
        np.zeros(2 * 256 * NUM_KNOTS),
    ).astype(np.float32)


def learn(batches: Iterable[pa.RecordBatch], fan_out: int) -> Iterator[pa.RecordBatch]:
    """Train on partitions in turn and yield ``place, total, uses``: usage-weighted sums of the parameters after each.

    Uses leave-one-out counts so that predictors are not rewarded for memorising the training data.
    """
    trainer = OnlineTrainer()
    weighted_sum, total_usage = np.zeros((2, len(trainer.parameters)))
    for _, messages in group_messages_by_part(batches):
        usage = _train_on_part(trainer, Cases(messages, fan_out, left_out=1))
        weighted_sum += usage * trainer.parameters
        total_usage += usage
    used = np.flatnonzero(total_usage)
    yield pa.record_batch(
        {"place": used, "total": weighted_sum[used], "uses": total_usage[used]}
    )


def price(
    batches: Iterable[pa.RecordBatch], fan_out: int, mixer: Mixer
) -> Iterator[pa.RecordBatch]:
    """Yield a message per partition: each pair's cost and piece, and each piece's size, end-of-word flag and count."""
    for part_id, messages in group_messages_by_part(batches):
        yield parcel(
            part_id, 0, _compute_bit_costs(Cases(messages, fan_out, left_out=0), mixer)
        )


def _is_trivial_context(level: Level) -> np.ndarray:
    return (
        level.opens
        & np.roll(level.opens, -1)
        & (level.n < _LOW_COUNT_THRESHOLD)
        & ~level.shared
    )


def _train_on_part(trainer: OnlineTrainer, cases: Cases) -> np.ndarray:
    trainer.learn(cases)
    curve_usage = np.bincount(
        _CURVE_INDICES.ravel(), np.bincount(cases.symbols, cases.occurs, 256).repeat(8)
    )
    curve_usage = np.outer(np.arange(2) == cases.part.pairs.only_links, curve_usage)
    return np.append(
        np.bincount(cases.gates, cases.occurs, _NUM_GATES).repeat(NUM_PREDICTORS * 8),
        curve_usage.repeat(NUM_KNOTS),
    )


def _compute_bit_costs(cases: Cases, mixer: Mixer) -> list[np.ndarray]:
    costs = np.empty(len(cases.symbols), np.int32)
    pairs = cases.part.pairs
    num_links = (cases.gates < _NUM_LINK_GATES).sum()
    for bounds in pairwise(
        sorted({*range(0, len(costs), _CASES_PER_STEP), num_links, len(costs)})
    ):
        case_ids = np.arange(*bounds)
        logits, _, signs, *_ = cases.mix(mixer, case_ids)
        inverse_probs = 1 + np.exp(np.minimum(-signs * logits, _MAX_NATS)).ravel()
        nats = np.log(inverse_probs[::2] * inverse_probs[1::2]).reshape(-1, 4)
        costs[case_ids] = np.rint(sum(nats.T) * np.float32(BIT_UNITS / np.log(2)))
    pair_costs = np.zeros(len(pairs.piece), np.int32)
    for depth, (level, head_cases) in enumerate(zip(cases.part.levels, cases.of_heads)):
        active_pairs = np.flatnonzero(cases.part.sizes > depth)
        pair_costs[active_pairs] += costs.take(head_cases).take(
            np.cumsum(level.is_head.take(active_pairs)) - 1
        )
    return [pair_costs, pairs.piece, *piece_sizes(pairs.letters), cases.word_counts]


def _descend(
    parameters: np.ndarray,
    grad_sq_sum: np.ndarray,
    indices: np.ndarray | int,
    grad: np.ndarray,
) -> None:
    grad_sq_sum[indices] += grad**2
    parameters[indices] -= LEARNING_RATE * grad / np.sqrt(grad_sq_sum[indices])
