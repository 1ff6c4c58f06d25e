"""A linear-chain conditional random field (Lafferty et al. 2001) that detects secrets by BIO-tagging tokens."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from askalike.kernels.arrays import expand_ranges
from askalike.llm.kernels.text import (
    flat_bytes,
    fold_case,
    is_space,
    uint64_windows,
    find_true_runs,
    mix64,
    span_hashes,
    rebatch_by_bytes,
)

OUTSIDE, BEGIN, INSIDE = range(3)

_LOWER, _UPPER, _DIGIT, _JOINER, _NON_ASCII, _NOT_HEX = (1 << bit for bit in range(6))
_CLASSES = {
    _LOWER: ascii_lowercase,
    _UPPER: ascii_uppercase,
    _DIGIT: digits,
    _JOINER: "_-+/",
    _NOT_HEX: ascii_lowercase[6:] + ascii_uppercase[6:],
}
_CLASS_OF_BYTE = np.array(
    [
        sum(bit for bit, chars in _CLASSES.items() if chr(byte) in chars)
        for byte in range(128)
    ]
    + [_NON_ASCII] * 128,
    np.uint8,
)
_LENGTH_CLASS = np.searchsorted([3, 6, 8, 12, 16, 24, 32], np.arange(33), "right")

# Maximum feature lookback in tokens. Each text is padded with this many newlines so features never span two texts.
_MARGIN = 4
_NUM_HASH_SLOTS = 1 << 16
_CHUNK_BYTES = 1 << 19

# A text and the (start, end) span of each secret in it.
Example = tuple[str, Sequence[tuple[int, int]]]


class Tagger(NamedTuple):
    """CRF parameters: ``BEGIN`` and ``INSIDE`` weights relative to ``OUTSIDE`` per feature slot, and transitions."""

    weights: np.ndarray
    transitions: np.ndarray


class Tokens:
    """Tokenised texts. A token is a run of letters, digits and joiners, any other single symbol, or a newline."""

    def __init__(self, texts: pa.Array):
        data, offsets = flat_bytes(texts)
        self._data = data = np.insert(data, np.repeat(offsets, _MARGIN), ord("\n"))
        self._classes = _CLASS_OF_BYTE.take(data)
        in_word = self._classes > 0
        in_token = ~is_space(data) | (data == ord("\n"))
        continues_word = in_word & np.roll(in_word, 1)
        self._start = np.flatnonzero(in_token & ~continues_word)
        self._end = np.flatnonzero(in_token & ~np.roll(continues_word, -1)) + 1
        self._origin = offsets + _MARGIN * np.arange(1, len(offsets) + 1)
        self._first = np.searchsorted(self._start, self._origin)
        self.in_text = np.ones(len(self._start), bool)
        self.in_text[expand_ranges(self._first - _MARGIN, self._first)[1]] = False

    def places(
        self, first_token: np.ndarray, last_token: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the start and end offsets, in code points, of each inclusive token range."""
        text_idx = np.searchsorted(self._first, first_token, "right") - 1
        byte_offsets = np.stack(
            [self._origin[text_idx], self._start[first_token], self._end[last_token]]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            np.flatnonzero(self._data & 0xC0 == 0x80), byte_offsets
        )
        return text_idx, start - text_start, end - text_start

    def features(self) -> list[np.ndarray]:
        """Return one array per feature, holding each token's slot in that feature's weight table."""
        start = self._start
        size = self._end - self._start
        lowered = fold_case(self._data)
        classes = np.bitwise_or.reduceat(self._classes, start)
        char_type = self._classes & (_LOWER | _UPPER | _DIGIT)
        type_changed = (
            (char_type != np.roll(char_type, 1))
            & (char_type > 0)
            & (np.roll(char_type, 1) > 0)
        )
        num_changes = np.minimum(
            np.add.reduceat(type_changed, start, dtype=np.int64), 7
        )
        length_bucket = _LENGTH_CLASS[np.minimum(size, 32)]
        shape = np.where(
            classes,
            256 + 64 * (length_bucket + 8 * num_changes) + classes,
            self._data[start],
        )

        word = _hash_to_slot(span_hashes(lowered, start, self._end))
        suffix = _hash_to_slot(uint64_windows(lowered)[self._end - 3] << np.uint64(40))
        prefix = _hash_to_slot(uint64_windows(self._data)[start] << np.uint64(40)) * (
            size >= 12
        )
        coarse_shape = (classes & (_LOWER | _UPPER | _DIGIT)) + 8 * length_bucket
        return [
            *(classes.astype(np.int64), length_bucket + 8 * num_changes, prefix),
            *(np.roll(shape, lag) for lag in (-2, -1, 0, 1, 2)),
            *(np.roll(word, lag) for lag in (-1, 0, 1, 2)),
            *(np.roll(suffix, lag) for lag in range(2, _MARGIN + 1)),
            coarse_shape + 64 * self._file_kind(classes),
        ]

    def _file_kind(self, classes: np.ndarray) -> np.ndarray:
        """Bucket each token's text by assignment, digit and newline rates, to separate prose from config and code."""
        first_byte = self._data[self._start]
        token_counts = np.diff(self._first)
        file_type = 0
        for mask in (
            (first_byte == ord("=")) | (first_byte == ord(":")),
            classes & _DIGIT > 0,
            first_byte == ord("\n"),
        ):
            fraction = (
                np.add.reduceat(mask & self.in_text, self._first[:-1], dtype=np.int64)
                / token_counts
            )
            file_type = 3 * file_type + np.searchsorted([0.04, 0.12], fraction)
        return np.repeat(np.append(0, file_type), np.append(_MARGIN, token_counts))


def scan_batches(
    batches: Iterable[pa.RecordBatch],
    rules: Mapping[str, tuple[str, int]],
    tagger: Tagger,
    tagged_kind: str,
    use_full_match: bool,
) -> Iterator[pa.RecordBatch]:
    """Map ``doc_id, text`` to ``doc_id, spans``: all rule matches, plus CRF spans not contained in any rule match."""
    span_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )
    for batch in rebatch_by_bytes(batches, _CHUNK_BYTES):
        spans_by_row = [
            rule_spans(text, rules, use_full_match)
            for text in batch["text"].to_pylist()
        ]
        rule_ranges = [
            (row << 32 | start, row << 32 | end)
            for row, spans in enumerate(spans_by_row)
            for _, start, end in spans
        ]
        rule_start, rule_end = np.array([(-1, -1), *sorted(rule_ranges)]).T
        text_idx, start, end = tag(batch["text"], tagger)
        covered_end = np.maximum.accumulate(rule_end)[
            np.searchsorted(rule_start, text_idx << 32 | start, "right") - 1
        ]
        for i in np.flatnonzero(covered_end < (text_idx << 32 | end)):
            spans_by_row[text_idx[i]].append((tagged_kind, start[i], end[i]))
        spans = [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "spans": pa.array(spans, span_type)}
        )


def rule_spans(
    text: str, rules: Mapping[str, tuple[str, int]], use_full_match: bool = False
) -> list[tuple[str, int, int]]:
    """Find matches whose last group meets the rule's minimum length. Each span covers that group or the full match."""
    return [
        (kind, *match.span(0 if use_full_match else match.lastindex or 0))
        for kind, (pattern, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex or 0]) >= min_length
    ]


def tag(texts: pa.Array, tagger: Tagger) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each secret on the Viterbi path."""
    tokens = Tokens(texts)
    scores = _emission_scores(tokens.features(), tagger.weights)
    scores[~tokens.in_text, 1:] = -np.inf
    tags = viterbi(scores, tagger.transitions)
    is_span_start = (tags == BEGIN) | ((tags == INSIDE) & (np.roll(tags, 1) == OUTSIDE))
    return tokens.places(
        np.flatnonzero(is_span_start),
        np.flatnonzero((tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE)),
    )


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the highest-scoring tag sequence, assuming ``OUTSIDE`` before and after it.

    A token is fixed to ``OUTSIDE`` if no neighbouring tags could offset its emission scores. This pruning splits
    the sequence into short segments, which are decoded together in vectorised steps.
    """
    two_step_scores = transitions[:, :, None] + transitions[None]
    max_gain = (two_step_scores - two_step_scores[:, :1]).max(axis=(0, 2))
    is_candidate = (scores[:, BEGIN] + max_gain[BEGIN] > 0) | (
        scores[:, INSIDE] + max_gain[INSIDE] > 0
    )
    best_scores = np.zeros(scores.shape)
    steps = _positions_by_step(is_candidate)
    for step, pos in enumerate(steps):
        best_scores[pos] = scores[pos] + (
            (best_scores[pos - 1][:, :, None] + transitions).max(axis=1)
            if step
            else transitions[0]
        )
    tags = np.full(len(scores) + 1, OUTSIDE, np.int8)
    for pos in reversed(steps):
        tags[pos] = (best_scores[pos] + transitions.T[tags[pos + 1]]).argmax(axis=1)
    return tags[:-1]


def fit(
    examples: Sequence[Example],
    epochs: int,
    batch_size: int = 200,
    learning_rate: float = 0.4,
) -> Tagger:
    """Train a tagger by maximising the conditional likelihood of the tags with AdaGrad."""
    batches = [
        _build_training_batch(examples[i : i + batch_size])
        for i in range(0, len(examples), batch_size)
    ]
    tagger = Tagger(
        np.zeros((len(batches[0][0]), _NUM_HASH_SLOTS, 2), np.float32), np.zeros((3, 3))
    )
    weights = tagger.weights.reshape(-1, 2)
    weight_grad_sq_sum = np.ones_like(weights)
    transition_grad_sq_sum = np.ones((3, 3))
    for features, in_text, tags, slots, slot_inverse in batches * epochs:
        tag_probs, expected_transitions = marginals(
            _emission_scores(features, tagger.weights), tagger.transitions, in_text
        )
        errors = (tag_probs - np.eye(3)[tags])[:, 1:]
        grad = np.column_stack(
            [
                np.bincount(slot_inverse, np.tile(error, len(features)))
                for error in errors.T
            ]
        )
        weight_grad_sq_sum[slots] += grad**2
        weights[slots] -= learning_rate * grad / np.sqrt(weight_grad_sq_sum[slots])
        grad = expected_transitions - np.bincount(
            3 * tags[:-1] + tags[1:], minlength=9
        ).reshape(3, 3)
        transition_grad_sq_sum += grad**2
        tagger.transitions[:] -= learning_rate * grad / np.sqrt(transition_grad_sq_sum)
    return tagger


def marginals(
    scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag probabilities and expected transition counts with the forward-backward algorithm.

    Tokens where ``mask`` is false are fixed to ``OUTSIDE``. These must include the first and last token.
    """
    likelihood = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    steps = _positions_by_step(mask)
    likelihood[~mask] = np.eye(3)[OUTSIDE]
    forward = likelihood.copy()
    backward = likelihood.copy()
    for pos in steps:
        forward[pos] = _normalise_rows(
            likelihood[pos] * (forward[pos - 1] @ exp_transitions)
        )
    for pos in reversed(steps):
        backward[pos] = _normalise_rows(
            likelihood[pos] * (backward[pos + 1] @ exp_transitions.T)
        )
    pair_probs = _normalise_rows(
        (forward[:-1, :, None] * exp_transitions * backward[1:, None]).reshape(-1, 9)
    ).reshape(-1, 3, 3)
    return np.vstack([forward[:1], pair_probs.sum(axis=1)]), pair_probs.sum(axis=0)


def _build_training_batch(examples: Sequence[Example]) -> tuple:
    tokens = Tokens(pa.array([text for text, _ in examples], pa.string()))
    token_idx = np.flatnonzero(tokens.in_text)
    (text_idx, start, end), tags = tokens.places(token_idx, token_idx), np.full(
        len(tokens.in_text), OUTSIDE
    )
    for i, (_, spans) in enumerate(examples):
        for span_start, span_end in spans:
            span_tokens = token_idx[
                (text_idx == i) & (start < span_end) & (end > span_start)
            ]
            tags[span_tokens], tags[span_tokens[:1]] = INSIDE, BEGIN
    features = tokens.features()
    slots = np.concatenate(
        [slot + i * _NUM_HASH_SLOTS for i, slot in enumerate(features)]
    )
    return features, tokens.in_text, tags, *np.unique(slots, return_inverse=True)


def _emission_scores(features: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    scores = np.zeros((len(features[0]), 3))
    scores[:, 1:] = sum(
        table.take(slot, axis=0) for table, slot in zip(weights, features)
    )
    return scores


def _positions_by_step(mask: np.ndarray) -> list[np.ndarray]:
    """Return a list whose i-th array holds the i-th position of every run of true values that is long enough."""
    start, end = find_true_runs(mask)
    start, lengths = start[np.argsort(start - end)], np.sort(end - start)
    active_counts = len(lengths) - np.searchsorted(
        lengths, np.arange(lengths.max(initial=0)), "right"
    )
    return [start[:count] + step for step, count in enumerate(active_counts)]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def _hash_to_slot(values: np.ndarray) -> np.ndarray:
    return (mix64(values) & np.uint64(_NUM_HASH_SLOTS - 1)).view(np.int64)
