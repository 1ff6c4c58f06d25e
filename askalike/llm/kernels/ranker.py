"""Surface text features and a Bradley-Terry ranker trained on them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from askalike.kernels.arrays import to_lists
from askalike.llm.kernels.text import (
    distinct_per_text,
    flat_bytes,
    shingles,
    rebatch_by_bytes,
    words,
)

_CHARACTER_CLASSES = {
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "digit": digits,
    "space": " \t",
    "line_break": "\r\n",
    "full_stop": ".",
    "pause": ",;:",
    "exclamation": "!?",
    "quote": "'\"()-",
    "markup": "<>{}[]|\\/=_",
}
FEATURES = (
    *(f"{name}_share" for name in [*_CHARACTER_CLASSES, "symbol", "non_ascii"]),
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    "distinct_word_share",
    "distinct_trigram_share",
)

_CHUNK_BYTES = 1 << 20
_KNOT_QUANTILES = (0.1, 0.5, 0.9)
_FEATURE_RANGE = 8.0
_PAIRS_PER_STEP = 20_000


class Ranker(NamedTuple):
    """An additive model that scores a text with one piecewise linear function per standardised feature."""

    centre: np.ndarray
    spread: np.ndarray
    knots: np.ndarray
    weights: np.ndarray

    def terms(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip(
            (features - self.centre) / self.spread, -_FEATURE_RANGE, _FEATURE_RANGE
        )
        return np.hstack(
            [scaled, *(np.maximum(scaled - knot, 0) for knot in self.knots)]
        )

    def merits(self, features: np.ndarray) -> np.ndarray:
        return (self.terms(features) * self.weights).sum(axis=1)


def feature_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map ``row_key, text`` batches to ``row_key, features``, with features ordered as in ``FEATURES``."""
    for batch in rebatch_by_bytes(batches, _CHUNK_BYTES):
        features = np.column_stack(
            [_character_class_ratios(batch["text"]), *_word_statistics(batch["text"])]
        )
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "features": to_lists(features.astype(np.float32)),
            }
        )


def sample_preference_pairs(
    grades: np.ndarray, pairs_per_row: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each row with ``pairs_per_row`` random rows of a different grade. Return winner and loser indices."""
    order = np.argsort(grades, kind="stable")
    grade_start = np.searchsorted(grades[order], grades)
    grade_stop = np.searchsorted(grades[order], grades, "right")
    n_candidates = len(grades) - (grade_stop - grade_start)
    anchors = np.repeat(np.flatnonzero(n_candidates), pairs_per_row)
    draws = np.random.default_rng(0).integers(n_candidates[anchors])
    anchor_wins = draws < grade_start[anchors]
    sampled = order[
        np.where(anchor_wins, draws, draws + (grade_stop - grade_start)[anchors])
    ]
    return np.where(anchor_wins, anchors, sampled), np.where(
        anchor_wins, sampled, anchors
    )


def fit_pairwise_ranker(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, penalty: float
) -> Ranker:
    """Minimise the mean of ``log(1 + exp(loser score - winner score))`` plus an L2 penalty with Newton's method."""
    if not len(winners):
        zeros = np.zeros(len(FEATURES))
        return Ranker(zeros, zeros + 1, np.empty((0, len(FEATURES))), zeros)
    mean = features.mean(axis=0, dtype=float)
    std = np.maximum(features.std(axis=0, dtype=float), 0.01)
    knots = np.quantile((features - mean) / std, _KNOT_QUANTILES, axis=0)
    weights = np.zeros(features.shape[1] * (1 + len(knots)))
    terms = Ranker(mean, std, knots, weights).terms(features)
    for _ in range(25):
        gradient = penalty * weights
        hessian = penalty * np.eye(len(weights))
        for start in range(0, len(winners), _PAIRS_PER_STEP):
            diffs = (
                terms[winners[start : start + _PAIRS_PER_STEP]]
                - terms[losers[start : start + _PAIRS_PER_STEP]]
            )
            misrank_prob = (1 - np.tanh(diffs @ weights / 2)) / 2
            gradient -= misrank_prob @ diffs / len(winners)
            diffs *= np.sqrt(misrank_prob * (1 - misrank_prob) / len(winners))[:, None]
            hessian += diffs.T @ diffs
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step
        if np.abs(step).max() < 1e-4:
            break
    return Ranker(mean, std, knots, weights)


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    n_classes = len(_CHARACTER_CLASSES) + 2
    byte_to_class = np.where(np.arange(256) < 128, n_classes - 2, n_classes - 1)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = flat_bytes(texts)
    lengths = np.diff(offsets)
    bins = np.repeat(np.arange(len(texts)) * n_classes, lengths) + byte_to_class.take(
        data
    )
    return (
        np.bincount(bins, minlength=len(texts) * n_classes).reshape(-1, n_classes)
        / np.maximum(lengths, 1)[:, None]
    )


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    spans = words(texts)
    text_ids = spans.owners()
    hashes = spans.hashes()
    lengths = spans.end - spans.start
    n_words = np.diff(spans.first)

    def average_per_word(
        ids: np.ndarray, values: np.ndarray | None = None, n_excluded: int = 0
    ) -> np.ndarray:
        return np.bincount(ids, values, len(texts)) / np.maximum(
            n_words - n_excluded, 1
        )

    return [
        np.log1p(n_words),
        average_per_word(text_ids, lengths),
        average_per_word(text_ids, lengths <= 3),
        average_per_word(text_ids, lengths > 20),
        average_per_word(
            text_ids[1:], (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
        ),
        average_per_word(distinct_per_text(text_ids, hashes)[0]),
        average_per_word(
            distinct_per_text(*shingles(hashes, spans.first, 3))[0], n_excluded=2
        ),
    ]
