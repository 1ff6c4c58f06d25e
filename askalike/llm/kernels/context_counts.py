"""Compute the contexts of a partition's bytes and the corpus-wide counts of the bits that follow them.

A *key* is a 56-bit context ID plus the next byte. For each bit of a key, the *opposite count* is the number of
occurrences of the context whose next byte matches up to that bit and differs at it. A partition holds whole cells, so
it counts the contexts that span its pairs locally. It sends all other keys out with their local counts and receives
the totals across all partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from askalike.kernels.arrays import starts
from askalike.llm.kernels.packs import (
    bucket_of,
    decode_messages,
    parcel,
    group_messages_by_part,
)
from askalike.llm.kernels.text import uint64_windows, run_start_mask, mix64
from askalike.llm.kernels.word_pieces import (
    PREFIX_MASKS,
    PIECE_BYTES,
    Pairs,
    common_prefix_lengths,
    factorize_small_ints,
    representative_indices,
    downcast_counts,
    factorize,
    piece_sizes,
)

# Context lengths in bytes, which may extend into the previous word. Two more predictors follow: one conditions on the
# whole current word prefix, and the last also conditions on the whole previous word.
ORDERS = (1, 2, 3, 5)
NUM_PREDICTORS = len(ORDERS) + 2
# Quantised byte position within a word, used by the two lowest orders and by the mixer.
STAGE_AT_DEPTH = (0, 1, 2, 3, 3, 4, 4, 5, 5, 6, 6, 6, 7, 7, 7, 7)
NO_PART = -1

# Type tags stored in the top two bits of keys with a hashed context.
_OF_WORD, _OF_PAIR = 2, 3
_COMMON_PREFIX_BITS = np.array([8 - xor.bit_length() for xor in range(256)], np.int8)


class Level(NamedTuple):
    """The bytes at one depth of all pairs that are long enough. A *head* starts a run of equivalent bytes.

    For each head, ``n`` is its count in the training texts, ``opens`` marks the start of a context of the last
    predictor, ``shared`` marks a context shared with other partitions, and ``situation`` is the ID of its *state*: the
    combined input of all the other predictors.
    """

    is_head: np.ndarray
    n: np.ndarray
    opens: np.ndarray
    shared: np.ndarray
    situation: np.ndarray


class Part:
    """A partition of pairs, with their ``sizes``, their ``levels`` and the ``keys`` that need global counts.

    Each state has its byte in ``symbols``, its stage in ``stages``, and a row of key indices in ``places``. The keys
    of the shared heads come last, in order. ``last`` holds a state ID for the last byte of each piece.
    """

    def __init__(self, pairs: Pairs):
        self.pairs = pairs
        self.levels = []
        self.last = np.zeros(len(pairs.stems), np.int32)
        self.sizes = piece_sizes(pairs.letters)[0].take(pairs.piece)
        self._letters = pairs.letters.reshape(-1, 2)
        state_keys, shared_keys, stages = zip(*self._spell_out())
        self.stages = np.concatenate(stages)
        self.first_situations = starts(list(map(len, stages))).tolist()
        key_indices, keys = zip(
            *(factorize(np.concatenate(chunks)) for chunks in zip(*state_keys))
        )
        self.places = np.column_stack(
            [
                indices + offset
                for indices, offset in zip(
                    key_indices, starts(list(map(len, keys))).tolist()
                )
            ]
        )
        self.keys = np.concatenate([*keys, *shared_keys])
        self.first_shared = sum(map(len, keys))
        self.symbols = keys[0].astype(np.uint8).take(key_indices[0])

    def own_counts(self) -> np.ndarray:
        """Count the occurrences of each key in this partition's training texts."""
        state_ids, counts, is_shared = map(
            np.concatenate,
            zip(*((level.situation, level.n, level.shared) for level in self.levels)),
        )
        key_counts = np.bincount(
            self.places.ravel(),
            np.bincount(state_ids, counts).repeat(self.places.shape[1]),
        )
        return downcast_counts(np.append(key_counts, counts[is_shared]))

    def _spell_out(self) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
        """Populate ``levels``, yielding the state keys, shared-head keys and stages of each level."""
        pairs, num_states = self.pairs, 0
        history = pairs.histories.repeat(pairs.followers)
        piece_ids = pairs.piece.astype(np.intp)
        piece_lcp = common_prefix_lengths(self._letters, run_start_mask(pairs.stems))
        pair_lcp = common_prefix_lengths(
            self._letters.take(piece_ids, axis=0),
            run_start_mask(history, pairs.stems.take(piece_ids)),
        )
        padded = np.pad(self._letters.view(np.uint8), [(0, 0), (5, 0)])
        padded[:, 4] = 0x20
        windows = uint64_windows(padded.ravel())
        cum_counts = starts(pairs.n).astype(pairs.n.dtype)
        for depth in range(1 if pairs.only_links else self.sizes.max()):
            is_run_start = pair_lcp <= depth
            bounds = np.flatnonzero(np.append(is_run_start, True))
            active_runs = np.flatnonzero(self.sizes.take(bounds[:-1]) > depth)
            heads = bounds.take(active_runs)
            counts = np.diff(cum_counts.take(bounds)).take(active_runs)
            head_pieces = piece_ids.take(heads)
            is_shared = pairs.shared.take(heads) | (depth == 0)

            # A state is a piece prefix plus, near the start of the piece, the history bytes within the highest order.
            prefix_ids = np.cumsum(piece_lcp <= depth).take(head_pieces)
            unused_bits = 32 + 8 * depth
            if unused_bits < 64:
                state_ids, packed_states = factorize(
                    prefix_ids.view(np.uint64) << 32
                    | history.take(heads) >> unused_bits
                )
            else:
                state_ids = factorize_small_ints(prefix_ids)[0]
                packed_states = 0
            state_pieces = head_pieces.take(representative_indices(state_ids))
            ngrams = (
                windows[state_pieces * (5 + PIECE_BYTES) + depth]
                | packed_states & 0xFFFFFFFF
            ).byteswap() >> 16
            keys = self._keys(state_pieces, ngrams, depth)
            word_keys = keys[-1].take(state_ids[is_shared])
            pair_keys = _key(
                _OF_PAIR,
                (word_keys >> 8) + mix64(history.take(heads[is_shared])),
                word_keys,
            )
            yield keys, pair_keys, np.full(len(ngrams), STAGE_AT_DEPTH[depth], np.uint8)

            self.last[head_pieces] = state_ids = state_ids + num_states
            counts = counts * (pairs.only_links | (depth > 0))
            num_states = num_states + len(ngrams)
            self.levels.append(
                Level(
                    is_run_start & (self.sizes > depth),
                    counts,
                    pair_lcp.take(heads) < depth,
                    is_shared,
                    state_ids,
                )
            )

    def _keys(
        self, piece_ids: np.ndarray, ngrams: np.ndarray, depth: int
    ) -> list[np.ndarray]:
        """Build the keys for each order and for the word context. An n-gram is five context bytes plus the next."""
        key_tags = [
            order << 56 | (STAGE_AT_DEPTH[depth] if order < 3 else 0) << 48
            for order in ORDERS
        ]
        low, high = (self._letters.take(piece_ids, axis=0) & PREFIX_MASKS[:, depth]).T
        word_hashes = (
            mix64(mix64(self.pairs.stems.take(piece_ids) + np.uint64(depth + 1)) + low)
            + high
        )
        return [
            *(
                ngrams & (256 << 8 * order) - 1 | tag
                for order, tag in zip(ORDERS, key_tags)
            ),
            _key(_OF_WORD, word_hashes, ngrams),
        ]


def count_opposite_bits(
    symbols: np.ndarray, is_context_start: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the opposite count for each bit of each key. The keys must be sorted and distinct."""
    prefix_bits = np.where(
        is_context_start, -1, _COMMON_PREFIX_BITS.take(symbols ^ np.roll(symbols, 1))
    )
    cum_counts = starts(counts)
    opposite_counts = np.empty((8, len(counts)), np.float32)
    matching_counts = counts.astype(np.int64)
    for bit in reversed(range(8)):
        bounds = np.flatnonzero(np.append(prefix_bits < bit, True))
        totals = np.diff(cum_counts.take(bounds)).repeat(np.diff(bounds))
        opposite_counts[bit], matching_counts = totals - matching_counts, totals
    return np.ascontiguousarray(opposite_counts.T)


def _routing_order(
    keys: np.ndarray, fan_out: int, hop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key order used by requests and responses, and the offset of each bucket in that order."""
    buckets = bucket_of((keys >> 8) + np.uint64(hop << 56), fan_out)
    return np.argsort(buckets, kind="stable"), starts(
        np.bincount(buckets, minlength=fan_out)
    )


def ask(batches: Iterable[pa.RecordBatch], fan_out: int) -> Iterator[pa.RecordBatch]:
    """Build each partition's count requests: one message of keys and local counts per bucket."""
    for part_id, (pairs,) in group_messages_by_part(batches):
        part = Part(Pairs(*pairs))
        yield _build_requests(part_id, 0, part.keys, part.own_counts(), fan_out, 0)


def relay_requests(questions: pa.Table, fan_out: int, hop: int) -> pa.Table:
    """Merge a group of requests to one bucket and forward them to sub-buckets, with their ``relay`` as the sender."""
    keys, counts, *_ = _merge_requests(questions)
    return pa.table(
        _build_requests(
            questions["relay"][0].as_py(),
            questions["place"][0].as_py(),
            keys,
            counts,
            fan_out,
            hop,
        )
    )


def answer(questions: pa.Table) -> pa.Table:
    """Aggregate all requests to one bucket and respond with each key's total count and opposite counts.

    An empty message addressed to ``NO_PART`` is appended. Its ``place`` is the number of distinct training words that
    end in this bucket.
    """
    keys, counts, request_indices = _merge_requests(questions)
    symbols = keys.astype(np.uint8)
    num_words = int(((keys >> 62 == _OF_WORD) & (symbols == 0x20) & (counts > 0)).sum())
    responses = _build_responses(
        questions,
        request_indices,
        counts,
        count_opposite_bits(symbols, run_start_mask(keys >> 8), counts),
    )
    return pa.concat_tables([responses, pa.table(parcel(NO_PART, num_words, []))])


def relay_responses(
    questions: pa.Table, responses: pa.Table, fan_out: int, hop: int
) -> pa.Table:
    """Route the responses to :func:`relay_requests` back to the original senders, formatted as in :func:`answer`."""
    keys, _, request_indices = _merge_requests(questions)
    counts, opposite_counts = map(
        np.concatenate, zip(*decode_messages(responses.sort_by("place")))
    )
    return _build_responses(
        questions,
        list(map(response_indices(keys, fan_out, hop).take, request_indices)),
        counts,
        opposite_counts.reshape(-1, 8),
    )


def response_indices(keys: np.ndarray, fan_out: int, hop: int = 0) -> np.ndarray:
    """Return the index of each requested key in the concatenated responses of all buckets."""
    indices = np.empty(len(keys), np.int32)
    indices[_routing_order(keys, fan_out, hop)[0]] = np.arange(len(keys))
    return indices


def _key(key_type: int, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return mix64(contexts) >> 10 << 8 | key_type << 62 | symbols & 0xFF


def _build_requests(
    sender: int,
    bucket: int,
    keys: np.ndarray,
    counts: np.ndarray,
    fan_out: int,
    hop: int,
) -> pa.RecordBatch:
    order, bounds = _routing_order(keys, fan_out, hop)
    keys, counts, ranges = (
        keys.take(order),
        counts.take(order),
        enumerate(pairwise(bounds), bucket * fan_out),
    )
    return pa.concat_batches(
        [
            parcel(sender, sub_bucket, [keys[lo:hi], counts[lo:hi]])
            for sub_bucket, (lo, hi) in ranges
            if lo < hi
        ]
    )


def _merge_requests(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys, their summed counts, and each request's indices into those keys."""
    keys, counts = zip(*decode_messages(questions))
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    request_indices = np.split(inverse, starts(list(map(len, keys)))[1:-1])
    return (
        unique_keys,
        np.bincount(inverse, np.concatenate(counts)).astype(np.int64),
        request_indices,
    )


def _build_responses(
    questions: pa.Table,
    request_indices: list[np.ndarray],
    counts: np.ndarray,
    opposite_counts: np.ndarray,
) -> pa.Table:
    senders, counts = zip(
        questions["part"].to_pylist(), questions["place"].to_pylist()
    ), counts.astype(np.min_scalar_type(counts.max()))
    messages = [
        parcel(*sender, [counts.take(indices), opposite_counts.take(indices, axis=0)])
        for sender, indices in zip(senders, request_indices)
    ]
    return pa.table(pa.concat_batches(messages))
