"""Bag-of-words distances and synonym expansion for batches of text pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askalike.kernels.arrays import (
    list_lengths,
    owners,
    expand_ranges,
    starts,
    to_matrix,
)
from askalike.kernels.transport import estimated_cost, least_cost

# Limit batch sizes so the cost matrices fit in the CPU cache and the solver's square byte matrices fit in memory.
_CELLS_PER_BATCH = 200_000
_BYTES_PER_BATCH = 32_000_000
_VECTORS_PER_MATMUL = 512


class EmbeddingTable(NamedTuple):
    words: pa.Array
    vectors: np.ndarray


class PairWordCounts:
    """In-vocabulary word counts for a batch of pairs, with one entry per pair and distinct word.

    ``lookup_fn`` filters words to the vocabulary and returns them with their vectors. Entries are sorted alphabetically
    within a pair, so a result never depends on the other pairs in the batch.
    """

    def __init__(
        self,
        left_text: pa.Array,
        right_text: pa.Array,
        lookup_fn: Callable[[pa.Array], EmbeddingTable],
    ):
        left = pc.split_pattern(left_text, " ")
        right = pc.split_pattern(right_text, " ")
        words = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
        vocab, self.vectors = lookup_fn(
            words.dictionary.filter(pc.not_equal(words.dictionary, "")).sort()
        )
        word_ids = _lookup_indices(words.dictionary, vocab)[words.indices.to_numpy()]
        in_vocab = word_ids >= 0
        pair = np.concatenate([owners(left), owners(right)])[in_vocab]
        is_left = (np.arange(len(words)) < len(left.flatten()))[in_vocab]
        stride = max(1, len(vocab))
        entries, entry_idx = np.unique(
            pair * stride + word_ids[in_vocab], return_inverse=True
        )
        self.pair, self.word = np.divmod(entries, stride)
        self.left_count = np.bincount(entry_idx[is_left], minlength=len(entries))
        self.right_count = np.bincount(entry_idx[~is_left], minlength=len(entries))
        self.left_total = np.bincount(pair[is_left], minlength=len(left))
        self.right_total = np.bincount(pair[~is_left], minlength=len(left))


class WordBags(PairWordCounts):
    """Counts of words that have an embedding in the broadcast ``common`` table or the per-pair ``rare`` lists."""

    def __init__(
        self,
        left_text: pa.Array,
        right_text: pa.Array,
        rare: pa.ListArray,
        common: EmbeddingTable,
    ):
        super().__init__(
            left_text,
            right_text,
            partial(_unit_vectors, common=common, rare=rare.flatten()),
        )

    def stacks(
        self, supply: np.ndarray, demand: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``pairs, supply, demand, cost`` for batches of pairs padded to the same shape."""
        sources, sinks = (
            _SparseMasses(self.pair, self.word, mass, len(self.left_total))
            for mass in (supply, demand)
        )
        solvable = np.flatnonzero((sources.size > 0) & (sinks.size > 0))
        heights = _round_up_sizes(sources.size[solvable])
        widths = _round_up_sizes(sinks.size[solvable])
        for m, n in set(zip(heights.tolist(), widths.tolist())):
            bucket = solvable[(heights == m) & (widths == n)]
            batch_size = max(
                1, min(_CELLS_PER_BATCH // (m * n), _BYTES_PER_BATCH // (m + n) ** 2)
            )
            for pairs in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                (source_words, source_mass), (sink_words, sink_mass) = sources.padded(
                    pairs, m
                ), sinks.padded(pairs, n)
                cost = self._distances(source_words, sink_words)
                cost[(source_mass == 0)[:, :, None] | (sink_mass == 0)[:, None, :]] = (
                    np.inf
                )
                yield pairs, source_mass, sink_mass, cost

    def _distances(
        self, source_words: np.ndarray, sink_words: np.ndarray
    ) -> np.ndarray:
        """Compute pairwise Euclidean distances in small chunks, so the gathered vectors stay in the CPU cache."""
        step = max(
            1, _VECTORS_PER_MATMUL // (source_words.shape[1] + sink_words.shape[1])
        )
        cosines = [
            self.vectors[source_words[i : i + step]]
            @ self.vectors[sink_words[i : i + step]].transpose(0, 2, 1)
            for i in range(0, len(source_words), step)
        ]
        distances = np.sqrt(np.clip(2 - 2 * np.concatenate(cosines), 0, 4))
        distances[source_words[:, :, None] == sink_words[:, None, :]] = 0
        return distances


def movers_distance(bags: WordBags, max_error: float = 0.0) -> pa.Array:
    """Compute each pair's Word Mover's Distance to within ``max_error``; infinite if a side has no in-vocabulary word.

    Masses are scaled to integers. Mass that both sides share for the same word cancels out, which is
    optimal because the cost is a metric.
    """
    surplus = (
        bags.left_count * bags.right_total[bags.pair]
        - bags.right_count * bags.left_total[bags.pair]
    )
    total_mass = bags.left_total * bags.right_total
    distance = np.where(total_mass > 0, 0.0, np.inf)
    solve = partial(estimated_cost, max_error=max_error) if max_error else least_cost
    for pairs, supply, demand, cost in bags.stacks(surplus, -surplus):
        distance[pairs] = (
            solve(supply, demand, cost) * supply.sum(axis=1) / total_mass[pairs]
        )
    return pa.array(distance)


def nearest_word_costs(bags: WordBags) -> pa.Array:
    """For each pair and side, compute the count-weighted mean distance to the nearest word on the other side."""
    left, right = np.full((2, len(bags.left_total)), np.inf)
    for pairs, supply, demand, cost in bags.stacks(bags.left_count, bags.right_count):
        left[pairs] = np.average(
            np.where(supply > 0, cost.min(axis=2), 0), axis=1, weights=supply
        )
        right[pairs] = np.average(
            np.where(demand > 0, cost.min(axis=1), 0), axis=1, weights=demand
        )
    return pa.StructArray.from_arrays([left, right], ["left_cost", "right_cost"])


def term_distances(
    left_text: pa.Array, right_text: pa.Array, rare: pa.ListArray, common: pa.Table
) -> pa.Array:
    """Compare the L2-normalized sublinear TF-IDF vectors of each pair.

    Returns whether both sides have terms, the cosine similarity, and the Euclidean and Bray-Curtis distances.
    ``common`` and the per-pair ``rare`` lists contain (term, idf) rows.
    """

    def lookup_idf(words: pa.Array) -> EmbeddingTable:
        idf = _lookup_values(words, rare, common)
        return EmbeddingTable(words.filter(idf.is_valid()), idf.drop_null().to_numpy())

    counts = PairWordCounts(left_text, right_text, lookup_idf)
    sum_by_pair = partial(np.bincount, counts.pair, minlength=len(left_text))
    idf = counts.vectors[counts.word]
    a, b = (
        (count > 0) * (1 + np.log(count.clip(1))) * idf
        for count in (counts.left_count, counts.right_count)
    )
    # Nonzero raw weights are at least 1, so clipping the norm only prevents division by zero for an empty side.
    norm_a = np.sqrt(sum_by_pair(a * a)).clip(1)
    norm_b = np.sqrt(sum_by_pair(b * b)).clip(1)
    dot = sum_by_pair(a * b)
    sum_a = sum_by_pair(a) / norm_a
    sum_b = sum_by_pair(b) / norm_b
    abs_diff = np.abs(a / norm_a[counts.pair] - b / norm_b[counts.pair])
    braycurtis = np.divide(
        sum_by_pair(abs_diff), sum_a + sum_b, out=np.ones(len(dot)), where=dot > 0
    )
    distances = {
        "both_have_terms": (sum_a > 0) & (sum_b > 0),
        "cos_similarity": np.minimum(dot / (norm_a * norm_b), 1),
        "euclidean_dis": np.sqrt(sum_by_pair(abs_diff * abs_diff)),
        "braycurtis_dis": pa.array(braycurtis, mask=sum_a + sum_b == 0),
    }
    return pa.StructArray.from_arrays(list(distances.values()), list(distances))


def expand_synonyms(
    tokens: pa.ListArray, rare: pa.ListArray, common: pa.Table
) -> pa.ListArray:
    """Return each list's tokens and their synonyms, deduplicated and sorted, using (word, synonyms) lookup rows."""
    words = tokens.flatten().dictionary_encode()
    synonyms = _lookup_values(words.dictionary, rare, common)
    word_ids = words.indices.to_numpy()
    rows = owners(tokens)
    candidates = pa.concat_arrays(
        [words.dictionary, synonyms.flatten().cast(words.dictionary.type)]
    )
    vocab = pc.unique(candidates).sort()
    offsets = len(words.dictionary) + starts(list_lengths(synonyms))
    token_idx, synonym_idx = expand_ranges(offsets[word_ids], offsets[word_ids + 1])
    vocab_idx = _lookup_indices(candidates, vocab)[
        np.concatenate([word_ids, synonym_idx])
    ]
    stride = max(1, len(vocab))
    entries = np.sort(np.concatenate([rows, rows[token_idx]]) * stride + vocab_idx)
    rows, vocab_idx = np.divmod(entries[np.diff(entries, prepend=-1) != 0], stride)
    return pa.ListArray.from_arrays(
        starts(np.bincount(rows, minlength=len(tokens))), vocab.take(vocab_idx)
    )


class _SparseMasses:
    """Entries with positive mass, grouped by pair."""

    def __init__(
        self, pair: np.ndarray, word: np.ndarray, mass: np.ndarray, n_pairs: int
    ):
        has_mass = mass > 0
        self._word = word[has_mass]
        self._mass = mass[has_mass]
        self.size = np.bincount(pair[has_mass], minlength=n_pairs)
        self._start = starts(self.size)

    def padded(self, pairs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        valid_mask = np.arange(width) < self.size[pairs, None]
        entry_idx = self._start[pairs, None] + np.arange(width) * valid_mask
        return self._word[entry_idx], self._mass[entry_idx] * valid_mask


def _round_up_sizes(sizes: np.ndarray) -> np.ndarray:
    """Round sizes up to geometrically spaced buckets, so a batch has few distinct shapes and little padding."""
    return np.ceil(1.5 ** np.ceil(np.log(sizes) / np.log(1.5))).astype(int)


def _lookup_indices(words: pa.Array, vocab: pa.Array) -> np.ndarray:
    return pc.index_in(words, value_set=vocab.cast(words.type)).fill_null(-1).to_numpy()


def _lookup_values(words: pa.Array, rare: pa.ListArray, common: pa.Table) -> pa.Array:
    """Return the value for each word, or null if it is missing.

    ``words`` must be distinct. The hash table is built on ``words`` because the lookup table may be much larger.
    """
    rare_table = pa.Table.from_arrays(
        rare.flatten().flatten(), common.column_names
    ).cast(common.schema)
    keys, values = pa.concat_tables([common, rare_table]).columns
    word_idx = _lookup_indices(keys, words)
    row_idx = np.full(len(words), -1)
    row_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
    return values.take(pa.array(row_idx, mask=row_idx < 0)).combine_chunks()


def _unit_vectors(
    words: pa.Array, common: EmbeddingTable, rare: pa.StructArray
) -> EmbeddingTable:
    dim = common.vectors.shape[1]
    vectors = np.zeros((len(words), dim))
    for table in (
        common,
        EmbeddingTable(rare.field("word"), to_matrix(rare.field("vector"), dim)),
    ):
        row_idx = _lookup_indices(words, table.words)
        vectors[row_idx >= 0] = table.vectors[row_idx[row_idx >= 0]]
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    is_nonzero = norms > 0
    return EmbeddingTable(
        words.filter(is_nonzero), vectors[is_nonzero] / norms[is_nonzero, None]
    )
