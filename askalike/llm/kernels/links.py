"""Vectorised alignment of two tokenisations (A and B) of the same bytes.

The union of the A and B token boundaries splits the bytes into segments. Each segment lies in exactly one A token
and one B token, and so defines one link. An id pair is packed into one integer, with the A id in the high bits.
A link is an exact match if its B token is the equivalent of its A token in ``Vocabularies.twins``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from askalike.kernels.arrays import chunk_by_size, starts
from askalike.llm.kernels.text import flat_bytes, rebatch_by_bytes, to_binary
from askalike.llm.kernels.two_tokenizers import Vocabularies

ID_BITS = 32

_CHUNK_BYTES = 1 << 18
_PAIRS_PER_MERGE = 3_000_000
_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3


class LinkCounts(NamedTuple):
    """Corpus-wide link counts.

    ``of_twins`` counts exact matches per A id, ``of_pairs`` counts the most frequent other ``pairs``, and
    ``highest`` is the maximum pair count per B id.
    """

    of_twins: np.ndarray
    pairs: np.ndarray
    of_pairs: np.ndarray
    highest: np.ndarray


class Links:
    """The links of a batch of packed ``a, b`` ids, in text order. The links of text ``i`` start at ``first[i]``."""

    def __init__(self, batch: pa.RecordBatch, vocabularies: Vocabularies):
        dtype = vocabularies.id_type
        (a_data, a_offsets), (b_data, b_offsets) = flat_bytes(batch["a"]), flat_bytes(
            batch["b"]
        )
        self.a_ids = a_data.view(dtype).astype(np.int64)
        self.a_first = a_offsets // dtype.itemsize
        self.b_ids = b_data.view(dtype).astype(np.int64)
        self.b_first = b_offsets // dtype.itemsize
        a_token_offsets = starts(
            pc.binary_length(vocabularies.a_bytes).to_numpy().take(self.a_ids)
        )
        end_flags = np.zeros(a_token_offsets[-1] + 1, np.uint8)
        end_flags[a_token_offsets[1:]] = _A_ENDS
        end_flags[
            np.cumsum(
                pc.binary_length(vocabularies.b_bytes).to_numpy().take(self.b_ids)
            )
        ] += _B_ENDS
        bounds = np.flatnonzero(end_flags > 0)
        self.ends, self.first = end_flags.take(bounds), np.searchsorted(
            bounds, a_token_offsets[self.a_first], "right"
        )
        self.a = self.a_ids.take(starts(self.ends != _B_ENDS)[:-1])
        self.b = self.b_ids.take(starts(self.ends != _A_ENDS)[:-1])
        self.is_twin = vocabularies.twins.take(self.a) == self.b

    def irregular(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and packed id pairs of the links that are not exact matches."""
        indices = np.flatnonzero(~self.is_twin)
        return indices, self.a.take(indices) << ID_BITS | self.b.take(indices)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(starts(values)[self.first])

    def groups(self, labels: pa.Array, a_vocab_size: int) -> pa.Array:
        """Format each text's alignment groups as ``a1,a2|b1;a3|b2,b3``.

        ``labels`` has two entries per id: one followed by a comma, and one by the group terminator.
        """
        a_is_last, b_is_last = (
            self.ends[self.ends != other] == _BOTH_END for other in (_B_ENDS, _A_ENDS)
        )
        sizes = np.column_stack(
            [
                np.diff(np.flatnonzero(is_last), prepend=-1)
                for is_last in (a_is_last, b_is_last)
            ]
        )
        is_b = np.repeat(np.tile([False, True], len(sizes)), sizes.ravel())
        label_indices = np.empty(len(is_b), np.int32)
        label_indices[np.flatnonzero(~is_b)] = 2 * self.a_ids + a_is_last
        label_indices[np.flatnonzero(is_b)] = (
            2 * (a_vocab_size + self.b_ids) + b_is_last
        )
        data, offsets = flat_bytes(labels.take(label_indices))
        return pc.ascii_rtrim(
            to_binary(data, offsets[self.a_first + self.b_first]).view(pa.string()), ";"
        )


def count_links(
    batches: Iterable[pa.RecordBatch], vocabularies: Vocabularies
) -> Iterator[pa.RecordBatch]:
    """Yield partial ``pair, n`` counts of irregular links, then one row with the task's exact-match ``vector``."""
    match_counts = np.zeros(len(vocabularies.twins), np.int64)

    def iter_irregular_pairs() -> Iterator[np.ndarray]:
        for batch in rebatch_by_bytes(batches, _CHUNK_BYTES, "a"):
            links = Links(batch, vocabularies)
            match_counts[:] += np.bincount(
                links.a[links.is_twin], minlength=len(match_counts)
            )
            yield links.irregular()[1]

    for chunk in chunk_by_size(iter_irregular_pairs(), len, _PAIRS_PER_MERGE):
        pairs, pair_counts = np.unique(np.concatenate(chunk), return_counts=True)
        yield pa.record_batch(
            {
                "pair": pairs,
                "n": pair_counts,
                "vector": pa.nulls(len(pair_counts), pa.binary()),
            }
        )
    null_column = pa.nulls(1, pa.int64())
    yield pa.record_batch(
        {"pair": null_column, "n": null_column, "vector": [match_counts.tobytes()]}
    )


def add_vectors(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the element-wise sum of all packed vectors."""
    vectors = (
        np.frombuffer(vector.as_buffer(), np.int64)
        for batch in batches
        for vector in batch["vector"]
    )
    yield pa.record_batch(
        {"vector": [sum(vectors, np.zeros(length, np.int64)).tobytes()]}
    )


def unlisted_links(
    batches: Iterable[pa.RecordBatch], vocabularies: Vocabularies, counts: LinkCounts
) -> Iterator[pa.RecordBatch]:
    """Yield ``row, pair, highest`` for each link whose pair is missing from ``counts``."""
    pair_index = pd.Index(counts.pairs)
    for batch in rebatch_by_bytes(batches, _CHUNK_BYTES, "a"):
        links = Links(batch, vocabularies)
        idx, pairs = links.irregular()
        missing = pair_index.get_indexer(pairs) < 0
        rows = batch["row"].take(
            np.searchsorted(links.first, idx[missing], "right") - 1
        )
        yield pa.record_batch(
            {
                "row": rows,
                "pair": pairs[missing],
                "highest": counts.highest[links.b[idx[missing]]],
            }
        )


def describe_texts(
    batches: Iterable[pa.RecordBatch], vocabularies: Vocabularies, counts: LinkCounts
) -> Iterator[pa.RecordBatch]:
    """Yield the alignment statistics and groups of each text.

    The input ``n_best`` and ``count_sum`` columns already hold the contribution of links missing from ``counts``.
    """
    pair_index = pd.Index(counts.pairs)
    pair_counts = np.append(counts.of_pairs, 0)
    a_size = len(vocabularies.a_bytes)
    sides = (a_size, ",|"), (len(vocabularies.b_bytes), ",;")
    labels = pa.array(
        [
            f"{token_id}{sep}"
            for size, seps in sides
            for token_id in range(size)
            for sep in seps
        ]
    )
    for batch in rebatch_by_bytes(batches, _CHUNK_BYTES, "a"):
        links = Links(batch, vocabularies)
        (idx, pairs), link_counts = links.irregular(), counts.of_twins.take(links.a)
        link_counts[idx] = pair_counts.take(pair_index.get_indexer(pairs))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_a": np.diff(links.a_first),
                "n_b": np.diff(links.b_first),
                "n_groups": links.per_text(links.ends == _BOTH_END),
                "n_links": np.diff(links.first),
                "n_best": links.per_text(link_counts == counts.highest.take(links.b))
                + batch["n_best"].to_numpy(),
                "count_sum": links.per_text(link_counts)
                + batch["count_sum"].to_numpy(),
                "groups": links.groups(labels, a_size),
            }
        )
