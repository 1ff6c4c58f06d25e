"""Align two tokenizers over a corpus, as needed to transfer embeddings or logits between them.

Texts are encoded once and their packed ids are materialized. Most links join exact matches (``twins``): an A and a B
token with identical bytes, looked up in an array indexed by A id. Each task counts these in a dense vocabulary-sized
vector, so the most frequent links are never shuffled. Only the remaining pairs, which occur solely in irregular groups,
are aggregated with a shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from askalike.llm.documents import find_count_threshold, texts
from askalike.llm.kernels.links import (
    ID_BITS,
    LinkCounts,
    add_vectors,
    count_links,
    describe_texts,
    unlisted_links,
)
from askalike.llm.kernels.two_tokenizers import Vocabularies, encode_batches
from askalike.operators.lookup import Lookup, broadcast_limit
from askalike.runtime.scratch import materialize, release

_SPACE_MARK = "▁"
# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_BYTES_PER_COUNT = 16
_VECTOR_LANES = 8
_B_ID_SQL = f"pair & {2**ID_BITS - 1}L"


class Alignment(NamedTuple):
    """Alignment result: per-text statistics in ``documents``, ``a_id, b_id, n`` per linked pair in ``pair_counts``."""

    documents: DataFrame
    pair_counts: DataFrame


def load_vocabularies(a_path: str, b_path: str) -> Vocabularies:
    """Load a byte-level BPE in ``tokenizers`` JSON format (A) and a sentencepiece model that prepends a space (B)."""
    a_json = Path(a_path).read_text(encoding="utf-8")
    b_model = Path(b_path).read_bytes()
    a_config = json.loads(a_json)
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_proto=b_model)

    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(unprintable)}
    a_tokens_by_id = {
        i: token.translate(byte_decoder).encode("latin-1")
        for token, i in a_config["model"]["vocab"].items()
    }
    a_tokens_by_id |= {
        added["id"]: added["content"].encode() for added in a_config["added_tokens"]
    }
    a_bytes = [
        a_tokens_by_id.get(token_id, b"") for token_id in range(max(a_tokens_by_id) + 1)
    ]

    pieces = b_tokenizer.id_to_piece(list(range(b_tokenizer.vocab_size())))
    b_bytes = [
        (
            bytes([int(piece[3:5], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]
    # B uses byte fallback only when it has no regular piece, so insert regular pieces last to give them precedence.
    b_ids_by_token = {
        b_bytes[i]: i
        for i in sorted(range(len(pieces)), key=b_tokenizer.is_byte, reverse=True)
    }
    a_to_b_ids = np.array([b_ids_by_token.get(token, -1) for token in a_bytes])

    pre_tokenizer = a_config["pre_tokenizer"] or {}
    a_splits_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not a_config["normalizer"]
    )
    cross_word_tokens = [
        added for added in a_config["added_tokens"] if not added["special"]
    ]
    cross_word_tokens += [token for token in b_bytes if re.search(b"[^ ] ", token)]
    return Vocabularies(
        a_json,
        b_model,
        pa.array(a_bytes),
        pa.array(b_bytes),
        a_to_b_ids,
        a_splits_words and not cross_word_tokens,
    )


def align_tokenizers(documents: DataFrame, vocabularies: Vocabularies) -> Alignment:
    """Encode each text with tokenizers A and B, with a leading space and no special tokens, and align the tokens.

    A *group* ends wherever an A and a B token end at the same byte. A *link* is an overlapping pair of an A and a B
    token, and its count is the number of links between the same two ids across the corpus. For every input row, the
    result's ``documents`` has ``doc_id, n_a, n_b, n_groups, n_links``, followed by ``n_best`` (the number of links with
    the highest count for their B id, ties included), ``count_sum`` (the sum of the link counts) and ``groups`` (the ids
    formatted as ``a1,a2|b1;a3|b2,b3``).

    A text yields no tokens if it is null or empty, or if it does not round-trip through one of the tokenizers, e.g.
    when it contains U+2581. Texts are never truncated. Duplicate rows and rows with a null id are counted like any
    other. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    vocabularies_bc = spark.sparkContext.broadcast(tuple(vocabularies))
    prefixed_text_sql = f"if(text = '' OR contains(text, '{_SPACE_MARK}'), '', concat(' ', text)) AS text"
    encoded = texts(documents).selectExpr("doc_id", prefixed_text_sql)
    encoded = encoded.mapInArrow(
        _bind_broadcasts(encode_batches, vocabularies_bc),
        "doc_id bigint, a binary, b binary",
    )
    encoded = materialize(encoded.withColumn("row", monotonically_increasing_id()))

    partial_counts = materialize(
        encoded.mapInArrow(
            _bind_broadcasts(count_links, vocabularies_bc),
            "pair bigint, n bigint, vector binary",
        )
    )
    exact_match_counts = _sum_vectors(
        partial_counts.select("vector").dropna(), len(vocabularies.twins)
    )
    irregular_pairs = materialize(
        partial_counts.dropna(subset="pair").groupBy("pair").agg(F.sum("n").alias("n"))
    )
    release(partial_counts)

    threshold = find_count_threshold(
        irregular_pairs, "n", broadcast_limit(spark) // _BYTES_PER_COUNT
    )
    frequent_pair_columns = (
        column.to_numpy()
        for column in irregular_pairs.filter(f"n > {threshold}").toArrow().columns
    )
    counts_bc = spark.sparkContext.broadcast(
        (
            exact_match_counts,
            *frequent_pair_columns,
            _max_pair_counts(irregular_pairs, exact_match_counts, vocabularies),
        )
    )
    if threshold:
        unresolved_links = encoded.mapInArrow(
            _bind_broadcasts(unlisted_links, vocabularies_bc, counts_bc),
            "row bigint, pair bigint, highest bigint",
        )
        encoded = _add_rare_link_stats(
            encoded, unresolved_links, irregular_pairs.filter(f"n <= {threshold}")
        )
    else:
        encoded = encoded.selectExpr("*", "0L AS n_best", "0L AS count_sum")
    numeric_fields = ", ".join(
        f"{name} bigint"
        for name in "doc_id n_a n_b n_groups n_links n_best count_sum".split()
    )
    document_stats = encoded.mapInArrow(
        _bind_broadcasts(describe_texts, vocabularies_bc, counts_bc),
        f"{numeric_fields}, groups string",
    )

    linked_ids = np.flatnonzero(exact_match_counts)
    exact_match_pairs = spark.createDataFrame(
        pa.table(
            {
                "a_id": linked_ids,
                "b_id": vocabularies.twins[linked_ids],
                "n": exact_match_counts[linked_ids],
            }
        )
    )
    return Alignment(
        document_stats,
        exact_match_pairs.union(
            irregular_pairs.selectExpr(f"shiftright(pair, {ID_BITS})", _B_ID_SQL, "n")
        ),
    )


def _bind_broadcasts(kernel: Callable, *broadcasts: Broadcast) -> Callable:
    """Wrap a kernel so that it receives its batches, then the broadcast vocabularies and, if given, link counts."""
    tuple_types = Vocabularies, LinkCounts
    return lambda batches: kernel(
        batches,
        *(tuple_type(*bc.value) for tuple_type, bc in zip(tuple_types, broadcasts)),
    )


def _sum_vectors(vectors: DataFrame, length: int) -> np.ndarray:
    """Sum the per-task vectors, pre-aggregating in a few partitions to limit what the driver collects."""
    partial_sums = vectors.repartition(_VECTOR_LANES).mapInArrow(
        partial(add_vectors, length=length), "vector binary"
    )
    return sum(
        (np.frombuffer(row.vector, np.int64) for row in partial_sums.collect()),
        np.zeros(length, np.int64),
    )


def _max_pair_counts(
    irregular_pairs: DataFrame,
    exact_match_counts: np.ndarray,
    vocabularies: Vocabularies,
) -> np.ndarray:
    """Return the maximum pair count for each B id."""
    irregular_max = (
        irregular_pairs.groupBy(expr(f"{_B_ID_SQL} AS b_id"))
        .agg(F.max("n").alias("n"))
        .toArrow()
    )
    max_counts = np.zeros(len(vocabularies.b_bytes), np.int64)
    is_linked = exact_match_counts > 0
    max_counts[irregular_max["b_id"].to_numpy()] = irregular_max["n"].to_numpy()
    np.maximum.at(
        max_counts, vocabularies.twins[is_linked], exact_match_counts[is_linked]
    )
    return max_counts


def _add_rare_link_stats(
    encoded: DataFrame, unresolved_links: DataFrame, rare: DataFrame
) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` for the links whose pairs did not fit in the broadcast."""
    links_by_row = (
        Lookup(rare, "pair", uses="n").join(unresolved_links, "n").groupBy("row")
    )
    row_stats = Lookup(
        links_by_row.agg(
            expr("count_if(n = highest) AS n_best"), expr("sum(n) AS count_sum")
        ),
        "row",
    )
    return row_stats.join(encoded, "n_best", "count_sum", how="left").fillna(
        0, ["n_best", "count_sum"]
    )
