"""Byte-level BPE encoding and decoding using a published rank table.

The ranks are serialised once into a sentencepiece model, which is broadcast; its size is proportional to the
vocabulary. Encoding and decoding then run row by row, without a shuffle.
"""

from __future__ import annotations

import base64

from pyspark.sql import DataFrame

from askalike.llm.documents import texts
from askalike.llm.kernels.pieces import (
    decode_batches,
    encode_batches,
    piece_bytes,
    serialise_model,
)

# Pre-tokenization pattern for the 50k rank files. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def build_model(ranks: dict[bytes, int]) -> bytes:
    """Build a sentencepiece model that uses the ranks as token ids. All 256 single bytes must have a rank."""
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(f"the vocabulary lacks the single bytes {missing}")
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return serialise_model(
        [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)]
    )


def encode(
    documents: DataFrame, model: bytes, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each text and return ``doc_id, ids`` for every row, including duplicate rows and null document ids.

    Each match of ``pattern`` (which must have no capturing groups) is encoded independently, without special
    tokens. Texts are never truncated; a null or empty text yields no token ids. Other columns are ignored,
    and empty input returns no rows.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    return texts(documents).mapInArrow(
        lambda batches: encode_batches(batches, model_bc.value, pattern),
        "doc_id bigint, ids array<int>",
    )


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode token ids and return ``doc_id, ids, decoded`` for every row.

    ``decoded`` is binary because a token sequence may end mid-character. Null ids produce no bytes, and an
    out-of-vocabulary id fails the job. Other columns are ignored.
    """
    pieces_bc = encoded.sparkSession.sparkContext.broadcast(piece_bytes(model))
    return encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(ids AS array<int>) AS ids"
    ).mapInArrow(
        lambda batches: decode_batches(batches, pieces_bc.value),
        "doc_id bigint, ids array<int>, decoded binary",
    )
