"""Convert raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes a Spark session, the previous stage's output, and the input data directory. All stages except
the last preserve the columns of ``documents``, including extra columns, regardless of their names or null values.
Every stage processes texts of any length without truncation and returns no rows for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from askalike.llm import byte_pairs
from askalike.llm.exact_copies import drop_exact_duplicates
from askalike.llm.mixing import mixed_documents
from askalike.llm.near_copies import drop_near_duplicates
from askalike.llm.quality import drop_low_quality
from askalike.llm.queries import (
    SOURCE_WEIGHTS,
    read_table,
    tokenizer_model,
    training_labels,
)
from askalike.runtime.scratch import materialize_and_clean_up, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty. Identical texts get the same score, so duplicate rows are all kept or all dropped.
    Rows that score exactly at the threshold are kept. Rows with a null ID are scored but excluded from training.
    """
    return drop_low_quality(docs, training_labels(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by case-insensitive text, keeping the largest ID. Null IDs sort lowest.

    Null and empty texts are treated as equal. Exactly one row per group is kept, even for identical rows or tied IDs.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by shared five-word shingles and keep the smallest ID in each cluster, nulls last.

    Documents with null text or no words never match and are all kept. Otherwise, one row per cluster is kept, even for
    identical rows or tied IDs.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source's share of words matches its weight. Copies keep their ID.

    Null is treated as a separate source. Documents with null text or no words are dropped. Duplicate rows and rows with
    a null ID are sampled individually. Sampling ties are broken by ID and text, so results are deterministic.
    """
    return mixed_documents(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates and rows with a null ID, and return ``doc_id, n_tokens, ids``.

    Null or empty text has no tokens. Tied BPE merges are applied leftmost first. Other columns are dropped.
    """
    return byte_pairs.encode(docs, tokenizer_model()).selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``. Each result is materialized as Parquet and deleted once no longer needed."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs
