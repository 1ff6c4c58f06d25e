"""Jobs that run the corpus operators on the full tables in a folder, with production settings.

Each job returns a compact report: long outputs such as token ids and cleaned texts appear as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from askalike.llm import byte_pairs
from askalike.llm.alignment import align_tokenizers, load_vocabularies
from askalike.llm.exact_copies import find_exact_duplicates
from askalike.llm.language_model import score_texts
from askalike.llm.lines import dedup_lines
from askalike.llm.main_text import extract_main_text
from askalike.llm.mixing import mix_sources
from askalike.llm.near_copies import find_near_duplicates
from askalike.llm.neighbours import nearest_neighbours
from askalike.llm.quality import score_quality
from askalike.llm.repeats import remove_repeated_passages
from askalike.llm.secret_examples import generate_synthetic_examples
from askalike.llm.secret_scan import RULES, TAGGED, find_secrets, train_tagger

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def held_out(num_folds: int) -> str:
    """Return a SQL predicate that selects one of ``num_folds`` folds as the holdout. Null ids are never held out."""
    return f"(crc32(string(doc_id)) % {num_folds} <=> 1)"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def tokenizer_model(tokenizer_dir: str | None = None) -> bytes:
    """Build the BPE model for the multilingual 50k vocabulary."""
    return byte_pairs.build_model(
        byte_pairs.read_ranks(tokenizer_file(RANK_FILE, tokenizer_dir))
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training split (two thirds) of the quality labels."""
    return read_table(spark, folder, "labels").filter(f"NOT {held_out(3)}")


def byte_pair_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document into tokens and decode it again."""
    model = tokenizer_model(tokenizer_dir)
    encoded = byte_pairs.encode(read_table(spark, sf_dir, "documents"), model)
    return byte_pairs.decode(encoded, model).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document and report per-document statistics."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate credentials in each document using fixed rules and a tagger trained on documents from the corpus."""
    documents = read_table(spark, sf_dir, "documents")

    def format_spans(spans_sql: str) -> str:
        return f"concat_ws(',', transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)))"

    rule_spans_sql = f"filter(spans, span -> span.kind != '{TAGGED}')"
    return find_secrets(
        documents,
        train_tagger(generate_synthetic_examples(documents)),
        whole_matches=True,
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in RULES
        ),
        f"sha2({format_spans(rule_spans_sql)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents")).drop("row_key")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every line within edit distance 1 of an earlier line and report per-document statistics."""
    return dedup_lines(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(removed)) AS n_removed",
        "sha2(text, 256) AS kept_sha256",
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every embedding whose id is divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each group as kept."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents")).drop(
        "identity", "row_key"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the words each document contributes to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return mix_sources(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS).drop(
        "row_key"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of every document with a model trained on two thirds of the labels."""
    scored = score_quality(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return scored.selectExpr(
        "doc_id", f"{held_out(3)} AS held_out", "score", "predicted", "quantile"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under word-frequency and context-mixing models trained on 80% of the corpus."""
    scored = score_texts(
        read_table(spark, sf_dir, "documents"), teaches=f"NOT {held_out(5)}"
    )
    return scored.selectExpr(
        "doc_id", f"{held_out(5)} AS held_out", "* EXCEPT (doc_id)"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page, removing boilerplate."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def tokenizer_alignment(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align the tokens of a 50k byte-level and a 32k SentencePiece vocabulary in every document."""
    vocabularies = load_vocabularies(
        *(tokenizer_file(name, tokenizer_dir) for name in ALIGNED_FILES)
    )
    aligned = align_tokenizers(
        read_table(spark, sf_dir, "documents"), vocabularies
    ).documents
    return aligned.selectExpr(
        "* EXCEPT (groups)", "if(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    )
