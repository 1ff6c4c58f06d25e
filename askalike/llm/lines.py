"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Exact duplicates are collapsed first, so even a line that appears in a third of all documents is joined only once. The
distinct lines are then filtered to those that share a piece (substring) with a line of similar length. No matches are
lost, because k edits leave at least one of k + 1 pieces intact. The candidates are expanded into all their variants
(``kernels.variants``) and joined on them. Each match is verified by its edit distance to the earliest line with that
variant, and the earliest line is kept.
"""

from __future__ import annotations

from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, length, lit

from askalike.llm.dealing import group_by_bucket
from askalike.llm.documents import select_keyed_texts, num_splits
from askalike.llm.kernels.packs import pack_schema
from askalike.llm.kernels.variants import (
    VARIANT,
    partition_variants,
    earliest_partners,
    within_edit_distance,
)
from askalike.operators.lookup import Lookup
from askalike.runtime.scratch import (
    shuffle_cleanup,
    materialize,
    materialize_with_metrics,
)

VARIANTS_PER_BUCKET = 500_000

_LINES = r"split(text, '\\n')"
_DIGEST = "substring(unhex(sha2(line, 256)), 1, 16) AS digest"


def dedup_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_chars: int = 1,
    variants_per_bucket: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Deduplicate lines across the corpus and return ``doc_id, n_lines, removed, text, row_key`` for every row.

    Texts are split on line feeds, and lines are ordered by document ID, then by position. A line is removed if any
    earlier input line, even a removed one, is within ``max_edits`` character insertions, deletions or substitutions.
    ``removed`` lists the zero-based indices of the removed lines, and ``text`` joins the remaining ones. Blank lines
    and lines shorter than ``min_chars`` are excluded from matching. A line of n characters has about
    (2n) ** max_edits variants, so ``max_edits`` above 2 is only practical for short lines.

    A null text is treated as empty, which counts as one blank line. Lines are never truncated for comparison. Lines
    from rows with the same ID are ordered by position alone, so duplicate rows get the same result. Rows with a null ID
    are excluded from matching. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_keyed_texts(documents)
    with shuffle_cleanup(documents.sparkSession):
        texts_with_id = texts.filter("row_key.doc_id IS NOT NULL")
        lines = texts_with_id.selectExpr(
            "row_key", f"posexplode({_LINES}) AS (line_no, line)"
        )
        lines = lines.filter(
            rf"line RLIKE r'[^\x20\x09-\x0D]' AND substring(line, {min_chars}, 1) != ''"
        )
        lines = lines.withColumn("chars", length("line"))
        lines = materialize(
            lines.selectExpr(
                "row_key", "line_no", _DIGEST, f"{_piece_keys(max_edits)} AS pieces"
            )
        )

        first_occurrence_sql = (
            "min(struct(row_key.doc_id, line_no, row_key, pieces)) AS first"
        )
        distinct = lines.groupBy("digest").agg(
            expr("count(1) AS n"), expr(first_occurrence_sql)
        )
        distinct = materialize(distinct.select("digest", "n", "first.*"))
        near_dups = (
            _find_near_duplicate_lines(
                _candidate_lines(distinct, texts), max_edits, variants_per_bucket
            )
            if max_edits
            else None
        )
        duplicates = (
            distinct.join(near_dups, "digest", "left")
            if near_dups
            else distinct.withColumn("is_near", lit(False))
        )
        duplicates = duplicates.filter("n > 1 OR is_near").select(
            "digest", "n", "doc_id", "line_no", "is_near"
        )

        matched = Lookup(duplicates, "digest", uses="n").join(
            lines, "struct(doc_id, line_no) AS first", "is_near"
        )
        removed = matched.filter(
            "is_near OR struct(row_key.doc_id, line_no) > first"
        ).groupBy("row_key")
        removed = Lookup(
            removed.agg(expr("sort_array(collect_set(line_no)) AS removed")), "row_key"
        )

    doc_lines = removed.join(texts, "removed", how="left")
    doc_lines = doc_lines.selectExpr(
        "row_key", f"{_LINES} AS lines", "coalesce(removed, array()) AS removed"
    )
    retained_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), at -> lines[at])"
    return doc_lines.selectExpr(
        "row_key.doc_id",
        "bigint(size(lines)) AS n_lines",
        "removed",
        rf"concat_ws('\n', {retained_sql}) AS text",
        "row_key",
    )


def _piece_keys(max_edits: int) -> str:
    """Build the SQL for a line's blocking keys. Any two lines within ``max_edits`` share at least one key.

    Both lines are split into ``max_edits + 1`` pieces based on the length of the shorter line. The first piece is a
    prefix and the last is a suffix. Edits can shift the middle pieces, so those get a key for each possible offset.
    """
    keys = []
    for shorter_len in (f"(chars - {delta})" for delta in range(max_edits + 1)):
        size = f"int({shorter_len} DIV {max_edits + 1})"
        pieces = [(0, f"left(line, {size})"), (max_edits, f"right(line, {size})")]
        pieces += [
            (
                index,
                f"substring(line, greatest(1, 1 + {index} * {size} + {shift}), {size})",
            )
            for index in range(1, max_edits)
            for shift in range(-max_edits, max_edits + 1)
        ]
        keys += [
            f"xxhash64({shorter_len}, {index}, {piece})" for index, piece in pieces
        ]
    return (
        f"array({', '.join(keys)})"
        if max_edits < 2
        else f"array_distinct(array({', '.join(keys)}))"
    )


def _candidate_lines(distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``doc_id, line_no, line`` for the distinct lines that share a blocking key with another line."""
    pieces = distinct.selectExpr("row_key", "line_no", "explode(pieces) AS piece")
    shared = Lookup(
        pieces.groupBy("piece").count().filter("count > 1"), "piece", uses="count"
    )
    candidates = Lookup(
        shared.join(pieces)
        .groupBy("row_key")
        .agg(expr("collect_set(line_no) AS wanted")),
        "row_key",
    )
    doc_lines = candidates.join(texts, "wanted").selectExpr(
        "row_key.doc_id", "wanted", f"explode(array({_LINES})) AS lines"
    )
    return doc_lines.selectExpr(
        "doc_id",
        "inline(transform(wanted, at -> named_struct('line_no', at, 'line', lines[at])))",
    )


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, variants_per_bucket: int
) -> DataFrame:
    """Return ``digest, is_near`` for the lines within ``max_edits`` of an earlier, non-identical line."""
    estimate_sql = f"bigint(sum(power(2 * length(line) + 1, {max_edits})) / {factorial(max_edits - 1)})"
    lines, stats = materialize_with_metrics(lines, variants=estimate_sql)
    buckets = num_splits(stats["variants"], variants_per_bucket)
    variants = lines.mapInArrow(
        lambda batches: partition_variants(batches, max_edits, buckets),
        pack_schema(VARIANT, buckets),
    )
    schema = "doc_id bigint, line_no int, other_id bigint, other_no int"
    candidates = group_by_bucket(variants, VARIANT, buckets).applyInArrow(
        earliest_partners, schema
    )

    @arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [
                within_edit_distance(*pair, max_edits)
                for pair in zip(left.to_pylist(), right.to_pylist())
            ],
            pa.bool_(),
        )

    pairs = candidates.distinct().join(
        lines.toDF("other_id", "other_no", "other"), ["other_id", "other_no"]
    )
    verified = pairs.join(lines, ["doc_id", "line_no"]).filter(
        is_near_duplicate("line", "other")
    )
    return verified.selectExpr(_DIGEST, "true AS is_near").distinct()
