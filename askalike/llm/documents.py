"""Shared helpers for corpus operators: selecting document columns and applying results back to the full rows.

Operators read only ``doc_id`` and ``text``, so other input columns cannot collide with their internal
columns. Null text is treated as empty. Ids may be null or duplicated, so rows are identified by ``row_key``:
the id combined with a hash of the text.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from askalike.operators.lookup import Lookup
from askalike.runtime.settings import overriding

TEXT_SQL = "coalesce(text, '')"
ROW_KEY_TYPE = "struct<doc_id: bigint, version: bigint>"
ROW_KEY_SQL = f"cast(struct(doc_id, xxhash64({TEXT_SQL})) AS {ROW_KEY_TYPE}) AS row_key"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def texts(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id, text`` and any additional SQL expressions."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_SQL} AS text", *extra_exprs
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``row_key, text``."""
    return documents.selectExpr(ROW_KEY_SQL, f"{TEXT_SQL} AS text")


def replicate_rows(documents: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Drop or replicate full rows of ``documents``.

    ``copy_counts`` has a ``row_key`` and a number of ``copies`` for each row. The output row count for a key
    is the sum of its ``copies``. Only keys whose row count changes are joined.
    """
    totals = copy_counts.groupBy("row_key").agg(
        expr("count(1) AS n"), expr("sum(int(copies)) AS copies")
    )
    changes = Lookup(
        totals.filter("copies != n"),
        "row_key",
        uses="n",
        uneven="count_if(copies % n != 0)",
    )
    joined = changes.join(
        documents.selectExpr(ROW_KEY_SQL, "struct(*) AS row"), "n", "copies", how="left"
    )
    rows_with_counts = joined.selectExpr("row", "coalesce(copies DIV n, 1) AS times")
    if changes.stats["uneven"]:
        remainder_rows = joined.filter("copies % n != 0").dropDuplicates(["row_key"])
        rows_with_counts = rows_with_counts.union(
            remainder_rows.selectExpr("row", "copies % n")
        )
    return rows_with_counts.selectExpr(
        "row", "explode(array_repeat(0, int(times)))"
    ).select("row.*")


def num_splits(total: int | None, target_size: int) -> int:
    """Return how many splits of ``total`` are needed for an average size of at most ``target_size``."""
    return max(1, -(-(total or 0) // target_size))


def find_count_threshold(df: DataFrame, count_col: str, max_rows: int) -> int:
    """Return the threshold on ``count_col`` that at most ``max_rows`` rows exceed.

    The unpartitioned window stays small: counts that sum to N have fewer than sqrt(2N) distinct values.
    """
    cumulative = (
        df.groupBy(count_col)
        .count()
        .selectExpr(count_col, f"sum(count) OVER (ORDER BY {count_col} DESC) AS rows")
    )
    return cumulative.filter(f"rows > {max_rows}").agg(F.max(count_col)).first()[0] or 0


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at a few megabytes. By default a batch has 10,000 rows, regardless of row size."""
    return overriding(spark, _BATCH_SETTING, str(_BATCH_BYTES))


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by the hash column ``lot``, pre-filtering so that few reach the final task."""
    return (
        df.filter(f"pmod(lot, {max(1, df.count())}) < {2 * max_rows}")
        .orderBy("lot")
        .limit(max_rows)
    )


def sample_texts(documents: DataFrame, max_texts: int, max_chars: int) -> list[str]:
    """Sample up to ``max_texts`` whole texts by hash, totalling at most ``max_chars``, for fitting small models."""
    hashed_texts = texts(documents, "xxhash64(doc_id, text) AS lot")
    selected_hashes = []
    for row_hash, num_chars in sample_by_hash(
        hashed_texts.selectExpr("lot", "length(text)"), max_texts
    ).collect():
        if 0 < num_chars <= max_chars:
            selected_hashes.append(row_hash)
            max_chars -= num_chars
    return [
        text
        for _, text in sorted(
            hashed_texts.filter(col("lot").isin(selected_hashes))
            .select("lot", "text")
            .distinct()
            .collect()
        )
    ]
