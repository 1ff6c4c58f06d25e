"""Change detection and deduplication for late-arriving, duplicate or corrected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, struct


def latest_per_id(rows: DataFrame) -> DataFrame:
    """Return the latest row for each ``id``, ordered by ``file_id`` and then by ``record_no`` if present.

    A null ``file_id`` marks a row from the original table, which any ingested row supersedes.
    """
    order_cols = [name for name in ("file_id", "record_no") if name in rows.columns]
    output_cols = [name for name in rows.columns if name != "record_no"]
    return (
        rows.groupBy("id")
        .agg(max_by(struct(*output_cols), struct(*order_cols)).alias("row"))
        .select("row.*")
    )


def content_fingerprint() -> Column:
    """Return a SHA-256 hash of a pair's texts and label. Null and empty texts hash differently."""
    return expr("unhex(sha2(to_json(struct(question1, question2, is_duplicate)), 256))")


def filter_new_rows(rows: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``history``.

    The history is first semi-joined to the incoming keys. For a small batch Spark broadcasts those keys,
    so the history is only scanned for one column and is never shuffled.
    """
    existing_keys = (
        history.select(key).join(rows.select(key), key, "left_semi").distinct()
    )
    return rows.join(existing_keys, key, "left_anti").select(*rows.columns)
