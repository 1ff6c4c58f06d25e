"""Exact-size train/test splits for DataFrames with a unique ``id``."""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from askalike.operators.ranking import NumberedRows, nth_smallest, number_rows

HEAD_SHARE = 0.9
SHUFFLED_SHARE = 0.8
SEED = 27


class Split(NamedTuple):
    """A train/test split. ``in_train`` is a predicate on ``id``, so it also applies to derived tables."""

    rows: DataFrame
    in_train: Column
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(self.in_train)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(~self.in_train)


def mark_head_tail(
    df: DataFrame, share: float = HEAD_SHARE, n_train: int | None = None
) -> DataFrame:
    """Add ``row_no`` in ID order and ``split``, labeling the first ``n_train`` rows (``share`` if None) as train."""
    numbered_rows = number_rows(df, "id")
    return _with_split_column(
        numbered_rows, _train_size(numbered_rows.count, share, n_train)
    )


def mark_shuffled(
    df: DataFrame, share: float = SHUFFLED_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``row_no`` and ``split`` using a pseudo-random order that depends only on ``seed`` and the IDs."""
    numbered_rows = number_rows(df, shuffle_key(seed), "id")
    return _with_split_column(numbered_rows, _train_size(numbered_rows.count, share))


def split_head_tail(
    df: DataFrame, share: float = HEAD_SHARE, n_train: int | None = None
) -> Split:
    """Return the same split as :func:`mark_head_tail`, expressed as filters."""
    return _split_by_key(df, col("id"), share, n_train)


def split_shuffled(
    df: DataFrame, share: float = SHUFFLED_SHARE, seed: int = SEED
) -> Split:
    """Return the same split as :func:`mark_shuffled`, expressed as filters."""
    return _split_by_key(df, shuffle_key(seed), share)


def with_folds(df: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 0-based ``fold``, assigned round-robin in pseudo-random order so fold sizes differ by at most one."""
    return number_rows(df, shuffle_key(seed), "id").rows.selectExpr(
        *df.columns, f"int(row_no % {n_folds}) AS fold"
    )


def shuffle_key(seed: int = SEED) -> Column:
    """Hash each ``id`` to a distinct pseudo-random sort key, independent of partitioning and row order."""
    return xxhash64(lit(seed), "id")


def _split_by_key(
    df: DataFrame, key: Column, share: float, n_train: int | None = None
) -> Split:
    n_rows = df.count()
    size = _train_size(n_rows, share, n_train)
    return Split(
        df,
        key <= nth_smallest(df, key, size, n_rows) if size else lit(False),
        size,
        n_rows - size,
    )


def _train_size(n_rows: int, share: float, n_train: int | None = None) -> int:
    if not 0 <= share <= 1 or (n_train or 0) < 0:
        raise ValueError(
            "the training part must be a share between 0 and 1 or a row count of at least 0"
        )
    if n_train is not None:
        return min(n_train, n_rows)
    return math.floor(Fraction(str(share)) * n_rows)


def _with_split_column(numbered_rows: NumberedRows, n_train: int) -> DataFrame:
    return numbered_rows.rows.withColumn(
        "split", expr(f"if(row_no <= {n_train}, 'train', 'test')")
    )
