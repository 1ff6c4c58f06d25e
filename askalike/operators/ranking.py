"""Exact global row numbers without a single-partition sort."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
)

from askalike.runtime.scratch import materialize_with_metrics

# monotonically_increasing_id() stores the row position in this many low bits and the partition ID above them.
_POSITION_BITS = 33

_SKETCH_ACCURACY = 10_000
_MAX_ROWS_TO_SORT = 100_000


class NumberedRows(NamedTuple):
    rows: DataFrame
    count: int


def number_rows(df: DataFrame, *order_by: Column | str) -> NumberedRows:
    """Add a 1-based ``row_no`` in the given sort order and return the rows with their count.

    Each range partition is numbered independently, then offset by the row counts of the preceding
    partitions; the offset table has one row per shuffle partition. End ``order_by`` with a unique
    column so that a skewed value can span multiple partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df, stats = materialize_with_metrics(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_range", shiftright("_place", _POSITION_BITS))
    partition_offsets = (
        indexed_df.groupBy("_range")
        .count()
        .selectExpr("_range", "sum(count) OVER (ORDER BY _range) - count AS _offset")
    )
    numbered_df = indexed_df.join(broadcast(partition_offsets), "_range").selectExpr(
        *df.columns,
        f"_offset + _place - shiftleft(_range, {_POSITION_BITS}) + 1 AS row_no",
    )
    return NumberedRows(numbered_df, stats["rows"])


def nth_smallest(df: DataFrame, key: Column, rank: int, n_rows: int) -> int:
    """Return the integer ``key`` at the 1-based ascending ``rank`` among ``n_rows`` rows.

    Approximate quantiles repeatedly narrow the range of candidate keys, so only a small subset is ever sorted.
    """
    keys = df.select(key.alias("key"))
    while n_rows > _MAX_ROWS_TO_SORT:
        margin = 2 / _SKETCH_ACCURACY + 1 / n_rows
        quantiles = [max(0.0, rank / n_rows - margin), min(1.0, rank / n_rows + margin)]
        low, high = keys.select(
            percentile_approx("key", quantiles, _SKETCH_ACCURACY)
        ).first()[0]
        in_range = f"key > {low} AND key < {high}"
        n_preceding, n_rows = keys.selectExpr(
            f"count_if(key <= {low})", f"count_if({in_range})"
        ).first()
        if not n_preceding < rank <= n_preceding + n_rows:
            return low if rank <= n_preceding else high
        keys = keys.filter(in_range)
        rank = rank - n_preceding
    return keys.orderBy("key").limit(rank).agg(F.max("key")).first()[0]
