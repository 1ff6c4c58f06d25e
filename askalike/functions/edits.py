"""Edit distance between texts of any length."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, when

from askalike.kernels.edit_bands import edit_distances

# Up to this many cells, computing full distance matrices in a batch is faster than the per-pair banded algorithm.
SMALL_TABLE_CELLS = 200 * 200


def edit_distance(
    left: str, right: str, max_full_table_cells: int = SMALL_TABLE_CELLS
) -> Column:
    """Return the Levenshtein distance between two columns, in code points, or null if either is null.

    Spark's built-in function visits every matrix cell, even with a threshold. This bit-parallel version computes
    64 cells per step for every short pair in a batch, and handles long near-duplicates in roughly linear time.
    """

    @arrow_udf("int")
    def edit_distance_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return edit_distances(left_texts, right_texts, max_full_table_cells)

    # Spark inlines a column that is referenced only once, and cannot pass an expression with lambdas to a Python UDF.
    return when(col(left) == col(right), 0).otherwise(edit_distance_udf(left, right))
