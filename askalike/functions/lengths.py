"""Length-based features for comparing two texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_join, greatest, length, lit, size


def length_ratio(left: Column | str, right: Column | str) -> Column:
    """Return the ratio of left to right character length, treating an empty right side as length 1."""
    return length(left) / greatest(length(right), lit(1))


def mean_token_length(tokens: Column | str) -> Column:
    """Return the mean token length in characters, or 0 if there are no tokens."""
    return length(array_join(tokens, "")) / greatest(size(tokens), lit(1))
