"""Language resources: stop lists, sentiment word lists and word vectors."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, decode, lit

# Stop lists up to this size are inlined in query expressions. Larger ones remain DataFrames with a ``word`` column.
INLINE_STOP_WORDS = 5000

StopList = Collection[str] | DataFrame

# A zero vector has no direction, so its word is treated as out of vocabulary.
USABLE_VECTOR = "exists(vector, x -> x != 0)"


class StopLists(NamedTuple):
    """Stop words for text preprocessing, term weighting and word frequency counts."""

    basic: StopList = ()
    extended: StopList = ()
    cloud: StopList = ()


def load_stop_lists(stop_words: DataFrame) -> StopLists:
    """Load the three stop lists, of any size, from ``list_name, word`` rows."""
    entries = stop_words.select("list_name", "word").dropna()
    head_rows = entries.take(INLINE_STOP_WORDS + 1)

    def load_list(name: str) -> StopList:
        if len(head_rows) <= INLINE_STOP_WORDS:
            return tuple(
                sorted({word for list_name, word in head_rows if list_name == name})
            )
        words = entries.filter(col("list_name") == name).select("word").distinct()
        word_rows = words.take(INLINE_STOP_WORDS + 1)
        return (
            words
            if len(word_rows) > INLINE_STOP_WORDS
            else tuple(sorted(row.word for row in word_rows))
        )

    return StopLists(*map(load_list, StopLists._fields))


def decode_lexicon(lines: DataFrame) -> DataFrame:
    """Decode Latin-1 ``line_bytes`` into distinct ``word, polarity`` rows, skipping blank and comment lines."""
    word = btrim(decode("line_bytes", "ISO-8859-1"), lit(" \t\r"))
    return (
        lines.select(word.alias("word"), "polarity")
        .filter("word != '' AND NOT startswith(word, ';')")
        .distinct()
    )


def unit_vectors(word_vectors: DataFrame) -> DataFrame:
    """Return ``word, norm, unit_vector`` for every word with a non-zero vector."""
    norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS norm"
    with_norm = word_vectors.filter(USABLE_VECTOR).selectExpr("word", "vector", norm)
    unit_vector = "zip_with(vector, array_repeat(norm, size(vector)), (x, length) -> x / length) AS unit_vector"
    return with_norm.selectExpr("word", "norm", unit_vector)
