"""Text normalization and stop word removal, which produce the inputs for all pair features."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, concat_ws, expr, lower

from askalike.functions.cleaning import normalize, normalize_corrected
from askalike.functions.stopwords import strip_all, strip_alternating
from askalike.functions.tokens import words
from askalike.operators.lookup import WordLookup
from askalike.runtime.scratch import materialize
from askalike.sources.resources import StopList


def clean_texts(pairs: DataFrame, corrected: bool = False) -> DataFrame:
    """Replace ``question1`` and ``question2`` with their normalized forms, ``clean1`` and ``clean2``."""
    normalize_fn = normalize_corrected if corrected else normalize
    cleaned_df = pairs.withColumns(
        {f"clean{side}": normalize_fn(f"question{side}") for side in "12"}
    )
    return cleaned_df.drop("question1", "question2")


def stripped_texts(
    pairs: DataFrame, stop_list: StopList, corrected: bool = False
) -> DataFrame:
    """Apply :func:`clean_texts`, then add ``stripped1`` and ``stripped2`` by lowercasing and removing stop words."""
    strip_fn = strip_all if corrected else strip_alternating
    cleaned_df = clean_texts(pairs, corrected)
    df, stop_words = with_stop_words(
        cleaned_df, words(lower(concat_ws(" ", "clean1", "clean2"))), stop_list
    )
    return df.select(
        *cleaned_df.columns,
        *(
            strip_fn(f"clean{side}", stop_words).alias(f"stripped{side}")
            for side in "12"
        ),
    )


def with_stop_words(
    df: DataFrame, tokens: Column, stop_list: StopList
) -> tuple[DataFrame, Collection[str] | Column]:
    """Return the DataFrame and the stop words, as a collection or column that the text functions accept.

    If ``stop_list`` is a DataFrame, it is joined to give each ``id`` an array of the stop words in its ``tokens``.
    """
    if not isinstance(stop_list, DataFrame):
        return df, stop_list
    df = materialize(df.withColumn("_found", array_distinct(tokens))).repartition("id")
    matches = WordLookup(stop_list, "word").join(
        df.selectExpr("id", "explode(_found) AS word")
    )
    stop_words_by_id = matches.groupBy("id").agg(
        expr("collect_list(word) AS _stop_words")
    )
    return df.join(stop_words_by_id.hint("merge"), "id", "left"), expr(
        "coalesce(_stop_words, array())"
    )
