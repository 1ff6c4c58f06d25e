"""Sublinear TF-IDF over the stripped texts of each pair, and the distances between its two sides."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_union, arrow_udf, col, expr, inline

from askalike.functions.tokens import words
from askalike.kernels.word_bags import term_distances
from askalike.operators.tfidf import Vocabulary, document_frequencies, idf
from askalike.sources.resources import StopList

DISTANCES = ("cos_similarity", "euclidean_dis", "braycurtis_dis")

_MEASURES = f"struct<both_have_terms: boolean, {', '.join(f'{name}: double' for name in DISTANCES)}>"


def side_documents(texts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each pair into two ``id, side, terms`` documents. Term filtering is left to the vocabulary."""
    sides = texts.selectExpr(
        "id", *keep, "posexplode(array(stripped1, stripped2)) AS (place, text)"
    )
    return sides.select(
        "id", *keep, expr("place + 1 AS side"), words("text").alias("terms")
    )


def side_vocabulary(texts: DataFrame, n_pairs: int, stop_list: StopList) -> DataFrame:
    """Return ``term, df, idf`` for words of two or more characters, excluding stop words."""
    term_stats = (
        document_frequencies(side_documents(texts))
        .filter("length(term) >= 2")
        .withColumn("idf", idf(2 * n_pairs))
    )
    if isinstance(stop_list, DataFrame):
        return term_stats.join(stop_list.toDF("term"), "term", "left_anti")
    return term_stats.filter(~col("term").isin(list(stop_list)))


def pair_distances(
    texts: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``id``, the ``keep`` columns, and the :data:`DISTANCES` between the unit vectors of the two sides.

    One side without terms gives 0, 1 and 1, and two give 0, 0 and null; ``both_have_terms`` is false in either case.
    """
    df, distances = with_term_weights(
        texts.select("id", *keep, "stripped1", "stripped2"), vocabulary
    )
    # Explode the result so that Spark does not re-evaluate the UDF in a downstream filter.
    return df.select("id", *keep, inline(array(distances)))


def with_term_weights(
    texts: DataFrame, vocabulary: Vocabulary
) -> tuple[DataFrame, Column]:
    """Return the materialized texts with ``_rare_terms``, and a struct column of the :func:`pair_distances` metrics."""
    df, idf_broadcast = vocabulary.supply(
        texts, array_union(words("stripped1"), words("stripped2")), "idf", "_rare_terms"
    )

    @arrow_udf(_MEASURES)
    def compare_terms(
        left: pa.Array, right: pa.Array, rare_terms: pa.Array
    ) -> pa.Array:
        return term_distances(left, right, rare_terms, idf_broadcast.value)

    return df, compare_terms("stripped1", "stripped2", "_rare_terms")
