"""Thesaurus lookups."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    concat,
    explode,
    expr,
    lower,
    size,
)

from askalike.functions.tokens import clean_tokens
from askalike.kernels.word_bags import expand_synonyms
from askalike.operators.lookup import WordLookup


def thesaurus(synsets: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Build ``word, n_synsets, synonyms`` rows for every lowercased lemma and its inflected forms.

    A word's synonyms are the lemmas of all synsets containing its base forms, in their original case.
    """
    synset_lemmas = synsets.groupBy("synset_id").agg(
        expr("collect_set(lemma) AS lemmas")
    )
    synsets_by_base = synset_lemmas.selectExpr(
        "synset_id",
        "lemmas",
        "explode(transform(lemmas, lemma -> lower(lemma))) AS base",
    )
    inflections = word_forms.selectExpr("lower(form) AS word", "lower(lemma) AS base")
    word_to_base = inflections.union(
        synsets.selectExpr("lower(lemma)", "lower(lemma)")
    ).distinct()
    return (
        synsets_by_base.join(word_to_base, "base")
        .groupBy("word")
        .agg(
            expr("size(collect_set(synset_id)) AS n_synsets"),
            expr(
                "sort_array(array_distinct(flatten(collect_list(lemmas)))) AS synonyms"
            ),
        )
    )


def distinct_words(texts: DataFrame) -> DataFrame:
    """Return the distinct tokens of the stripped texts in a ``word`` column."""
    tokens = concat(clean_tokens("stripped1"), clean_tokens("stripped2"))
    return texts.select(explode(tokens).alias("word")).distinct()


def word_synonyms(texts: DataFrame, thesaurus_df: DataFrame) -> DataFrame:
    """Return the :func:`thesaurus` entry for each distinct token of the stripped texts, empty if unmatched."""
    return (
        distinct_words(texts)
        .join(thesaurus_df, "word", "left")
        .selectExpr(
            "word",
            "coalesce(n_synsets, 0) AS n_synsets",
            "coalesce(synonyms, array()) AS synonyms",
        )
    )


def expansions(
    texts: DataFrame, lookup: WordLookup, ignore_case: bool = False
) -> DataFrame:
    """Return ``id`` and ``expanded``, the sorted set of ``stripped1`` tokens and all their synonyms."""
    enriched_df, expanded = with_thesaurus_entries(
        texts.select("id", "stripped1"), lookup, ignore_case
    )
    return enriched_df.select("id", expanded.alias("expanded"))


def with_thesaurus_entries(
    texts: DataFrame, lookup: WordLookup, ignore_case: bool = False
) -> tuple[DataFrame, Column]:
    """Return ``texts`` with ``_rare_entries`` from the thesaurus, and the column expression for :func:`expansions`."""
    tokens = clean_tokens("stripped1")
    synonyms_expr = (
        "transform(synonyms, word -> lower(word)) AS synonyms"
        if ignore_case
        else "synonyms"
    )
    enriched_df, broadcast_entries = lookup.supply(
        texts, array_distinct(tokens), synonyms_expr, "_rare_entries"
    )

    @arrow_udf("array<string>")
    def expand(token_arrays: pa.Array, rare_entries: pa.Array) -> pa.Array:
        return expand_synonyms(token_arrays, rare_entries, broadcast_entries.value)

    return enriched_df, expand(tokens, "_rare_entries")


def synonym_overlap(ignore_case: bool = False) -> Column:
    """Count the distinct tokens of ``clean2`` that appear in ``expanded``."""
    return size(
        array_intersect(
            "expanded", clean_tokens(lower("clean2") if ignore_case else "clean2")
        )
    )
