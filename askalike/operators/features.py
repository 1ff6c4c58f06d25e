"""The twelve features that the classifier uses to detect duplicates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline

from askalike.functions.edits import edit_distance
from askalike.functions.lengths import length_ratio, mean_token_length
from askalike.functions.tokens import clean_tokens
from askalike.operators.distances import DISTANCES, with_term_weights
from askalike.operators.lookup import WordLookup
from askalike.operators.sentiment import build_polarity_lookup, sentiment_counts
from askalike.operators.synonyms import (
    synonym_overlap,
    thesaurus,
    with_thesaurus_entries,
)
from askalike.operators.tfidf import Vocabulary
from askalike.operators.wmd import WordSpace
from askalike.runtime.parallel import concurrently, partition_texts

# The classifier's inputs, in feature vector order.
FEATURES = (
    "char_length_ratio",
    "num_syn_words",
    "wmd",
    "lev_dist",
    "q1_ave_token_length",
    "diff_ave_token_length",
    "diff_num_tokens",
    "cos_similarity",
    "euclidean_dis",
    "braycurtis_dis",
    "num_pos_diff",
    "num_neg_diff",
)

# Features that are computed together, and so can only be skipped as a group.
FEATURE_FAMILIES = {
    "tfidf": DISTANCES,
    "wmd": ("wmd",),
    "synonyms": ("num_syn_words",),
    "edit": ("lev_dist",),
    "sentiment": ("num_pos_diff", "num_neg_diff"),
    "lengths": (
        "char_length_ratio",
        "q1_ave_token_length",
        "diff_ave_token_length",
        "diff_num_tokens",
    ),
}

# Stripped texts that are treated as missing values.
MISSING_TEXTS = ("", "nan", "null")


class LanguageResources(NamedTuple):
    """Language resources, prepared once and reused across feature tables."""

    thesaurus: WordLookup
    lexicon: WordLookup
    word_space: WordSpace

    @classmethod
    def of(
        cls,
        synsets: DataFrame,
        word_forms: DataFrame,
        lexicon: DataFrame,
        word_vectors: DataFrame,
    ) -> LanguageResources:
        resources = concurrently(
            synsets.sparkSession,
            lambda: WordLookup(thesaurus(synsets, word_forms), "word"),
            lambda: build_polarity_lookup(lexicon),
            lambda: WordSpace(word_vectors),
        )
        return cls(*resources)


def with_lengths(texts: DataFrame) -> DataFrame:
    """Add the length ratio of the clean texts, and token length and count features of the stripped texts."""
    tokenized = texts.withColumns(
        {f"_tokens{side}": clean_tokens(f"stripped{side}") for side in "12"}
    )
    lengths = tokenized.withColumns(
        {
            "char_length_ratio": length_ratio("clean1", "clean2"),
            "q1_ave_token_length": mean_token_length("_tokens1"),
            "q2_ave_token_length": mean_token_length("_tokens2"),
        }
    )
    return lengths.selectExpr(
        "* EXCEPT (_tokens1, _tokens2)",
        "abs(q1_ave_token_length - q2_ave_token_length) AS diff_ave_token_length",
        "abs(size(_tokens1) - size(_tokens2)) AS diff_num_tokens",
    )


def with_edit_distance(texts: DataFrame) -> DataFrame:
    """Add ``lev_dist``, the character edit distance between the whole stripped texts."""
    return texts.withColumn("lev_dist", edit_distance("stripped1", "stripped2"))


def feature_table(
    texts: DataFrame,
    vocabulary: Vocabulary,
    resources: LanguageResources,
    corrected: bool = False,
) -> DataFrame:
    """Add all :data:`FEATURES`, their underlying per-side values and ``is_complete`` to materialized texts.

    The texts are partitioned by ``id`` and joined to any lookup entries that are not broadcast. Distances and synonyms
    are then computed in a single batched Python UDF pass, so Spark never groups or sorts by word.
    """
    partitioned = partition_texts(texts, "id")
    sentiment = sentiment_counts(
        texts if resources.lexicon.fits else partitioned, resources.lexicon, corrected
    )
    # Every pair has counts, but only an outer join can be optimized out of the passes that read just the words.
    with_sentiment = partitioned.join(sentiment.hint("shuffle_hash"), "id", "left")
    df, distances = with_term_weights(with_sentiment, vocabulary)
    df, expanded = with_thesaurus_entries(
        df, resources.thesaurus, ignore_case=corrected
    )
    df = with_edit_distance(resources.word_space.with_distance(df))
    df = df.withColumns({"expanded": expanded, "_distances": distances})
    # Explode the result so that Spark does not re-evaluate the UDF in a downstream filter.
    df = df.select(
        *with_sentiment.columns,
        "wmd",
        "lev_dist",
        "expanded",
        inline(array("_distances")),
    )
    df = with_lengths(df.drop("both_have_terms"))
    return df.withColumns(
        {
            "num_syn_words": synonym_overlap(ignore_case=corrected),
            "is_complete": is_complete(),
        }
    )


def is_complete() -> Column:
    """Return whether a pair is usable for training: neither stripped text is missing and no feature is null."""
    has_texts = ~col("stripped1").isin(*MISSING_TEXTS) & ~col("stripped2").isin(
        *MISSING_TEXTS
    )
    return has_texts & col("braycurtis_dis").isNotNull()
