"""Jobs that compute individual pair feature families and the full feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askalike.operators import distances, sentiment, synonyms
from askalike.operators.features import (
    FEATURES,
    feature_table,
    with_edit_distance,
    with_lengths,
)
from askalike.operators.inflections import with_inferred_forms
from askalike.operators.lookup import WordLookup
from askalike.operators.ranking import number_rows
from askalike.operators.wmd import WordSpace
from askalike.plans import steps
from askalike.runtime.parallel import concurrently, partition_texts
from askalike.runtime.scratch import materialize
from askalike.sources.dataset import Dataset
from askalike.sources.resources import decode_lexicon
from askalike.sources.store import Output

__all__ = [
    "length_features",
    "edit_distance",
    "synonym_expansion",
    "synonym_overlap",
    "synonym_overlap_inflected",
    "sentiment_counts",
    "word_movers_distance",
    "wmd_approx",
    "wmd_lower_bound",
    "tfidf_vocabulary",
    "tfidf_sublinear",
    "pair_distances",
    "pair_features",
    "pair_features_corrected",
    "features_complete",
    "features_scaled",
    "incoming_pair_features",
]


def length_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two questions of each pair by character count, token length and token count."""
    lengths = with_lengths(steps.prepared_texts(Dataset(spark, data_dir)))
    token_length_columns = (
        "q1_ave_token_length",
        "q2_ave_token_length",
        "diff_ave_token_length",
    )
    return lengths.select(
        "id", "char_length_ratio", *token_length_columns, "diff_num_tokens"
    )


def edit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the character edit distance between the stripped questions of each pair."""
    return with_edit_distance(steps.prepared_texts(Dataset(spark, data_dir))).select(
        "id", "lev_dist"
    )


def synonym_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each left question into the set of its words and all their synonyms."""
    data = Dataset(spark, data_dir)
    return synonyms.expansions(
        steps.prepared_texts(data).repartition("id"), _load_thesaurus(data)
    )


def synonym_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the right question's words that occur in the left question or among its synonyms."""
    data = Dataset(spark, data_dir)
    projected = steps.prepared_texts(data).select("id", "stripped1", "clean2")
    texts, thesaurus = concurrently(
        spark,
        lambda: partition_texts(materialize(projected), "id"),
        lambda: _load_thesaurus(data),
    )
    return _compute_synonym_overlap(texts, thesaurus)


def synonym_overlap_inflected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``synonym_overlap``, including synonyms for inflections missing from ``word_forms``."""
    data = Dataset(spark, data_dir)
    texts = materialize(
        steps.prepared_texts(data).select("id", "stripped1", "stripped2", "clean2")
    )
    forms = with_inferred_forms(
        synonyms.distinct_words(texts), data.table("synsets"), data.table("word_forms")
    )
    return _compute_synonym_overlap(
        partition_texts(texts, "id"),
        WordLookup(synonyms.thesaurus(data.table("synsets"), forms), "word"),
    )


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each side's non-negated positive and negative words, and compute the differences between sides."""
    data = Dataset(spark, data_dir)
    texts = steps.prepared_texts(data)
    lexicon = sentiment.build_polarity_lookup(
        decode_lexicon(data.table("lexicon_lines"))
    )
    return sentiment.sentiment_counts(
        texts if lexicon.fits else partition_texts(materialize(texts), "id"), lexicon
    )


def word_movers_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Word Mover's Distance between the questions of each pair."""
    word_space, texts = _load_word_space_and_texts(Dataset(spark, data_dir))
    return word_space.with_distance(texts).select("id", "wmd")


def wmd_approx(
    spark: SparkSession, data_dir: str, max_error: float = 0.01
) -> DataFrame:
    """Approximate Word Mover's Distance at a lower cost, to within ``max_error`` for every pair."""
    word_space, texts = _load_word_space_and_texts(Dataset(spark, data_dir))
    return word_space.with_estimate(texts, max_error).select("id", "wmd")


def wmd_lower_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nearest-word lower bound of Word Mover's Distance, to prune distant pairs cheaply."""
    word_space, texts = _load_word_space_and_texts(Dataset(spark, data_dir))
    return word_space.with_lower_bound(texts).select(
        "id", "left_cost", "right_cost", "lower_bound"
    )


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the vocabulary and inverse document frequencies used by the pair features, indexed in term order."""
    data = Dataset(spark, data_dir)
    vocabulary = distances.side_vocabulary(
        steps.prepared_texts(data), data.pairs.count(), data.stop_lists.extended
    )
    return number_rows(vocabulary, "term").rows.selectExpr(
        "term", "row_no - 1 AS term_index", "df", "idf"
    )


def tfidf_sublinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sublinear TF-IDF weights for both sides of every pair."""
    texts, vocabulary = steps.fit_texts(Dataset(spark, data_dir))
    return vocabulary.weights(
        distances.side_documents(partition_texts(texts, "id")), sublinear=True
    )


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity and the Euclidean and Bray-Curtis distances of each pair's vectors."""
    texts, vocabulary = steps.fit_texts(Dataset(spark, data_dir))
    return distances.pair_distances(partition_texts(texts, "id"), vocabulary).select(
        "id", *distances.DISTANCES
    )


def pair_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the feature table, and return the classifier's twelve features from the stored copy.

    The table also holds the clean and stripped texts, the left synonym set and the per-side values.
    """
    data = Dataset(spark, data_dir)
    source = data.stamp(*steps.FEATURE_INPUTS)
    stored = (
        Output(spark, output_dir)
        .table("pair_features")
        .replace(steps.fit_features(data).table, source)
    )
    return stored.select(*steps.LABELLED_FEATURES)


def pair_features_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve features with fixes for the known bugs in cleaning, stop words, case and negation."""
    return steps.fit_features(Dataset(spark, data_dir), corrected=True).table.select(
        *steps.LABELLED_FEATURES
    )


def features_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of pairs usable for training: those with no missing text or feature."""
    return steps.complete_rows(steps.fit_features(Dataset(spark, data_dir)).table)


def features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap infinite distances and min-max scale the features of the complete pairs."""
    return steps.scaled_features(Dataset(spark, data_dir))


def incoming_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the unlabelled pairs using term weights fitted on the labelled pairs."""
    data = Dataset(spark, data_dir)
    fitted, language, texts = concurrently(
        spark,
        lambda: steps.fit_texts(data),
        lambda: steps.load_language(data),
        lambda: steps.incoming_texts(data),
    )
    return feature_table(texts, fitted.vocabulary, language).selectExpr(
        "id AS test_id", *FEATURES, "is_complete"
    )


def _compute_synonym_overlap(texts: DataFrame, thesaurus: WordLookup) -> DataFrame:
    expanded = texts.join(synonyms.expansions(texts, thesaurus).hint("merge"), "id")
    return expanded.select("id", synonyms.synonym_overlap().alias("num_syn_words"))


def _load_thesaurus(data: Dataset) -> WordLookup:
    return WordLookup(
        synonyms.thesaurus(data.table("synsets"), data.table("word_forms")), "word"
    )


def _load_word_space_and_texts(data: Dataset) -> list:
    return concurrently(
        data.spark,
        lambda: WordSpace(data.table("word_vectors")),
        lambda: materialize(
            steps.prepared_texts(data).select("id", "stripped1", "stripped2")
        ),
    )
