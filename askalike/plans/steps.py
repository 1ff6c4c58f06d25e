"""Preparation steps shared by multiple jobs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from askalike.operators.catalogue import questions
from askalike.operators.changes import filter_new_rows
from askalike.operators.distances import side_vocabulary
from askalike.operators.features import FEATURES, LanguageResources, feature_table
from askalike.operators.scaling import Scaler
from askalike.operators.texts import stripped_texts
from askalike.operators.tfidf import Vocabulary
from askalike.runtime.parallel import concurrently, spread
from askalike.runtime.scratch import materialize, materialize_with_metrics
from askalike.sources.dataset import Dataset
from askalike.sources.resources import decode_lexicon
from askalike.sources.store import Output, Table

# Input tables that the features depend on.
FEATURE_INPUTS = (
    "question_pairs",
    "stop_words",
    "synsets",
    "word_forms",
    "word_vectors",
    "lexicon_lines",
)

LABELLED_FEATURES = ("id", "is_duplicate", *FEATURES)


class FittedTexts(NamedTuple):
    texts: DataFrame
    vocabulary: Vocabulary


class FittedFeatures(NamedTuple):
    table: DataFrame
    vocabulary: Vocabulary
    language: LanguageResources


def main_texts(data: Dataset) -> DataFrame:
    """Return ``qid, text`` for every question, partitioned by ``qid``."""
    return spread(questions(data.pairs).select("qid", "text"), "qid", scan=data.pairs)


def prepared_texts(
    data: Dataset, pairs: DataFrame | None = None, corrected: bool = False
) -> DataFrame:
    """Lazily clean the text of ``pairs`` and remove stop words. Defaults to the labelled pairs."""
    pairs = data.pairs.drop("qid1", "qid2") if pairs is None else pairs
    return stripped_texts(spread(pairs), data.stop_lists.basic, corrected)


def incoming_texts(data: Dataset, requests: DataFrame | None = None) -> DataFrame:
    """Deduplicate, preprocess and materialise unlabelled pairs, renaming ``test_id`` to ``id``."""
    requests = data.table("incoming_pairs") if requests is None else requests
    deduplicated = requests.distinct().withColumnRenamed("test_id", "id")
    return materialize(stripped_texts(deduplicated, data.stop_lists.basic))


def fit_texts(
    data: Dataset, pairs: DataFrame | None = None, corrected: bool = False
) -> FittedTexts:
    """Materialise :func:`prepared_texts` and fit the term weights on the result."""
    texts, metrics = materialize_with_metrics(prepared_texts(data, pairs, corrected))
    return FittedTexts(
        texts,
        Vocabulary(side_vocabulary(texts, metrics["rows"], data.stop_lists.extended)),
    )


def load_language(data: Dataset) -> LanguageResources:
    lexicon = decode_lexicon(data.table("lexicon_lines"))
    return LanguageResources.of(
        data.table("synsets"),
        data.table("word_forms"),
        lexicon,
        data.table("word_vectors"),
    )


def fit_features(
    data: Dataset, pairs: DataFrame | None = None, corrected: bool = False
) -> FittedFeatures:
    """Return the lazy feature table, plus the vocabulary and language resources needed to featurise new pairs."""
    (texts, vocabulary), language = concurrently(
        data.spark,
        lambda: fit_texts(data, pairs, corrected),
        lambda: load_language(data),
    )
    return FittedFeatures(
        feature_table(texts, vocabulary, language, corrected), vocabulary, language
    )


def stored_features(data: Dataset, output: Output) -> DataFrame:
    """Read the feature table from ``output``, building it first if it is missing, incomplete or stale."""
    return output.table("pair_features").read_or_build(
        lambda: fit_features(data).table, data.stamp(*FEATURE_INPUTS)
    )


def complete_rows(features: DataFrame) -> DataFrame:
    return features.filter("is_complete").select(*LABELLED_FEATURES)


def scaled_features(data: Dataset) -> DataFrame:
    """Materialise the labelled pairs with complete features, then fit and apply a scaler."""
    complete_features = materialize(complete_rows(fit_features(data).table))
    return Scaler.fit(complete_features).transform(complete_features)


def filter_not_in_table(table: Table, df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``table``, or all rows if the table does not exist yet."""
    return filter_new_rows(df, table.read(), key) if table.exists() else df
