"""Jobs that report how well the features and TF-IDF cosine similarity identify duplicates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from askalike.operators import metrics, reports
from askalike.operators.distances import pair_distances
from askalike.operators.drift import column_drift
from askalike.operators.features import FEATURES, feature_table
from askalike.operators.scaling import WMD_CAP
from askalike.operators.wmd import out_of_vocabulary_words
from askalike.plans import steps
from askalike.runtime.parallel import concurrently, partition_texts
from askalike.runtime.scratch import materialize
from askalike.sources.dataset import Dataset

__all__ = [
    "cosine_by_label",
    "classification_metrics",
    "threshold_curve",
    "hardest_pairs",
    "feature_label_report",
    "feature_drift_report",
    "null_counts",
    "vector_coverage",
]


def cosine_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate TF-IDF distances by label to show whether duplicates are closer than non-duplicates."""
    distances = materialize(_labelled_distances(Dataset(spark, data_dir)))
    means = distances.groupBy("is_duplicate").agg(
        expr("count(1) AS n_pairs"),
        expr("avg(cos_similarity) AS mean_cosine"),
        expr("avg(euclidean_dis) AS mean_euclidean"),
        expr("avg(braycurtis_dis) AS mean_braycurtis"),
    )
    return means.join(
        reports.median_per_label(distances, "cos_similarity"), "is_duplicate"
    ).selectExpr(
        "is_duplicate",
        "n_pairs",
        "mean_cosine",
        "median AS median_cosine",
        "mean_euclidean",
        "mean_braycurtis",
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, ROC AUC and log loss using TF-IDF cosine similarity as the duplicate probability."""
    distances = _labelled_distances(Dataset(spark, data_dir))
    return metrics.classification_metrics(
        distances.withColumn("probability", F.round("cos_similarity", 6))
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and false-positive rate at every cosine similarity, for threshold selection."""
    return metrics.threshold_curve(
        _labelled_distances(Dataset(spark, data_dir)), "cos_similarity"
    )


def hardest_pairs(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """List the least similar duplicates and the most similar non-duplicates for review."""
    data = Dataset(spark, data_dir)
    comparable = _labelled_distances(data).filter("both_have_terms")
    hardest = materialize(reports.most_surprising(comparable, "cos_similarity", k))
    with_texts = data.pairs.drop("is_duplicate").join(hardest, "id")
    return with_texts.select(
        "id", "is_duplicate", "rank", "cos_similarity", "question1", "question2"
    )


def feature_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each scaled feature separates duplicates from non-duplicates on its own."""
    return reports.feature_separation(
        steps.scaled_features(Dataset(spark, data_dir)), FEATURES
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-feature drift between the labelled and incoming pairs, to indicate when to retrain.

    Only complete pairs are included, and redelivered pairs are deduplicated. Values are unscaled, with infinite
    ``wmd`` replaced by ``WMD_CAP``.
    """
    data = Dataset(spark, data_dir)
    fitted, texts = concurrently(
        spark, lambda: steps.fit_features(data), lambda: steps.incoming_texts(data)
    )
    feature_dfs = fitted.table, feature_table(texts, fitted.vocabulary, fitted.language)
    return column_drift(
        *(
            df.filter("is_complete").replace(math.inf, WMD_CAP, "wmd")
            for df in feature_dfs
        ),
        FEATURES,
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and infinite values per column, before and after incomplete pairs are dropped."""
    data = Dataset(spark, data_dir)
    # The raw text is only checked for nulls, so carry a null-preserving flag instead of the text itself.
    flagged = data.pairs.selectExpr(
        "*", *(f"nvl2(question{side}, true, NULL) AS raw{side}" for side in "12")
    )
    features = steps.fit_features(data, flagged).table.withColumnsRenamed(
        {"raw1": "question1", "raw2": "question2"}
    )
    return reports.missing_values(features, ("question1", "question2", *FEATURES))


def vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words that Word Mover's Distance must ignore because they have no usable vector."""
    data = Dataset(spark, data_dir)
    return out_of_vocabulary_words(
        steps.prepared_texts(data), data.table("word_vectors")
    )


def _labelled_distances(data: Dataset) -> DataFrame:
    texts, vocabulary = steps.fit_texts(data)
    return pair_distances(
        partition_texts(texts, "id"), vocabulary, keep=["is_duplicate"]
    )
