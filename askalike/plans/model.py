"""The deployable duplicate model: term weights, scaling bounds and trees, saved as one artifact."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from askalike.operators.boosting import Boosting, TrainingSet
from askalike.operators.classifier import Classifier
from askalike.operators.features import FEATURES, LanguageResources, feature_table
from askalike.operators.scaling import Scaler
from askalike.operators.tfidf import Vocabulary
from askalike.plans.steps import FittedFeatures, complete_rows
from askalike.runtime.scratch import materialize
from askalike.sources.store import Versions


class DuplicateModel(NamedTuple):
    vocabulary: Vocabulary
    scaler: Scaler
    classifier: Classifier

    @classmethod
    def train(cls, features: FittedFeatures, boosting: Boosting) -> DuplicateModel:
        """Fit the scaler and the classifier on all complete labelled pairs."""
        complete = materialize(complete_rows(features.table))
        scaler = Scaler.fit(complete)
        return cls(
            features.vocabulary,
            scaler,
            TrainingSet(scaler.transform(complete)).fit(boosting),
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return bool(Versions(spark, path).current())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DuplicateModel:
        """Load the latest committed model version from ``path``."""
        commits = Versions(spark, path).current()
        if not commits:
            raise FileNotFoundError(f"no finished model in {path}")
        folder, metadata = commits[-1]
        vocabulary = Vocabulary(spark.read.parquet(f"{folder}/vocabulary"))
        return cls(
            vocabulary,
            Scaler(metadata["bounds"]),
            Classifier.from_table(spark.read.parquet(f"{folder}/trees")),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically commit a new model version under ``path``."""

        def write(folder: str) -> None:
            self.vocabulary.table.drop("term_id").write.parquet(f"{folder}/vocabulary")
            self.classifier.to_table(spark).write.parquet(f"{folder}/trees")

        Versions(spark, path).add(write, {"bounds": self.scaler.bounds})

    def score(self, texts: DataFrame, language: LanguageResources) -> DataFrame:
        """Add ``is_complete`` to materialized texts, plus ``probability`` and ``prediction`` (null if incomplete)."""
        scaled = self.scaler.transform(feature_table(texts, self.vocabulary, language))
        scored = self.classifier.predict(scaled.fillna(0.0, FEATURES))
        score_columns = [
            expr(f"if(is_complete, {name}, NULL) AS {name}")
            for name in ("probability", "prediction")
        ]
        return scored.select(*texts.columns, "is_complete", *score_columns)
