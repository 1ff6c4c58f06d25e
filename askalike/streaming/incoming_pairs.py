"""Streaming jobs over the unlabelled pairs submitted for scoring."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askalike.operators.boosting import Boosting
from askalike.operators.distances import pair_distances
from askalike.operators.tfidf import Vocabulary
from askalike.plans import steps
from askalike.plans.classifier import SCORE_COLUMNS
from askalike.plans.model import DuplicateModel
from askalike.plans.similarity import NEAR_DUPLICATE_THRESHOLD
from askalike.runtime.parallel import partition_texts
from askalike.sources.dataset import Dataset
from askalike.sources.store import Output
from askalike.streaming.feed import consume_deduplicated

__all__ = ["stream_hourly_similarity", "stream_score_pairs"]

_HOURLY_STATS_SCHEMA = "hour_start timestamp, n_pairs bigint, n_missing_text bigint, sum_cosine double, n_similar bigint"
_SCORES_SCHEMA = "test_id bigint, sent_at timestamp, is_complete boolean, probability double, prediction int"

# Epoch arithmetic truncates to the UTC hour regardless of the session time zone.
_HOUR_START_EXPR = (
    "timestamp_micros(unix_micros(sent_at) - pmod(unix_micros(sent_at), 3600000000))"
)


def stream_hourly_similarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **pace: Any
) -> DataFrame:
    """Maintain hourly pair counts and similarity metrics. Late rows update their event-time hour."""
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir).within("stream_hourly_similarity")
    vocabulary = Vocabulary(
        output.table("vocabulary").read_or_build(
            lambda: steps.fit_texts(data).vocabulary.table
        )
    )
    hourly_stats = output.keyed("hours", "hour_start", _sum_by_hour).starting_empty(
        _HOURLY_STATS_SCHEMA
    )

    def upsert_hourly_stats(requests: DataFrame, batch_id: int) -> None:
        timestamped_df = requests.filter("sent_at IS NOT NULL")
        missing_text_expr = "question1 IS NULL OR question2 IS NULL AS lacks_text"
        texts = steps.incoming_texts(
            data,
            timestamped_df.selectExpr(
                "*", f"{_HOUR_START_EXPR} AS hour_start", missing_text_expr
            ),
        )
        partitioned_texts = partition_texts(texts, "id")
        pair_metrics = pair_distances(
            partitioned_texts, vocabulary, keep=["hour_start", "lacks_text"]
        ).selectExpr(
            "hour_start",
            "1 AS n_pairs",
            "int(lacks_text) AS n_missing_text",
            "cos_similarity AS sum_cosine",
            f"int(round(cos_similarity, 9) >= {NEAR_DUPLICATE_THRESHOLD}D) AS n_similar",
        )
        hourly_stats.add(_sum_by_hour(pair_metrics), batch_id)

    consume_deduplicated(
        data, "incoming_pairs", output, upsert_hourly_stats, "test_id", **pace
    )
    mean_cosine_expr = "sum_cosine / n_pairs AS mean_cosine"
    return hourly_stats.read().selectExpr(
        "hour_start", "n_pairs", "n_missing_text", mean_cosine_expr, "n_similar"
    )


def stream_score_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    rounds: int = Boosting.rounds,
    learning_rate: float = Boosting.learning_rate,
    **pace: Any,
) -> DataFrame:
    """Score each unlabelled pair once, as it arrives, with a saved duplicate detection model.

    The first run saves a snapshot of the model in ``model_dir``, or of a newly trained model if
    none is given. Restarts load that snapshot, so all stored scores come from the same model.
    """
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir).within("stream_score_pairs")
    snapshot_path, language = output.path("model"), None
    if not DuplicateModel.is_saved(spark, snapshot_path):
        if model_dir:
            initial_model = DuplicateModel.load(spark, model_dir)
        else:
            features = steps.fit_features(data)
            initial_model, language = (
                DuplicateModel.train(features, Boosting(rounds, learning_rate)),
                features.language,
            )
        initial_model.save(spark, snapshot_path)
    model, language = DuplicateModel.load(
        spark, snapshot_path
    ), language or steps.load_language(data)
    scores = output.table("scores").starting_empty(_SCORES_SCHEMA)

    def score_batch(requests: DataFrame, batch_id: int) -> None:
        texts = steps.incoming_texts(data, requests)
        scores.add(
            model.score(texts, language).selectExpr(
                "id AS test_id", "sent_at", *SCORE_COLUMNS
            ),
            batch_id,
        )

    consume_deduplicated(data, "incoming_pairs", output, score_batch, "test_id", **pace)
    return scores.read()


def _sum_by_hour(amounts: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in amounts.columns if name != "hour_start"
    ]
    return amounts.groupBy("hour_start").agg(*sum_exprs)
