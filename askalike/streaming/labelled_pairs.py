"""Streaming jobs that incrementally update tables as labelled pairs arrive."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from askalike.operators.catalogue import PLACEHOLDER_TEXT, stack_sides
from askalike.operators.profile import summarize_tallies, with_baseline
from askalike.plans.deliveries import PairStore
from askalike.sources.dataset import Dataset
from askalike.sources.store import Output
from askalike.streaming.feed import consume_stream, consume_aggregated_by_key

__all__ = [
    "stream_merge_pair_files",
    "stream_pair_profile",
    "stream_occurrence_counts",
    "stream_question_texts",
    "stream_question_catalogue",
]

_QUESTION_STATS_SCHEMA = (
    "qid bigint, text string, n bigint, n_duplicate bigint, first_pair_id bigint"
)


def stream_merge_pair_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **pace: Any
) -> DataFrame:
    """Merge incoming CSV files into the pair table. Files may arrive in any order."""
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir).within("stream_merge_pair_files")
    store = PairStore(data, output)
    consume_stream(data, "pair_files", output, store.merge, **pace)
    return store.pairs.read()


def stream_pair_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **pace: Any
) -> DataFrame:
    """Publish the summary counts and the constant baseline after each batch of labelled pairs.

    Each batch applies deltas computed from its own questions, without rescanning the history.
    """
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir).within("stream_pair_profile")
    profile = output.table("profile")
    profile.read_or_build(
        lambda: summarize_tallies(
            spark.sql("SELECT 0L AS n, 0L AS n_duplicate LIMIT 0")
        )
    )

    def update_profile(questions: DataFrame, batch_id: int) -> None:
        deltas = questions.selectExpr(
            "sum(after - before) DIV 2 AS n_pairs",
            "sum(n_duplicate) DIV 2 AS n_duplicates",
            "count_if(before = 0) AS n_questions",
            "count_if(before < 2 AND after >= 2) AS n_repeated",
        )
        combined_df = deltas.union(profile.read().select(*deltas.columns))
        counts = combined_df.selectExpr(
            *(f"sum({name}) AS {name}" for name in deltas.columns)
        )
        profile.replace(with_baseline(counts), batch=batch_id)

    aggregates = ["sum(is_duplicate) AS n_duplicate"]
    consume_aggregated_by_key(
        data,
        "question_pairs",
        output,
        update_profile,
        ["qid"],
        aggregates,
        stack_sides,
        **pace,
    )
    return profile.read()


def stream_occurrence_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **pace: Any
) -> DataFrame:
    """Maintain a histogram of question occurrence counts: ``n, n_questions``.

    Each batch moves its questions from their old bucket to their new one. The table has fewer than
    ``sqrt(2 * total occurrences)`` rows, so it is simply rewritten in full.
    """
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir).within("stream_occurrence_counts")
    histogram = output.table("counts").starting_empty("n bigint, n_questions bigint")

    def update_histogram(questions: DataFrame, batch_id: int) -> None:
        combined_df = questions.selectExpr(
            "stack(2, before, -1L, after, 1L) AS (n, n_questions)"
        ).union(histogram.read())
        totals = combined_df.groupBy("n").agg(expr("sum(n_questions) AS n_questions"))
        histogram.replace(totals.filter("n_questions > 0"), batch=batch_id)

    consume_aggregated_by_key(
        data,
        "question_pairs",
        output,
        update_histogram,
        ["qid"],
        prepare=stack_sides,
        **pace,
    )
    return histogram.read()


def stream_question_texts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **pace: Any
) -> DataFrame:
    """Append each distinct ``qid, text`` once, on first arrival, so that downstream steps see only new rows."""
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir).within("stream_question_texts")
    texts = output.table("texts").starting_empty("qid bigint, text string")

    def hash_question_texts(pairs: DataFrame) -> DataFrame:
        """Return each question with a text digest, which the state store holds instead of the full text."""
        return (
            stack_sides(pairs)
            .fillna(PLACEHOLDER_TEXT, "text")
            .selectExpr("qid", "text", "unhex(sha2(text, 256)) AS digest")
        )

    def append_new_texts(batch_df: DataFrame, batch_id: int) -> None:
        texts.add(batch_df.filter("before = 0").select("qid", "text"), batch_id)

    consume_aggregated_by_key(
        data,
        "question_pairs",
        output,
        append_new_texts,
        ["qid", "digest"],
        ["min(text) AS text"],
        hash_question_texts,
        **pace,
    )
    return texts.read()


def stream_question_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **pace: Any
) -> DataFrame:
    """Maintain a table with one row per question: its canonical text, occurrence counts and first pair ID."""
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir).within("stream_question_catalogue")
    catalogue = output.keyed("catalogue", "qid", _merge_question_stats).starting_empty(
        _QUESTION_STATS_SCHEMA
    )
    consume_stream(
        data,
        "question_pairs",
        output,
        lambda pairs, batch_id: catalogue.add(_compute_question_stats(pairs), batch_id),
        **pace,
    )
    # Fill nulls only on read, so that the placeholder never takes precedence over real text that arrives later.
    return catalogue.read().fillna(PLACEHOLDER_TEXT, "text")


def _compute_question_stats(pairs: DataFrame) -> DataFrame:
    occurrences = stack_sides(pairs).selectExpr(
        "qid", "text", "1 AS n", "is_duplicate AS n_duplicate", "id AS first_pair_id"
    )
    return _merge_question_stats(occurrences)


def _merge_question_stats(entries: DataFrame) -> DataFrame:
    return entries.groupBy("qid").agg(
        expr("min(text) AS text"),
        expr("sum(n) AS n"),
        expr("sum(n_duplicate) AS n_duplicate"),
        expr("min(first_pair_id) AS first_pair_id"),
    )
