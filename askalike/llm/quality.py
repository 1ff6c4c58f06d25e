"""A quality classifier trained on pairwise preferences (Bradley and Terry 1952).

A document's raw score (``merit``) is a function of surface statistics of its text, fitted so that the probability of
preferring one document to another is the logistic function of the difference between their raw scores. This only
determines a ranking, so the classification threshold is set afterwards at a quantile of all raw scores.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, tanh, xxhash64

from askalike.kernels.arrays import starts, to_matrix
from askalike.llm.documents import (
    ROW_KEY_TYPE,
    sample_by_hash,
    select_keyed_texts,
    replicate_rows,
    small_arrow_batches,
)
from askalike.llm.kernels.ranker import (
    FEATURES,
    Ranker,
    feature_batches,
    fit_pairwise_ranker,
    sample_preference_pairs,
)
from askalike.runtime.scratch import materialize

MAX_LABELLED_ROWS = 30_000

# The raw score histogram has at most 2 * _RAW_SCORE_RANGE / _BIN_WIDTH + 1 bins.
_RAW_SCORE_RANGE = 50
_BIN_WIDTH = 0.005


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    pairs_per_row: int = 4,
    penalty: float = 1e-3,
) -> DataFrame:
    """Score document quality and return ``doc_id, score, predicted, quantile, merit, row_key`` for every row.

    ``labels`` has ``doc_id`` and ``quality``, which is 1 for good and 0 for bad. The ranker is fitted on a hash-based
    sample of at most ``max_labelled_rows`` rows, each paired with ``pairs_per_row`` rows of the opposite class.
    The threshold is the ``quantile`` of the raw scores of all documents. If omitted, the quantile is estimated
    from all the labels. ``score`` is the probability of being preferred to a document at the
    threshold, and ``predicted`` is 1 when it is at least 0.5. Features are computed from the text only.

    Null texts are treated as empty, and texts are never truncated. Rows with the same text get the
    same score. Null labels are ignored, and conflicting labels resolve to the lowest. If only one class
    occurs, it is predicted for all documents; with no labels, all documents pass. Other columns are ignored, and
    empty input returns no rows.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(expr("min(int(quality)) AS grade"))
    )
    featurized = select_keyed_texts(documents).mapInArrow(
        feature_batches, f"row_key {ROW_KEY_TYPE}, features array<float>"
    )
    with small_arrow_batches(documents.sparkSession):
        featurized = materialize(
            featurized.selectExpr("row_key.doc_id", "*").join(
                doc_labels, "doc_id", "left"
            )
        )
    ranker = fit_ranker(
        featurized.filter("grade IS NOT NULL"),
        max_labelled_rows,
        pairs_per_row,
        penalty,
    )
    num_features = len(FEATURES)

    @arrow_udf("double")
    def predict_raw_score(features: pa.Array) -> pa.Array:
        return pa.array(ranker.merits(to_matrix(features, num_features)))

    scored = materialize(
        featurized.select(
            "doc_id", "row_key", "grade", predict_raw_score("features").alias("merit")
        )
    )
    histogram = ScoreHistogram.of(scored)
    quantile = histogram.learnt_quantile() if quantile is None else quantile
    score = (1 + tanh((col("merit") - histogram.merit_at(quantile)) / 2)) / 2
    return scored.withColumn("score", score).selectExpr(
        "doc_id",
        "score",
        "int(score >= 0.5) AS predicted",
        f"{quantile}D AS quantile",
        "merit",
        "row_key",
    )


def drop_low_quality(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows that ``score_quality`` classifies as good, with all their columns."""
    scored = score_quality(documents, labels, **options)
    return replicate_rows(
        documents, scored.selectExpr("row_key", "predicted AS copies")
    )


def fit_ranker(
    labelled: DataFrame, max_rows: int, pairs_per_row: int, penalty: float
) -> Ranker:
    """Fit a ranker on at most ``max_rows`` rows of ``row_key, features, grade``; a higher grade is preferred."""
    sample = (
        sample_by_hash(labelled.withColumn("lot", xxhash64("row_key")), max_rows)
        .select("features", "grade")
        .toArrow()
    )
    features = to_matrix(sample["features"].combine_chunks(), len(FEATURES))
    return fit_pairwise_ranker(
        features,
        *sample_preference_pairs(sample["grade"].to_numpy(), pairs_per_row),
        penalty,
    )


class ScoreHistogram(NamedTuple):
    """A cumulative histogram of raw scores.

    ``cuts`` holds the candidate thresholds. ``share`` is the fraction of all rows below each threshold, and ``good``
    and ``bad`` count the labelled rows below it.
    """

    cuts: np.ndarray
    share: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @classmethod
    def of(cls, scored: DataFrame) -> ScoreHistogram:
        """Build the histogram from rows with ``merit`` and, where labelled, ``grade``."""
        clipped_sql = f"greatest(-{_RAW_SCORE_RANGE}, least({_RAW_SCORE_RANGE}, merit))"
        counts = scored.groupBy(
            expr(f"floor({clipped_sql} / {_BIN_WIDTH}D) AS bin")
        ).agg(
            expr("count(1) AS n"),
            expr("count_if(grade > 0) AS good"),
            expr("count_if(grade <= 0) AS bad"),
        )
        bins, *bin_counts = (
            column.to_numpy() for column in counts.toArrow().sort_by("bin").columns
        )
        rows, good, bad = map(starts, bin_counts)
        thresholds = (
            np.concatenate(
                [
                    bins[:1] - 1,
                    (bins[:-1] + bins[1:] + 1) / 2,
                    [bins.max(initial=0) + 2],
                ]
            )
            * _BIN_WIDTH
        )
        return cls(thresholds, rows / max(1, rows[-1]), good, bad)

    def learnt_quantile(self) -> float:
        """Return the fraction of rows to reject that minimizes misclassifications, using the midpoint on ties.

        Using the fraction of bad labels directly would propagate its sampling error: 2% of all rows at 300 labels.
        """
        errors = self.good + self.bad[-1] - self.bad
        best_thresholds = self.cuts[errors == errors.min()]
        midpoint_index = np.abs(
            self.cuts - (best_thresholds[0] + best_thresholds[-1]) / 2
        ).argmin()
        return float(self.share[midpoint_index]) if self.bad[-1] else 0.0

    def merit_at(self, quantile: float) -> float:
        """Return the raw score threshold at ``quantile``, as closely as ties allow."""
        return float(self.cuts[np.abs(self.share - quantile).argmin()])
