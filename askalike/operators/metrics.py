"""How well a score separates duplicates from other pairs.

Ranking metrics compare scores in millionths. Rows are first counted per distinct score, and the
running totals over those counts are taken band by band, so no task sorts the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr

# Probabilities are kept this far from 0 and 1, where the log loss would be infinite.
EPSILON = 1e-15

# A probability above this counts as "duplicate".
DECISION_THRESHOLD = 0.5

_SCORES_PER_BAND = 1000


def log_loss(probability: str) -> str:
    """SQL for the loss of one row, given its ``is_duplicate``."""
    clipped = f"least(greatest({probability}, {EPSILON}D), 1 - {EPSILON}D)"
    return f"-ln(if(is_duplicate = 1, {clipped}, 1 - {clipped}))"


def constant_log_loss(share: str) -> Column:
    """The log loss of predicting the duplicate ``share`` on the rows that it was taken from."""
    return expr(
        f"if({share} IN (0, 1), 0D, -({share} * ln({share}) + (1 - {share}) * ln(1 - {share})))"
    )


def summarize_scores(
    scored: DataFrame, score: str, by: Sequence[str] = (), **sums: str
) -> DataFrame:
    """Per group: ``n_pairs``, ``n_duplicates``, the exact ``roc_auc`` and the sums of further SQL expressions."""
    totals = [F.sum(name).alias(name) for name in ("ones", "zeros", *sums)]
    counts = _counts_per_score(scored, score, by, sums)
    lower_in_band = _running_sum("zeros", [*by, "band"], "ppm") - col("zeros") / 2
    bands = counts.withColumn("wins", col("ones") * lower_in_band).groupBy(*by, "band")
    bands = bands.agg(F.sum("wins").alias("wins"), *totals)
    in_lower_bands = _running_sum("zeros", by, "band") - col("zeros")
    groups = bands.withColumn(
        "wins", col("wins") + col("ones").cast("double") * in_lower_bands
    ).groupBy(*by)
    return groups.agg(F.sum("wins").alias("wins"), *totals).selectExpr(
        *by,
        "coalesce(ones + zeros, 0) AS n_pairs",
        "coalesce(ones, 0) AS n_duplicates",
        "try_divide(wins, double(ones) * zeros) AS roc_auc",
        *sums,
    )


def classification_metrics(
    scored: DataFrame, probability: str = "probability", by: Sequence[str] = ()
) -> DataFrame:
    """Per group: ``n_pairs, accuracy, roc_auc, log_loss``; null where they are undefined."""
    correct = f"int(({probability} > {DECISION_THRESHOLD}D) = (is_duplicate = 1))"
    summary = summarize_scores(
        scored, probability, by, correct=correct, loss=log_loss(probability)
    )
    return summary.selectExpr(
        *by,
        "n_pairs",
        "try_divide(correct, n_pairs) AS accuracy",
        "roc_auc",
        "try_divide(loss, n_pairs) AS log_loss",
    )


def threshold_curve(scored: DataFrame, score: str) -> DataFrame:
    """``threshold_ppm, tp, fp, precision, recall, fp_rate`` at every distinct score between 0 and 1."""
    counts = _counts_per_score(scored, score, (), {})
    # Such scores fill at most 1,001 bands.
    bands = counts.groupBy("band").agg(
        F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros")
    )
    higher_bands = bands.selectExpr(
        "band",
        *(
            f"sum({name}) OVER (ORDER BY band DESC) - {name} AS higher_{name}"
            for name in ("ones", "zeros")
        ),
        *(f"sum({name}) OVER () AS all_{name}" for name in ("ones", "zeros")),
    )
    flagged = counts.join(broadcast(higher_bands), "band").withColumns(
        {
            "tp": col("higher_ones") + _running_sum("ones", ["band"], desc("ppm")),
            "fp": col("higher_zeros") + _running_sum("zeros", ["band"], desc("ppm")),
        }
    )
    return flagged.selectExpr(
        "int(ppm) AS threshold_ppm",
        "tp",
        "fp",
        "tp / (tp + fp) AS precision",
        "try_divide(tp, all_ones) AS recall",
        "try_divide(fp, all_zeros) AS fp_rate",
    )


def calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Per band of ``probability``, empty ones too: its ``lo`` and ``hi``, and how far it is off the labels.

    The bands are equally wide and count from 1. Each includes its ``lo``, and the last also 1.
    """
    band = " + ".join(
        ["1", *(f"int(probability >= {edge / bands}D)" for edge in range(1, bands))]
    )
    pairs = scored.selectExpr(f"{band} AS band", "is_duplicate", "probability")
    blanks = scored.sparkSession.range(1, bands + 1, numPartitions=1).selectExpr(
        "int(id) AS band"
    )
    totals = (
        pairs.unionByName(blanks, allowMissingColumns=True)
        .groupBy("band")
        .agg(
            expr("count(probability) AS n_pairs"),
            expr("count_if(is_duplicate = 1) AS n_duplicates"),
            expr("avg(probability) AS mean_probability"),
            expr("avg(is_duplicate) AS duplicate_share"),
        )
    )
    edges = f"(band - 1) / {bands} AS lo", f"band / {bands} AS hi"
    return totals.selectExpr(
        "band", *edges, "* EXCEPT (band)", "mean_probability - duplicate_share AS gap"
    )


def _counts_per_score(
    scored: DataFrame, score: str, by: Sequence[str], sums: dict[str, str]
) -> DataFrame:
    amounts = {"ones": "is_duplicate", "zeros": "1 - is_duplicate", **sums}
    # Keys that cannot be null draw no inferred filters, so several readers can share this one shuffle.
    counts = scored.withColumn(
        "ppm", expr(f"coalesce(bigint(round({score} * 1e6)), 0)")
    ).groupBy(*by, "ppm")
    counts = counts.agg(
        *(expr(f"sum({sql}) AS {name}") for name, sql in amounts.items())
    )
    return counts.withColumn("band", expr(f"coalesce(ppm DIV {_SCORES_PER_BAND}, 0)"))


def _running_sum(amount: str, within: Sequence[str], order: Column | str) -> Column:
    frame = (
        Window.partitionBy(*within)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount).over(frame)
