"""Distribution drift of numeric columns between two datasets.

Rows are counted per distinct value, rounded to six decimals. The cumulative distributions for the Kolmogorov-Smirnov
distance are then computed per bucket of values, so it is exact without sorting a whole column in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from askalike.functions.numbers import log_cell
from askalike.operators.reports import with_all_lines
from askalike.runtime.scratch import materialize

_BANDS_PER_LOG = 256


def column_drift(
    labelled: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row of drift metrics per ``feature`` in ``columns``, whose values must be finite.

    The metrics are both datasets' counts and means; ``ks_distance``, the largest difference between their empirical
    CDFs; and ``n_below`` and ``n_above``, the counts of incoming values outside the labelled range. The last three
    compare values to six decimals, and are null if either dataset is empty.
    """
    cast_exprs = [f"double({name}) AS {name}" for name in columns]
    combined = labelled.selectExpr("true AS is_old", *cast_exprs).union(
        incoming.selectExpr("false", *cast_exprs)
    )
    by_value = combined.unpivot("is_old", list(columns), "feature", "value").groupBy(
        "feature", expr("bigint(round(value * 1e6)) AS ppm")
    )
    agg_exprs = "count_if(is_old) AS old", "count_if(NOT is_old) AS new"
    agg_exprs += (
        "sum(value) FILTER (WHERE is_old) AS old_sum",
        "sum(value) FILTER (WHERE NOT is_old) AS new_sum",
    )
    counts = materialize(by_value.agg(*map(expr, agg_exprs)))
    totals = counts.groupBy("feature").agg(
        expr("sum(old) AS n_labelled"),
        expr("sum(new) AS n_incoming"),
        expr("try_divide(sum(old_sum), sum(old)) AS mean_labelled"),
        expr("try_divide(sum(new_sum), sum(new)) AS mean_incoming"),
        expr("min(ppm) FILTER (WHERE old > 0) AS lowest"),
        expr("max(ppm) FILTER (WHERE old > 0) AS highest"),
    )
    # The totals have one row per feature, so they are safe to broadcast.
    comparable = counts.join(
        broadcast(totals.filter("n_labelled > 0 AND n_incoming > 0")), "feature"
    )
    report = totals.drop("lowest", "highest").join(
        _distances(comparable), "feature", "left"
    )
    return with_all_lines(
        report, [[f"'{name}' AS feature"] for name in columns]
    ).fillna(0, ["n_labelled", "n_incoming"])


def _distances(counts: DataFrame) -> DataFrame:
    """Compute the KS distance from each bucket's min and max CDF difference, offset by the preceding buckets' sum."""
    cdf_diffs = counts.selectExpr(
        "*",
        f"{log_cell('ppm', _BANDS_PER_LOG)} AS band",
        "old / n_labelled - new / n_incoming AS step",
    ).withColumn(
        "gap", expr("sum(step) OVER (PARTITION BY feature, band ORDER BY ppm)")
    )
    buckets = cdf_diffs.groupBy("feature", "band").agg(
        expr("sum(step) AS step"),
        expr("min(gap) AS low"),
        expr("max(gap) AS high"),
        expr("sum(if(ppm < lowest, new, 0)) AS n_below"),
        expr("sum(if(ppm > highest, new, 0)) AS n_above"),
    )
    with_offsets = buckets.withColumn(
        "start", expr("sum(step) OVER (PARTITION BY feature ORDER BY band) - step")
    )
    return with_offsets.groupBy("feature").agg(
        expr(
            "least(1D, max(greatest(abs(start + low), abs(start + high)))) AS ks_distance"
        ),
        expr("sum(n_below) AS n_below"),
        expr("sum(n_above) AS n_above"),
    )
