"""Mix sources to target weights using Pareto order sampling (Rosen 1997), in pure Spark SQL.

If a source's target is 2.4 times its size, every document gets two guaranteed copies. The remaining 0.4
is sampled without replacement: each document has an inclusion probability proportional to its importance
and is ranked by the ratio of its random odds to its inclusion odds, and the lowest ranks are selected. The
sample size is fixed in words, so a source deviates from its target by at most half a document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, when

from askalike.llm.documents import ROW_KEY_SQL, TEXT_SQL, replicate_rows
from askalike.operators.lookup import Lookup
from askalike.operators.ranking import number_rows
from askalike.runtime.scratch import materialize

_WORDS = rf"bigint(regexp_count({TEXT_SQL}, r'[^\x20\x09-\x0D]+'))"

# Wrap the source in a struct to make the join key null-safe.
_SOURCE_KEY = "named_struct('name', string(source)) AS source"


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: float = 1.0,
    max_copies: int = 3,
    importance: str = "ln(1 + size)",
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan: ``doc_id, size, source_size, target, taken, copies, source, row_key`` for every row.

    ``size`` is the word count. A total of ``budget`` times the corpus word count is allocated to the sources
    by weight. Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed
    to the other sources. ``weights`` is either a ``source, weight`` DataFrame, where missing sources get
    weight 0, or a sequence assigned round-robin to the sources in code point order. ``importance`` is a
    positive SQL expression over ``size``. The default slightly favours full articles over fragments.

    A null source is treated as a separate source and sorts last. A null or empty text has size 0 and is never
    selected. Duplicate rows and rows with a null ID are each counted separately. The random values depend only
    on ``seed``, ID and text, so results are reproducible. Other columns are ignored, and empty input returns
    no rows.
    """
    doc_sizes = materialize(
        documents.selectExpr(ROW_KEY_SQL, _SOURCE_KEY, f"{_WORDS} AS size")
    )
    doc_sizes = doc_sizes.withColumn(
        "importance", expr(f"if(size = 0, 0D, double({importance}))")
    )
    sources = doc_sizes.groupBy("source").agg(
        expr("count(1) AS n"),
        expr("sum(size) AS source_size"),
        expr("double(sum(cast(size * importance AS decimal(28, 6)))) AS mass"),
    )
    targets = Lookup(
        _with_targets(materialize(_with_weights(sources, weights)), budget, max_copies),
        "source",
        "n",
    )
    sampled = _sample_by_rank(
        _with_pareto_rank(
            targets.join(doc_sizes, "n", "source_size", "mass", "target"),
            max_copies,
            seed,
        )
    )
    return sampled.withColumn(
        "copies", expr("if(size = 0, 0, int(certain + int(drawn)))")
    ).selectExpr(
        "row_key.doc_id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source.name AS source",
        "row_key",
    )


def mixed_documents(
    documents: DataFrame, weights: DataFrame | Sequence[float], **kwargs
) -> DataFrame:
    """Replicate each row of ``documents`` by its copy count from ``mix_sources``, preserving all columns."""
    return replicate_rows(documents, mix_sources(documents, weights, **kwargs))


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = (
            weights.selectExpr(_SOURCE_KEY, "weight")
            .groupBy("source")
            .agg(expr("double(sum(weight)) AS weight"))
        )
        return sources.join(source_weights, "source", "left").fillna(0.0, "weight")
    numbered = number_rows(sources, col("source.name").asc_nulls_last()).rows
    weight_idx = ((col("row_no") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_idx]
    ).drop("row_no")


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight are increased until the uncapped sources absorb the excess from the capped ones.
    """
    cap = max_copies * col("source_size")
    weight = col("weight")

    def sum_or_zero(column: Column) -> Column:
        return coalesce(F.sum(column), lit(0))

    rate = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= rate * weight)
        total_words, capped_words, uncapped_weight = sources.agg(
            sum_or_zero(col("source_size")),
            sum_or_zero(when(is_capped, cap)),
            sum_or_zero(when(~is_capped, weight)),
        ).first()
        next_rate = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.withColumn(
                "target", least(cap.cast("double"), rate * weight)
            )
        rate = next_rate


def _with_pareto_rank(df: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """Add the guaranteed copy count (``certain``), the remaining word quota (``wanted``) and the Pareto ``rank``.

    The odds ratio is rescaled monotonically so that each source's ranks are roughly uniform between 0 and 1, even for
    a small quota. Documents with inclusion probability 1 rank below that range, and those with probability 0 above it.
    """
    uniform_sql = (
        f"(shiftrightunsigned(xxhash64({seed}L, row_key), 12) + 0.5D) / {2**52}"
    )
    numerator_sql = "u * (1 - chance) * wanted"
    rank_sql = f"""CASE WHEN chance >= 1 THEN u - 1 WHEN chance <= 0 THEN u + 1
                    ELSE {numerator_sql} / ({numerator_sql} + (1 - u) * chance * (source_size - wanted)) END"""
    return (
        df.withColumn(
            "certain",
            expr(f"least(floor(target / greatest(source_size, 1)), {max_copies})"),
        )
        .withColumn("wanted", expr("target - certain * source_size"))
        .withColumn(
            "chance", expr("if(mass > 0, least(1D, wanted * importance / mass), 0D)")
        )
        .withColumn("u", expr(uniform_sql))
        .withColumn("rank", expr(rank_sql))
    )


def _sample_by_rank(df: DataFrame) -> DataFrame:
    """Flag as ``drawn`` the lowest-ranked rows of each source whose total word count is closest to ``wanted``.

    A source with n rows is bucketed by rank into sqrt(n) bands. Running totals are computed across bands and
    within each band, so no task has to sort an entire source.
    """
    banded = df.withColumn("band", expr("floor(rank * sqrt(n))"))
    bands = banded.groupBy("source", "band").agg(expr("sum(size) AS words"))
    bands = bands.selectExpr(
        "source",
        "band",
        "sum(words) OVER (PARTITION BY source ORDER BY band) - words AS before",
    )
    cumsum_sql = "sum(size) OVER (PARTITION BY source, band ORDER BY rank, row_key ROWS UNBOUNDED PRECEDING)"
    return banded.join(bands, ["source", "band"]).withColumn(
        "drawn", expr(f"before + {cumsum_sql} - size / 2 < wanted")
    )
