"""Transformations between pair-level and question-level tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from askalike.operators.lookup import Lookup

# Replaces null text in the catalogue and all downstream tables.
PLACEHOLDER_TEXT = "OK"


def stack_sides(pairs: DataFrame) -> DataFrame:
    """Unpivot each pair into two ``id, is_duplicate, side, qid, text`` rows in a single scan, keeping nulls."""
    return pairs.selectExpr(
        "id",
        "is_duplicate",
        "stack(2, 1, qid1, question1, 2, qid2, question2) AS (side, qid, text)",
    )


def count_occurrences(pairs: DataFrame) -> DataFrame:
    """Count each question's occurrences as ``qid, n_left, n_right, n``, without reading the text columns."""
    sides = pairs.selectExpr("posexplode(array(qid1, qid2)) AS (is_right, qid)")
    counts = sides.groupBy("qid").agg(
        expr("sum(is_right) AS n_right"), expr("count(1) AS n")
    )
    return counts.selectExpr("qid", "n - n_right AS n_left", "n_right", "n")


def questions(pairs: DataFrame) -> DataFrame:
    """Return one row per question: ``qid``, canonical ``text``, ``has_text`` and occurrence count ``n``.

    The canonical text is the minimum in code point order, so that it does not depend on row order.
    """
    grouped = (
        stack_sides(pairs)
        .groupBy("qid")
        .agg(expr("min(text) AS text"), expr("count(1) AS n"))
    )
    return grouped.selectExpr(
        "qid",
        f"coalesce(text, '{PLACEHOLDER_TEXT}') AS text",
        "text IS NOT NULL AS has_text",
        "n",
    )


def question_texts(pairs: DataFrame) -> DataFrame:
    """Return every distinct ``qid, text``, with ``is_main`` flagging each question's canonical text."""
    filled = stack_sides(pairs).selectExpr(
        "qid", f"coalesce(text, '{PLACEHOLDER_TEXT}') AS text"
    )
    question_lookup = Lookup(questions(pairs), "qid", uses="n")
    texts = question_lookup.join(filled.distinct(), "text AS main_text")
    return texts.selectExpr("qid", "text", "text = main_text AS is_main")


def join_pair_sides(
    pairs: DataFrame, question_lookup: Lookup, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join ``columns`` for both questions of each pair, as ``<column>1`` and ``<column>2``."""
    joined = pairs
    for side in "12":
        values = [f"{name} AS {name}{side}" for name in columns]
        joined = question_lookup.join(
            joined, *values, on=f"qid{side}", how=how, count_in=pairs
        )
    return joined


def labelled_links(pairs: DataFrame) -> DataFrame:
    """Return one row per unordered question pair: ``qid_a <= qid_b``, ``n_rows`` and ``n_duplicate``."""
    links = pairs.selectExpr(
        "least(qid1, qid2) AS qid_a", "greatest(qid1, qid2) AS qid_b", "is_duplicate"
    )
    return links.groupBy("qid_a", "qid_b").agg(
        expr("count(1) AS n_rows"), expr("sum(is_duplicate) AS n_duplicate")
    )
