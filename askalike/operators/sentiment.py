"""Lexicon-based sentiment features: positive and negative word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lower, posexplode

from askalike.functions.tokens import append_empty_token, clean_tokens
from askalike.operators.lookup import WordLookup

# A sentiment word that immediately follows one of these negations is not counted.
NEGATIONS = ("not", "no")


def build_polarity_lookup(lexicon: DataFrame) -> WordLookup:
    """Build a ``word, is_pos, is_neg`` lookup from ``word, polarity`` rows. A word can have both polarities."""
    polarity_flags = lexicon.groupBy("word").agg(
        expr("bool_or(polarity = 'positive') AS is_pos"),
        expr("bool_or(polarity = 'negative') AS is_neg"),
    )
    return WordLookup(polarity_flags, "word")


def sentiment_counts(
    texts: DataFrame, lexicon: WordLookup, corrected: bool = False
) -> DataFrame:
    """Return each question's positive and negative word counts, and their absolute differences, per pair ``id``.

    Legacy mode uses the stripped texts, where most negations have been removed, and lets the last
    token negate the first. Corrected mode uses the clean texts and does not wrap around.
    """
    token_arrays = [
        clean_tokens(lower(f"clean{side}") if corrected else f"stripped{side}")
        for side in "12"
    ]
    wraparound_token = "NULL" if corrected else "try_element_at(tokens, -1)"
    is_negated = expr(f"if(place = 0, {wraparound_token}, tokens[place - 1])").isin(
        *NEGATIONS
    )
    tokens = (
        texts.select("id", posexplode(array(*token_arrays)).alias("is_right", "tokens"))
        .select(
            "*", posexplode(append_empty_token(col("tokens"))).alias("place", "word")
        )
        .select("id", expr("is_right + 1 AS side"), "word", is_negated.alias("negated"))
    )
    count_exprs = [
        expr(
            f"int(count_if(side = {side} AND is_{polarity} AND negated IS NOT TRUE)) AS q{side}_num_{polarity}"
        )
        for polarity in ("pos", "neg")
        for side in "12"
    ]
    counts = (
        lexicon.within("id")
        .join(tokens, "is_pos", "is_neg", how="left")
        .groupBy("id")
        .agg(*count_exprs)
    )
    return counts.selectExpr(
        "*",
        "abs(q1_num_pos - q2_num_pos) AS num_pos_diff",
        "abs(q1_num_neg - q2_num_neg) AS num_neg_diff",
    )
