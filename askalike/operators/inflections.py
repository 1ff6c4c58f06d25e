"""Rule-based lemmatization of words missing from the word forms table, by stripping suffixes until a lemma matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from askalike.operators.synonyms import thesaurus

# Regular suffixes of English nouns, verbs and adjectives, mapped to their possible replacements.
SUFFIX_RULES = {
    "s": ("",),
    "es": ("", "e"),
    "ies": ("y",),
    "ves": ("f",),
    "men": ("man",),
    "ed": ("", "e"),
    "ing": ("", "e"),
    "er": ("", "e"),
    "est": ("", "e"),
}


def lemmatize_unknown_words(
    words: DataFrame, synsets: DataFrame, word_forms: DataFrame
) -> DataFrame:
    """Given distinct lower-case words, return ``word, base_words, n_steps, synonyms`` for those not in ``word_forms``.

    A step replaces one suffix, using every rule that gives a non-empty result. The base words are the lemmas among the
    word and its one-step candidates or, failing that, those of the first later step with a match. ``n_steps`` is the
    fewest steps to a base word, or null. The synonyms are the lemmas of all their senses. Both arrays are
    deduplicated and sorted.

    One expression generates all candidates, so a single join finds the lemmas regardless of the number of steps.
    """
    unknown_words = words.join(
        word_forms.selectExpr("lower(form) AS word"), "word", "left_anti"
    )
    steps = unknown_words.selectExpr(
        "word", f"posexplode({_candidates_by_step()}) AS (step, candidates)"
    )
    lemmas = thesaurus(synsets, word_forms.limit(0)).selectExpr(
        "word AS base", "synonyms"
    )
    candidates = steps.selectExpr("word", "step", "explode(candidates) AS base").join(
        lemmas, "base", "left"
    )
    matches = candidates.groupBy("word").agg(
        expr(
            "collect_list(if(synonyms IS NULL, NULL, struct(step, base, synonyms))) AS found"
        ),
        expr("min(step) FILTER (WHERE synonyms IS NOT NULL) AS n_steps"),
    )
    return matches.withColumn(
        "found", expr("filter(found, lemma -> lemma.step <= greatest(n_steps, 1))")
    ).selectExpr(
        "word",
        "sort_array(array_distinct(found.base)) AS base_words",
        "n_steps",
        "sort_array(array_distinct(flatten(found.synonyms))) AS synonyms",
    )


def with_inferred_forms(
    words: DataFrame, synsets: DataFrame, word_forms: DataFrame
) -> DataFrame:
    """Extend ``word_forms`` with a ``form, lemma`` row for each base word found by :func:`lemmatize_unknown_words`."""
    inferred = lemmatize_unknown_words(words, synsets, word_forms).selectExpr(
        "word AS form", "explode(base_words) AS lemma"
    )
    return word_forms.unionByName(inferred.filter("form != lemma"))


def _candidates_by_step() -> str:
    """Build SQL for ``word`` followed by each step's candidates. The word's length bounds the number of steps."""
    rule_exprs = ", ".join(
        f"if(endswith(form, '{suffix}'), concat(left(form, length(form) - {len(suffix)}), '{replacement}'), '')"
        for suffix, replacements in SUFFIX_RULES.items()
        for replacement in replacements
    )
    step_expr = f"array_distinct(array_remove(flatten(transform(element_at(steps, -1), form -> array({rule_exprs}))), ''))"
    return f"""aggregate(sequence(1, length(word)), array(array(word)), (steps, turn) ->
                   if(size(element_at(steps, -1)) = 0, steps, concat(steps, array({step_expr}))))"""
