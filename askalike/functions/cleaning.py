"""Normalize questions to ASCII words and standardize common phrases."""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, trim

from askalike.functions.strings import (
    pad_words,
    pad_phrase,
    apply_replacements,
    apply_regex_replacements,
)

# Everything except letters, digits and arithmetic operators is replaced with a space. Characters are
# listed individually because Java then matches them with a single table lookup, unlike ranges.
DISALLOWED_CHARS_PATTERN = f"[^{ascii_letters}{digits} *+/=-]"

# Replace arithmetic operators with words. A slash is treated as division only after a digit.
DIVISION_RULE = (r"/(?<=[0-9]/)", " divide ")
OPERATOR_RULES = (("/", " "), ("+", " plus "), ("-", " minus "), ("*", " multiply "))

# Contractions and their expansions, applied in order.
CONTRACTIONS = (
    ("What's", "What is "),
    ("what's", "what is "),
    ("Who's", "Who is "),
    ("who's", "who is "),
    ("'s", " "),
    ("'ve", " have "),
    ("can't", "cannot "),
    ("n't", " not "),
    ("'re", " are "),
    ("'d", " would "),
    ("'ll", " will "),
    ("'m", " am "),
)

# Phrases and their canonical forms, applied in order. Later rules operate on the
# output of earlier ones.
PHRASE_RULES = (
    ("or not", " "),
    ("What should I do to", "How can I"),
    ("How do I", "How can I"),
    ("How can you make", "What can make"),
    ("How do we", "How do I"),
    ("How do you", "How do I"),
    ("Is it possible", "Can we"),
    ("Why is", "Why"),
    ("Which are", "What are"),
    ("What are the reasons", "Why"),
    ("What are some tips", "tips"),
    ("What is the best way", "best way"),
    ("US", "America"),
    ("USA", "America"),
    ("us", "America"),
    ("usa", "America"),
    ("Chinese", "China"),
    ("india", "India"),
)


def normalize(text: Column | str) -> Column:
    """Normalize a question with the legacy behavior that existing features and models depend on.

    Known quirks are preserved: null becomes ``nan``, contractions are split at the
    apostrophe, and rules match inside words (``business`` becomes ``bAmericainess``).
    """
    text = coalesce(text, lit("nan"))
    text = apply_regex_replacements(
        text, [(DISALLOWED_CHARS_PATTERN, " "), (r"k(?<=[0-9]k)", "000"), DIVISION_RULE]
    )
    return _collapse_spaces(
        apply_replacements(text, [*OPERATOR_RULES, ("=", "equal"), *PHRASE_RULES])
    )


def normalize_corrected(text: Column | str) -> Column:
    """Normalize a question without the legacy quirks of :func:`normalize`.

    Null becomes an empty string, contractions are expanded, only whole words are replaced and the pronoun
    ``us`` is left unchanged.
    """
    text = apply_replacements(coalesce(text, lit("")), CONTRACTIONS)
    email_rule = (r"e(?<![A-Za-z0-9]e)(?:-| - )mail(?![A-Za-z0-9])", "email")
    text = apply_regex_replacements(
        text,
        [
            email_rule,
            (DISALLOWED_CHARS_PATTERN, " "),
            (r"k(?<=[0-9]k)(?![A-Za-z0-9])", "000"),
            DIVISION_RULE,
        ],
    )
    text = apply_replacements(text, [*OPERATOR_RULES, ("=", " equal ")])
    whole_word_rules = [
        (pad_phrase(old), pad_phrase(new)) for old, new in PHRASE_RULES if old != "us"
    ]
    return _collapse_spaces(apply_replacements(pad_words(text), whole_word_rules))


def _collapse_spaces(text: Column) -> Column:
    return trim(regexp_replace(text, "  +", " "))
