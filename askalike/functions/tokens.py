"""Tokenizers that split text into words, tokens and terms."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_join,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
)

from askalike.functions.strings import pad

# Fused words are split after their third letter; clitics are split from the end of a word.
FUSED_WORDS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")
CLITICS = ("n't", "'s", "'m", "'d", "'re", "'ve", "'ll")

_ALNUM = r"\p{L}\p{N}_"
_WORD_PART = rf"[{_ALNUM}\p{{M}}]++"
_JOINER = r"(?:[-']|(?<=[0-9])[.,:](?=[0-9]))"
_TOKEN = rf"{_WORD_PART}(?:{_JOINER}{_WORD_PART})*+|\P{{IsWhite_Space}}"
_FUSED_HEAD = (
    "( (?:" + "|".join(f"{word[:3]}(?={word[3:]} )" for word in FUSED_WORDS) + "))"
)
_CLITIC = "(?=[n'])(?<! )(" + "|".join(CLITICS) + ")(?= )"


def words(text: Column | str) -> Column:
    """Split text on spaces, dropping empty strings; empty text gives an empty array."""
    return array_remove(split(text, " "), "")


def split_clitics(spaced_text: Column) -> Column:
    """Split space-delimited text into words, also splitting fused words and clitics."""
    return words(
        regexp_replace(pad(spaced_text), f"(?i){_FUSED_HEAD}|{_CLITIC}", "$1 $2")
    )


def tokenize(text: Column | str) -> Column:
    """Tokenize raw text into words, clitics and single punctuation marks, preserving order and case."""
    return split_clitics(array_join(regexp_extract_all(text, lit(_TOKEN), 0), " "))


def clean_tokens(clean_text: Column | str) -> Column:
    """Tokenize text containing only ASCII letters, digits and spaces; much faster than :func:`tokenize`."""
    return words(regexp_replace(pad(clean_text), f"(?i){_FUSED_HEAD}", "$1 "))


def drop_tokens(
    tokens: Column | str, excluded: Collection[str] | Column = ("?",)
) -> Column:
    """Remove the ``excluded`` tokens, preserving order and duplicates."""
    if isinstance(excluded, Column):
        return F.filter(tokens, lambda token: ~array_contains(excluded, token))
    return F.filter(tokens, lambda token: ~token.isin(list(excluded)))


def append_empty_token(tokens: Column) -> Column:
    """Append an empty token, which matches nothing but prevents ``explode`` from dropping rows with no tokens."""
    return array_append(tokens, "")


def terms(text: Column | str) -> Column:
    """Extract TF-IDF terms: lowercased sequences of two or more letters, numbers and underscores."""
    return regexp_extract_all(lower(text), lit(f"[{_ALNUM}]{{2,}}"), 0)


def content_words(text: Column | str, stop_words: Collection[str] | Column) -> Column:
    """Extract lowercased words for a word cloud, removing any trailing ``'s``, numbers and stop words."""
    matches = regexp_extract_all(lower(text), lit(f"[{_ALNUM}][{_ALNUM}']+"), 0)
    number_or_possessive = r"(?: [0-9]++(?:'s)?|'s)(?= )"
    filtered_text = regexp_replace(
        pad(array_join(matches, " ")), number_or_possessive, ""
    )
    return drop_tokens(words(filtered_text), stop_words)
