"""Stop-word removal for normalized text (ASCII alphanumeric words separated by single spaces).

Stop words are passed as a fixed collection or as an array column of per-row stop words.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    concat_ws,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    trim,
)

from askalike.functions.strings import pad_words, let


def strip_all(clean: Column | str, stop_words: Collection[str] | Column) -> Column:
    """Lowercase the text and remove all stop words."""
    return _unpad_words(
        regexp_replace(
            pad_words(lower(clean)), _build_pattern(" (?:%s) ", stop_words), ""
        )
    )


def strip_alternating(
    clean: Column | str, stop_words: Collection[str] | Column
) -> Column:
    """Lowercase the text and remove stop words with the legacy behavior.

    The word after a matched stop word is skipped. A word matched ``k`` times has its first ``k``
    occurrences removed, regardless of which matched: ``is the cat the dog`` gives ``cat the dog``.
    The text is scanned once per distinct stop word it contains, so the cost is linear in its length.
    """
    stop_word_and_next = _build_pattern("( (?:%s) )(?: [^ ]+ )?", stop_words)

    def remove_matches(text: Column, matches: Column) -> Column:
        def remove_word(acc: Column, word: Column) -> Column:
            match_count = size(matches) - size(array_remove(matches, word))
            return array_join(split(acc, word, match_count + 1), "")

        return aggregate(array_distinct(matches), text, remove_word)

    def remove_stop_words(text: Column) -> Column:
        return let(
            regexp_extract_all(text, stop_word_and_next, 1),
            lambda matches: remove_matches(text, matches),
        )

    return _unpad_words(let(pad_words(lower(clean)), remove_stop_words))


def _build_pattern(template: str, words: Collection[str] | Column) -> Column:
    if isinstance(words, Column):
        return format_string(template, concat_ws("|", lit("(?!)"), words))
    return lit(template % _build_alternation(words))


def _build_alternation(words: Collection[str]) -> str:
    """Build a regex matching any of ``words``, grouped by first letter to reduce backtracking."""
    clean_words = sorted({word for word in words if word.isalnum()})
    branches = [
        f"{initial}(?:{'|'.join(word[1:] for word in group)})"
        for initial, group in groupby(clean_words, key=lambda word: word[0])
    ]
    return "|".join(branches) or "(?!)"


def _unpad_words(text: Column) -> Column:
    return trim(replace(text, lit("  "), lit(" ")))
