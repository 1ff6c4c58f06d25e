"""String helpers shared by the text functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    regexp_replace,
    replace,
    transform,
)

Rules = Iterable[tuple[str, str]]


def apply_replacements(text: Column, rules: Rules) -> Column:
    """Apply literal replacements in order, one pass each."""
    for old, new in rules:
        text = replace(text, lit(old), lit(new))
    return text


def apply_regex_replacements(text: Column, rules: Rules) -> Column:
    """Apply regular-expression replacements in order, one pass each."""
    for pattern, replacement in rules:
        text = regexp_replace(text, pattern, replacement)
    return text


def pad(text: Column | str) -> Column:
    """Add a leading and a trailing space, so patterns need no special case for the first and last word."""
    space = lit(" ")
    return concat(space, text, space)


def pad_words(text: Column) -> Column:
    """Pad each word with its own leading and trailing space.

    Adjacent words no longer share a delimiter, so a literal search for a :func:`pad_phrase` result
    finds exactly the whole-word matches, at a fraction of the cost of a regular expression.
    """
    return pad(apply_replacements(text, [(" ", "  ")]))


def pad_phrase(phrase: str) -> str:
    """Pad ``phrase`` to match text processed by :func:`pad_words`."""
    return f" {phrase.replace(' ', '  ')} "


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it inside a lambda."""
    return get(transform(array(value), body), 0)
