"""Detect a page's headline and comment sections from its headings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

_TITLE_SEPARATOR = re.compile(r" (?:[-|–—·•»/]|::) ")
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |no |readers?'? |user )?(?:comments?|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|\d+ (?:responses?|reply|replies)|(?:leave|add|post|write) a (?:comment|reply)",
    re.IGNORECASE,
)


class Span(NamedTuple):
    """The half-open range ``[first, stop)`` of a page's text nodes."""

    first: int
    stop: int


class Heading(NamedTuple):
    """A heading's span, text and level (``rank``, 1 to 6). Its section ends no later than ``limit``."""

    first: int
    stop: int
    text: str
    rank: int
    limit: int


def find_headline(headings: list[Heading], title: str) -> Heading | None:
    """Return the longest heading that matches the page title, with or without a leading or trailing site name."""
    seps = list(_TITLE_SEPARATOR.finditer(title))
    variants = {
        title,
        *(
            part
            for sep in seps[:1] + seps[-1:]
            for part in (title[: sep.start()], title[sep.end() :])
        ),
    }
    candidates = (
        heading for heading in headings if heading.text and heading.text in variants
    )
    return max(
        candidates, key=lambda heading: (len(heading.text), -heading.rank), default=None
    )


def find_comment_sections(headings: list[Heading]) -> Iterator[Span]:
    """Yield the span of each comment section.

    A section runs from a matching ``h2``-``h6`` to the next heading of the same or a higher level, capped at ``limit``.
    """
    current = None
    for heading in headings:
        if current and (heading.rank <= current.rank or heading.first >= current.limit):
            yield Span(current.first, min(current.limit, heading.first))
            current = None
        if (
            not current
            and heading.rank > 1
            and _COMMENTS_HEADING.fullmatch(heading.text)
        ):
            current = heading
    if current:
        yield Span(current.first, current.limit)
