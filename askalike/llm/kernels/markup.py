"""Extract lines of text from HTML, laid out as they would be in pretty-printed source.

Each block of text becomes one line, with blank lines at the boundaries of multi-line containers. Real pages are
often minified, so source line breaks are ignored. Malformed markup is parsed in linear time and never raises.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, groupby
from typing import NamedTuple

from askalike.llm.kernels.outline import (
    Heading,
    Span,
    find_comment_sections,
    find_headline,
)

# Element names by their role in HTML.
_CONTAINER_TAGS = set("html body main article section div center form td".split())
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_BLOCK_TAGS = {*_CONTAINER_TAGS, *_HEADING_LEVELS} | set(
    "p hgroup hr pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr th "
    "figure figcaption details summary fieldset legend nav menu header footer aside dialog".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = set("li dt dd tr td th".split())
_NON_NESTING_TAGS = {"a", "button", *_HEADING_LEVELS}
_NON_CONTENT_TAGS = set(
    "nav menu footer aside dialog template svg canvas object video audio button select datalist label".split()
)
# Any heading end tag closes the open heading, regardless of level.
_CANONICAL_TAGS = dict.fromkeys(_HEADING_LEVELS, "h1")

# Keywords in ``class``, ``id`` and ``role`` that identify boilerplate or the article itself.
_MASTHEAD_WORDS = {"header", "masthead", "topbar", "banner", "navbar"}
_BOILERPLATE_WORDS = _MASTHEAD_WORDS | set(
    "nav navigation menu breadcrumb breadcrumbs pagination pager toolbar search "
    "byline footer contentinfo copyright "
    "sidebar aside complementary widget related recommended share sharing social tags "
    "notice alert cookie cookies consent gdpr popup modal dialog "
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo werbung publicite publicidad "
    "form newsletter subscribe signup login "
    "comment comments reply replies respond discussion disqus kommentare commentaires comentarios".split()
)
# Keywords that indicate boilerplate even as substrings, as in ``commentlist``.
_BOILERPLATE_STEM = re.compile(
    "sidebar|footer|cookie|advert|breadcrumb|newsletter|comment(?!ar)"
)
# Keywords that may also appear on a page wrapper, such as an enclosing form or a class like ``sidebar-right``.
_WRAPPER_WORDS = {"form", "sidebar"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}

_IN_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
# Any other slash before the end of a tag is part of an unquoted attribute value.
_CLOSING_SLASH = r"""[\s"']/"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(script|style|title|textarea|noscript|noframes|noembed|iframe)(?=[\s>]){_IN_TAG}(?<!{_CLOSING_SLASH})>"
    r".*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_IN_TAG})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_SELF_CLOSING = re.compile(f"/|{_CLOSING_SLASH}")
_TITLE = re.compile(r"<title(?:\s[^<>]*+)?>([^<]*+)", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_STATE_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|with|no|is|tag|category)[-_]\S*|comments[-_](?:open|closed)(?!\S))"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python refuses to parse very long integers. Eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A line of extracted text.

    ``weight`` is the length of its non-link text. Lines in the same container or equivalent siblings share a ``box``.
    ``title_signs`` counts up to two title signals: being an ``h1``, and matching the page title.
    """

    text: str = ""
    weight: int = 0
    box: tuple = ()
    in_article: bool = False
    title_signs: int = 0


@dataclass(slots=True)
class _Element:
    """An element spanning text nodes ``[first, stop)``. ``block`` is the innermost block tag, possibly its own."""

    name: str
    attributes: dict[str, str]
    block: str
    parent: int
    first: int
    stop: int = 0

    def is_a(self, name: str) -> bool:
        return name in (self.name, self.attributes.get("role"))

    def name_words(self) -> set[str]:
        """Return the tag name and the keywords in ``class``, ``id`` and ``role``.

        Ignores heading ids, which only repeat the text, and classes in code blocks, which are for syntax highlighting.
        """
        if not self.attributes or self.block == "pre":
            return {self.name}
        keys = (
            ("class", "role")
            if self.name in _HEADING_LEVELS
            else ("class", "id", "role")
        )
        names = _STATE_CLASS.sub(
            "", " ".join(self.attributes.get(key, "") for key in keys)
        )
        return {
            self.name,
            *map(str.lower, _NAME_WORD.findall(names)),
            *_BOILERPLATE_STEM.findall(names),
        }

    def is_hidden(self) -> bool:
        attrs = self.attributes
        return (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or bool(_INVISIBLE.search(attrs.get("style", "")))
        )

    def kind(self) -> tuple:
        """Return a grouping key shared by sibling sections or divs of the same class. Divs must have a class."""
        css_class = self.attributes.get("class", "")
        is_groupable = self.name == "section" or (css_class and self.name == "div")
        return (self.parent, self.name, css_class) if is_groupable else (id(self),)


def extract_lines(html: str, gap: int) -> list[Line]:
    """Return a page's lines without boilerplate, inserting ``gap`` blank lines at container boundaries."""
    nodes, line_ids, elements = _scan(html)
    n_nodes = len(nodes)
    headings = _find_headings(nodes, elements)
    top = (
        find_headline(headings, " ".join(_decode_entities(title[1]).split()))
        if (title := _TITLE.search(html))
        else None
    )
    flagged = _exclude_page_wrappers(
        list(_find_boilerplate(nodes, elements, top)), nodes, elements
    )
    in_boilerplate = _coverage_counts(
        [*flagged, *find_comment_sections(headings)], n_nodes
    )
    elements = [
        element
        for element in elements
        if not in_boilerplate[element.first] or element.name in _CONTAINER_TAGS
    ]
    articles = [element for element in elements if element.is_a("article")]
    articles = articles or [element for element in elements if element.is_a("main")]
    in_article = _coverage_counts(articles, n_nodes)
    title_signals = _coverage_counts(
        [*(h for h in headings if h.rank == 1), top or Span(0, 0)], n_nodes
    )
    in_paragraph = _coverage_counts((e for e in elements if e.name == "p"), n_nodes)
    in_link = _coverage_counts(
        (e for e in elements if e.name == "a" and "href" in e.attributes), n_nodes
    )

    # Treat an article as a single container, regardless of its internal structure.
    multiline = (
        e
        for e in elements
        if e.name in _CONTAINER_TAGS and line_ids[e.first] != line_ids[e.stop - 1]
    )
    containers = _innermost_containers(
        [*(e for e in multiline if not _is_covered(e, in_article)), *articles], n_nodes
    )
    lines, prev_container = [], None
    for _, group in groupby(
        (i for i in range(n_nodes) if not in_boilerplate[i]), line_ids.__getitem__
    ):
        indices = list(group)
        first = indices[0]
        text = " ".join("".join(nodes[i] for i in indices).split())
        link_length = sum(len(nodes[i].strip()) for i in indices if in_link[i])
        if in_article[first] and (title_signals[first] or in_paragraph[first]):
            link_length = 0
        is_menu = link_length and not any(
            char.isalnum() for i in indices if not in_link[i] for char in nodes[i]
        )
        if text:
            container = containers[first]
            lines += [Line()] * (gap if container is not prev_container else 0)
            weight = 0 if is_menu else max(1, len(text) - link_length)
            prev_container = container
            lines.append(
                Line(
                    text,
                    weight,
                    container.kind() if container else (),
                    in_article[first] > 0,
                    title_signals[first],
                )
            )
    return lines


def _scan(html: str) -> tuple[list[str], list[int], list[_Element]]:
    """Parse HTML into decoded text nodes, their line ids, and the non-empty elements, in document order."""
    nodes = []
    line_ids = []
    elements = []
    stack = []
    depths = defaultdict(list)
    line_id, pos, after_break = 0, 0, False

    def add_text(text: str) -> None:
        if text.strip() or (text and line_ids[-1:] == [line_id]):
            nodes.append(_decode_entities(text))
            line_ids.append(line_id)

    def close_to_depth(depth: int) -> None:
        while len(stack) > depth:
            closed = stack.pop()
            closed.stop = len(nodes)
            depths[_CANONICAL_TAGS.get(closed.name, closed.name)].pop()

    for tag in _MARKUP.finditer(html):
        text, pos = html[pos : tag.start()], tag.end()
        add_text(text)
        name = (tag["name"] or "").lower()
        after_break = after_break and not text.strip()
        line_id += name in _BLOCK_TAGS or (name == "br" and after_break)
        if name == "br":
            add_text(" ")
            after_break = True
        if name in _BLOCK_TAGS and depths["p"]:
            close_to_depth(depths["p"][-1])
        tag_depths = depths[_CANONICAL_TAGS.get(name, name)]
        closes_sibling = (
            tag_depths and name in _SIBLING_CLOSED_TAGS and stack[-1].block == name
        )
        if tag_depths and (tag["end"] or name in _NON_NESTING_TAGS or closes_sibling):
            close_to_depth(tag_depths[-1])
        opens_element = name and not tag["end"] and name not in _VOID_TAGS
        if opens_element and (
            name == "a" or not _SELF_CLOSING.fullmatch(tag["attributes"][-2:])
        ):
            attributes = {
                key.lower(): value.strip("\"'")
                for key, value in _ATTRIBUTE.findall(tag["attributes"])
            }
            block, parent = (stack[-1].block, id(stack[-1])) if stack else ("", 0)
            tag_depths.append(len(stack))
            stack.append(
                _Element(
                    name,
                    attributes,
                    name if name in _BLOCK_TAGS else block,
                    parent,
                    len(nodes),
                )
            )
            elements.append(stack[-1])
    add_text(html[pos:])
    close_to_depth(0)
    return (
        nodes,
        line_ids,
        [element for element in elements if element.stop > element.first],
    )


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _find_headings(nodes: list[str], elements: list[_Element]) -> list[Heading]:
    """Return the non-nested headings. Each one's ``limit`` is the end of the nearest ancestor that extends past it."""
    by_id = {id(element): element for element in elements}
    headings = []
    for element in elements:
        if element.name in _HEADING_LEVELS and not (
            headings and element.first < headings[-1].stop
        ):
            ancestor = element
            text = " ".join("".join(nodes[element.first : element.stop]).split())
            while ancestor and ancestor.stop == element.stop:
                ancestor = by_id.get(ancestor.parent)
            limit = ancestor.stop if ancestor else len(nodes)
            headings.append(
                Heading(
                    element.first,
                    element.stop,
                    text,
                    _HEADING_LEVELS[element.name],
                    limit,
                )
            )
    return headings


def _find_boilerplate(
    nodes: list[str], elements: list[_Element], top: Heading | None
) -> Iterable[_Element]:
    """Yield the elements whose tag or attributes mark them as boilerplate.

    Skips wrappers of the whole page, and wrappers of the ``top`` headline unless they are mastheads.
    """
    offsets = [0, *accumulate(map(len, nodes))]
    mains = [element for element in elements if element.is_a("main")]
    in_content = _coverage_counts(
        [*mains, *(element for element in elements if element.is_a("article"))],
        len(nodes),
    )
    h1_cumsum = [
        0,
        *accumulate(
            _coverage_counts(
                (element for element in elements if element.name == "h1"), len(nodes)
            )
        ),
    ]
    for element in elements:
        if element.name in _NON_CONTENT_TAGS or (
            element.attributes and element.is_hidden()
        ):
            yield element
        elif (
            element.attributes or element.name in _BOILERPLATE_WORDS
        ) and element.name not in ("html", "body", "main"):
            first = element.first
            stop = element.stop
            words = element.name_words()
            if in_content[first] or words & _ARTICLE_WORDS:
                words.discard("header")
            has_most_text = 2 * (offsets[stop] - offsets[first]) > offsets[-1]
            has_main = bool(mains) and first <= mains[0].first and mains[0].stop <= stop
            has_headline = (
                top is not None
                and first <= top.first
                and top.stop < stop
                and not words & _MASTHEAD_WORDS
            )
            has_h1 = h1_cumsum[stop] > h1_cumsum[first]
            if words & _BOILERPLATE_WORDS and not (
                has_main or (has_h1 and (has_most_text or has_headline))
            ):
                yield element


def _exclude_page_wrappers(
    flagged: list[_Element], nodes: list[str], elements: list[_Element]
) -> list[_Element]:
    """Drop page wrappers from ``flagged`` if removing every flagged element would leave no paragraph.

    A page wrapper contains most of the text, including an article or another boilerplate block.
    """
    in_flagged = _coverage_counts(flagged, len(nodes))
    if any(
        element.name == "p" and not in_flagged[element.first] for element in elements
    ):
        return flagged
    offsets = [0, *accumulate(map(len, nodes))]
    blocks = [
        *(e for e in flagged if e.name in _BLOCK_TAGS),
        *(e for e in elements if e.is_a("article")),
    ]
    block_starts = sorted(block.first for block in blocks)

    def is_page_wrapper(element: _Element) -> bool:
        words = element.name_words() & _BOILERPLATE_WORDS
        first = element.first
        stop = element.stop
        if (
            not words
            or words - _WRAPPER_WORDS
            or element.name in _NON_CONTENT_TAGS
            or element.is_hidden()
        ):
            return False
        has_most_text = 2 * (offsets[stop] - offsets[first]) > offsets[-1]
        return (
            has_most_text
            and bisect_left(block_starts, stop) - bisect_left(block_starts, first) > 1
        )

    return [element for element in flagged if not is_page_wrapper(element)]


def _coverage_counts(
    elements: Iterable[_Element | Heading | Span], n_nodes: int
) -> list[int]:
    """Count the elements that contain each text node."""
    deltas = [0] * (n_nodes + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.stop] -= 1
    return list(accumulate(deltas[:-1]))


def _is_covered(element: _Element, coverage: list[int]) -> bool:
    return bool(coverage[element.first] and coverage[element.stop - 1])


def _innermost_containers(
    containers: list[_Element], n_nodes: int
) -> list[_Element | None]:
    """Return the innermost container of each text node."""
    pending = sorted(
        containers, key=lambda container: (-container.first, container.stop)
    )
    stack = []
    innermost = []
    for i in range(n_nodes):
        while stack and stack[-1].stop <= i:
            stack.pop()
        while pending and pending[-1].first == i:
            stack.append(pending.pop())
        innermost.append(stack[-1] if stack else None)
    return innermost
