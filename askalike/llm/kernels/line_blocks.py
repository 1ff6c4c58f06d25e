"""Extract the main text of a page using its line-block text density (Chen 2010)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from askalike.llm.kernels.markup import Line, extract_lines
from askalike.llm.kernels.text import find_true_runs

# Score multipliers for a region marked up as the article, and for each title signal.
_ARTICLE_BONUS, _TITLE_BONUS = 8, 4


class TextRegion(NamedTuple):
    """A run of lines with nonzero text density, and its peak window sum."""

    lines: list[Line]
    peak: int

    def merit(self, previous: TextRegion | None) -> int:
        """Score the region by its text weight, boosted by article markup and title signals.

        Outside a marked article, a single-line title passes its signals to the next region instead of using them.
        A longer region keeps its signals and passes on one fewer.
        """
        in_article = self.lines[0].in_article
        own_signals = self.title_signs() if in_article or len(self.lines) > 1 else 0
        inherited_signals = (
            previous.title_signs() - (len(previous.lines) > 1)
            if previous and not previous.lines[0].in_article
            else 0
        )
        multiplier = (_ARTICLE_BONUS if in_article else 1) * _TITLE_BONUS ** max(
            own_signals, inherited_signals
        )
        return multiplier * sum(line.weight for line in self.lines)

    def title_signs(self) -> int:
        return max(line.title_signs for line in self.lines)


def find_text_regions(lines: list[Line], window: int) -> list[TextRegion]:
    """Split lines into regions wherever the rolling sum of weights over ``window`` lines drops to zero."""
    sums = np.convolve(
        [line.weight for line in lines] or [0], np.ones(window, np.int64)
    )
    return [
        TextRegion(lines[start : end - window + 1], sums[start:end].max())
        for start, end in zip(*find_true_runs(sums > 0))
    ]


def main_text(html: str, window: int, density_threshold: int) -> str:
    """Return the text blocks from the article's first dense region through its last, separated by blank lines.

    The highest-scoring region locates the article. The article continues past a gap, such as an inset or a link list,
    if another dense region follows in the same or an equivalent container. Text before a title with both signals is
    dropped, unless it makes up at least half of the total weight.
    """
    regions = find_text_regions(extract_lines(html, gap=window), window)
    if not regions:
        return ""
    best = regions[np.argmax(list(map(TextRegion.merit, regions, [None, *regions])))]
    min_peak = 1 if best.lines[0].in_article else min(density_threshold, best.peak)
    dense_indices = [
        i
        for i, region in enumerate(regions)
        if region.peak >= min_peak and region.lines[0].box == best.lines[0].box
    ]
    lines = [
        line
        for region in regions[dense_indices[0] : dense_indices[-1] + 1]
        for line in region.lines
    ]
    if (
        dense_indices[0]
        and not any(line.title_signs for line in lines)
        and regions[dense_indices[0] - 1].lines[0].title_signs
    ):
        lines = regions[dense_indices[0] - 1].lines + lines
    title_idx = next((i for i, line in enumerate(lines) if line.title_signs == 2), 0)
    if sum(line.weight for line in lines[:title_idx]) < sum(
        line.weight for line in lines[title_idx:]
    ):
        lines = lines[title_idx:]
    return "\n\n".join(line.text for line in lines)
