"""Main text extraction from web pages using line-block distribution.

With markup removed, a page is a sequence of mostly blank or short lines. Text length summed over a
sliding window of lines peaks within the article and drops to zero where it ends (Chen Xin,
"General Web Page Content Extraction Based on the Line Block Distribution Function", 2009).
Pages often lack line breaks, so lines are derived from HTML elements rather than source layout.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from gridtally.llm.corpus import sanitize_text
from gridtally.llm.page_lines import Line, extract_page_lines


@dataclass(frozen=True)
class LineBlockExtractor:
    """Extracts article text by measuring text density over sliding windows of `window` lines.

    A window is dense if its text length is at least `surge_share` of the page's maximum. Lines
    whose link density exceeds `max_link_share` are dropped as navigation, except for the headline.
    """

    window: int = 3
    surge_share: float = 0.4
    max_link_share: float = 0.7

    def extract(self, html: str) -> str:
        """Return the article's blocks joined by blank lines, or an empty string if there are none."""
        lines = self._laid_out(extract_page_lines(html))
        article_lines = lines[
            self.article_span([len(line.text) if line else 0 for line in lines])
        ]
        return "\n\n".join(line.text for line in article_lines if line)

    def article_span(self, lengths: Sequence[int]) -> slice:
        """Return the line slice covering all dense windows, extended to the nearest empty windows."""
        if not any(lengths):
            return slice(0)
        prefix_sums = list(accumulate([*lengths, *[0] * self.window], initial=0))
        window_sums = [
            after - before
            for before, after in zip(prefix_sums, prefix_sums[self.window :])
        ]
        threshold = self.surge_share * max(window_sums)
        dense_windows = [
            i for i, window_sum in enumerate(window_sums) if window_sum >= threshold
        ]
        start = next(
            (i for i in range(dense_windows[0], 0, -1) if not window_sums[i]), 0
        )
        return slice(start, window_sums.index(0, dense_windows[-1]))

    def _laid_out(self, lines: list[Line]) -> list[Line | None]:
        """Select the content lines and insert `window` blank lines at each container boundary.

        An `article` counts as a single container regardless of its contents. No blanks are inserted
        after a headline, so it stays attached to the next container.
        """
        content_lines = [
            line
            for line in lines
            if line.headline or line.link_share <= self.max_link_share
        ]
        padded_lines, previous_container = [], None
        for line in _select_article_lines(content_lines):
            container = line.element.article or line.element.container
            if (
                padded_lines
                and container is not previous_container
                and not padded_lines[-1].headline
            ):
                padded_lines += [None] * self.window
            padded_lines.append(line)
            previous_container = container
        return padded_lines


def extract_main_text(
    pages: DataFrame, extractor: LineBlockExtractor = LineBlockExtractor()
) -> DataFrame:
    """Replace `html` with `text` and `n_chars` (its length in code points), without a shuffle.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null,
    empty and boilerplate-only pages produce empty text. Equally dense regions are all kept, and
    pages are never truncated. Duplicate rows are preserved, existing `text` and `n_chars` columns
    are overwritten, and empty input returns an empty result.
    """

    @arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        return pa.array([extractor.extract(page.as_py()) for page in html], pa.string())

    extracted = pages.withColumn("text", main_text(sanitize_text("html"))).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def _select_article_lines(lines: list[Line]) -> list[Line]:
    """Return the lines inside `article` elements, falling back to `main` and then to all lines.

    To skip teasers, a candidate must contain a headline or more than a third of the text.
    """
    total_length = sum(len(line.text) for line in lines)
    for attr_path in ("element.article", "element.main"):
        candidates = list(filter(attrgetter(attr_path), lines))
        if (
            any(line.headline for line in candidates)
            or 3 * sum(len(x.text) for x in candidates) > total_length
        ):
            return candidates
    return lines
