"""Extract the main text from web pages using the line-block distribution algorithm.

After stripping the markup, text density is computed by summing text lengths over a sliding window of lines. The text
between a sharp rise in density and the following drop is kept. Each page is read once, without a shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from askalike.llm.kernels.line_blocks import main_text

WINDOW_LINES = 3
SURGE_CHARS = 80


def extract_main_text(
    pages: DataFrame, window: int = WINDOW_LINES, density_threshold: int = SURGE_CHARS
) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every ``page_id, url, html`` row, including duplicates and null IDs.

    ``text`` is the article with boilerplate removed: menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments. Character references are decoded, whitespace within a block is collapsed to one
    space, and blocks are separated by an empty line. A single ``<br>`` counts as whitespace, and two end a block.
    Content is detected where ``window`` lines contain ``density_threshold`` characters of non-link text. An article
    that never reaches that density is still kept in full.

    Pages are parsed in full, however long or malformed. A null page or a page with no article produces an empty text.
    Ties are resolved in favour of the first candidate. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("the window must have at least one line")

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page.as_py() or "", window, density_threshold) for page in html],
            pa.string(),
        )

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", length("text").cast("bigint")
    )
