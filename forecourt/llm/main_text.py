"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Per-line text-to-tag ratios are smoothed with a Gaussian kernel and split into two clusters by a
threshold. Lines above the threshold form the content regions. Each region is then aligned to its
enclosing element, which recovers titles and one-word paragraphs that fall below the threshold.
Links and elements marked up as boilerplate (menus, adverts, comments) count as tags rather than
text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import slice_text_batches
from forecourt.llm.html_lines import parse_html_lines
from forecourt.llm.page_layout import Layout

SMOOTHING_LINES = 1.0

_SLICE_BYTES = 4 << 20


def gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of `ratios`."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weighted_sums = np.convolve(ratios, kernel)
    total_weights = np.convolve(np.ones(len(ratios)), kernel)
    return (weighted_sums / total_weights)[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in an optimal 2-means split with the lower centroid at 0."""
    sorted_desc = np.sort(values)[::-1]
    return sorted_desc[
        np.argmax(np.cumsum(sorted_desc) ** 2 / np.arange(1, len(sorted_desc) + 1))
    ]


def extract_article_text(
    html: str | None, smoothing_lines: float = SMOOTHING_LINES
) -> str:
    """Return the article's text blocks in document order, one per line."""
    lines, elements = parse_html_lines(html or "")
    if not lines:
        return ""
    layout = Layout(lines, elements)
    char_counts = layout.chars * layout.may_be_content
    if not char_counts.any():
        return ""
    # Take the square root so that a single very long paragraph doesn't form its own cluster.
    ratios = np.sqrt(
        gaussian_smooth(
            char_counts / [max(line.n_tags, 1) for line in lines], smoothing_lines
        )
    )
    in_region = ratios >= min(cluster_threshold(ratios), ratios[char_counts > 0].max())
    is_content_block = in_region & (layout.is_heading | layout.tagged({"p"}))
    is_text = (
        layout.is_prose
        | layout.is_title
        | is_content_block
        | layout.among_prose_items()
    )
    content_mask = (
        layout.article_around(char_counts * in_region) & layout.may_be_content & is_text
    )
    return "\n".join(
        line.text for line, is_content in zip(lines, content_mask) if is_content
    )


def extract_main_text(
    pages: DataFrame, smoothing_lines: float = SMOOTHING_LINES
) -> DataFrame:
    """Return each row's `page_id`, `url`, main `text` from its full `html`, and text length `n_chars`.

    Character references are decoded, and whitespace within a block, including a single `<br>`, is
    collapsed to one space. No shuffle is required. Null or empty pages, and pages with only links
    and boilerplate, produce empty text. Malformed HTML is parsed on a best-effort basis. Each input
    row, including duplicates, produces one output row. Null ids and URLs are preserved, and other
    columns are ignored.
    """

    def extract_partition(batches):
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            texts = [
                extract_article_text(html, smoothing_lines)
                for html in batch["text"].to_pylist()
            ]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    raw_pages = pages.selectExpr("page_id", "url", "html AS text")
    extracted = raw_pages.mapInArrow(extract_partition, raw_pages.schema)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
