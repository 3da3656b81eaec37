"""Extract article text from web pages using text-to-tag ratios.

The standard library's HTML parser streams a page's events, which are split into lines at block boundaries, since source
line breaks are not significant. Each line is scored by its characters per tag. Text in links, menus and the semantic
elements for navigation, sidebars and footers is not counted. Content labelled as an advert or a comment is
down-weighted, and content marked as the article is up-weighted. The ratios are smoothed with a Gaussian kernel and split
into two clusters. The article is the highest-weight run of lines in the dense cluster, plus the short lines within and
adjacent to it.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length

from fakesift.llm.kernels.page_text import extract_main_text
from fakesift.llm.rows import restore_columns, stash_columns, text_or_empty
from fakesift.operators.partitioning import spread

SMOOTHING_LINES = 1.0


def article_text(html: Column | str, sigma: float = SMOOTHING_LINES) -> Column:
    """Return a page's article text, one block per line in order, with HTML entities decoded and whitespace collapsed.

    The result is empty if the page is null, empty or has no article. Pages are parsed in full regardless of length, and
    unclosed tags are closed where a browser would close them.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    @arrow_udf("string")
    def extract_text_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_main_text(page.as_py().decode(errors="replace"), sigma)
                for page in pages
            ],
            pa.string(),
        )

    return extract_text_udf(text_or_empty(html).cast("binary"))


def extract_articles(
    pages: DataFrame, html_column: str = "html", sigma: float = SMOOTHING_LINES
) -> DataFrame:
    """Add ``text`` (see :func:`article_text`) and ``n_chars`` (its length in code points) to every row, including duplicates.

    Existing columns with those names are replaced. Extraction runs map-side, and empty input gives empty output.
    """
    rows = stash_columns(spread(pages), text=article_text(html_column, sigma))
    return restore_columns(
        rows.withColumn("n_chars", length("text").cast("bigint")), "text", "n_chars"
    )
