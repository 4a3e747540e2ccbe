"""Boilerplate lines of web pages, found by their frequency within the site.

A line that stands on a large share of a host's pages (menus, footers,
notices) is dropped from them. On average a page has few lines, so a host
can have only few above the ratio: at most its mean number of lines divided
by the ratio. These short lists are joined to the pages by host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.storage import written

# Elements that start a new line of text.
BLOCKS = (
    "address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li "
    "main nav ol option p pre section table tbody td tfoot th thead title tr ul"
).split()
_ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&middot;": "·", "&copy;": "©", "&amp;": "&"}


def host(url: Column) -> Column:
    """Host of a URL in lower case; NULL if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#\s]+)", 1)), F.lit(""))


def text_lines(html: Column) -> Column:
    """Lines of visible text, trimmed and without empty ones."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", "")
    text = F.regexp_replace(text, rf"(?i)</?(?:{'|'.join(BLOCKS)})\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"</?[A-Za-z!][^>]*>", "")
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.filter(F.transform(F.split(text, r"[\r\n]+"), lambda line: F.trim(line)), lambda line: line != "")


def drop_site_lines(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", ratio: float = 0.2, fewest_pages: int = 3) -> DataFrame:
    """Per page ``page_id, host, n_lines, n_dropped, text``, without its site's boilerplate.

    A line goes if it stands on at least ``fewest_pages`` pages of the host
    and on more than ``ratio`` of them. A page counts once for a line that it
    repeats. Pages without a host in their URL keep all lines; NULL or empty
    HTML gives an empty text. Repeated rows count as pages of their own. An
    empty table gives no rows; other columns are not read.
    """
    lined = pages.select(F.col(id_col).alias("page_id"), host(F.col(url_col)).alias("host"), text_lines(F.col(html_col)).alias("lines"))
    lined = written(lined, "page-lines")
    totals = lined.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("n_pages"))
    line_pages = (
        lined.where("host IS NOT NULL")
        .select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))
        .groupBy("host", "line").agg(F.count("*").alias("n"))
        .where(F.col("n") >= fewest_pages)
    )
    common = line_pages.join(totals, "host").where(F.col("n") > ratio * F.col("n_pages")).groupBy("host").agg(F.collect_list("line").alias("common"))
    both = lined.join(written(common, "site-boilerplate"), "host", "left")
    kept = F.filter("lines", lambda x: ~F.array_contains(F.coalesce("common", F.array().cast("array<bigint>")), F.xxhash64(x)))
    return both.select("page_id", "host", F.size("lines").alias("n_lines"), (F.size("lines") - F.size(kept)).alias("n_dropped"), F.array_join(kept, "\n").alias("text"))


def site_lines_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every page without the lines that its site repeats."""
    return drop_site_lines(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))
