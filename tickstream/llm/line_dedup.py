"""Removal of boilerplate lines, judged by how common a line is on its own site.

A menu or licence line stands on a large share of one site's pages, whatever
it is on the web as a whole. For every site, the pages that hold a line are
divided by the site's pages; lines above a ratio are dropped from its pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.fence import evaluate_once
from tickstream.llm.text import broadcast_up_to, stored

# Boilerplate lines up to which their table is broadcast (8 bytes a line).
BROADCAST_LINES = 1_000_000


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate(pages: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """``site`` and ``line`` (its hash) of all lines above the ratio.

    ``pages`` has ``site`` and ``text``. Copies of one text on a site count
    as one page, so a page that was crawled many times is not taken for
    boilerplate. Blank lines and pages without a site are not counted.
    """
    lines = F.transform(F.filter(_lines(F.col("text")), lambda x: F.trim(x) != ""), _line_hash)
    distinct_pages = (
        pages.where("site is not null and text is not null")
        .select("site", F.xxhash64("text").alias("page"), F.array_distinct(lines).alias("lines"))
        .dropDuplicates(["site", "page"])
    )
    totals = distinct_pages.groupBy("site").agg(F.count("*").alias("pages"))
    held = (
        distinct_pages.select("site", F.explode("lines").alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("held"))
        .where(F.col("held") >= least_pages)
    )
    return held.join(totals, "site").where(F.col("held") > ratio * F.col("pages")).select("site", "line")


def drop_boilerplate(
    pages: DataFrame,
    site: str = "source",
    text: str = "text",
    ratio: float = 0.05,
    least_pages: int = 3,
) -> DataFrame:
    """``pages`` without the lines that more than ``ratio`` of their site's pages hold.

    A line must also stand on ``least_pages`` pages. Lines are compared
    without the spaces around them. Every row and column stays, also if no
    line is left, which gives an empty text; ``dropped_lines`` is added. Null
    texts stay null, and pages without a site keep their lines.
    """
    found = stored(
        boilerplate(pages.select(F.col(site).alias("site"), F.col(text).alias("text")), ratio, least_pages),
        "boilerplate",
    )
    # A site has at most (lines on its average page) / ratio such lines.
    by_site = found.groupBy("site").agg(F.collect_list("line").alias("unwanted"))
    if found.count() <= BROADCAST_LINES:
        by_site = F.broadcast(by_site)
    own = [c for c in pages.columns if c != text]
    names = [f"_{i}" for i in range(len(own))]
    plain = pages.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(own, names)], F.col(text).alias("text"))
    lines = _lines(F.col("text"))
    kept = F.filter(lines, lambda x: ~F.array_contains("unwanted", _line_hash(x)) | (F.trim(x) == ""))
    joined = plain.join(by_site, F.col(names[own.index(site)]) == by_site["site"], "left")
    cleaned = evaluate_once(
        joined,
        [*names, "text"],
        lines=F.when(F.col("unwanted").isNotNull(), kept),
        before=F.when(F.col("unwanted").isNotNull(), F.size(lines)),
    )
    result = {
        text: F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join("lines", "\n")),
        **{c: F.col(n) for c, n in zip(own, names)},
    }
    return cleaned.select(
        *[result[c].alias(c) for c in pages.columns],
        F.coalesce(F.col("before") - F.size("lines"), F.lit(0)).alias("dropped_lines"),
    )


def visible_text(html: Column) -> Column:
    """The text of a web page, one line for each block; null for null."""
    steps = [
        (r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>", " "),
        (r"\s+", " "),
        (r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|td|th|table|nav|article|section|title|header|footer|body|head)\b[^>]*>", "\n"),
        (r"<[^>]*>", ""),
        ("&lt;", "<"),
        ("&gt;", ">"),
        ("&quot;", '"'),
        ("&nbsp;", " "),
        ("&amp;", "&"),
        (r" *\n[ \n]*", "\n"),
    ]
    for pattern, plain in steps:
        html = F.regexp_replace(html, pattern, plain)
    return F.trim(html)


def host(url: Column) -> Column:
    """The host name of a URL in lower case, or null."""
    found = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    return F.nullif(F.lower(found), F.lit(""))
