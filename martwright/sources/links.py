"""Dataset links on stored web pages.

Pages are rows ``(page_id, html)``; every step below is a column expression
evaluated inside the page's own task, so the work spreads with the number of
pages and no page leaves its executor.

Anchors are read the way an HTML parser reads them: comments, declarations and
the raw text of ``script`` and ``style`` elements hold no tags; tag and attribute
names are case-insensitive; values may be double-quoted, single-quoted or
bare; a quoted value may contain ``>`` and line breaks; character references
in values are decoded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import html_unescape

# What follows a tag's name up to '>', where quoted values may contain '>'.
# Possessive runs keep the loop to one step per quoted value or run of plain
# text, so very long tags neither backtrack nor exhaust the regex engine's stack.
_REST_OF_TAG = r"(?=[\s/>])(?:\"[^\"]*+\"|'[^']*+'|[^'\">]++)*+"

# The next piece of markup: a comment, a CDATA section, another declaration or
# processing instruction, a script or style with its text, an anchor tag
# (group 1 is what follows its name), or any other tag. Taken from
# left to right, so that markup quoted inside another piece is part of that piece.
MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:--!?>|$)|<!\[cdata\[.*?(?:\]\]>|$)|<(?:[!?]|/(?![a-z]))[^>]*+(?:>|$)"
    rf"|<script{_REST_OF_TAG}>.*?(?:</script\s*>|$)|<style{_REST_OF_TAG}>.*?(?:</style\s*>|$)"
    rf"|<a({_REST_OF_TAG})>|</?[a-z][^\s/>]*+{_REST_OF_TAG}>"
)

# One attribute: group 1 its name, group 2 its raw value (quotes included).
ATTRIBUTE_PATTERN = r"([^\s/>=\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*))?"


def _href_of_tag(tag_body: Column) -> Column:
    """The decoded href of one anchor tag body, or NULL when it has none.

    When an attribute is repeated the last one wins, as in a parser's
    attribute mapping.
    """
    names = F.transform(F.regexp_extract_all(tag_body, F.lit(ATTRIBUTE_PATTERN), 1), F.lower)
    values = F.regexp_extract_all(tag_body, F.lit(ATTRIBUTE_PATTERN), 2)
    pairs = F.arrays_zip(names.alias("name"), values.alias("value"))
    hrefs = F.filter(pairs, lambda p: p["name"] == "href")
    raw = F.element_at(hrefs, -1)["value"]
    unquoted = F.when(
        raw.startswith('"') | raw.startswith("'"),
        F.substring(raw, F.lit(2), F.length(raw) - 2),
    ).otherwise(raw)
    return F.when(F.size(hrefs) > 0, html_unescape(unquoted))


def read_stored_pages(spark, path: str) -> DataFrame:
    """Stored web pages (``.html`` files under ``path``, a folder or glob) as ``(page_id, url, html)``.

    One row per file, read whole; ``url`` is the file's location and
    ``page_id`` a 64-bit hash of it, stable across runs.
    """
    pages = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("url"), F.col("value").alias("html")
    )
    return pages.select(F.xxhash64("url").alias("page_id"), "url", "html")


def extract_links(pages: DataFrame, page_key: str = "page_id", html: str = "html") -> DataFrame:
    """Every anchor href of every page, in document order.

    Output ``(page_id, position, href)``: ``position`` counts a page's anchors
    that have an href, from 0. Anchors without href are skipped; an empty
    href counts; repeated links give repeated rows.
    """
    tags = F.regexp_extract_all(F.col(html), F.lit(MARKUP_PATTERN), 1)
    hrefs = F.filter(F.transform(tags, _href_of_tag), lambda h: h.isNotNull())
    return pages.select(
        F.col(page_key).alias("page_id"),
        F.posexplode(hrefs).alias("position", "href"),
    ).select("page_id", F.col("position").cast("int").alias("position"), "href")


def select_dataset_links(
    links: DataFrame, kind: str | Iterable[str], month: str, suffix: str = ".parquet"
) -> DataFrame:
    """Links whose href contains a kind and ``month`` and ends with ``suffix``.

    ``kind`` is one trip kind or several; a link is kept once when it names
    any of them. Matching is case-sensitive and untrimmed, so a trailing
    space, a query string or an upper-case kind drops a link. Repeats are
    kept.
    """
    kinds = [kind] if isinstance(kind, str) else list(kind)
    href = F.col("href")
    names_kind = F.lit(False)
    for k in kinds:
        names_kind = names_kind | href.contains(k)
    return links.filter(names_kind & href.contains(month) & href.endswith(suffix))


def classify_source(links: DataFrame, labelled: str = "yellow", fallback: str = "green") -> DataFrame:
    """Add ``source_type``: ``labelled`` when the href contains that word, else ``fallback``."""
    return links.withColumn(
        "source_type",
        F.when(F.col("href").contains(labelled), F.lit(labelled)).otherwise(F.lit(fallback)),
    )


def discover_trip_files(
    pages: DataFrame, month: str, kinds: Iterable[str] = ("yellow", "green"), suffix: str = ".parquet"
) -> DataFrame:
    """Distinct trip files offered for ``month``, with how often each is linked.

    Output ``(source_type, href, n_links)``, one row per distinct href. The
    count is a grouped aggregate, partially computed in every page task
    before the shuffle.
    """
    selected = classify_source(select_dataset_links(extract_links(pages), tuple(kinds), month, suffix))
    return selected.groupBy("source_type", "href").agg(F.count(F.lit(1)).alias("n_links"))


def file_name_of(href: Column) -> Column:
    """The last path segment of a link: the name of the file it points to."""
    return F.substring_index(href, "/", -1)
