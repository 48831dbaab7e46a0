"""Link extraction agrees with Python's HTML parser; selection and classification rules."""

from __future__ import annotations

import os
from html.parser import HTMLParser

from martwright.sources import links


class _Anchors(HTMLParser):
    """Reference reader: hrefs of ``a`` start tags, last duplicate attribute winning."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            found = dict(attrs)
            if "href" in found:
                self.hrefs.append(found["href"] if found["href"] is not None else "")

    handle_startendtag = handle_starttag


def _parser_links(html: str) -> list[str]:
    reader = _Anchors()
    reader.feed(html)
    reader.close()
    return reader.hrefs


def _spark_links(spark, pages) -> dict[int, list[str]]:
    out: dict[int, list[tuple[int, str]]] = {}
    for row in links.extract_links(pages).collect():
        out.setdefault(row.page_id, []).append((row.position, row.href))
    return {k: [h for _, h in sorted(v)] for k, v in out.items()}


EDGE_PAGE = """<html><head><script>var s = '<a href="/in-script.parquet">x</a>';</script>
<style>a { content: '<a href="/in-style">'; }</style></head><body>
<!-- <a href="/in-comment.parquet">old</a> -->
<A HREF='/upper.parquet'>u</A> <a href=/bare.parquet target=_blank>b</a>
<a
   class="dl" href="/split?x=1&amp;y=2"
>s</a> <a>no href</a> <a href="">empty</a> <a name="top"></a>
<a title="a > b" href="/gt-in-title.parquet">t</a> <abbr href="/not-anchor">n</abbr>
<a href="/dup.parquet">1</a><a href="/dup.parquet">2</a> <a href="&#39;q&#x41;&lt;">e</a>
</body></html>"""


HARD_PAGES = [
    '<a title="<!-- x" href="/a.parquet">a</a> <a href="/b.parquet">b</a>',
    '<a title="<script>" href="/a.parquet">a</a><a href=/b>b</a>',
    '<img alt="<a href=/no>"><a href="/a&apos;b&sol;c&period;d&amp">x</a>',
    '<a href="/q?a=1&copy=2&lt=3&amp;b=4&#x41;&#66;&notin;&nosuch;&notit;&ampx">x</a>',
    "<!-- <a href=/no> --><script>'<a href=/no>'</script><a href='/yes'>y</a><b><a\nhref=\"/two\">",
    "<!-- a --!x><a href=/no>--><a href=/two>",
    "<!DOCTYPE html><![CDATA[ x > <a href=/no> ]]><a href=/one><!bogus <a href=/no>><a href=/two>",
    "<?php echo '<a href=/no>' ?><a href=/one></ <a href=/no>><a href=/two><![CDATA[ open <a href=/no>",
    "<a href=/one><!-- open <a href=/no>",
]


def test_markup_inside_quotes_and_newer_references(spark):
    found = _spark_links(spark, spark.createDataFrame(list(enumerate(HARD_PAGES)), "page_id int, html string"))
    assert {page: found.get(page, []) for page, _ in enumerate(HARD_PAGES)} == {i: _parser_links(html) for i, html in enumerate(HARD_PAGES)}


def test_a_comment_may_end_with_an_exclamation_mark(spark):
    """As the HTML standard has it; the parser of some Python versions reads on."""
    pages = spark.createDataFrame([(1, "<!-- a --!><a href=/one><!-- b --><a href=/two>")], "page_id int, html string")
    assert _spark_links(spark, pages) == {1: ["/one", "/two"]}


def test_edge_page_matches_parser(spark):
    pages = spark.createDataFrame([(1, EDGE_PAGE)], "page_id long, html string")
    assert _spark_links(spark, pages)[1] == _parser_links(EDGE_PAGE)


def test_positions_count_from_zero(spark):
    pages = spark.createDataFrame([(1, EDGE_PAGE)], "page_id long, html string")
    positions = [r.position for r in links.extract_links(pages).orderBy("position").collect()]
    assert positions == list(range(len(positions)))


def test_stored_pages_match_parser(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        pages = spark.read.parquet(os.path.join(folder, "index_pages.parquet"))
        got = _spark_links(spark, pages)
        for row in pages.collect():
            assert got.get(row.page_id, []) == _parser_links(row.html), row.page_id


def test_selection_is_case_sensitive_and_untrimmed(spark):
    hrefs = [
        "/trip-data/yellow_tripdata_2025-01.parquet",
        "https://host.example/trip-data/yellow_tripdata_2025-01.parquet",
        "/trip-data/yellow_tripdata_2025-01.parquet ",
        "/trip-data/yellow_tripdata_2025-01.parquet?raw=1",
        "/trip-data/YELLOW_tripdata_2025-01.parquet",
        "/trip-data/yellow_tripdata_2025-02.parquet",
        "/trip-data/green_tripdata_2025-01.parquet",
        "/trip-data/yellow_tripdata_2025-01.parquet",
    ]
    rows = spark.createDataFrame([(1, i, h) for i, h in enumerate(hrefs)], "page_id long, position int, href string")
    kept = [r.position for r in links.select_dataset_links(rows, "yellow", "2025-01").collect()]
    assert sorted(kept) == [0, 1, 7]
    both = links.classify_source(links.select_dataset_links(rows, ("yellow", "green"), "2025-01"))
    assert sorted((r.position, r.source_type) for r in both.collect()) == [
        (0, "yellow"), (1, "yellow"), (6, "green"), (7, "yellow")
    ]


def test_discovery_counts_links_per_file(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "index_pages.parquet"))
    found = {(r.source_type, r.href): r.n_links for r in links.discover_trip_files(pages, "2025-01").collect()}
    expected: dict[tuple[str, str], int] = {}
    for row in pages.collect():
        for href in _parser_links(row.html):
            for kind in ("yellow", "green"):
                if kind in href and "2025-01" in href and href.endswith(".parquet"):
                    key = ("yellow" if "yellow" in href else "green", href)
                    expected[key] = expected.get(key, 0) + 1
                    break
    assert found == expected


def test_very_long_tags_are_read(spark):
    html = '<a data-x=' + "y" * 200_000 + ' href="/big.parquet">x</a><a title="' + "z " * 100_000 + '" href=/b2>'
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    assert [r.href for r in links.extract_links(pages).orderBy("position").collect()] == _parser_links(html)


def test_pages_read_from_html_files(spark, scratch):
    folder = os.path.join(scratch, "pages")
    os.makedirs(folder)
    for name, body in (("a.html", EDGE_PAGE), ("b.html", "<a href='/only.parquet'>x</a>")):
        with open(os.path.join(folder, name), "w") as handle:
            handle.write(body)
    pages = links.read_stored_pages(spark, folder)
    rows = {r.url.rsplit("/", 1)[-1]: r for r in pages.collect()}
    assert rows["a.html"].html == EDGE_PAGE and rows["a.html"].page_id != rows["b.html"].page_id
    found = _spark_links(spark, pages)
    assert found[rows["b.html"].page_id] == ["/only.parquet"]
    assert found[rows["a.html"].page_id] == _parser_links(EDGE_PAGE)
