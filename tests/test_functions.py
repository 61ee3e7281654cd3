"""Edge cases of the URL, sitemap and HTML column functions on rows built here."""

from pyspark.sql import functions as F

from newsloom.functions import sitemap as sm
from newsloom.functions.urls import canonical_url, url_category, url_pieces, url_website
from newsloom.operators.pages import with_page_fields

URL_CASES = [
    # url, pieces, website, category (marker 'gamma', index 4)
    ("https://www.alpha.example/world/asia/x1", 6, "alpha", "world"),
    ("https://www.alpha.example/world/x1", 5, "alpha", "world"),
    ("https://www.alpha.example/world/x1/", 6, "alpha", "world"),
    ("https://www.gamma.example/online/sports/7", 6, "gamma", "sports"),
    ("https://www.alpha.example/science/gamma-rays", 5, "alpha", "gamma-rays"),
    ("https://www.alpha.example/world?p=2", 4, "alpha", "world?p=2"),
    ("https://alpha.example/a", 4, "example/a", "a"),
    ("https://www.alpha.example", 3, "alpha", None),
    ("http://nodot/a", 4, None, "a"),
]


def test_url_functions_follow_plain_splits(spark):
    df = spark.createDataFrame([(u,) for u, *_ in URL_CASES], "url string")
    got = df.select("url", url_pieces("url").alias("p"), url_website("url").alias("w"),
                    url_category("url", F.lit("gamma"), F.lit(4)).alias("c")).collect()
    by_url = {r.url: (r.p, r.w, r.c) for r in got}
    for url, pieces, website, category in URL_CASES:
        assert by_url[url] == (pieces, website, category), url


def test_url_functions_match_python_split(spark):
    urls = ["https://a.b.example/x/", "x", "", "a/b//c", "https://www.q.example/p?x=1&y=/2"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: (r.p, r.w) for r in df.select("url", url_pieces("url").alias("p"),
                                                 url_website("url").alias("w")).collect()}
    for u in urls:
        parts = u.split(".")
        assert got[u] == (len(u.split("/")), parts[1] if len(parts) > 1 else None)


def test_canonical_url(spark):
    df = spark.createDataFrame([("https://WWW.A.example/News/1/?ref=x",), ("https://www.a.example/news/1#top",)],
                               "url string")
    assert {r.c for r in df.select(canonical_url("url").alias("c")).collect()} == {"https://www.a.example/news/1"}


INDEX_LOC_FIRST = ("<?xml version='1.0'?><sitemapindex xmlns='http://x'>"
                   "<sitemap><loc>https://s.example/a.xml</loc><lastmod>2024-01-03</lastmod></sitemap>"
                   "<sitemap><loc>https://s.example/b.xml</loc><lastmod>2024-01-02</lastmod></sitemap></sitemapindex>")
INDEX_LASTMOD_FIRST = ("<sitemapindex><sitemap><lastmod>2024-01-03</lastmod><loc>https://s.example/a.xml</loc></sitemap>"
                       "<sitemap><lastmod>2024-01-02</lastmod><loc>https://s.example/b.xml</loc></sitemap></sitemapindex>")
URLSET = ("<urlset xmlns:image='http://i'>"
          "<url><loc>\n  https://s.example/x/1?a=1&amp;b=2  \n</loc>"
          "<image:image><image:loc>https://cdn.example/1.jpg</image:loc></image:image></url>"
          "<url><lastmod>2024-01-01</lastmod></url>"
          "<url><loc><![CDATA[https://s.example/x/2?a&amp;b]]></loc><loc>https://s.example/x/ignored</loc></url>"
          "<url><loc>https://s.example/x/1?a=1&amp;b=2</loc></url></urlset>")


def test_child_pickers_follow_document_order(spark):
    df = spark.createDataFrame([(INDEX_LOC_FIRST,), (INDEX_LASTMOD_FIRST,)], "body string")
    got = df.select(sm.child_after_lastmod("body").alias("a"), sm.child_by_position("body", F.lit(1)).alias("p")).collect()
    assert (got[0].a, got[0].p) == ("https://s.example/b.xml", "https://s.example/b.xml")
    assert (got[1].a, got[1].p) == ("https://s.example/a.xml", "https://s.example/b.xml")


def test_url_entries_trim_decode_and_skip(spark):
    df = spark.createDataFrame([(URLSET,)], "body string")
    row = df.select(sm.url_entry_locs("body").alias("u"), sm.locs("body").alias("l"),
                    sm.has_closing_root("body").alias("closed"), sm.root_local_name("body").alias("root")).first()
    assert row.u == ["https://s.example/x/1?a=1&b=2", "https://s.example/x/2?a&amp;b", "https://s.example/x/1?a=1&b=2"]
    assert row.l == ["https://s.example/x/1?a=1&b=2", "https://s.example/x/2?a&amp;b",
                     "https://s.example/x/ignored", "https://s.example/x/1?a=1&b=2"]
    assert row.closed and row.root == "urlset"


def test_truncated_sitemap_is_not_closed(spark):
    df = spark.createDataFrame([(URLSET[:-12],), (None,)], "body string")
    assert [r.c for r in df.select(sm.has_closing_root("body").alias("c")).collect()][0] is False


# Made-up pages for the test, with the quirks real pages show.
PAGE = """<html><HEAD><TITLE>  Hello &amp; &quot;world&quot; | Site </title>
<script>var t = '<title>x</title>'; if (a > b) {}</script>
<!-- <meta name="description" content="draft"> -->
<META content='Summary &gt; one' NAME='Description' data-x="a>b">
<meta property="og:image" content="">
<link rel="IMAGE_SRC" href="/img/1.jpg">
</head><body><img src="/other.jpg"></body></html>"""
BARE = "<html><head><title>Unclosed</head><body><img src='https://cdn.example/a.png'></body></html>"


def test_page_fields(spark):
    df = spark.createDataFrame([("https://www.s.example/a/b", PAGE), ("https://www.s.example/c", BARE),
                                ("https://www.s.example/d", None)], "url string, body string")
    got = {r.url: r for r in with_page_fields(df).collect()}
    first = got["https://www.s.example/a/b"]
    assert first.title == 'Hello & "world" | Site'
    assert first.text == "Summary > one"
    assert first.main_image == "https://www.s.example/img/1.jpg" and first.image_kind == "link"
    bare = got["https://www.s.example/c"]
    assert (bare.title, bare.text, bare.main_image, bare.image_kind) == ("", "", "https://cdn.example/a.png", "img")
    empty = got["https://www.s.example/d"]
    assert empty.title is None and empty.main_image is None
