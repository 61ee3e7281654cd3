"""Discovery by every strategy, and sitemap plans that shuffle no body."""

import datetime as dt

import pytest

from newsloom import schemas
from newsloom.operators import sitemaps
from newsloom.operators.discovery import discover, recursive_discovery
from newsloom.plans import jobs

DAY = dt.date(2026, 2, 2)


def entries(tag, *urls):
    return "".join(f"<{tag}><loc>{u}</loc><lastmod>2026-02-02</lastmod></{tag}>" for u in urls)


def index(*urls):
    return f"<sitemapindex>{entries('sitemap', *urls)}</sitemapindex>"


def urlset(*urls):
    return f"<urlset>{entries('url', *urls)}</urlset>"


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    """Sites f (flat), p (by position 2), l (after the first lastmod), r (no usable root) and c (no usable child)."""
    def site(n, name, strategy, child_index=None, min_parts=None):
        return n, name, n, f"https://{name}.example/map.xml", strategy, child_index, min_parts, None, None, None, True, dt.datetime(2026, 1, 1)

    def fetch(n, source_id, url, body, hour=6, status=200):
        return n, source_id, DAY, url, dt.datetime(2026, 2, 2, hour), status, body, None

    sites = [site(1, "f", "flat", min_parts=6), site(2, "p", "by_position", 2), site(3, "l", "after_lastmod"),
             site(4, "r", "flat", min_parts=6), site(5, "c", "by_position", 0)]
    deep, deeper = "https://f.example/a/b/c", "https://f.example/a/b/d/"
    fetches = [
        fetch(1, 1, sites[0][3], urlset("https://f.example/top", deeper, deep, deep)),
        fetch(1, 1, sites[0][3], urlset("https://f.example/top", deeper, deep, deep)),
        fetch(2, 1, sites[0][3], urlset("https://f.example/earlier/x/y"), hour=5),
        fetch(3, 2, sites[1][3], index("p0", "p1", "p2")), fetch(4, 2, "p1", urlset("no")), fetch(5, 2, "p2", urlset("yes", "yes")),
        fetch(6, 3, sites[2][3], index("l0", "l1")), fetch(7, 3, "l1", urlset("after")), fetch(8, 3, "l0", urlset("before")),
        fetch(9, 4, sites[3][3], "<urlset><url><loc>cut"), fetch(10, 5, sites[4][3], index("c0")), fetch(11, 5, "c0", None, status=503)]
    root = tmp_path_factory.mktemp("crawl")
    for name, rows in {"news_sources": sites, "sitemap_fetches": fetches, "page_fetches": [], "translation_memory": []}.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("job, expected", [
    (jobs.discover_flat, {("f", 0, "https://f.example/a/b/d/"), ("f", 1, "https://f.example/a/b/c")}),
    (jobs.discover_by_position, {("p", 0, "yes"), ("p", 1, "yes")}),
    (jobs.discover_after_lastmod, {("l", 0, "after")})])
def test_each_strategy_lists_its_sites(spark, crawl, job, expected):
    assert {(r.source, r.pos, r.url) for r in job(spark, crawl).collect()} == expected


def test_sites_without_a_usable_sitemap_are_rejected(spark, crawl):
    read = lambda name: spark.read.parquet(f"{crawl}/{name}.parquet")
    _, rejects = discover(read("news_sources"), read("sitemap_fetches"), DAY)
    assert {(r.source, r.url, r.reason) for r in rejects.collect()} == {("r", "https://r.example/map.xml", "root"), ("c", "c0", "child")}
    assert {(r.source, r.urls, r.root_ok, r.child_ok) for r in jobs.sitemap_health(spark, crawl).collect()} == {
        ("f", 2, True, None), ("p", 2, True, True), ("l", 1, True, True), ("r", 0, False, None), ("c", 0, True, False)}


def test_root_locs_are_counted_once_each(spark, crawl):
    rows = {(r.source, r.url, r.first_pos, r.copies) for r in jobs.distinct_urls(spark, crawl).collect()}
    assert {r for r in rows if r[0] != "l"} == {
        ("f", "https://f.example/top", 0, 1), ("f", "https://f.example/a/b/d/", 1, 1), ("f", "https://f.example/a/b/c", 2, 2),
        ("p", "p0", 0, 1), ("p", "p1", 1, 1), ("p", "p2", 2, 1), ("c", "c0", 0, 1)}


def test_no_sitemap_body_is_shuffled(spark, crawl):
    sf, sources = (spark.read.parquet(f"{crawl}/{name}.parquet") for name in ("sitemap_fetches", "news_sources"))
    plans = [sitemaps.sitemap_urls(sf), sitemaps.sitemap_locs(sf), sitemaps.child_after_lastmod(sf), sitemaps.validate_sitemaps(sf),
             sitemaps.child_by_position(sf, sources), sitemaps.child_choice_audit(sf, sources)]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        after_shuffle = text[:text.rindex("Exchange hashpartitioning")]
        assert "Exchange" in text and "body#" not in after_shuffle, text
