"""Rows that caps, watermarks or shortcuts would lose must come through."""

import datetime as dt

from pyspark.sql import functions as F
from newsloom.operators.discovery import recursive_discovery
from newsloom.operators.fetching import ascii_url, http_transport
from newsloom.schemas import PAGE_FETCHES
from newsloom.sources.landing import fields
from newsloom.streaming.fetch_log import hourly_counts, stream_fetch_errors_hourly

DAY = dt.date(2026, 2, 2)


def test_first_csv_field_may_be_empty(spark):
    rows = spark.createDataFrame([(",https://a.example/x,T",), ('"a,b",,',), ("x",)], "r string")
    assert [r[0] for r in rows.select(fields(F.col("r"))).collect()] == [
        ["", "https://a.example/x", "T"], ["a,b", "", ""], ["x"]]


def test_articles_below_twenty_levels_of_indexes(spark):
    at = dt.datetime(2026, 2, 2, 6)
    urls = [f"https://a.example/s{i}.xml" for i in range(21)]
    index = "<sitemapindex><sitemap><loc>{}</loc></sitemap></sitemapindex>"
    bodies = [index.format(u) for u in urls[1:]] + ["<urlset><url><loc>https://a.example/story</loc></url></urlset>"]
    fetches = spark.createDataFrame(
        [(i, 1, DAY, u, at, 200, b, None) for i, (u, b) in enumerate(zip(urls, bodies))],
        "fetch_id long, source_id long, run_date date, url string, fetched_at timestamp, http_status int, body string, error string")
    sources = spark.createDataFrame([(1, "a", 0, urls[0], "flat", None, 6, None, None, None, True, dt.datetime(2026, 1, 1))],
        "source_id long, source string, source_rank int, sitemap_url string, strategy string, child_index int, min_parts int, "
        "category_marker string, category_index int, language string, active boolean, added_at timestamp")
    found = recursive_discovery(sources, fetches).collect()
    assert [(r.url, r.depth) for r in found] == [("https://a.example/story", 20)]


def test_downloads_two_months_late_count_once(spark, tmp_path):
    def row(fetch_id, at):
        return (fetch_id, "https://a.example/x", "a.example", DAY, at, 200, "text/html", "<html>", None, 5)

    first, late = dt.datetime(2026, 5, 1, 3), dt.datetime(2026, 3, 1, 3)
    for name, rows in (("a", [row(1, first)]), ("b", [row(2, late), row(1, first)])):
        spark.createDataFrame(rows, PAGE_FETCHES).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        stream_fetch_errors_hourly(spark, str(tmp_path / "log"), str(tmp_path / "store"), str(tmp_path / "checkpoint"))
    assert sorted(r.fetches for r in hourly_counts(spark, str(tmp_path / "store")).collect()) == [1, 1]


def test_only_web_addresses_are_requested(tmp_path):
    (tmp_path / "secret").write_text("local")
    status, body, error = http_transport(f"file://{tmp_path}/secret", 1, 1.0, {})
    assert status is None and body is None and error
    assert ascii_url("https://a.example/খবর?q=é") == "https://a.example/%E0%A6%96%E0%A6%AC%E0%A6%B0?q=%C3%A9"
