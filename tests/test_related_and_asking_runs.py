"""Related articles, first listings that arrive late, and backfills that download and translate."""

import datetime as dt
import math
import random
from collections import Counter

from newsloom import schemas
from newsloom.plans import daily
from newsloom.streaming import sitemap_log

D1, D2 = dt.date(2026, 2, 2), dt.date(2026, 2, 3)
SITE = (1, "a", 1, "https://www.a.example/map.xml", "flat", None, 6, None, None, None, True, dt.datetime(2026, 2, 1))
URLS = [f"https://www.a.example/news/x/y/{n}" for n in range(4)]


def sitemap(fetch_id, day, urls, at=None):
    body = "<urlset>" + "".join(f"<url><loc>{u}</loc></url>" for u in urls) + "</urlset>"
    return fetch_id, 1, day, SITE[3], at or dt.datetime.combine(day, dt.time(6)), 200, body, None


def test_first_listing_counts_however_late_it_arrives(spark, tmp_path):
    log, store = str(tmp_path / "log"), str(tmp_path / "store")
    early, late = dt.datetime(2026, 3, 2, 6), dt.datetime(2026, 3, 5, 6)
    sources = spark.createDataFrame([SITE], schemas.NEWS_SOURCES)
    for fetch in (sitemap(2, D2, URLS[:2], late), sitemap(1, D1, URLS[1:3], early), sitemap(3, D2, URLS[:3], late)):
        spark.createDataFrame([fetch], schemas.SITEMAP_FETCHES).coalesce(1).write.mode("append").parquet(log)
        sitemap_log.stream_new_urls(spark, log, sources, store, str(tmp_path / "checkpoint"))
    assert {(r.url, r.first_at, r.source) for r in sitemap_log.new_urls(spark, store).collect()} == {
        (URLS[0], late, "a"), (URLS[1], early, "a"), (URLS[2], early, "a")}


def test_a_backfill_asks_for_each_page_and_text_until_it_is_answered(spark, tmp_path):
    data, asked = str(tmp_path / "crawl"), str(tmp_path / "asked")
    tables = {"news_sources": [SITE], "sitemap_fetches": [sitemap(1, D1, URLS[:2]), sitemap(2, D2, URLS[:3])],
              "page_fetches": [], "translation_memory": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{data}/other_{name}.parquet")
    failing = URLS[1]

    def note(what):
        with open(asked, "a") as lines:
            lines.write(what + "\n")

    def transport(url, attempt, timeout, context):  # made-up pages; one URL always fails
        note(url)
        return (404, None, "gone") if url == failing else (200, f"<html><title>Title {url[-1]}</title></html>", None)

    def backend(texts, target_lang):
        for text in texts:
            note(text)
        return [f"EN {text}" for text in texts]

    options = {"transport": transport, "backend": backend, "crawl_name": "other_", "host_delay": 0.0}
    paths = daily.RunPaths(str(tmp_path / "out"))
    stopped = daily.backfill_news_runs(spark, data, paths, max_batches=1, **options)
    assert {r.run_date for r in stopped.collect()} == {D1}
    for _ in range(2):
        rows = daily.backfill_news_runs(spark, data, paths, **options).collect()
    assert {(r.run_date, r.url[-1], r.translated_title) for r in rows} == {
        (D1, "0", "EN Title 0"), (D1, "1", None), (D2, "0", "EN Title 0"), (D2, "1", None), (D2, "2", "EN Title 2")}
    with open(asked) as lines:
        counts = Counter(lines.read().split("\n")[:-1])
    assert counts == {URLS[0]: 1, failing: 2, URLS[2]: 1, "Title 0": 1, "Title 2": 1}
    assert {r.url for r in daily.requested_urls(spark, paths, D2).collect()} == {failing, URLS[2]}
