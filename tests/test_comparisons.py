"""Trends, story coverage, the warehouse against the crawl, engines, and both category rules."""

import datetime as dt

import pytest

from newsloom import schemas
from newsloom.operators import coverage
from newsloom.operators.engines import engine_agreement
from newsloom.operators.trends import trending_words
from newsloom.plans import comparison_jobs


def day(n):
    return dt.date(2026, 2, n)


def at(hour, minute=0):
    return dt.datetime(2026, 2, 1, hour, minute)


def test_words_trend_against_the_pooled_week_before(spark):
    rows = [(day(1), "a", "Flood warning"), (day(1), "b", "flood flood in north"), (day(3), "c", "Election flood"),
            (day(9), "d", "Flood!"), (day(9), "e", "Élan-2026"), (day(9), "e", "Élan-2026"), (day(20), "f", "alone")]
    found = trending_words(spark.createDataFrame(rows, "run_date date, url string, translated_title string"))
    got = {(r.run_date.day, r.word): (r.articles, r.articles_before, r.share, r.share_before) for r in found.collect()}
    # On day 3 every article before had "flood" too; day 9 looks back at days 2 to 8, and nothing comes before day 20.
    assert got == {(3, "election"): (1, 0, 1.0, 0.0), (9, "élan"): (1, 0, 0.5, 0.0), (9, "2026"): (1, 0, 0.5, 0.0)}


def test_hosts_are_placed_by_their_first_successful_download(spark):
    a, b, c, lone = "http://a.example/1", "http://b.example/1", "http://c.example/1", "http://a.example/2"
    clusters = [(a, a, 5), (a + "0", a, 5), (b, a, 5), (c, a, 5), ("no host", a, 5), (lone, lone, 2), (lone + "0", lone, 2)]
    fetches = [(1, a, at(9), 200, "x"), (1, a, at(9), 200, "x"), (2, a, at(7), 500, "x"), (3, a + "0", at(8), 200, "x"),
               (4, b, at(8), 200, "x"), (5, c, at(7), 200, None), (6, c, at(9, 30), 200, "x"), (7, "no host", at(1), 200, "x"),
               (8, lone, at(1), 200, "x"), (9, lone + "0", at(1), 200, "x")]
    found = coverage.story_coverage(
        spark.createDataFrame(clusters, "url string, cluster string, size long"),
        spark.createDataFrame(fetches, "fetch_id long, url string, fetched_at timestamp, http_status int, body string"))
    assert {(r.story, r.host, r.articles, r.place, r.hours_behind) for r in found.collect()} == {
        (a, "a.example", 2, 1, 0.0), (a, "b.example", 1, 1, 0.0), (a, "c.example", 1, 3, 1.5)}


def test_logs_with_the_same_ids_stay_apart(spark):
    logs = [spark.createDataFrame([(2 ** 63 - 1, u)], "fetch_id long, url string") for u in ("a", "b")]
    assert coverage.one_log(*logs).dropDuplicates(["fetch_id"]).count() == 2


def test_each_url_gets_its_warehouse_status(spark):
    pages = spark.createDataFrame([("same", "t", ""), ("new", "t", "x"), ("failed", "t", "x"), ("differs", "t", "x")],
                                  "url string, title string, text string")
    landed = [("f1", 1, day(1), "same", "old", "old"), ("f1", 2, day(2), "same", "t", None), ("f0", 9, None, "same", "undated", None),
              ("f2", 1, day(3), "same", None, None), ("f1", 3, day(1), "failed", None, None), ("f1", 4, day(1), "differs", "t", "X"),
              ("f1", 5, day(1), "gone", "t", "x"), ("f1", 6, day(1), "never", None, None), ("f1", 7, day(1), None, "t", "x")]
    found = coverage.compare_with_warehouse(pages, spark.createDataFrame(
        landed, "file_path string, line int, date date, url string, title string, text string"))
    assert {tuple(r) for r in found.collect()} == {
        ("same", "same", 4), ("new", "missing", 0), ("failed", "failed", 1), ("differs", "differs", 1), ("gone", "not_stored", 1)}


def test_engines_are_scored_on_shared_texts_only(spark):
    rows = [(1, "t", "en", "a red car", "x", at(1)), (2, "t", "en", "A car RED", "y", at(1)), (3, "t", "en", "blue car", "z", at(2)),
            (4, "t", "en", "nothing alike", "z", at(1)), (5, "t", "en", None, "z", at(3)), (6, "only x", "en", "alone", "x", at(1)),
            (7, "blank", "hi", " ", "x", at(1)), (8, "blank", "hi", "", "y", at(1))]
    tm = spark.createDataFrame(rows, "entry_id long, text string, target_lang string, translated string, engine string, created_at timestamp")
    got = {(r.target_lang, r.engine): (r.texts, round(r.agreement, 9)) for r in engine_agreement(tm.union(tm)).collect()}
    assert got == {("en", "x"): (1, 0.625), ("en", "y"): (1, 0.625), ("en", "z"): (1, 0.25), ("hi", "x"): (1, 1.0), ("hi", "y"): (1, 1.0)}


@pytest.fixture()
def two_crawls(spark, tmp_path):
    """Two flat sites; the first lists an article of its own and one of the other's host."""
    urls = ["https://www.a.example/in/x/sport/1", "https://www.b.example/in/x/sport/2"]
    body = "<urlset>" + "".join(f"<url><loc>{u}</loc></url>" for u in urls) + "</urlset>"
    for prefix in ("", "regional_"):
        sites = [(n, s, n, f"https://www.{s}.example/map.xml", "flat", None, 6, *rule, None, True, at(1))
                 for n, s, rule in ((1, "a", ("/in/", 5)), (2, "b", (None, None)))]
        tables = {"news_sources": sites, "sitemap_fetches": [(1, 1, day(2), sites[0][3], at(6), 200, body, None)],
                  "page_fetches": [], "translation_memory": []}
        for name, rows in tables.items():
            spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(str(tmp_path / f"{prefix}{name}.parquet"))
    return str(tmp_path)


def test_both_category_rules_apply_to_failed_rows(spark, two_crawls):
    rows = comparison_jobs.article_records_by_source(spark, two_crawls).collect()
    assert {(r.crawl, r.pos, r.category_by_source, r.category_by_host, r.differs, r.title) for r in rows} == {
        (c, *rest) for c in ("main", "regional") for rest in ((0, "sport", "sport", False, None), (1, "sport", "in", True, None))}
