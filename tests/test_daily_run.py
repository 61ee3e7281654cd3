"""The daily run with downloads and translations of its own, and reruns after sites or days became empty."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.operators import articles as A
from newsloom.plans import daily, storage

D1, D2 = dt.date(2026, 2, 2), dt.date(2026, 2, 3)
STORED, NEW = "https://a.example/news/x/y/stored", "https://a.example/news/x/y/new"


def page(title):
    return f'<html><head><title>{title}</title><meta name="description" content="About"></head></html>'


def crawl_tables(spark, folder, lists):
    """A made-up crawl; ``lists`` gives the article URLs of each (site, day)."""
    at = dt.datetime(2026, 2, 1, 6)
    sites = sorted({site for site, _ in lists})
    rows = {
        "news_sources": [(i, s, i, f"https://{s}.example/map.xml", "flat", None, 6, None, None, None, True, at)
                         for i, s in enumerate(sites)],
        "sitemap_fetches": [
            (n, sites.index(s), day, f"https://{s}.example/map.xml", at, 200,
             "<urlset>" + "".join(f"<url><loc>{u}</loc></url>" for u in urls) + "</urlset>", None)
            for n, ((s, day), urls) in enumerate(lists.items())],
        "page_fetches": [(1, STORED, "a.example", D1, at, 200, "text/html", page("Known"), None, 5)],
        "translation_memory": [(1, "Known", "bn", "en", "EN Known", "m", at)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, schemas.TABLES[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")


def test_missing_pages_and_texts_are_asked_for_once(spark, tmp_path):
    data, asked = str(tmp_path / "crawl"), tmp_path / "asked"
    asked.mkdir()
    crawl_tables(spark, data, {("a", D1): [STORED, NEW], ("b", D1): [NEW]})
    fresh = page("Fresh")

    def note(kind, what):
        with open(asked / kind, "a") as log:
            log.write(what + "\n")

    def transport(url, attempt, timeout, context):
        note("urls", url)
        return 200, fresh, None

    def backend(texts, target_lang):
        for text in texts:
            note("texts", text)
        return ["EN " + text for text in texts]

    for _ in range(2):
        rows = daily.daily_news_run(spark, data, D1, daily.RunPaths(str(tmp_path / "out")), transport=transport,
                                    backend=backend, host_delay=0.0).collect()
        assert sorted((r.source, r.url, r.translated_title, r.translated_text) for r in rows) == [
            ("a", NEW, "EN Fresh", "EN About"), ("a", STORED, "EN Known", "EN About"), ("b", NEW, "EN Fresh", "EN About")]
        assert (asked / "urls").read_text().split("\n") == [NEW, ""]
        assert sorted((asked / "texts").read_text().split()) == ["About", "Fresh"]


def test_backfill_leaves_nothing_of_emptied_sites_and_days(spark, tmp_path):
    data, paths = str(tmp_path / "crawl"), daily.RunPaths(str(tmp_path / "out"))
    full = {("a", D1): [STORED], ("b", D1): [NEW], ("a", D2): [STORED], ("b", D2): [NEW]}
    crawl_tables(spark, data, full)
    assert daily.backfill_news_runs(spark, data, paths).count() == 4
    # The same days again, as after a stop before the ledger was written.
    crawl_tables(spark, data, full | {("b", D1): [], ("a", D2): [], ("b", D2): []})
    again = daily.RunPaths(paths.root)
    storage.save_days(spark.createDataFrame([], "run_date date, finished_at timestamp"), paths.ledger, D1)
    storage.save_days(spark.createDataFrame([], "run_date date, finished_at timestamp"), paths.ledger, D2)
    rows = daily.backfill_news_runs(spark, data, again).collect()
    assert [(r.run_date, r.source, r.url) for r in rows] == [(D1, "a", STORED)]
    assert [(r.run_date, r.source) for r in storage.read_frontier(spark, paths.frontier).collect()] == [(D1, "a")]
    assert storage.read_published_csv(spark, paths.published, D2).count() == 0
    assert any(p.read_text().startswith("date,website,url") for p in (tmp_path / "out/published/run_date=2026-02-03").glob("*.csv"))


def test_backfill_keeps_the_lists_of_a_day_in_one_folder(spark, tmp_path):
    """Folders for each site and day would take longer to write and to list than everything else."""
    data = str(tmp_path / "crawl")
    crawl_tables(spark, data, {(f"s{i}", day): [STORED, NEW] for i in range(5) for day in (D1, D2)})
    found = []
    for days in (1, 2):  # pages are parsed for all batches together, or for the only one
        paths = daily.RunPaths(str(tmp_path / f"out{days}"))
        found.append(sorted(map(str, daily.backfill_news_runs(spark, data, paths, days_per_batch=days).collect())))
        folders = sorted(p.name for p in Path(paths.frontier).rglob("*") if p.is_dir())
        assert folders == ["run_date=2026-02-02", "run_date=2026-02-03"]
        assert storage.read_frontier(spark, paths.frontier, D2, "s3").count() == 2
    assert found[0] == found[1] and len(found[0]) == 20


def test_only_listed_pages_are_parsed(spark, tmp_path):
    data = str(tmp_path / "crawl")
    crawl_tables(spark, data, {("a", D1): [STORED]})
    pf = spark.read.schema(schemas.PAGE_FETCHES).parquet(f"{data}/page_fetches.parquet")
    frontier = spark.createDataFrame([(D1, "a", 0, 0, STORED)], schemas.FRONTIER)
    _, pages = A.listed_pages(frontier, pf)
    plan = pages._jdf.queryExecution().optimizedPlan().toString()
    semi, parse = plan.index("Join LeftSemi"), plan.rindex("<title")
    assert parse < semi  # a plan lists parents first
    assert pages.select(F.count("*")).first()[0] == 1
