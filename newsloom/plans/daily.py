"""The daily run and the backfill over many days.

A day's run discovers every active site's URLs from the stored sitemaps, saves
the frontier, reads it back, scrapes each listed URL from the stored crawl,
translates through the translation memory, and writes the day's articles,
rejects and published CSV. Given a transport and a translation back end, it
also downloads pages and translates texts that aren't stored yet, and saves
the answers before it uses them, so a rerun asks for none of them again. One explicit run date is used for every row and
every output name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.config import checkpoint_root, ship_code, written
from newsloom.functions.urls import url_host
from newsloom.operators import articles as A
from newsloom.operators.discovery import discover
from newsloom.operators.frontier import check_limit, limit_frontier
from newsloom.operators.fetching import Transport, fetch_pages
from newsloom.operators.pages import ok_response
from newsloom.operators.translation import Backend, call_backend, lookup_table, missing_texts
from newsloom.plans import storage
from newsloom.schemas import ARTICLE_COLUMNS, ARTICLE_RECORD, PAGE_FETCHES, TRANSLATION_MEMORY
from newsloom.sources import crawl

ARTICLE_STORE_SCHEMA = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("pos", T.IntegerType())]
    + ARTICLE_RECORD.fields)
REJECT_STORE_SCHEMA = T.StructType([T.StructField(c, T.StringType())
                                    for c in ["source", "url", "stage", "reason"]])
LEDGER_SCHEMA = T.StructType([T.StructField("finished_at", T.TimestampType())])


class SourceError(RuntimeError):
    """A site whose root or chosen child sitemap has no usable download."""


@dataclass(frozen=True)
class RunPaths:
    """Folders of one deployment; all tables are partitioned by run_date."""

    root: str

    @property
    def frontier(self) -> str:
        return f"{self.root}/url_lists"  # "frontier" may hold lists of earlier versions, in a folder for each site

    @property
    def articles(self) -> str:
        return f"{self.root}/articles"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def published(self) -> str:
        return f"{self.root}/published"

    @property
    def downloads(self) -> str:
        return f"{self.root}/downloads"

    @property
    def translations(self) -> str:
        return f"{self.root}/translations"

    @property
    def ledger(self) -> str:
        return f"{self.root}/finished_days"


def _check_sources(source_rejects: DataFrame, on_source_error: str) -> None:
    if on_source_error not in ("fail", "skip"):
        raise ValueError("on_source_error must be 'fail' or 'skip'")
    if on_source_error == "fail":
        bad = source_rejects.limit(5).collect()
        if bad:
            listed = ", ".join(f"{r.source} on {r.run_date} ({r.reason}: {r.url})" for r in bad)
            raise SourceError(f"sitemap discovery failed for {listed}")


def download_missing(listed: DataFrame, pf: DataFrame, run_date: dt.date, paths: RunPaths,
                     transport: Transport, prepare: Callable[[DataFrame], DataFrame] | None = None,
                     **politeness) -> DataFrame:
    """The successful pages of ``pf`` and of earlier runs, and this run's downloads of listed URLs without one.

    Each missing URL is requested once, and its answer is saved before use. ``prepare`` may add
    columns to the requests (url, host) for a transport that needs more than the URL.
    """
    spark = pf.sparkSession
    cols = ["run_date", "fetch_id", "url", "fetched_at", "http_status", "body"]
    answers = T.StructType([f for f in PAGE_FETCHES.fields if f.name in cols])

    def saved() -> DataFrame:
        return storage.read_days_if_saved(spark, paths.downloads, answers).where(
            F.col("run_date") <= F.lit(run_date).cast("date")).select(cols)

    stored = pf.select(cols).unionByName(saved()).where(ok_response())
    missing = listed.select("url").distinct().join(stored.select("url"), "url", "left_anti")
    requests = missing.withColumn("host", url_host("url"))
    responses = fetch_pages(prepare(requests) if prepare else requests, transport, **politeness)
    responses.select(F.lit(run_date).cast("date").alias("run_date"),
                     F.xxhash64("url", "fetched_at").alias("fetch_id"), *cols[2:]).write.mode("append").partitionBy(
        "run_date").parquet(paths.downloads)
    fresh = saved()
    failed = fresh.where(~ok_response()).join(stored.select("url"), "url", "left_anti")
    return pf.select(cols).where(ok_response()).unionByName(fresh.where(ok_response())).unionByName(failed)


def requested_urls(spark: SparkSession, paths: RunPaths, run_date: dt.date) -> DataFrame:
    """The URLs that runs of this day asked the web for, whatever the answer."""
    log = storage.read_days_if_saved(spark, paths.downloads, T.StructType([T.StructField("url", T.StringType())]))
    return log.where(F.col("run_date") == F.lit(run_date).cast("date")).select("url").distinct()


def translate_missing(texts: DataFrame, tm: DataFrame, run_date: dt.date, paths: RunPaths,
                      backend: Backend) -> DataFrame:
    """The lookup of ``tm`` and earlier runs, with texts it lacks sent once to the back end and saved."""
    spark = tm.sparkSession
    known = tm.unionByName(storage.read_days_if_saved(spark, paths.translations, TRANSLATION_MEMORY).drop("run_date"))
    answers = call_backend(missing_texts(texts, lookup_table(known)), backend)
    answers.withColumn("run_date", F.lit(run_date).cast("date")).write.mode("append").partitionBy("run_date").parquet(
        paths.translations)
    return lookup_table(tm.unionByName(storage.read_days(spark, paths.translations, TRANSLATION_MEMORY).drop("run_date")))


def daily_news_run(spark: SparkSession, data_dir: str, run_date: dt.date, paths: RunPaths,
                   limit: int | None = None, on_source_error: str = "fail",
                   transport: Transport | None = None, backend: Backend | None = None, crawl_name: str = "",
                   stored_before: dt.datetime | None = None, **politeness) -> DataFrame:
    """Run one day end to end and return its stored article rows (source, pos, nine columns).

    With a ``transport``, listed URLs without a successful stored page are downloaded
    (``politeness`` goes to download_missing and fetch_pages). With a ``backend``, new texts are translated.
    The tables of ``crawl_name`` are used. Pages count as stored if their run day isn't later, or, given
    ``stored_before``, if they were fetched before that time (UTC), and translations if they were made before it.
    """
    limit = check_limit(limit)
    checkpoint_root(spark)
    ship_code(spark)
    day = F.lit(run_date).cast("date")
    sources = crawl.active_sources(spark, data_dir, crawl_name)
    sf = crawl.sitemap_fetches(spark, data_dir, crawl_name)
    frontier, source_rejects = discover(sources, sf, run_date)
    _check_sources(source_rejects, on_source_error)
    storage.save_days(frontier, paths.frontier, run_date)
    saved = limit_frontier(storage.read_frontier(spark, paths.frontier, run_date), limit)
    pf, tm = crawl.page_fetches(spark, data_dir, crawl_name), crawl.translation_memory(spark, data_dir, crawl_name)
    if stored_before is None:
        pf = pf.where(F.col("run_date") <= day)
    else:
        before = F.to_timestamp(F.lit(stored_before.isoformat(sep=" ")))
        pf = pf.where(F.col("fetched_at") < before).withColumn("run_date", F.least("run_date", day))
        tm = tm.where(F.col("created_at") < before)
    if transport is not None:
        pf = download_missing(saved, pf, run_date, paths, transport, **politeness)
    rows, pages = A.listed_pages(saved, pf)
    if backend is None:
        lookup = lookup_table(tm)
    else:
        pages = pages.checkpoint(eager=True)
        lookup = translate_missing(A.page_texts(pages), tm, run_date, paths, backend)
    # Saved once: the articles and the rejects are both written from it.
    scraped = A.build_articles(rows, pages, lookup, sources).checkpoint(eager=True)
    storage.save_days(A.article_table(scraped), paths.articles, run_date)
    rejects = source_rejects.select("run_date", "source", "url", "stage", "reason").unionByName(
        A.rejects(scraped))
    storage.save_days(rejects, paths.rejects, run_date)
    stored = storage.read_days(spark, paths.articles, ARTICLE_STORE_SCHEMA, run_date)
    storage.publish_csv(stored, paths.published, run_date)
    return stored.select("source", "pos", *ARTICLE_COLUMNS)


def finished_days(spark: SparkSession, paths: RunPaths) -> set[dt.date]:
    """Days recorded as finished by earlier backfill runs."""
    ledger = storage.read_days_if_saved(spark, paths.ledger, LEDGER_SCHEMA)
    return {r.run_date for r in ledger.select("run_date").distinct().collect()}


def _finish(spark: SparkSession, paths: RunPaths, days: list[dt.date]) -> None:
    ledger = spark.createDataFrame([(d,) for d in days], "run_date date").withColumn("finished_at", F.current_timestamp())
    storage.save_days(ledger, paths.ledger)


def backfill_news_runs(spark: SparkSession, data_dir: str, paths: RunPaths,
                       days_per_batch: int = 7, max_batches: int | None = None,
                       on_source_error: str = "skip", transport: Transport | None = None,
                       backend: Backend | None = None, crawl_name: str = "", **politeness) -> DataFrame:
    """Run the daily job for every run day in the sitemap log, resuming after a stop.

    With a ``transport`` or a ``backend``, days run one after the other as by daily_news_run, each with
    the answers of those before it: a page or text that was answered is never asked for again.

    Pending days (not in the ledger) are processed in batches of
    ``days_per_batch`` with one set-based plan per batch. Every step replaces
    the batch's days whole, also those without rows, so nothing stays of a day
    that was partly written before a stop. The ledger is written only
    after a batch's tables are, so finished days are never redone or doubled.
    If there are several batches, the page log is parsed once for all of them.
    ``max_batches`` stops early (as a stop would). Returns all stored days.
    """
    checkpoint_root(spark)
    sources = crawl.active_sources(spark, data_dir, crawl_name)
    sf = crawl.sitemap_fetches(spark, data_dir, crawl_name)
    all_days = sorted(r.run_date for r in sf.select("run_date").distinct().collect())
    done = finished_days(spark, paths)
    pending = [d for d in all_days if d not in done]
    asks = transport is not None or backend is not None
    days_per_batch = 1 if asks else days_per_batch
    pf = crawl.page_fetches(spark, data_dir, crawl_name)
    lookup = lookup_table(crawl.translation_memory(spark, data_dir, crawl_name))
    batches = [pending[i:i + days_per_batch] for i in range(0, len(pending), days_per_batch)]
    fields = None
    if len(batches) > 1 and not asks:
        fields = written(A.page_fields(pf.where(F.col("run_date") <= F.lit(pending[-1]).cast("date"))), "page-fields")
    for number, batch in enumerate(batches):
        if max_batches is not None and number >= max_batches:
            break
        if asks:
            daily_news_run(spark, data_dir, batch[0], paths, on_source_error=on_source_error, transport=transport,
                           backend=backend, crawl_name=crawl_name, **politeness)
            _finish(spark, paths, batch)
            continue
        in_batch = F.col("run_date").isin(*batch)
        frontier, source_rejects = discover(sources, sf.where(in_batch))
        _check_sources(source_rejects, on_source_error)
        storage.replace_days(frontier.checkpoint(eager=True), paths.frontier, batch)
        saved = storage.read_frontier(spark, paths.frontier, batch)
        scrape, pages = (A.scrape, pf) if fields is None else (A.scrape_stored, fields)
        scraped = scrape(saved, pages.where(F.col("run_date") <= F.lit(batch[-1]).cast("date")), lookup,
                         sources).checkpoint(eager=True)
        storage.replace_days(A.article_table(scraped), paths.articles, batch)
        rejects = source_rejects.select("run_date", "source", "url", "stage", "reason").unionByName(
            A.rejects(scraped)).checkpoint(eager=True)
        storage.replace_days(rejects, paths.rejects, batch)
        stored = storage.read_days(spark, paths.articles, ARTICLE_STORE_SCHEMA, batch)
        storage.replace_days(stored, paths.published, batch, save=storage.publish_csv)
        _finish(spark, paths, batch)
    return storage.read_days(spark, paths.articles, ARTICLE_STORE_SCHEMA)
