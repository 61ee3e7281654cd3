"""Streaming jobs run over all available input; each returns the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.config import table_path
from newsloom.operators import pages as P
from newsloom.operators import sketches as K
from newsloom.functions.urls import url_category, url_host, url_website
from newsloom.plans.crawl_context import Crawl
from newsloom.streaming import fetch_log, landing as landing_stream, sitemap_log
from newsloom.streaming.compaction import CompactedWarehouse


def ingest_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing area into the warehouse; returns the current warehouse rows."""
    c = Crawl(spark, data_dir)
    root = c.out("landing_warehouse")
    landing_stream.ingest_landed_files(spark, table_path(data_dir, "landed_files"), f"{root}/table",
                                       f"{root}/checkpoint")
    return landing_stream.current_landed_rows(spark, f"{root}/table")


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing area into a warehouse that merges its loads after each day; returns the last snapshot."""
    c = Crawl(spark, data_dir)
    root = c.out("compacted_warehouse")
    warehouse = CompactedWarehouse(spark, f"{root}/table")
    warehouse.run(table_path(data_dir, "landed_files"), f"{root}/checkpoint")
    return warehouse.last_snapshot()


def stream_landed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running article counts per date and website from the landing stream."""
    c = Crawl(spark, data_dir)
    root = c.out("landed_counts")
    landing_stream.stream_landed_counts(spark, table_path(data_dir, "landed_files"), f"{root}/store",
                                        f"{root}/checkpoint")
    return landing_stream.landed_counts(spark, f"{root}/store")


def stream_page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article records from the page download log read as a stream."""
    c = Crawl(spark, data_dir)
    root = c.out("page_articles")
    fetch_log.stream_page_articles(spark, table_path(data_dir, "page_fetches"), c.lookup, c.sites,
                                   f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def stream_fetch_errors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly download outcomes per host from the download log read as a stream."""
    c = Crawl(spark, data_dir)
    root = c.out("fetch_errors_hourly")
    fetch_log.stream_fetch_errors_hourly(spark, table_path(data_dir, "page_fetches"), f"{root}/store",
                                         f"{root}/checkpoint")
    return fetch_log.hourly_counts(spark, f"{root}/store")


def stream_new_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article URL once, when a site's sitemap first lists it."""
    c = Crawl(spark, data_dir)
    root = c.out("new_urls")
    sitemap_log.stream_new_urls(spark, table_path(data_dir, "sitemap_fetches"), c.sources,
                                f"{root}/store", f"{root}/checkpoint")
    return sitemap_log.new_urls(spark, f"{root}/store")


def host_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate download time percentiles per host and day."""
    per_fetch = Crawl(spark, data_dir).pf.select("fetch_id", "host", "run_date", "elapsed_ms") \
        .dropDuplicates(["fetch_id"])
    return K.host_latency_approx(per_fetch)


def top_categories_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent categories per website, from bounded-memory sketches."""
    c = Crawl(spark, data_dir)
    ok = c.pf.where(P.ok_response()).select("fetch_id", "url").dropDuplicates(["fetch_id"])
    joined = ok.join(F.broadcast(c.sites), url_host(ok["url"]) == c.sites["host"], "left")
    items = joined.select(url_website("url").alias("website"),
                          url_category("url", F.col("category_marker"), F.col("category_index")).alias("category"))
    return K.top_categories_approx(items)


def sample_pages_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty random successful downloads per host (fixed seed)."""
    ok = (Crawl(spark, data_dir).pf.where(P.ok_response())
          .select("host", "fetch_id", "url", "fetched_at").dropDuplicates(["fetch_id"]))
    return K.sample_per_group(ok, "host", "fetch_id", k=20, seed=42)
