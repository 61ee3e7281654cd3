"""Reports that compare days, sites, crawls, engines and stores; each takes (spark, data_dir).

Some read a second crawl of regional sites, whose tables have the same names after ``regional_``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.urls import url_category, url_host
from newsloom.operators import coverage
from newsloom.operators import pages as P
from newsloom.operators import similarity as SIM
from newsloom.operators import trends
from newsloom.operators.engines import engine_agreement
from newsloom.plans import stream_jobs
from newsloom.plans.article_store import ArticleStore
from newsloom.plans.crawl_context import Crawl

CRAWLS = {"main": "", "regional": "regional_"}


def trending_words(spark: SparkSession, data_dir: str, store: ArticleStore | None = None) -> DataFrame:
    """Words that a day's English headlines use more than those of the week before."""
    rows = Crawl(spark, data_dir).scraped if store is None else store.rows()
    return trends.trending_words(rows.where(F.col("title").isNotNull()))


def story_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which site had each shared story first, over both crawls, and how far the others were behind."""
    pf = coverage.one_log(*(Crawl(spark, data_dir, tables).pf for tables in CRAWLS.values()))
    clusters = SIM.story_clusters(P.successful_latest_pages(pf).select("url", "title"))
    return coverage.story_coverage(clusters, pf)


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles that never reached the warehouse, reached it as failures only, or differ from the crawl."""
    pages = P.successful_latest_pages(Crawl(spark, data_dir).pf)
    return coverage.compare_with_warehouse(pages, stream_jobs.ingest_landed_files(spark, data_dir))


def translation_engine_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each translation engine agrees with the others, over the memories of both crawls."""
    main, regional = (Crawl(spark, data_dir, tables).tm for tables in CRAWLS.values())
    return engine_agreement(main.unionByName(regional))


def article_records_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article rows of both crawls with the category by the listing site's rule and by that of the URL's host."""
    parts = []
    for name, tables in CRAWLS.items():
        c = Crawl(spark, data_dir, tables)
        rules = c.sources.select("source", "category_marker", "category_index")
        hosts = c.sites.select(F.col("host").alias("_host"), F.col("category_marker").alias("_marker"),
                               F.col("category_index").alias("_index"))
        rows = c.scraped.drop("category").withColumn("_at", url_host("url")).join(F.broadcast(rules), "source", "left").join(
            F.broadcast(hosts), F.col("_at") == F.col("_host"), "left")
        parts.append(rows.select(
            F.lit(name).alias("crawl"), "run_date", "source", "pos", "date", "website", "url", "title", "text",
            "translated_title", "translated_text", "main_image",
            url_category("url", "category_marker", "category_index").alias("category_by_source"),
            url_category("url", "_marker", "_index").alias("category_by_host")))
    both = parts[0].unionByName(parts[1])
    return both.withColumn("differs", ~F.col("category_by_source").eqNullSafe(F.col("category_by_host")))
