"""Shared inputs of the jobs: the stored crawl tables and derived tables used by many jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.config import checkpoint_root, job_dir, ship_code
from newsloom.operators import articles as A
from newsloom.operators.discovery import discover, source_days
from newsloom.operators.translation import lookup_table
from newsloom.sources import crawl


class Crawl:
    """The stored crawl under ``data_dir`` and the plans most jobs start from.

    Several crawls can share the folder; ``tables`` is what the names of this one's tables start with.
    """

    def __init__(self, spark: SparkSession, data_dir: str, tables: str = ""):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = tables
        checkpoint_root(spark)
        ship_code(spark)

    def out(self, name: str) -> str:
        return job_dir(self.spark, name)

    @cached_property
    def all_sources(self) -> DataFrame:
        return crawl.news_sources(self.spark, self.data_dir, self.tables)

    @cached_property
    def sources(self) -> DataFrame:
        return self.all_sources.where("active")

    @cached_property
    def sf(self) -> DataFrame:
        return crawl.sitemap_fetches(self.spark, self.data_dir, self.tables)

    @cached_property
    def pf(self) -> DataFrame:
        return crawl.page_fetches(self.spark, self.data_dir, self.tables)

    @cached_property
    def tm(self) -> DataFrame:
        return crawl.translation_memory(self.spark, self.data_dir, self.tables)

    @cached_property
    def landed(self) -> DataFrame:
        return crawl.landed_files(self.spark, self.data_dir)

    @cached_property
    def lookup(self) -> DataFrame:
        return lookup_table(self.tm)

    @cached_property
    def discovered(self):
        return discover(self.sources, self.sf)

    @property
    def frontier(self) -> DataFrame:
        return self.discovered[0]

    @property
    def source_rejects(self) -> DataFrame:
        return self.discovered[1]

    @cached_property
    def source_days(self) -> DataFrame:
        return source_days(self.sources, self.sf)

    @cached_property
    def first_day(self):
        return self.sf.agg(F.min("run_date")).first()[0]

    @cached_property
    def last_day(self):
        return self.sf.agg(F.max("run_date")).first()[0]

    @cached_property
    def scraped(self) -> DataFrame:
        """Article records of every frontier row of every day, saved once and read back."""
        rows = A.scrape(self.frontier, self.pf, self.lookup, self.sources, whole_log=True)
        return rows.checkpoint(eager=True)

    @cached_property
    def sites(self) -> DataFrame:
        return A.sites_by_host(self.all_sources)
