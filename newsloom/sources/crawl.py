"""Read the stored crawl tables with declared schemas.

Download logs may hold the same delivery twice (rows equal in their id are
copies). Callers drop copies *after* projecting away page bodies, so the
de-duplication shuffle moves ids and extracted fields, never raw HTML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom import schemas
from newsloom.config import table_path


def read_table(spark: SparkSession, data_dir: str, name: str, crawl: str = "") -> DataFrame:
    """One stored table, read with its declared schema (no inference).

    Several crawls can share a folder; ``crawl`` is what the names of one crawl's tables start with.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, crawl + name))


def news_sources(spark: SparkSession, data_dir: str, crawl: str = "") -> DataFrame:
    return read_table(spark, data_dir, "news_sources", crawl)


def active_sources(spark: SparkSession, data_dir: str, crawl: str = "") -> DataFrame:
    return news_sources(spark, data_dir, crawl).where("active")


def sitemap_fetches(spark: SparkSession, data_dir: str, crawl: str = "") -> DataFrame:
    return read_table(spark, data_dir, "sitemap_fetches", crawl)


def page_fetches(spark: SparkSession, data_dir: str, crawl: str = "") -> DataFrame:
    return read_table(spark, data_dir, "page_fetches", crawl)


def translation_memory(spark: SparkSession, data_dir: str, crawl: str = "") -> DataFrame:
    return read_table(spark, data_dir, "translation_memory", crawl)


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """Drop repeated deliveries: rows equal in ``key`` are copies of each other."""
    return df.dropDuplicates([key])
