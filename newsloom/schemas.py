"""Declared schemas of the stored crawl and of the tables the engine writes."""

from pyspark.sql import types as T

NEWS_SOURCES = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("source_rank", T.IntegerType()),
    T.StructField("sitemap_url", T.StringType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("child_index", T.IntegerType()),
    T.StructField("min_parts", T.IntegerType()),
    T.StructField("category_marker", T.StringType()),
    T.StructField("category_index", T.IntegerType()),
    T.StructField("language", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

SITEMAP_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

PAGE_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

TRANSLATION_MEMORY = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("source_lang", T.StringType()),
    T.StructField("target_lang", T.StringType()),
    T.StructField("translated", T.StringType()),
    T.StructField("engine", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

LANDED_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.StringType()),
])

TABLES = {
    "news_sources": NEWS_SOURCES,
    "sitemap_fetches": SITEMAP_FETCHES,
    "page_fetches": PAGE_FETCHES,
    "translation_memory": TRANSLATION_MEMORY,
    "landed_files": LANDED_FILES,
}

# The nine columns of an article record, in published order.
ARTICLE_COLUMNS = ["date", "website", "url", "title", "text", "translated_title",
                   "translated_text", "category", "main_image"]

ARTICLE_RECORD = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in ARTICLE_COLUMNS[1:]]
)

FRONTIER = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("source_rank", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("url", T.StringType()),
])
