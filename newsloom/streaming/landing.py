"""Load daily CSV files from the landing area into a warehouse table as they arrive.

The warehouse keeps every parsed version of every file plus a table of
arrivals; the current table joins them so that for each file path only its
latest arrival (by arrived_at, ties larger file_id) counts. A republished file
therefore replaces its earlier rows, and an empty republished file removes
them. Records that do not parse go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.schemas import ARTICLE_COLUMNS, ARTICLE_RECORD, LANDED_FILES
from newsloom.sources.landing import parse_landed
from newsloom.streaming.runner import batch_path, file_stream, run_batches

VERSION_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()),
                               T.StructField("file_id", T.LongType()),
                               T.StructField("arrived_at", T.TimestampType())])
ROW_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()),
                           T.StructField("file_id", T.LongType()),
                           T.StructField("line", T.IntegerType())] + ARTICLE_RECORD.fields)
COUNT_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()),
                             T.StructField("file_id", T.LongType()),
                             T.StructField("date", T.DateType()),
                             T.StructField("website", T.StringType()),
                             T.StructField("articles", T.LongType()),
                             T.StructField("failed", T.LongType())])


def parsed_rows(batch: DataFrame, key: Column | None = None) -> DataFrame:
    """The records of landed files with the fields of ``key``: file_path and file_id, unless given."""
    key = F.struct("file_path", "file_id") if key is None else key
    return (parse_landed(batch.select(key.alias("k"), "content"), key="k")
            .select("k.*", "line", *ARTICLE_COLUMNS, "valid"))


def latest_versions(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("file_path").agg(F.max(F.struct("arrived_at", "file_id")).alias("m"))
    return latest.select("file_path", F.col("m.file_id").alias("file_id"))


def ingest_landed_files(spark: SparkSession, landing: str, warehouse: str, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Stream landed files into ``warehouse`` (rows, versions, quarantine)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select("file_path", "file_id", "arrived_at").write.mode("overwrite").parquet(
            batch_path(f"{warehouse}/versions", batch_id))
        parsed = parsed_rows(batch).persist()
        parsed.where("valid").drop("valid").write.mode("overwrite").parquet(
            batch_path(f"{warehouse}/rows", batch_id))
        parsed.where("NOT valid").drop("valid").write.mode("overwrite").parquet(
            batch_path(f"{warehouse}/quarantine", batch_id))
        parsed.unpersist()

    run_batches(file_stream(spark, landing, LANDED_FILES, max_files), handle, checkpoint)


def current_landed_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """The warehouse table: rows of each file path's latest arrival."""
    versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{warehouse}/versions")
    rows = spark.read.schema(ROW_SCHEMA).parquet(f"{warehouse}/rows")
    return (rows.join(latest_versions(versions), ["file_path", "file_id"], "left_semi")
            .select("file_path", "line", *ARTICLE_COLUMNS))


def stream_landed_counts(spark: SparkSession, landing: str, store: str, checkpoint: str,
                         max_files: int | None = None) -> None:
    """Maintain per-file article counts per (date, website) from the landing stream.

    Each arrival contributes its counts; the running totals only sum the
    contributions of each path's latest arrival, so a replaced version's
    counts are removed, not added to.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select("file_path", "file_id", "arrived_at").write.mode("overwrite").parquet(
            batch_path(f"{store}/versions", batch_id))
        counts = (parsed_rows(batch).where("valid").groupBy("file_path", "file_id", "date", "website")
                  .agg(F.count("*").alias("articles"), F.count_if(F.col("title").isNull()).alias("failed")))
        counts.write.mode("overwrite").parquet(batch_path(f"{store}/counts", batch_id))

    run_batches(file_stream(spark, landing, LANDED_FILES, max_files), handle, checkpoint)


def landed_counts(spark: SparkSession, store: str) -> DataFrame:
    """Running totals per (date, website) over each path's latest arrival."""
    versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{store}/versions")
    counts = spark.read.schema(COUNT_SCHEMA).parquet(f"{store}/counts")
    current = counts.join(latest_versions(versions), ["file_path", "file_id"], "left_semi")
    return current.groupBy("date", "website").agg(F.sum("articles").cast("bigint").alias("articles"),
                                                  F.sum("failed").cast("bigint").alias("failed"))
