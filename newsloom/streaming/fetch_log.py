"""Streams over the page download log: article records and hourly outcome counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.operators.articles import page_fields, records_of_fields
from newsloom.operators.pages import ok_response
from newsloom.schemas import PAGE_FETCHES
from newsloom.streaming.runner import batch_path, file_stream, run_batches

HOURLY_SCHEMA = T.StructType([T.StructField("host", T.StringType()),
                              T.StructField("window_start", T.TimestampType()),
                              T.StructField("fetches", T.LongType()),
                              T.StructField("failures", T.LongType())])


def stream_page_articles(spark: SparkSession, log_path: str, lookup: DataFrame, sites: DataFrame,
                         output: str, checkpoint: str, max_files: int | None = None) -> None:
    """Append one article record per distinct fetch_id to ``output`` as downloads arrive.

    Repeated deliveries are dropped by streaming de-duplication on fetch_id,
    whose state (kept in the checkpoint) has no expiry, so a copy is dropped
    however late it comes. The Parquet file sink and the checkpoint make the
    output exactly-once across restarts.
    """
    records = records_of_fields(page_fields(file_stream(spark, log_path, PAGE_FETCHES, max_files)), lookup, sites)
    query = (records.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", output)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_fetch_errors_hourly(spark: SparkSession, log_path: str, store: str, checkpoint: str,
                               max_files: int | None = None) -> None:
    """Hourly (UTC) download and failure counts per host, late rows included.

    State never expires, so a row counts however late it arrives and a repeated
    delivery never counts twice. Updated windows are written per batch and the
    latest value of each window wins.
    """
    has_body = F.substring("body", 1, 0).alias("body")  # bodies themselves don't go through the shuffle
    downloads = file_stream(spark, log_path, PAGE_FETCHES, max_files).select(
        "fetch_id", "host", "fetched_at", "http_status", has_body).dropDuplicates(["fetch_id"])
    hourly = (downloads.groupBy("host", F.window("fetched_at", "1 hour").alias("w"))
              .agg(F.count("*").alias("fetches"), F.count_if(~ok_response()).alias("failures"))
              .select("host", F.col("w.start").alias("window_start"), "fetches", "failures"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(store, batch_id))

    run_batches(hourly, handle, checkpoint, output_mode="update")


def hourly_counts(spark: SparkSession, store: str) -> DataFrame:
    """Latest value of each (host, hour) written by the hourly stream."""
    schema = T.StructType(HOURLY_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(schema).parquet(store)
    latest = rows.groupBy("host", "window_start").agg(
        F.max_by(F.struct("fetches", "failures"), "batch_id").alias("v"))
    return latest.select("host", "window_start", "v.fetches", "v.failures")
