"""Stream over the sitemap download log: each article URL once, when first listed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.functions import sitemap as sm
from newsloom.operators.sitemaps import complete_of_kind
from newsloom.schemas import SITEMAP_FETCHES
from newsloom.streaming.runner import batch_path, file_stream, run_batches

SEEN_SCHEMA = T.StructType([T.StructField("url", T.StringType()),
                            T.StructField("first_at", T.TimestampType()),
                            T.StructField("fetch_id", T.LongType()),
                            T.StructField("source", T.StringType()),
                            T.StructField("batch_id", T.LongType())])


def stream_new_urls(spark: SparkSession, log_path: str, sources: DataFrame, store: str, checkpoint: str,
                    max_files: int | None = None) -> None:
    """Keep the first listing of each URL of a usable URL-set download of an active site.

    Each batch stores its earliest listing (least fetched_at, ties smaller fetch_id) of a
    URL if no earlier batch has one as early; new_urls picks the first of them, so downloads
    may arrive out of order. A replayed batch rewrites only its own folder.
    """
    active = sources.select("source_id", "source")
    listings = (file_stream(spark, log_path, SITEMAP_FETCHES, max_files)
                .where(complete_of_kind("urlset"))
                .join(F.broadcast(active), "source_id")
                .select("fetch_id", "fetched_at", "source", F.explode(sm.url_entry_locs("body")).alias("url")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = (batch.groupBy("url")
                  .agg(F.min(F.struct("fetched_at", "fetch_id", "source")).alias("f"))
                  .select("url", F.col("f.fetched_at").alias("first_at"), F.col("f.fetch_id").alias("fetch_id"),
                          F.col("f.source").alias("source")))
        try:
            seen = spark.read.schema(SEEN_SCHEMA).parquet(store).where(F.col("batch_id") < batch_id)
            known = seen.groupBy("url").agg(F.min(F.struct("first_at", "fetch_id")).alias("known"))
            firsts = firsts.join(known, "url", "left").where(
                F.col("known").isNull() | (F.struct("first_at", "fetch_id") < F.col("known"))).drop("known")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        firsts.write.mode("overwrite").parquet(batch_path(store, batch_id))

    run_batches(listings, handle, checkpoint)


def new_urls(spark: SparkSession, store: str) -> DataFrame:
    """Each URL with its first listing among those that the batches stored."""
    return spark.read.schema(SEEN_SCHEMA).parquet(store).groupBy("url").agg(
        F.min(F.struct("first_at", "fetch_id", "source")).alias("f")).select("url", "f.first_at", "f.source")
