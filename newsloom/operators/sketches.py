"""Approximate statistics in bounded memory, and reproducible per-group samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buckets a hot group is split into before its per-group top-k is taken.
SAMPLE_SALT_BUCKETS = 64


def host_latency_approx(per_fetch: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50 and p95 of elapsed_ms per (host, run_date) in one pass.

    percentile_approx keeps a bounded summary per group and returns values
    that occur in the data, with rank error at most 1/accuracy of the group.
    """
    return (per_fetch.groupBy("host", "run_date")
            .agg(F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy).alias("p"))
            .select("host", "run_date", F.col("p")[0].cast("int").alias("p50"),
                    F.col("p")[1].cast("int").alias("p95")))


def top_categories_approx(items: DataFrame, k: int = 10, max_items_tracked: int = 10_000) -> DataFrame:
    """The k most frequent categories per website from frequent-items sketches.

    approx_top_k keeps at most ``max_items_tracked`` counters per website, so
    memory is bounded however many items a website has; counts are within the
    sketch's error bound, far below 1% of the website's items at this size.
    """
    sketched = (items.where(F.col("category").isNotNull()).groupBy("website")
                .agg(F.call_function("approx_top_k", F.col("category"), F.lit(k),
                                     F.lit(max_items_tracked)).alias("top")))
    exploded = sketched.select("website", F.posexplode("top").alias("i", "e"))
    ranked = exploded.select("website", F.col("e.item").alias("category"),
                             F.col("e.count").cast("bigint").alias("count"))
    order = Window.partitionBy("website").orderBy(F.desc("count"), "category")
    return ranked.withColumn("rank", F.row_number().over(order).cast("int"))


def sample_per_group(rows: DataFrame, group: str, key: str, k: int = 20, seed: int = 42,
                     buckets: int = SAMPLE_SALT_BUCKETS) -> DataFrame:
    """min(k, group size) distinct rows per group, uniformly at random, reproducibly.

    Each row gets a pseudo-random priority from a hash of its key and the seed
    (the same whatever the partitioning); a group's sample is its k rows of
    lowest priority. To keep a very large group from landing in one task, the
    k lowest are first taken within (group, salt) buckets, then among the
    at most buckets * k survivors of each group.
    """
    prio = rows.withColumn("_prio", F.xxhash64(F.lit(seed), F.col(key))) \
        .withColumn("_salt", F.pmod(F.xxhash64(F.col(key), F.lit(seed + 1)), F.lit(buckets)))
    first = Window.partitionBy(group, "_salt").orderBy("_prio", key)
    local = prio.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(group).orderBy("_prio", key)
    return (local.withColumn("_r", F.row_number().over(final)).where(F.col("_r") <= k)
            .drop("_prio", "_salt", "_r"))
