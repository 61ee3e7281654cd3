"""Who carried what: stories across sites, and the warehouse against the crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.urls import url_host
from newsloom.operators.pages import ok_response


def one_log(*logs: DataFrame) -> DataFrame:
    """Download logs of several crawls as one. Each crawl has ids of its own, so an id becomes a pair of id and crawl."""
    marked = [log.withColumn("fetch_id", F.struct("fetch_id", F.lit(n).alias("log"))) for n, log in enumerate(logs)]
    together = marked[0]
    for log in marked[1:]:
        together = together.unionByName(log)
    return together


def story_coverage(clusters: DataFrame, pf: DataFrame) -> DataFrame:
    """For each story on two or more hosts, when each host had it and how many hours after the first.

    ``clusters`` has url (distinct), cluster and size. A host has a story from the earliest
    successful download of its URLs in ``pf`` on; hosts that have it at the same time share a place.
    """
    hosted = clusters.where("size > 1").select("url", F.col("cluster").alias("story"), url_host("url").alias("host")).where(
        F.col("host").isNotNull())
    first = pf.where(ok_response()).groupBy("url").agg(F.min("fetched_at").alias("first_at"))
    hosts = hosted.join(first, "url").groupBy("story", "host").agg(
        F.count(F.lit(1)).alias("articles"), F.min("first_at").alias("first_at"))
    story = Window.partitionBy("story")
    behind = F.unix_micros("first_at") - F.unix_micros(F.min("first_at").over(story))
    return hosts.select("*", F.count(F.lit(1)).over(story).alias("hosts"), F.rank().over(story.orderBy("first_at")).alias("place"),
                        (behind / F.lit(3_600_000_000)).alias("hours_behind")).where("hosts > 1").drop("hosts")


def compare_with_warehouse(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """How the warehouse and the crawl differ, for each URL with a stored page or a landed success.

    ``pages`` has the url, title and text of each URL with a successful latest download, ``landed``
    the warehouse rows, which are successes if they have a title. status is ``missing`` (no
    landed row), ``failed`` (landed failures only), ``not_stored`` (no page), ``same`` or ``differs``;
    the latest landed success is compared, and no text equals an empty one.
    """
    latest = F.struct("date", "file_path", "line")
    rows = landed.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("landed"),
        F.max_by(F.struct("title", "text"), F.when(F.col("title").isNotNull(), latest)).alias("success"))
    stored = pages.select("url", F.struct("title", "text").alias("page"))

    def same(column: str) -> F.Column:
        return F.coalesce(f"page.{column}", F.lit("")) == F.coalesce(f"success.{column}", F.lit(""))

    status = (F.when(F.col("landed").isNull(), "missing").when(F.col("success").isNull(), "failed")
              .when(F.col("page").isNull(), "not_stored").when(same("title") & same("text"), "same").otherwise("differs"))
    return stored.join(rows, "url", "full").where(F.col("page").isNotNull() | F.col("success").isNotNull()).select(
        "url", status.alias("status"), F.coalesce("landed", F.lit(0)).alias("landed"))
