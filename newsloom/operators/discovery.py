"""URL discovery from stored sitemaps: the frontier of each site and run day.

A site's strategy says how article URLs are found from its root sitemap:

* ``after_lastmod``: the child named by the first loc after the root's first
  <lastmod>; its <url> entries, in order, duplicates kept.
* ``by_position``: the child at ``child_index`` among the root's locs; as above.
* ``flat``: the root's own locs with at least ``min_parts`` '/'-pieces,
  de-duplicated by exact string in order of first occurrence.

All sites and days are discovered together: first what every root lists, then the
children that were chosen. Other children, such as large archives, are not parsed. A source
whose root or chosen child has no usable download yields no rows and one reject.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.config import checkpoint_root, written
from newsloom.functions import sitemap as sm
from newsloom.functions.urls import url_pieces
from newsloom.operators.sitemaps import latest_usable

FRONTIER_COLUMNS = ["run_date", "source", "source_rank", "pos", "url"]
REJECT_COLUMNS = ["run_date", "source", "url", "stage", "reason"]


def run_days(sf: DataFrame) -> DataFrame:
    """Distinct run days present in the sitemap download log."""
    return sf.select("run_date").distinct()


def source_days(sources: DataFrame, sf: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Every active source paired with every run day (or with the one day given).

    The days are generated from the log's first and last day with ``sequence``
    and then restricted to days present, so no cross join is planned.
    """
    if run_date is not None:
        return sources.withColumn("run_date", F.lit(run_date).cast("date"))
    days = run_days(sf)
    bounds = days.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    spread = sources.withColumn("run_date", F.explode(F.sequence(lo, hi)))
    return spread.join(days, "run_date", "left_semi")


def resolve_sitemaps(sources: DataFrame, sf: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Per active source and day: the locs of its root, the chosen child and that child's URLs.

    Adds run_date, root_locs, child_url and child_urls to the columns of ``sources``; root_locs and
    child_urls are NULL without a usable download. The result is stored, so each sitemap is
    parsed once however often it is used.
    """
    if run_date is not None:
        sf = sf.where(F.col("run_date") == F.lit(run_date).cast("date"))
    pairs = source_days(sources, sf, run_date)
    roots = latest_usable(
        sf.join(sources.select("source_id", F.col("sitemap_url").alias("url")), ["source_id", "url"], "left_semi"),
        root_locs=sm.locs("body"), after_lastmod=sm.child_after_lastmod("body")).withColumnRenamed("url", "sitemap_url")
    child_url = (F.when(F.col("strategy") == "after_lastmod", F.col("after_lastmod"))
                 .when(F.col("strategy") == "by_position", F.get("root_locs", F.col("child_index"))))
    chosen = written(pairs.join(roots, ["source_id", "run_date", "sitemap_url"], "left")
                     .withColumn("child_url", child_url).drop("after_lastmod"), "roots")
    keys = ["source_id", "run_date", "child_url"]
    wanted = chosen.where(F.col("child_url").isNotNull()).select(*keys).withColumnRenamed("child_url", "url")
    children = latest_usable(sf.join(wanted, ["source_id", "run_date", "url"], "left_semi"),
                             child_urls=sm.url_entry_locs("body")).withColumnRenamed("url", "child_url")
    return written(chosen.join(children, keys, "left"), "sitemaps")


def discover(sources: DataFrame, sf: DataFrame, run_date: dt.date | None = None
             ) -> tuple[DataFrame, DataFrame]:
    """Frontier and source rejects for every active source and day (or one day).

    ``sources`` should hold the active sites only.
    """
    resolved = resolve_sitemaps(sources, sf, run_date)
    flat_urls = F.array_distinct(F.filter("root_locs", lambda u: url_pieces(u) >= F.col("min_parts")))
    urls = F.when(F.col("strategy") == "flat", flat_urls).otherwise(F.col("child_urls"))
    ok = F.col("root_locs").isNotNull() & ((F.col("strategy") == "flat") | F.col("child_urls").isNotNull())
    frontier = (resolved.where(ok)
                .select("run_date", "source", "source_rank",
                        F.posexplode(urls).alias("pos", "url"))
                .select(*FRONTIER_COLUMNS))
    rejects = resolved.where(~ok).select(
        "run_date", "source",
        F.when(F.col("root_locs").isNull(), F.col("sitemap_url")).otherwise(F.col("child_url")).alias("url"),
        F.lit("source").alias("stage"),
        F.when(F.col("root_locs").isNull(), "root").otherwise("child").alias("reason"))
    return frontier, rejects


def recursive_discovery(sources: DataFrame, sf: DataFrame) -> DataFrame:
    """Follow nested sitemap indexes to any depth; every reachable article URL.

    Each round joins the sitemaps reached so far with their usable downloads
    (one shuffle join per level); an index adds its locs as further sitemaps,
    a URL set adds its entries as article URLs at the current depth. A sitemap
    already visited for the site and day is not visited again, so cycles end.
    The loop stops as soon as a level reaches no new sitemap.
    """
    checkpoint_root(sf.sparkSession)
    kind = sm.root_local_name("body")
    pages = latest_usable(sf, children=F.when(kind == "sitemapindex", sm.locs("body")),
                          articles=F.when(kind == "urlset", sm.url_entry_locs("body"))).checkpoint(eager=True)
    level = source_days(sources, sf).select("source_id", "source", "run_date",
                                            F.col("sitemap_url").alias("url"))
    visited = level.select("source_id", "run_date", "url")
    found = None
    for depth in count():
        reached = level.join(pages, ["source_id", "run_date", "url"])
        articles = reached.select("run_date", "source", F.explode("articles").alias("url"),
                                  F.lit(depth).alias("depth"))
        found = articles if found is None else found.unionByName(articles)
        nxt = (reached.select("source_id", "source", "run_date", F.explode("children").alias("url"))
               .distinct().join(visited, ["source_id", "run_date", "url"], "left_anti"))
        nxt = nxt.checkpoint(eager=True)
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt.select("source_id", "run_date", "url")).checkpoint(eager=True)
        level = nxt
    return found.groupBy("run_date", "source", "url").agg(F.min("depth").cast("int").alias("depth"))
