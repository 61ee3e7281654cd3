"""Stored sitemap downloads: entries, locs, child choice, validation.

Each function takes the sitemap download log (``sitemap_fetches`` columns) and
works on distinct downloads. Bodies are parsed in the task that reads them, so that
repeated deliveries are dropped by what was found in them and no body is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions import sitemap as sm
from newsloom.operators.pages import ok_response

# Child position used when a site does not set one.
DEFAULT_CHILD_INDEX = 1


def complete_of_kind(kind: str):
    """HTTP 200, a body whose root element is ``kind``, and its closing tag present."""
    return ok_response() & (sm.root_local_name("body") == kind) & sm.has_closing_root("body")


def usable():
    """A download discovery may use: HTTP 200, a body, and the root element closed."""
    return ok_response() & sm.has_closing_root("body")


def sitemap_urls(sf: DataFrame) -> DataFrame:
    """First loc of every <url> entry of every complete URL-set download, in order."""
    found = sf.where(complete_of_kind("urlset")).select("fetch_id", sm.url_entry_locs("body").alias("urls"))
    return found.dropDuplicates(["fetch_id"]).select("fetch_id", F.posexplode("urls").alias("pos", "url"))


def sitemap_locs(sf: DataFrame) -> DataFrame:
    """Every plain loc of every stored body, truncated ones included, in order."""
    found = sf.where(F.col("body").isNotNull()).select("fetch_id", sm.locs("body").alias("locs"))
    return found.dropDuplicates(["fetch_id"]).select("fetch_id", F.posexplode("locs").alias("pos", "loc"))


def _indexes(sf: DataFrame, **fields: Column) -> DataFrame:
    """Distinct index downloads: fetch_id, source_id and ``fields`` of their bodies."""
    return (sf.where(ok_response() & (sm.root_local_name("body") == "sitemapindex"))
            .select("fetch_id", "source_id", *(value.alias(name) for name, value in fields.items()))
            .dropDuplicates(["fetch_id"]))


def _at_child_index(indexes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add by_position: the loc at the child_index of the site (1 when unset)."""
    position = F.coalesce(F.col("child_index"), F.lit(DEFAULT_CHILD_INDEX))
    return indexes.join(sources.select("source_id", "child_index"), "source_id", "left").withColumn(
        "by_position", F.get("locs", position))


def child_after_lastmod(sf: DataFrame) -> DataFrame:
    """Per index download, the first loc after its first <lastmod>."""
    return _indexes(sf, child_url=sm.child_after_lastmod("body")).select("fetch_id", "child_url")


def child_by_position(sf: DataFrame, sources: DataFrame) -> DataFrame:
    """Per index download, the loc at its site's child_index (1 when unset)."""
    return _at_child_index(_indexes(sf, locs=sm.locs("body")), sources).select(
        "fetch_id", F.col("by_position").alias("child_url"))


def child_choice_audit(sf: DataFrame, sources: DataFrame) -> DataFrame:
    """Compare both child picks with the entry carrying the greatest lastmod."""
    idx = _at_child_index(_indexes(sf, locs=sm.locs("body"), after_lastmod=sm.child_after_lastmod("body"),
                                   entries=sm.sitemap_entries("body")), sources)
    dated = F.filter(F.transform("entries", lambda e, i: F.struct(e.lastmod.alias("lastmod"),
                                                                 (-i).alias("neg_pos"), e.loc.alias("loc"))),
                     lambda e: e.lastmod.isNotNull())
    # Greatest lastmod as text; among equal ones the earlier entry (larger -position).
    newest = F.when(F.size(dated) > 0, F.array_max(dated)["loc"])
    picked = idx.select(
        "fetch_id", "after_lastmod", "by_position", newest.alias("newest_url"))
    return picked.select(
        "*",
        F.when(F.col("after_lastmod").isNotNull() & F.col("newest_url").isNotNull(),
               F.col("after_lastmod") == F.col("newest_url")).alias("after_lastmod_newest"),
        F.when(F.col("by_position").isNotNull() & F.col("newest_url").isNotNull(),
               F.col("by_position") == F.col("newest_url")).alias("by_position_newest"))


def validate_sitemaps(sf: DataFrame) -> DataFrame:
    """Classify each distinct download: transport, http, truncated, index, urlset or other.

    entries counts <sitemap> or <url> elements of complete indexes and URL sets;
    no_loc and multi_loc count those with no plain loc and with more than one.
    """
    kind = sm.root_local_name("body")
    status = (F.when(F.col("http_status").isNull(), "transport")
              .when((F.col("http_status") != 200) | F.col("body").isNull(), "http")
              .when(~sm.has_closing_root("body"), "truncated")
              .when(kind == "sitemapindex", "index")
              .when(kind == "urlset", "urlset")
              .otherwise("other"))
    classified = sf.select("fetch_id", status.alias("status"), "body")
    stats = F.when(F.col("status").isin("index", "urlset"), sm.url_entry_stats("body")) \
        .otherwise(F.array().cast("array<int>"))
    counted = classified.select("fetch_id", "status", stats.alias("locs_per_entry")).dropDuplicates(["fetch_id"])
    return counted.select(
        "fetch_id", "status",
        F.size("locs_per_entry").cast("int").alias("entries"),
        F.size(F.filter("locs_per_entry", lambda n: n == 0)).cast("int").alias("no_loc"),
        F.size(F.filter("locs_per_entry", lambda n: n > 1)).cast("int").alias("multi_loc"))


def latest_usable(sf: DataFrame, **fields: Column) -> DataFrame:
    """Per (site, run day, sitemap URL), ``fields`` of the body of the usable download that discovery reads.

    That is the latest by fetched_at, ties larger fetch_id.
    """
    found = sf.where(usable()).select("source_id", "run_date", "url", "fetched_at", "fetch_id",
                                      *(value.alias(name) for name, value in fields.items()))
    return (found.groupBy("source_id", "run_date", "url")
            .agg(F.max_by(F.struct(*fields), F.struct("fetched_at", "fetch_id")).alias("f"))
            .select("source_id", "run_date", "url", "f.*"))
