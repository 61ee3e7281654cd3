"""Stored page downloads: metadata extraction, lookup, validation and fetch statistics.

Page bodies are the bulk of the crawl. Every operator here reduces a body to a
few small fields in the same task that scanned it, before any shuffle, so the
exchanges that follow (dropping repeated deliveries, grouping per URL or host)
move ids and short strings, never HTML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions import html, text
from newsloom.functions.urls import url_pieces, url_website


def ok_response(status="http_status", body="body"):
    """HTTP 200 with a body: the only download that can yield an article (never NULL)."""
    return F.coalesce((F.col(status) == 200) & F.col(body).isNotNull(), F.lit(False))


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def with_page_fields(pages: DataFrame, url: str = "url", body: str = "body",
                     image: bool = True) -> DataFrame:
    """Add title, text (meta description), main_image and image_kind from the body.

    A NULL body gives NULL fields; an absent element gives ''.
    """
    staged = pages.withColumn("_visible", html.visible_html(body))
    staged = html.with_description(staged.withColumn("_meta", html.meta_tags("_visible")), "_about")
    has_body = F.col(body).isNotNull()
    cols = {"title": F.when(has_body, html.title("_visible")),
            "text": F.when(has_body, F.coalesce("_about", F.lit("")))}
    if image:
        staged = html.with_image_candidates(staged)
        cols |= {"main_image": F.when(has_body, html.main_image(F.col(url))),
                 "image_kind": F.when(has_body, html.image_kind())}
    return staged.withColumns(cols).drop("_visible", "_meta", "_about", *(html.IMAGE_KINDS if image else ()))


def latest_page_fetch(pf: DataFrame) -> DataFrame:
    """One response per distinct URL: the latest download (ties: larger fetch_id).

    found: that response is HTTP 200 with a body. attempts: distinct downloads of the URL.
    """
    narrow = pf.select("url", "fetch_id", "fetched_at", "http_status",
                       ok_response().alias("found"))
    per_fetch = narrow.dropDuplicates(["fetch_id"])
    return (per_fetch.groupBy("url")
            .agg(F.max_by(F.struct("fetch_id", "fetched_at", "http_status", "found"),
                          F.struct("fetched_at", "fetch_id")).alias("r"),
                 F.count("*").cast("int").alias("attempts"))
            .select("url", "r.fetch_id", "r.fetched_at", "r.http_status", "r.found", "attempts"))


def successful_latest_pages(pf: DataFrame, fields: bool = True) -> DataFrame:
    """Distinct URLs whose latest download succeeded, with that download's fields."""
    latest = latest_page_fetch(pf).where("found").select("url", "fetch_id")
    pages = pf.where(ok_response()).select("fetch_id", "url", "body")
    if fields:
        pages = with_page_fields(pages, image=False).drop("body")
    pages = pages.dropDuplicates(["fetch_id"])
    return latest.join(pages.drop("url"), "fetch_id")


def page_titles(pf: DataFrame) -> DataFrame:
    """Title of each distinct download with a body."""
    pages = pf.where(F.col("body").isNotNull()).select(
        "fetch_id", html.title(html.visible_html("body")).alias("title"))
    return pages.dropDuplicates(["fetch_id"])


def page_descriptions(pf: DataFrame) -> DataFrame:
    """Meta description of each distinct download with a body."""
    pages = with_page_fields(pf.where(F.col("body").isNotNull()).select("fetch_id", "url", "body"),
                             image=False)
    return pages.select("fetch_id", "text").dropDuplicates(["fetch_id"])


def page_main_images(pf: DataFrame) -> DataFrame:
    """Lead image of each distinct download with a body, as an absolute link."""
    pages = pf.where(F.col("body").isNotNull()).select("fetch_id", "url", "body")
    return with_page_fields(pages).select("fetch_id", "main_image").dropDuplicates(["fetch_id"])


def validate_page_fetches(pf: DataFrame) -> DataFrame:
    """Classify each distinct download: transport, http, truncated, no_title or ok.

    copies counts the deliveries of the id; late marks downloads made after
    their run day (UTC).
    """
    checked = pf.select(
        "fetch_id", "url", "http_status", "run_date", "fetched_at",
        F.col("body").isNotNull().alias("has_body"),
        F.when(F.col("body").isNotNull(), F.col("body").rlike("(?i)</html>")).alias("complete"),
        F.when(F.col("body").isNotNull(), html.title(html.visible_html("body"))).alias("title"),
    )
    per_fetch = checked.groupBy("fetch_id").agg(
        F.first(F.struct("url", "http_status", "run_date", "fetched_at", "has_body",
                         "complete", "title")).alias("f"),
        F.count("*").cast("int").alias("copies"))
    f = F.col("f")
    status = (F.when(f.http_status.isNull(), "transport")
              .when((f.http_status != 200) | ~f.has_body, "http")
              .when(~f.complete, "truncated")
              .when(f.title == "", "no_title")
              .otherwise("ok"))
    return per_fetch.select("fetch_id", f.url.alias("url"), status.alias("status"), "copies",
                            (utc_date(f.fetched_at) > f.run_date).alias("late"))


def stamp_date(pf: DataFrame) -> DataFrame:
    """Run day as yyyy-MM-dd text and the dated output name, per distinct download."""
    day = F.date_format("run_date", "yyyy-MM-dd")
    return (pf.select("fetch_id", day.alias("day"),
                      F.concat(F.lit("news_data_"), day, F.lit(".csv")).alias("file_name"))
            .dropDuplicates(["fetch_id"]))


def filter_url_depth(urls: DataFrame, min_parts: int = 6) -> DataFrame:
    """Distinct URLs with at least ``min_parts`` '/'-pieces, with that count."""
    return (urls.select("url").distinct()
            .select("url", url_pieces("url").cast("int").alias("pieces"))
            .where(F.col("pieces") >= min_parts))


def url_websites(urls: DataFrame) -> DataFrame:
    return urls.select("url").distinct().select("url", url_website("url").alias("website"))


def fetch_error_rates(pf: DataFrame) -> DataFrame:
    """Download outcomes per host and run day over distinct downloads."""
    per_fetch = pf.select("fetch_id", "host", "run_date", "http_status",
                          F.col("body").isNotNull().alias("has_body")).dropDuplicates(["fetch_id"])
    s = F.col("http_status")
    ok = (s == 200) & F.col("has_body")
    agg = per_fetch.groupBy("host", "run_date").agg(
        F.count("*").alias("fetches"),
        F.count_if(ok).alias("ok"),
        F.count_if(s.between(400, 499)).alias("http_4xx"),
        F.count_if(s.between(500, 599)).alias("http_5xx"),
        F.count_if(s.isNotNull() & ~ok & ~s.between(400, 599)).alias("other"),
        F.count_if(s.isNull()).alias("transport"))
    return agg.withColumn("error_rate", (F.col("fetches") - F.col("ok")) / F.col("fetches"))


def late_fetches(pf: DataFrame) -> DataFrame:
    """Downloads made after their scheduled run day, per host and delay in days."""
    per_fetch = pf.select("fetch_id", "host", "url",
                          F.datediff(utc_date("fetched_at"), F.col("run_date")).alias("delay_days")
                          ).dropDuplicates(["fetch_id"])
    return (per_fetch.where("delay_days > 0").groupBy("host", "delay_days")
            .agg(F.count("*").alias("fetches"), F.count_distinct("url").alias("urls")))


def refetch_summary(pf: DataFrame) -> DataFrame:
    """URLs downloaded more than once: first and last outcome and whether the title changed."""
    pages = pf.select("fetch_id", "url", "fetched_at", ok_response().alias("ok"),
                      F.when(ok_response(), html.title(html.visible_html("body"))).alias("title"))
    per_fetch = pages.dropDuplicates(["fetch_id"])
    order = F.struct("fetched_at", "fetch_id")
    agg = per_fetch.groupBy("url").agg(
        F.count("*").cast("int").alias("fetches"),
        F.min_by(F.struct("ok", "title"), order).alias("first"),
        F.max_by(F.struct("ok", "title"), order).alias("last"))
    both_ok = F.col("first.ok") & F.col("last.ok")
    return agg.where("fetches >= 2").select(
        "url", "fetches", F.col("first.ok").alias("first_ok"), F.col("last.ok").alias("last_ok"),
        F.when(both_ok, F.col("first.title") != F.col("last.title")).alias("title_changed"))


def host_fetch_latency(pf: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles of download time per host.

    percentile_disc keeps a count per distinct value, so the partial aggregate
    of a very large host stays as small as its set of distinct durations.
    """
    per_fetch = pf.select("fetch_id", "host", "elapsed_ms").dropDuplicates(["fetch_id"])
    return per_fetch.groupBy("host").agg(
        F.count("*").alias("fetches"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY elapsed_ms)").cast("int").alias("p50"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY elapsed_ms)").cast("int").alias("p95"),
        F.max("elapsed_ms").cast("int").alias("max"),
        F.avg("elapsed_ms").cast("double").alias("mean_ms"))


def page_size_stats(pf: DataFrame) -> DataFrame:
    """Stored body sizes per host in characters, and truncated bodies."""
    per_fetch = pf.where(F.col("body").isNotNull()).select(
        "fetch_id", "host", F.length("body").alias("chars"),
        (~F.col("body").rlike("(?i)</html>")).alias("truncated")).dropDuplicates(["fetch_id"])
    return per_fetch.groupBy("host").agg(
        F.count("*").alias("pages"),
        F.sum("chars").cast("bigint").alias("total_chars"),
        F.max("chars").cast("bigint").alias("max_chars"),
        F.count_if("truncated").alias("truncated"))


def image_coverage(pf: DataFrame) -> DataFrame:
    """Successful pages per website with a lead image, by where the image came from."""
    pages = pf.where(ok_response()).select("fetch_id", "url", "body")
    kinds = with_page_fields(pages).select("fetch_id", "url", "image_kind").dropDuplicates(["fetch_id"])
    kind = F.col("image_kind")
    return kinds.groupBy(url_website("url").alias("website")).agg(
        F.count("*").alias("pages"),
        *[F.count_if(kind == k).alias(k) for k in ("og", "link", "img")],
        F.count_if(kind == "none").alias("none"))


def title_changes(pf: DataFrame) -> DataFrame:
    """Title versions per URL over its successful downloads, as validity intervals."""
    pages = (pf.where(ok_response())
             .select("fetch_id", "url", "fetched_at", html.title(html.visible_html("body")).alias("title"))
             .dropDuplicates(["fetch_id"]))
    by_url = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    changes = pages.withColumn(
        "is_new", F.coalesce((F.lag("title").over(by_url) != F.col("title")).cast("int"), F.lit(1)))
    versions = changes.withColumn("version", F.sum("is_new").over(
        by_url.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    spans = versions.groupBy("url", "version").agg(
        F.min_by("title", F.struct("fetched_at", "fetch_id")).alias("title"),
        F.min("fetched_at").alias("valid_from"),
        F.count("*").cast("int").alias("fetches"))
    return spans.withColumn("valid_to", F.lead("valid_from").over(
        Window.partitionBy("url").orderBy("version"))).select(
        "url", "version", "title", "valid_from", "valid_to", "fetches")


def detect_text_script(pf: DataFrame) -> DataFrame:
    """Script of each distinct non-empty page title: bengali, latin, mixed or none."""
    titles = page_titles(pf).select("title").where(F.col("title") != "").distinct()
    counted = titles.select("title", text.letter_count("title").cast("int").alias("letters"),
                            text.bengali_count("title").cast("int").alias("bengali"))
    return counted.withColumn("script", text.text_script(F.col("letters"), F.col("bengali")))


def website_script_mix(pf: DataFrame) -> DataFrame:
    """Share of each website's distinct titles per script."""
    pages = (pf.where(ok_response())
             .select("fetch_id", url_website("url").alias("website"),
                     html.title(html.visible_html("body")).alias("title"))
             .dropDuplicates(["fetch_id"]))
    pairs = pages.where(F.col("title") != "").select("website", "title").distinct()
    scripted = pairs.withColumn("script", text.text_script(text.letter_count("title"),
                                                            text.bengali_count("title")))
    counts = scripted.groupBy("website", "script").agg(F.count("*").alias("titles"))
    return counts.withColumn("share", F.col("titles") / F.sum("titles").over(
        Window.partitionBy("website")).cast("double"))
