"""Article records: one row out per frontier row in, failures included.

For each listed URL and run day the response is the stored download of that
URL with run_date <= the day and the latest fetched_at (ties larger fetch_id),
an as-of lookup. Downloads are first reduced to one row per (url, run_date),
so the window that carries the latest response forward per URL holds at most
two rows per calendar day, however often a URL was fetched or delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.operators.hot_keys import join_spread
from newsloom.operators.pages import ok_response, with_page_fields
from newsloom.operators.translation import translate_column
from newsloom.schemas import ARTICLE_COLUMNS
from newsloom.functions.urls import url_category, url_host, url_website

SCRAPE_COLUMNS = ["source", "pos"] + ARTICLE_COLUMNS


def resolve_responses(keys: DataFrame, pf: DataFrame) -> DataFrame:
    """For distinct (url, run_date) keys, the fetch_id of the as-of response (or NULL)."""
    per_day = (pf.groupBy("url", "run_date")
               .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("best"))
               .withColumn("_key", F.lit(0)))
    asks = keys.select("url", "run_date", F.lit(None).cast(per_day.schema["best"].dataType).alias("best"),
                       F.lit(1).alias("_key"))
    events = per_day.unionByName(asks)
    upto = (Window.partitionBy("url").orderBy("run_date", "_key")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = events.withColumn("_asof", F.max("best").over(upto))
    return carried.where("_key = 1").select("url", "run_date", F.col("_asof.fetch_id").alias("fetch_id"))


def page_records(pf: DataFrame) -> DataFrame:
    """Per distinct download: status, whether it has a body, and the extracted fields.

    Fields are extracted in the scanning task, so dropping repeated deliveries
    shuffles short strings only.
    """
    pages = pf.select("fetch_id", "url", "http_status", "body")
    fields = with_page_fields(pages).select(
        "fetch_id", "http_status", F.col("body").isNotNull().alias("has_body"),
        "title", "text", "main_image")
    return fields.dropDuplicates(["fetch_id"])


def page_fields(pf: DataFrame) -> DataFrame:
    """What articles need of each download, its key and times included: a table that can stand in for the pages."""
    fields = with_page_fields(pf.select("fetch_id", "url", "run_date", "fetched_at", "http_status", "body"))
    # Copies are dropped after the bodies.
    return fields.select("fetch_id", "url", "run_date", "fetched_at", "http_status", F.col("body").isNotNull().alias("has_body"),
                         "title", "text", "main_image").dropDuplicates(["fetch_id"])


def page_texts(pages: DataFrame) -> DataFrame:
    """Titles and descriptions (column ``text``) of the page records that can yield an article."""
    ok = pages.where("http_status = 200 AND has_body")
    return ok.select(F.col("title").alias("text")).unionByName(ok.select("text"))


def build_articles(rows: DataFrame, pages: DataFrame, lookup: DataFrame, sources: DataFrame) -> DataFrame:
    """Article records for frontier rows that carry the fetch_id of their response.

    ``rows``: run_date, source, source_rank, pos, url, fetch_id. A row succeeds
    when its response is HTTP 200 with a body and every non-empty title and
    description has a translation; otherwise only date and url are kept.
    Adds ``fail_stage`` and ``fail_reason`` (NULL on success) for the reject table.

    Texts are translated per page, before pages meet the rows that list them. Rows without a
    page, and pages with a text that very many share, are dealt to many tasks.
    """
    pages = pages.checkpoint(eager=True)
    lookup = lookup.checkpoint(eager=True)  # both sides of the joins then come from files
    translated = translate_column(pages, "title", lookup, "translated_title", spread_by="fetch_id")
    translated = translate_column(translated, "text", lookup, "translated_text", spread_by="fetch_id")
    translated = join_spread(rows, translated.withColumnRenamed("fetch_id", "_page"), "fetch_id", "_page", ["url", "pos"], [])
    marks = sources.select("source", "category_marker", "category_index")
    full = translated.join(F.broadcast(marks), "source", "left")
    fetched_ok = (F.col("http_status") == 200) & F.col("has_body")
    translations_ok = F.col("translated_title").isNotNull() & F.col("translated_text").isNotNull()
    success = F.coalesce(fetched_ok & translations_ok, F.lit(False))
    stage = (F.when(success, None)
             .when(F.col("fetch_id").isNull() | ~F.coalesce(fetched_ok, F.lit(False)), "fetch")
             .otherwise("translate"))
    reason = (F.when(success, None)
              .when(F.col("fetch_id").isNull(), "missing")
              .when(F.col("http_status").isNull(), "transport")
              .when(~fetched_ok, "http")
              .otherwise("missing"))
    def keep(c):
        return F.when(success, c)

    return full.select(
        "run_date", "source", "source_rank", "pos",
        F.col("run_date").alias("date"),
        keep(url_website("url")).alias("website"),
        "url",
        keep(F.col("title")).alias("title"),
        keep(F.col("text")).alias("text"),
        keep(F.col("translated_title")).alias("translated_title"),
        keep(F.col("translated_text")).alias("translated_text"),
        keep(url_category("url", F.col("category_marker"), F.col("category_index"))).alias("category"),
        keep(F.col("main_image")).alias("main_image"),
        stage.alias("fail_stage"), reason.alias("fail_reason"))


def listed_pages(frontier: DataFrame, pf: DataFrame, whole_log: bool = False) -> tuple[DataFrame, DataFrame]:
    """Frontier rows with the fetch_id of their response, and the fields of those responses.

    The responses are found on narrow columns first, so only pages that the
    frontier needs are parsed. With ``whole_log``, for frontiers that need most
    of the log, all pages are parsed where they are read, without that join.
    """
    keys = frontier.select("url", "run_date").distinct()
    resolved = resolve_responses(keys, pf.select("url", "run_date", "fetched_at", "fetch_id"))
    rows = frontier.join(resolved, ["url", "run_date"], "left")
    if not whole_log:
        pf = pf.join(resolved.select("fetch_id"), "fetch_id", "left_semi")
    return rows, page_records(pf)


def scrape_stored(frontier: DataFrame, fields: DataFrame, lookup: DataFrame, sources: DataFrame) -> DataFrame:
    """As scrape, from stored page fields instead of the pages themselves."""
    resolved = resolve_responses(frontier.select("url", "run_date").distinct(), fields)
    pages = fields.join(resolved.select("fetch_id").distinct(), "fetch_id", "left_semi").drop("url", "run_date", "fetched_at")
    return build_articles(frontier.join(resolved, ["url", "run_date"], "left"), pages, lookup, sources)


def scrape(frontier: DataFrame, pf: DataFrame, lookup: DataFrame, sources: DataFrame,
           whole_log: bool = False) -> DataFrame:
    """Article records for every frontier row (any number of days); a URL is looked up once per day."""
    rows, pages = listed_pages(frontier, pf, whole_log)
    return build_articles(rows, pages, lookup, sources)


def article_table(articles: DataFrame) -> DataFrame:
    """The article rows in stored order: run_date, source, pos, then the nine columns."""
    return articles.select("run_date", *SCRAPE_COLUMNS)


def rejects(articles: DataFrame) -> DataFrame:
    """One reject per failed article row: url, stage and reason."""
    return articles.where(F.col("fail_stage").isNotNull()).select(
        "run_date", "source", "url", F.col("fail_stage").alias("stage"), F.col("fail_reason").alias("reason"))


def scrape_outcomes(articles: DataFrame) -> DataFrame:
    """Attempted, succeeded and failed rows per site and day, and distinct URLs to fetch."""
    return (articles.groupBy("run_date", "source")
            .agg(F.count("*").alias("attempted"),
                 F.count_if(F.col("title").isNotNull()).alias("succeeded"),
                 F.count_distinct("url").alias("distinct_fetches"))
            .select("run_date", "source", "attempted", "succeeded",
                    (F.col("attempted") - F.col("succeeded")).alias("failed"), "distinct_fetches"))


def rejects_report(source_rejects: DataFrame, article_rejects: DataFrame) -> DataFrame:
    """Rejected work per run day, stage and reason."""
    both = source_rejects.select("run_date", "stage", "reason").unionByName(
        article_rejects.select("run_date", "stage", "reason"))
    return both.groupBy("run_date", "stage", "reason").agg(F.count("*").alias("n"))


def article_summary(articles: DataFrame) -> DataFrame:
    """Rows, rows with a lead image and failed rows per (date, website, category)."""
    return articles.groupBy("date", "website", "category").agg(
        F.count("*").alias("articles"),
        F.count_if(F.col("title").isNotNull() & (F.coalesce(F.col("main_image"), F.lit("")) != "")).alias("with_image"),
        F.count_if(F.col("title").isNull()).alias("failed"))


def successful_daily_urls(articles: DataFrame) -> DataFrame:
    """Each distinct (run_date, url) with a successful row once, with its website and category."""
    ok = articles.where(F.col("title").isNotNull())
    return ok.groupBy("run_date", "url").agg(
        F.min_by(F.struct("website", "category"), F.struct("source_rank", "pos")).alias("k")
    ).select("run_date", "url", "k.website", "k.category")


def category_daily_trend(articles: DataFrame) -> DataFrame:
    """Daily distinct successful URLs per website and category, with a trailing 7-day mean.

    The mean adds the counts of the days D-6..D present (missing days count 0)
    and divides by 7; the window runs over the small table of daily counts.
    """
    daily = (successful_daily_urls(articles).groupBy("website", "category", "run_date")
             .agg(F.count("*").alias("articles")))
    week = (Window.partitionBy("website", "category").orderBy(F.unix_date("run_date"))
            .rangeBetween(-6, 0))
    return daily.withColumn("avg_7d", (F.sum("articles").over(week) / F.lit(7.0)).cast("double"))


def website_rank_by_volume(articles: DataFrame) -> DataFrame:
    """Websites ranked per day by distinct successful URLs (ties share a rank)."""
    daily = (successful_daily_urls(articles).where(F.col("website").isNotNull())
             .groupBy("run_date", "website").agg(F.count("*").alias("articles")))
    return daily.withColumn("rank", F.rank().over(
        Window.partitionBy("run_date").orderBy(F.desc("articles"))).cast("int"))


def upsert_articles(current: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """Merge scraped rows into a table with one current record per URL.

    The kept record is the success of the latest run day (ties lowest
    (source_rank, pos)), or the latest failure if the URL never succeeded.
    first_seen and last_seen span all rows of the URL. The merge is associative
    and idempotent, so batching days differently gives the same table.
    """
    record = F.struct(*[F.col(c) for c in ["website", "title", "text", "translated_title",
                                            "translated_text", "category", "main_image"]])
    ok = F.col("title").isNotNull()
    rank = F.struct(ok.alias("ok"), F.col("run_date").alias("day"),
                    (-F.col("source_rank")).alias("neg_rank"), (-F.col("pos")).alias("neg_pos"))
    incoming = day_rows.select(
        "url", F.col("run_date").alias("first_seen"), F.col("run_date").alias("last_seen"),
        rank.alias("rank"), record.alias("rec"))
    if current is not None:
        incoming = current.select("url", "first_seen", "last_seen", "rank", "rec").unionByName(incoming)
    return incoming.groupBy("url").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.max_by("rec", "rank").alias("rec"), F.max("rank").alias("rank"))


def upsert_view(table: DataFrame) -> DataFrame:
    """The merged table in its published shape."""
    return table.select("url", "first_seen", "last_seen", F.col("rank.ok").alias("succeeded"),
                        *[F.col(f"rec.{c}").alias(c) for c in ["website", "title", "text",
                                                              "translated_title", "translated_text",
                                                              "category", "main_image"]])


def fetch_queue(frontier: DataFrame, pf: DataFrame) -> DataFrame:
    """Distinct frontier URLs with no successful stored download at any time."""
    fetched = pf.where(ok_response()).select("url").distinct()
    listed = frontier.groupBy("url").agg(F.count("*").cast("int").alias("listings"),
                                         F.min("source_rank").cast("int").alias("first_rank"))
    return (listed.join(fetched, "url", "left_anti")
            .select("url", url_host("url").alias("host"), "listings", "first_rank"))


def sites_by_host(sources: DataFrame) -> DataFrame:
    """Category settings of each site keyed by the host of its root sitemap (one row per host)."""
    keyed = sources.select(url_host("sitemap_url").alias("host"), "source_rank",
                           "category_marker", "category_index")
    return (keyed.groupBy("host")
            .agg(F.min_by(F.struct("category_marker", "category_index"), "source_rank").alias("s"))
            .select("host", "s.category_marker", "s.category_index"))


def article_records(pf: DataFrame, lookup: DataFrame, sites: DataFrame) -> DataFrame:
    """The nine-column record of each distinct download, failures keeping date and url only."""
    fields = page_fields(pf).checkpoint(eager=True)
    return records_of_fields(fields, lookup.checkpoint(eager=True), sites, spread_by="fetch_id")


def records_of_fields(fields: DataFrame, lookup: DataFrame, sites: DataFrame, spread_by: str | None = None) -> DataFrame:
    """Article records of the fields of distinct downloads, which may be a stream if ``spread_by`` isn't given.

    The site (for the category rule) is the one whose root sitemap has the
    page's host; unknown hosts use the default category piece.
    """
    translated = translate_column(fields, "title", lookup, "translated_title", spread_by)
    translated = translate_column(translated, "text", lookup, "translated_text", spread_by)
    full = translated.join(F.broadcast(sites), url_host(translated["url"]) == sites["host"], "left")
    success = F.coalesce((F.col("http_status") == 200) & F.col("has_body")
                         & F.col("translated_title").isNotNull() & F.col("translated_text").isNotNull(),
                         F.lit(False))

    def keep(c):
        return F.when(success, c)

    return full.select(
        "fetch_id", F.col("run_date").alias("date"),
        keep(url_website("url")).alias("website"), "url",
        keep(F.col("title")).alias("title"), keep(F.col("text")).alias("text"),
        keep(F.col("translated_title")).alias("translated_title"),
        keep(F.col("translated_text")).alias("translated_text"),
        keep(url_category("url", F.col("category_marker"), F.col("category_index"))).alias("category"),
        keep(F.col("main_image")).alias("main_image"))
