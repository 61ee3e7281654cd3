"""One job per query: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the stored crawl tables as ``<name>.parquet``. Jobs that
write tables write them to a new folder under the session's checkpoint root
and return what they read back. Jobs with a run-day parameter use the latest
run day of the sitemap log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.config import job_dir
from newsloom.functions.urls import url_category as category_of, url_host
from newsloom.operators import articles as A
from newsloom.operators import frontier as FR
from newsloom.operators import pages as P
from newsloom.operators import sitemaps as S
from newsloom.operators import translation as TR
from newsloom.operators.discovery import discover, recursive_discovery, resolve_sitemaps
from newsloom.plans import daily, storage
from newsloom.plans.article_store import ArticleStore
from newsloom.plans.crawl_context import Crawl
from newsloom.sources import landing

FRONTIER_OUT = ["run_date", "source", "pos", "url"]
LIMIT_N = 100


# --- sitemaps and discovery -------------------------------------------------

def sitemap_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """First loc of each <url> entry of every complete URL-set download."""
    return S.sitemap_urls(Crawl(spark, data_dir).sf)


def sitemap_locs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plain loc of every stored sitemap body, in document order."""
    return S.sitemap_locs(Crawl(spark, data_dir).sf)


def child_after_lastmod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child sitemap named by the first loc after the first lastmod of each index."""
    return S.child_after_lastmod(Crawl(spark, data_dir).sf)


def child_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child sitemap at the site's zero-based child position of each index."""
    c = Crawl(spark, data_dir)
    return S.child_by_position(c.sf, c.all_sources)


def child_choice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each child pick is the index entry with the newest lastmod."""
    c = Crawl(spark, data_dir)
    return S.child_choice_audit(c.sf, c.all_sources)


def validate_sitemaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and entry counts of every sitemap download; bad ones are quarantined."""
    c = Crawl(spark, data_dir)
    checked = S.validate_sitemaps(c.sf).checkpoint(eager=True)
    bad = checked.where(~F.col("status").isin("index", "urlset"))
    c.sf.join(bad.select("fetch_id", "status"), "fetch_id", "left_semi") \
        .dropDuplicates(["fetch_id"]).join(bad.select("fetch_id", "status"), "fetch_id") \
        .write.mode("overwrite").parquet(c.out("sitemap_quarantine"))
    return checked


def discover_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover and save the latest run day's frontier; returns the saved rows."""
    c = Crawl(spark, data_dir)
    day = c.last_day
    frontier, rejects = discover(c.sources, c.sf, day)
    root = c.out("frontier")
    storage.save_frontier(frontier, root, day)
    storage.save_days(rejects, c.out("source_rejects"), day)
    return storage.read_frontier(spark, root, day).select(*discover_columns())


def discover_columns():
    return ["run_date", "source", "source_rank", "pos", "url"]


def _strategy_frontier(c: Crawl, strategy: str) -> DataFrame:
    frontier, _ = discover(c.sources.where(F.col("strategy") == strategy), c.sf)
    return frontier.select(*FRONTIER_OUT)


def discover_after_lastmod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frontier of every after_lastmod site for every run day."""
    return _strategy_frontier(Crawl(spark, data_dir), "after_lastmod")


def discover_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frontier of every flat site for every run day."""
    return _strategy_frontier(Crawl(spark, data_dir), "flat")


def discover_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frontier of every by_position site for every run day."""
    return _strategy_frontier(Crawl(spark, data_dir), "by_position")


def sitemap_recursive_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article URL reachable from each root through nested indexes."""
    c = Crawl(spark, data_dir)
    return recursive_discovery(c.sources, c.sf)


def sitemap_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day: attempts, failures, root and child status, URLs found."""
    c = Crawl(spark, data_dir)
    resolved = resolve_sitemaps(c.sources, c.sf).select(
        "run_date", "source", "source_id", "strategy",
        F.col("root_locs").isNotNull().alias("root_ok"),
        F.when(F.col("strategy") != "flat", F.col("child_urls").isNotNull()).alias("child_ok"))
    attempts = (c.sf.select("fetch_id", "source_id", "run_date", P.ok_response().alias("ok"))
                .dropDuplicates(["fetch_id"]).groupBy("source_id", "run_date")
                .agg(F.count("*").cast("int").alias("attempts"), F.count_if(~F.col("ok")).cast("int").alias("failed")))
    counts = c.frontier.groupBy("run_date", "source").agg(F.count("*").alias("urls"))
    return (resolved.join(attempts, ["source_id", "run_date"], "left").join(counts, ["run_date", "source"], "left")
            .select("run_date", "source", F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    F.coalesce("failed", F.lit(0)).alias("failed"), "root_ok", "child_ok",
                    F.coalesce("urls", F.lit(0)).cast("bigint").alias("urls")))


# --- frontier set operations -------------------------------------------------

def write_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every day's frontier, save the latest day again, and read everything back."""
    c = Crawl(spark, data_dir)
    root = c.out("frontier")
    storage.save_frontier(c.frontier, root)
    storage.save_frontier(c.frontier, root, c.last_day)
    return storage.read_frontier(spark, root)


def read_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back one saved list: the latest day and the first-ranked site with a list that day."""
    c = Crawl(spark, data_dir)
    root = c.out("frontier")
    storage.save_frontier(c.frontier, root)
    saved = storage.read_frontier(spark, root)
    pick = (saved.where(F.col("run_date") == F.lit(c.last_day)).groupBy("source")
            .agg(F.min("source_rank").alias("r")).orderBy("r", "source").first())
    source = pick["source"] if pick else c.sources.orderBy("source_rank").first()["source"]
    return storage.read_frontier(spark, root, c.last_day, source).select("run_date", "source", "pos", "url")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's combined list of all sites with a running sequence number."""
    return FR.union_sources(Crawl(spark, data_dir).frontier)


def limit_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 rows of each day's combined list."""
    return FR.limit_urls(FR.union_sources(Crawl(spark, data_dir).frontier), LIMIT_N)


def distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct locs of each site's root sitemap per day, with first position and copies."""
    c = Crawl(spark, data_dir)
    locs = resolve_sitemaps(c.sources, c.sf).select("run_date", "source", F.posexplode("root_locs").alias("pos", "url"))
    return FR.distinct_urls(locs)


def except_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs a site lists on a day that it did not list the day before."""
    c = Crawl(spark, data_dir)
    return FR.except_urls(c.frontier, F.lit(c.first_day))


def url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs found per active site and run day, zeros included."""
    c = Crawl(spark, data_dir)
    return FR.url_counts(c.frontier, c.source_days)


def new_urls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs each site lists for the first time, per day."""
    return FR.new_urls_per_day(Crawl(spark, data_dir).frontier)


def url_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and how often each URL was listed, and by how many sites."""
    return FR.url_listing_history(Crawl(spark, data_dir).frontier)


def cross_source_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs listed by more than one site."""
    return FR.cross_source_urls(Crawl(spark, data_dir).frontier)


def source_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days when a site's URL count falls below half its previous-week median."""
    c = Crawl(spark, data_dir)
    return FR.source_volume_drops(FR.url_counts(c.frontier, c.source_days))


def distinct_urls_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct URLs per site and day from HyperLogLog sketches."""
    return FR.distinct_urls_approx(Crawl(spark, data_dir).frontier)


# --- pages ---------------------------------------------------------------------

def latest_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored response per distinct URL and whether it was found."""
    return P.latest_page_fetch(Crawl(spark, data_dir).pf)


def page_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title of each stored page."""
    return P.page_titles(Crawl(spark, data_dir).pf)


def page_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meta description of each stored page."""
    return P.page_descriptions(Crawl(spark, data_dir).pf)


def page_main_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead image of each stored page as an absolute link."""
    return P.page_main_images(Crawl(spark, data_dir).pf)


def validate_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each distinct download; those that cannot yield an article are quarantined."""
    c = Crawl(spark, data_dir)
    checked = P.validate_page_fetches(c.pf).checkpoint(eager=True)
    checked.where(F.col("status") != "ok").write.mode("overwrite").parquet(c.out("page_quarantine"))
    return checked


def stamp_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run day text and dated output name of each download."""
    return P.stamp_date(Crawl(spark, data_dir).pf)


def filter_url_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct downloaded URLs deep enough to be articles."""
    return P.filter_url_depth(Crawl(spark, data_dir).pf)


def url_website(spark: SparkSession, data_dir: str) -> DataFrame:
    """Website name of each distinct downloaded URL."""
    return P.url_websites(Crawl(spark, data_dir).pf)


def url_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of each distinct downloaded URL, by its site's marker rule."""
    c = Crawl(spark, data_dir)
    urls = c.pf.select("url").distinct()
    joined = urls.join(F.broadcast(c.sites), url_host(urls["url"]) == c.sites["host"], "left")
    return joined.select("url", category_of("url", F.col("category_marker"), F.col("category_index")).alias("category"))


def fetch_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download outcomes per host and run day."""
    return P.fetch_error_rates(Crawl(spark, data_dir).pf)


def late_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads made after their run day, per host and delay."""
    return P.late_fetches(Crawl(spark, data_dir).pf)


def refetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs downloaded more than once and whether outcome or title changed."""
    return P.refetch_summary(Crawl(spark, data_dir).pf)


def host_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact download time percentiles per host."""
    return P.host_fetch_latency(Crawl(spark, data_dir).pf)


def page_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored body sizes per host."""
    return P.page_size_stats(Crawl(spark, data_dir).pf)


def image_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful pages per website by kind of lead image."""
    return P.image_coverage(Crawl(spark, data_dir).pf)


def title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title versions of each URL across repeated downloads."""
    return P.title_changes(Crawl(spark, data_dir).pf)


def detect_text_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Script of each distinct page title."""
    return P.detect_text_script(Crawl(spark, data_dir).pf)


def website_script_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each website's titles per script."""
    return P.website_script_mix(Crawl(spark, data_dir).pf)


# --- translation -----------------------------------------------------------------

def _ok_page_texts(c: Crawl) -> DataFrame:
    pages = c.pf.where(P.ok_response()).select("fetch_id", "url", "body")
    return P.with_page_fields(pages, image=False).select("fetch_id", "url", "title", "text") \
        .dropDuplicates(["fetch_id"])


def translate_columns(spark: SparkSession, data_dir: str, backend: TR.Backend | None = None) -> DataFrame:
    """Titles and descriptions of successful pages with their English translations.

    With a ``backend``, each distinct text missing from the memory is sent to it once; the
    answers are stored before they are used.
    """
    c = Crawl(spark, data_dir)
    texts, lookup = _ok_page_texts(c).checkpoint(eager=True), c.lookup
    if backend is not None:
        both = texts.select(F.col("title").alias("text")).unionByName(texts.select("text"))
        path = c.out("new_translations")
        TR.call_backend(TR.missing_texts(both, lookup), backend).write.mode("overwrite").parquet(path)
        lookup = TR.lookup_table(c.tm.unionByName(spark.read.parquet(path)))
    lookup = lookup.checkpoint(eager=True)
    out = TR.translate_column(texts, "title", lookup, "translated_title", spread_by="fetch_id")
    out = TR.translate_column(out, "text", lookup, "translated_text", spread_by="fetch_id")
    return out.select("fetch_id", "title", "text", "translated_title", "translated_text")


def translation_memory_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable translation per text and target language."""
    return TR.memory_dedup(Crawl(spark, data_dir).tm)


def translation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts the memory translates in more than one way."""
    return TR.translation_conflicts(Crawl(spark, data_dir).tm)


def upsert_translation_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the engine-b attempts, as a new batch, into the rest of the memory and store it."""
    c = Crawl(spark, data_dir)
    batch = c.tm.where(F.col("engine") == "engine-b")
    existing = c.tm.where(F.col("engine") != "engine-b")
    merged = TR.upsert_memory(existing, batch)
    path = c.out("translation_memory")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def translation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct page texts that still need an English translation."""
    c = Crawl(spark, data_dir)
    texts = _ok_page_texts(c)
    both = texts.select("fetch_id", F.col("title").alias("text")).unionByName(texts.select("fetch_id", "text"))
    return TR.translation_backlog(both, c.lookup)


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each website's titles and descriptions the memory translates."""
    c = Crawl(spark, data_dir)
    texts = _ok_page_texts(c).withColumn("website", P.url_website("url"))
    both = (texts.select("website", F.lit("title").alias("kind"), F.col("title").alias("text"))
            .unionByName(texts.select("website", F.lit("text").alias("kind"), "text")))
    return TR.translation_coverage(both, c.lookup)


# --- articles --------------------------------------------------------------------

def article_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-column record of each distinct stored download."""
    c = Crawl(spark, data_dir)
    return A.article_records(c.pf, c.lookup, c.sites)


def scrape_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article records of every frontier row of every run day."""
    return A.article_table(Crawl(spark, data_dir).scraped)


def scrape_daily_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run day's articles, from its saved frontier; writes articles and rejects."""
    c = Crawl(spark, data_dir)
    day = c.last_day
    frontier, source_rejects = discover(c.sources, c.sf, day)
    root = c.out("daily")
    paths = daily.RunPaths(root)
    storage.save_frontier(frontier, paths.frontier, day)
    saved = storage.read_frontier(spark, paths.frontier, day)
    pf = c.pf.where(F.col("run_date") <= F.lit(day))
    rows, pages = A.listed_pages(saved, pf)
    pages = pages.checkpoint(eager=True)
    scraped = A.build_articles(rows, pages, c.lookup, c.sources).checkpoint(eager=True)
    storage.save_days(A.article_table(scraped), paths.articles, day)
    storage.save_days(source_rejects.unionByName(A.rejects(scraped)), paths.rejects, day)
    # Texts of the day's pages that the memory lacks: the work for the back end.
    backlog = TR.missing_texts(A.page_texts(pages), c.lookup)
    backlog.write.mode("overwrite").parquet(f"{root}/translation_backlog")
    return storage.read_days(spark, paths.articles, daily.ARTICLE_STORE_SCHEMA, day).select(*A.SCRAPE_COLUMNS)


def publish_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest day's articles as CSV and read the published day back."""
    c = Crawl(spark, data_dir)
    day = c.last_day
    frontier, _ = discover(c.sources, c.sf, day)
    scraped = A.scrape(frontier, c.pf.where(F.col("run_date") <= F.lit(day)), c.lookup, c.sources)
    root = c.out("published")
    storage.publish_csv(scraped, root, day)
    return storage.read_published_csv(spark, root, day)


def daily_news_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run of the latest day, with sources that fail skipped."""
    c = Crawl(spark, data_dir)
    return daily.daily_news_run(spark, data_dir, c.last_day, daily.RunPaths(c.out("daily")),
                                limit=None, on_source_error="skip")


def backfill_news_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every day in the sitemap log, resuming from the ledger of finished days."""
    c = Crawl(spark, data_dir)
    out = daily.backfill_news_runs(spark, data_dir, daily.RunPaths(c.out("backfill")))
    return out.select("run_date", *A.SCRAPE_COLUMNS)


def _article_rows(spark: SparkSession, data_dir: str, store: ArticleStore | None) -> DataFrame:
    """The rows that the article reports read: those of ``store``, or of a scrape of the whole crawl."""
    return Crawl(spark, data_dir).scraped if store is None else store.rows()


def scrape_outcomes(spark: SparkSession, data_dir: str, store: ArticleStore | None = None) -> DataFrame:
    """Attempted, succeeded and failed scrapes per site and day."""
    return A.scrape_outcomes(_article_rows(spark, data_dir, store))


def rejects_report(spark: SparkSession, data_dir: str, store: ArticleStore | None = None) -> DataFrame:
    """Rejected work per day, stage and reason."""
    return A.rejects_report(Crawl(spark, data_dir).source_rejects, A.rejects(_article_rows(spark, data_dir, store)))


def article_summary(spark: SparkSession, data_dir: str, store: ArticleStore | None = None) -> DataFrame:
    """Rows, rows with an image and failures per date, website and category."""
    return A.article_summary(_article_rows(spark, data_dir, store))


def category_daily_trend(spark: SparkSession, data_dir: str, store: ArticleStore | None = None) -> DataFrame:
    """Daily articles per website and category with a trailing 7-day mean."""
    return A.category_daily_trend(_article_rows(spark, data_dir, store))


def website_rank_by_volume(spark: SparkSession, data_dir: str, store: ArticleStore | None = None) -> DataFrame:
    """Daily ranking of websites by successful articles."""
    return A.website_rank_by_volume(_article_rows(spark, data_dir, store))


def upsert_articles(spark: SparkSession, data_dir: str, store: ArticleStore | None = None) -> DataFrame:
    """One current record per URL; days that the store lacks are scraped and merged into it."""
    store = store or ArticleStore(spark, job_dir(spark, "articles"))
    store.scrape_new_days(data_dir)
    store.merge()
    return store.current()


def incremental_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest day's rows for URLs never scraped successfully on an earlier day.

    Earlier successes come from the article table; only the remaining URLs are
    looked up and translated.
    """
    c = Crawl(spark, data_dir)
    day = F.lit(c.last_day)
    earlier_ok = c.scraped.where((F.col("run_date") < day) & F.col("title").isNotNull()).select("url")
    todo = c.frontier.where(F.col("run_date") == day).join(earlier_ok, "url", "left_anti")
    scraped = A.scrape(todo, c.pf.where(F.col("run_date") <= day), c.lookup, c.sources)
    return scraped.select(*A.SCRAPE_COLUMNS)


def fetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest day's distinct frontier URLs with no successful download; saved by host."""
    c = Crawl(spark, data_dir)
    todo = A.fetch_queue(c.frontier.where(F.col("run_date") == F.lit(c.last_day)), c.pf)
    path = c.out("fetch_queue")
    todo.withColumn("run_date", F.lit(c.last_day)).write.mode("overwrite") \
        .partitionBy("run_date", "host").parquet(path)
    return todo


# --- landing area ----------------------------------------------------------------

def landed_articles_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file version parsed into article rows."""
    parsed = landing.parse_landed(Crawl(spark, data_dir).landed)
    return parsed.drop("valid")


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, records and replacement of each landed file arrival."""
    return landing.landing_file_audit(Crawl(spark, data_dir).landed)
