"""Set operations and statistics over the frontier (site URL lists per run day).

Frontier rows are (run_date, source, source_rank, pos, url) with pos counting
0, 1, 2, ... within each site and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNION_COLUMNS = ["run_date", "seq", "source", "pos", "url"]


def union_sources(frontier: DataFrame) -> DataFrame:
    """All sites' lists of each day, duplicates kept, numbered in (source_rank, pos) order.

    Instead of sorting a whole day in one task, each site's offset is the number
    of rows of the sites ranked before it that day, computed on the small table
    of per-site counts; seq = offset + pos.
    """
    counts = frontier.groupBy("run_date", "source", "source_rank").agg(F.count("*").alias("n"))
    before = Window.partitionBy("run_date").orderBy("source_rank", "source") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("run_date", "source",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return (frontier.join(offsets, ["run_date", "source"])
            .select("run_date", (F.col("offset") + F.col("pos")).cast("bigint").alias("seq"),
                    "source", "pos", "url"))


def check_limit(n: int | None) -> int | None:
    """None or 0 means no limit; a negative limit is an error."""
    if n is None or n == 0:
        return None
    if n < 0:
        raise ValueError(f"the URL limit must not be negative, got {n}")
    return int(n)


def limit_urls(union: DataFrame, n: int | None) -> DataFrame:
    """The first n rows of each day's combined list (all rows for None or 0)."""
    n = check_limit(n)
    return union if n is None else union.where(F.col("seq") < n)


def limit_frontier(frontier: DataFrame, n: int | None) -> DataFrame:
    """Frontier rows whose position in the day's combined list is below n."""
    n = check_limit(n)
    if n is None:
        return frontier
    kept = limit_urls(union_sources(frontier), n).select("run_date", "source", "pos")
    return frontier.join(kept, ["run_date", "source", "pos"], "left_semi")


def distinct_urls(root_locs: DataFrame) -> DataFrame:
    """Distinct (run_date, source, url) of the root's locs, with first position and copies."""
    return (root_locs.groupBy("run_date", "source", "url")
            .agg(F.min("pos").cast("int").alias("first_pos"), F.count("*").cast("int").alias("copies")))


def except_urls(frontier: DataFrame, first_day) -> DataFrame:
    """URLs a site lists on a day but did not list the day before (EXCEPT DISTINCT)."""
    listed = frontier.select("run_date", "source", "url").distinct()
    previous = listed.select(F.date_add("run_date", 1).alias("run_date"), "source", "url")
    return (listed.where(F.col("run_date") > first_day)
            .join(previous, ["run_date", "source", "url"], "left_anti"))


def url_counts(frontier: DataFrame, source_days: DataFrame) -> DataFrame:
    """URLs and distinct URLs per active site and day, 0 for sites that found none."""
    counts = frontier.groupBy("run_date", "source").agg(
        F.count("*").alias("urls"), F.count_distinct("url").alias("distinct_urls"))
    return (source_days.select("run_date", "source").join(counts, ["run_date", "source"], "left")
            .select("run_date", "source",
                    F.coalesce("urls", F.lit(0)).cast("bigint").alias("urls"),
                    F.coalesce("distinct_urls", F.lit(0)).cast("bigint").alias("distinct_urls")))


def new_urls_per_day(frontier: DataFrame) -> DataFrame:
    """Per site, URLs listed for the first time on each day."""
    firsts = frontier.groupBy("source", "url").agg(F.min("run_date").alias("first_seen"))
    return firsts.groupBy("first_seen", "source").agg(F.count("*").alias("new_urls"))


def url_listing_history(frontier: DataFrame) -> DataFrame:
    """Per URL: first and last day listed, days, listings, sites, and whether relisted."""
    return (frontier.groupBy("url").agg(
        F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen"),
        F.count_distinct("run_date").cast("int").alias("days"),
        F.count("*").alias("listings"),
        F.count_distinct("source").cast("int").alias("sources"))
        .withColumn("relisted", F.col("days") > 1))


def cross_source_urls(frontier: DataFrame) -> DataFrame:
    """URLs listed by at least two sites, with the sorted site names."""
    per_pair = frontier.select("url", "source").distinct()
    return (per_pair.groupBy("url").agg(F.array_sort(F.collect_list("source")).alias("sources"))
            .where(F.size("sources") >= 2))


def source_volume_drops(counts: DataFrame) -> DataFrame:
    """Days when a site's URL count is below half the median of its previous seven days.

    Only days whose seven previous calendar days all have a count qualify.
    """
    day_no = F.unix_date("run_date")
    prev7 = Window.partitionBy("source").orderBy(day_no).rangeBetween(-7, -1)
    windowed = counts.withColumn("_prev", F.array_sort(F.collect_list("urls").over(prev7)))
    return (windowed.where(F.size("_prev") == 7)
            .select("source", "run_date", "urls", F.get("_prev", 3).cast("bigint").alias("median_7"))
            .where(F.col("urls") * 2 < F.col("median_7")))


def distinct_urls_approx(frontier: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct URLs per site and day from HyperLogLog sketches.

    The sketch keeps exact coupons while the count is small, and at
    lg_config_k = 14 its relative standard error is about 0.8% beyond that.
    Sketches of several days can be merged with hll_union_agg.
    """
    sketches = frontier.groupBy("run_date", "source").agg(
        F.hll_sketch_agg("url", lg_config_k).alias("sketch"))
    return sketches.select("run_date", "source",
                           F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_urls"))
