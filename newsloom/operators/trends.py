"""Words that headlines turn to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def trending_words(articles: DataFrame, days: int = 7) -> DataFrame:
    """Words whose share of a day's articles is greater than their share of the ``days`` days before.

    ``articles`` has run_date, url and translated_title; each (run_date, url) is one article, and
    a word counts once in it, whatever its case. The days before are pooled; those without
    articles add nothing, and a day with none before it has no trends.

    Counts are kept only for days on which a word occurs. A window over them adds up the days
    before, so days without the word need no rows, and the busiest word has one row per day.
    """
    titles = articles.groupBy("run_date", "url").agg(F.max("translated_title").alias("title"))
    words = titles.select("run_date", F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all("title", F.lit(WORD), 0), F.lower))).alias("word"))
    before = Window.partitionBy("word").orderBy(F.unix_date("run_date")).rangeBetween(-days, -1)
    counts = words.groupBy("run_date", "word").agg(F.count(F.lit(1)).alias("articles")).withColumn(
        "articles_before", F.coalesce(F.sum("articles").over(before), F.lit(0)))
    daily = titles.groupBy("run_date").agg(F.count(F.lit(1)).alias("of"))
    pooled = daily.select(F.explode(F.transform(F.sequence(F.lit(1), F.lit(days)), lambda n: F.date_add("run_date", n))).alias(
        "run_date"), "of").groupBy("run_date").agg(F.sum("of").alias("of_before"))
    joined = counts.join(daily.join(pooled, "run_date"), "run_date")
    return joined.where(F.col("articles") * F.col("of_before") > F.col("articles_before") * F.col("of")).select(
        "run_date", "word", "articles", "articles_before", (F.col("articles") / F.col("of")).alias("share"),
        (F.col("articles_before") / F.col("of_before")).alias("share_before"))
