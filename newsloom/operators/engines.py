"""How translation engines compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import word_set


def _likeness(a: Column, b: Column) -> Column:
    """Share of the distinct words of two answers that both have; 1 if neither has a word."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def engine_agreement(tm: DataFrame) -> DataFrame:
    """How far each engine agrees with the others, over the texts that several translated.

    An engine's answer for a text and target language is its latest translation that isn't NULL.
    Its score there is the mean likeness with the other engines' answers; agreement is the mean
    score over texts. A text's answers are compared in one row, as it has one for each engine.
    """
    answers = tm.where(F.col("translated").isNotNull()).groupBy("text", "target_lang", "engine").agg(
        F.max_by("translated", F.struct("created_at", "entry_id", "translated")).alias("answer"))
    texts = answers.groupBy("text", "target_lang").agg(F.collect_list(
        F.struct("engine", word_set("answer").alias("words"))).alias("answers")).where(F.size("answers") > 1)
    each = texts.select("target_lang", "answers", F.explode("answers").alias("mine"))
    others = F.filter("answers", lambda a: a["engine"] != F.col("mine.engine"))
    total = F.aggregate(others, F.lit(0.0), lambda s, a: s + _likeness(a["words"], F.col("mine.words")))
    return each.select("target_lang", "mine.engine", (total / F.size(others)).alias("score")).groupBy(
        "target_lang", "engine").agg(F.count(F.lit(1)).alias("texts"), F.avg("score").alias("agreement"))
