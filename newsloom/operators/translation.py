"""Translation through a reusable translation memory with a pluggable back end.

The memory is a table of attempts (text, target_lang, translated, ...). Lookups
join on the exact text, so the memory is first reduced to one usable row per
(text, target_lang). Texts missing from it can be sent, each distinct text once,
to a back end: a Python callable run on executors over Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.hot_keys import frequent_keys, join_spread

TARGET_LANG = "en"
# A back end maps a batch of source texts to their translations (None for a failure).
Backend = Callable[[list[str], str], list]


def memory_dedup(tm: DataFrame) -> DataFrame:
    """One usable translation per (text, target_lang): the latest, ties larger entry_id.

    versions counts the distinct non-NULL translations stored for the pair.
    """
    usable = tm.where(F.col("translated").isNotNull())
    return (usable.groupBy("text", "target_lang")
            .agg(F.max_by(F.struct("translated", "entry_id", "created_at"),
                          F.struct("created_at", "entry_id")).alias("k"),
                 F.count_distinct("translated").cast("int").alias("versions"))
            .select("text", "target_lang", "k.translated", "k.entry_id", "k.created_at", "versions"))


def lookup_table(tm: DataFrame, target_lang: str = TARGET_LANG) -> DataFrame:
    """(text, translated) for one target language, unique on text."""
    usable = tm.where((F.col("target_lang") == target_lang) & F.col("translated").isNotNull())
    return (usable.groupBy("text")
            .agg(F.max_by("translated", F.struct("created_at", "entry_id")).alias("translated")))


def translate_column(df: DataFrame, column: str, lookup: DataFrame, out: str,
                     spread_by: str | None = None) -> DataFrame:
    """Add ``out``: the translation of ``column``; '' stays '', a miss is NULL.

    A left join on the exact text. The lookup is unique on text, so rows are never multiplied;
    empty texts, which need none, stay out of the join. With ``spread_by``, a column that tells
    rows apart, rows with an empty or a very frequent text are dealt to many tasks. ``df`` is
    then read twice, so it should be stored.
    """
    keyed = df.withColumn("_text", F.when(F.col(column) != "", F.col(column)))
    names = lookup.select(F.col("text").alias("_lk_text"), F.col("translated").alias("_lk_tr"))
    if spread_by is None:
        joined = keyed.join(names, F.col("_text") == F.col("_lk_text"), "left").drop("_lk_text")
    else:
        joined = join_spread(keyed, names, "_text", "_lk_text", [spread_by], frequent_keys(keyed, "_text"))
    value = F.when(F.col(column) == "", F.lit("")).otherwise(F.col("_lk_tr"))
    return joined.withColumn(out, value).drop("_text", "_lk_tr")


def missing_texts(texts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct non-empty texts (column ``text``) with no translation in the lookup."""
    distinct = texts.where(F.col("text").isNotNull() & (F.col("text") != "")).select("text").distinct()
    return distinct.join(lookup.select("text"), "text", "left_anti")


def call_backend(missing: DataFrame, backend: Backend, target_lang: str = TARGET_LANG,
                 engine: str = "backend", batch_size: int = 64) -> DataFrame:
    """Send each distinct missing text to the back end once, in batches on executors.

    Returns new memory rows (text, source_lang, target_lang, translated, engine,
    created_at, entry_id). A failed text comes back with translated NULL. The
    result must be written before use: Spark may recompute a partition, which
    would repeat paid calls and could change the answers.
    """
    def run(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for frame in batches:
            texts = frame["text"].tolist()
            out: list = []
            for start in range(0, len(texts), batch_size):
                chunk = texts[start:start + batch_size]
                try:
                    answers = list(backend(chunk, target_lang))
                except Exception:
                    answers = [None] * len(chunk)
                if len(answers) != len(chunk):
                    answers = [None] * len(chunk)
                out.extend(answers)
            yield pd.DataFrame({"text": texts, "translated": out})

    answered = missing.select("text").mapInPandas(run, "text string, translated string")
    return answered.select(
        F.xxhash64("text", F.lit(target_lang), F.lit(engine)).alias("entry_id"),
        "text", F.lit(None).cast("string").alias("source_lang"),
        F.lit(target_lang).alias("target_lang"), "translated",
        F.lit(engine).alias("engine"), F.current_timestamp().alias("created_at"))


def translation_conflicts(tm: DataFrame) -> DataFrame:
    """(text, target_lang) pairs stored with two or more different translations."""
    usable = tm.where(F.col("translated").isNotNull())
    return (usable.groupBy("text", "target_lang")
            .agg(F.count_distinct("translated").cast("int").alias("versions"),
                 F.array_sort(F.collect_set("engine")).alias("engines"),
                 F.max("created_at").alias("last_at"))
            .where(F.col("versions") >= 2))


def upsert_memory(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of attempts into a memory that stays unique on (text, target_lang).

    A batch row with a translation replaces the stored one when it is as late
    or later (ties: larger entry_id); failed attempts never replace; new keys
    are added. Merging the same batch again gives the same table.
    """
    cols = ["text", "target_lang", "translated", "entry_id", "created_at"]
    current = memory_dedup(existing).select(*cols).withColumn("_new", F.lit(0))
    incoming = (batch.where(F.col("translated").isNotNull()).select(*cols)
                .withColumn("_new", F.lit(1)))
    both = current.unionByName(incoming)
    return (both.groupBy("text", "target_lang")
            .agg(F.max_by(F.struct("translated", "entry_id", "created_at"),
                          F.struct("created_at", "entry_id", "_new")).alias("k"))
            .select("text", "target_lang", "k.translated", "k.entry_id", "k.created_at"))


def translation_backlog(page_texts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct non-empty page texts without an English translation.

    ``page_texts`` has (fetch_id, text); pages counts distinct downloads using
    the text, chars its length.
    """
    used = (page_texts.where(F.col("text") != "").groupBy("text")
            .agg(F.count_distinct("fetch_id").alias("pages")))
    return (used.join(lookup.select("text"), "text", "left_anti")
            .select("text", "pages", F.length("text").cast("int").alias("chars")))


def translation_coverage(website_texts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per (website, kind), distinct non-empty texts and how many the memory translates."""
    distinct = website_texts.where(F.col("text") != "").select("website", "kind", "text").distinct()
    flagged = distinct.join(lookup.select("text", F.lit(True).alias("_hit")), "text", "left")
    return (flagged.groupBy("website", "kind")
            .agg(F.count("*").alias("texts"), F.count_if(F.col("_hit").isNotNull()).alias("translated"))
            .withColumn("share", F.col("translated") / F.col("texts")))
