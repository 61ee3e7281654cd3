"""Exact duplicates by naming text blocks with integers, then pairs of names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.llm.common import read_table, stored

#: Bytes in a block.
BLOCK = 4096


def _clashes(values: DataFrame) -> DataFrame:
    """Rank, from 1 on, the further values that share a key: (key, value, rank).

    `values` has key and value. The distinct values under a key are sorted; the first
    needs no rank. With 64-bit keys almost every key has one value, so this is tiny.
    """
    distinct = values.groupBy("key", "value").agg(F.lit(1).alias("one"))
    shared = distinct.groupBy("key").agg(F.count("one").alias("n")).where("n > 1").select("key")
    if shared.isEmpty():
        return values.sparkSession.createDataFrame([], values.schema).withColumn("rank", F.lit(0))
    order = Window.partitionBy("key").orderBy("value")
    return stored(distinct.join(shared, "key", "left_semi").select(
        "key", "value", (F.row_number().over(order) - 1).alias("rank")).where("rank > 0"), "clashes")


def _named(parts: DataFrame, key_of) -> DataFrame:
    """Replace `value` by its name: the key of the value and its rank under that key."""
    parts = parts.withColumn("key", key_of(F.col("value")))
    ranks = _clashes(parts.select("key", "value"))
    return parts.join(ranks, ["key", "value"], "left").select(
        "doc_id", "bytes", "sha", "part", F.struct(
            "key", F.coalesce("rank", F.lit(0)).alias("rank")).alias("name"))


def exact_duplicates(docs: DataFrame, block: int = BLOCK, key_of=F.xxhash64) -> DataFrame:
    """Find the rows of `docs` (doc_id, text) with identical texts.

    Texts are cut into blocks of `block` bytes. Distinct blocks under a 64-bit key are
    compared and sorted, so a name (key, rank) stands for one block only. Then adjacent
    names are paired and the pairs named likewise, until one name stands for each text;
    with the text's length it is equal for equal texts only.

    Returns doc_id, keep_id (the largest doc_id with the text), group_size, kept and
    text_sha256, one row per input row. Null texts count as empty. Rows repeated with the
    same doc_id count in group_size and are all marked as kept or not. `key_of` makes
    the keys; tests pass a poor one to force clashes.
    """
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    parts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("body"))
             .select("doc_id", F.length("body").cast("long").alias("bytes"), F.sha2("body", 256).alias("sha"),
                     F.posexplode(_blocks(F.col("body"), block)).alias("part", "value")))
    named = stored(_named(parts, key_of), "blocks")
    whole = named.where(F.col("bytes") <= block)
    rest = named.where(F.col("bytes") > block)
    longest = named.agg(F.max("bytes")).first()[0] or 0
    width = block
    while width < longest:
        # Repeated rows of a document have equal names, so one row stands for each of them.
        pairs = rest.groupBy("doc_id", "bytes", "sha", F.floor(F.col("part") / 2).cast("int").alias("part")).agg(
            F.min(F.when(F.col("part") % 2 == 0, F.col("name"))).alias("left"),
            F.min(F.when(F.col("part") % 2 == 1, F.col("name"))).alias("right"),
            F.sum((F.col("part") % 2 == 0).cast("int")).alias("copies"))
        pairs = pairs.select("doc_id", "bytes", "sha", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
                             "part", F.struct("left", "right").alias("value")).drop("copy")
        level = stored(_named(pairs, key_of), "pairs")
        width *= 2
        whole = whole.union(level.where(F.col("bytes") <= width))
        rest = level.where(F.col("bytes") > width)
    groups = whole.groupBy("bytes", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return whole.join(groups, ["bytes", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"))


def _blocks(body: Column, block: int) -> Column:
    last = F.floor(F.greatest(F.length(body) - 1, F.lit(0)) / block).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(body, i * block + 1, F.lit(block)))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical texts in the whole document table."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
