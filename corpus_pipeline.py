"""Prepare the document table for training: language, copies, near copies, mixture, sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.common import read_table, stored
from newsloom.llm.exact_dedup import exact_duplicates
from newsloom.llm.language_id import held_out, predicted_language, train_language_model
from newsloom.llm.mixing import mix_sources
from newsloom.llm.packing import pack_documents
from newsloom.llm.simhash import simhash_groups

#: Column of the keys that tell rows apart within a stage.
ROW = "_row"


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and those without a letter."""
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return docs.where(predicted_language(model, spark)("text")["lang_pred"] != "und")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Give each row a key of its own, since a doc_id may be null or repeated; stored, so that keys stay the same."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed")


def without_others(rows: DataFrame, groups: DataFrame, first: Column) -> DataFrame:
    """Drop all rows of each group (ROW, group) but the one with the smallest `first`, then the smallest key."""
    members = stored(groups.join(rows.select(ROW, "doc_id"), ROW).select(
        ROW, "group", F.struct(F.col("doc_id").isNull().alias("unnamed"), first.alias("first"), ROW).alias("place")), "members")
    kept = members.groupBy("group").agg(F.min("place")[ROW].alias(ROW))
    dropped = stored(members.join(kept, ROW, "left_anti").select(ROW), "dropped")
    return rows.join(dropped, ROW, "left_anti").drop(ROW)


def one_of_each_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the largest doc_id of those with the same text."""
    rows = with_row_keys(docs)
    copies = exact_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text")).where("group_size > 1")
    largest_first = F.bitwise_not(F.col("doc_id"))
    return without_others(rows, copies.select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group")), largest_first)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of those whose fingerprints are linked."""
    rows = with_row_keys(docs)
    linked = simhash_groups(rows.select(F.col(ROW).alias("doc_id"), "text"))
    return without_others(rows, linked.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group")), F.col("doc_id"))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more; returns the columns of documents."""
    return mix_sources(docs).select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_each_group),
    ("mixture", mixture),
    ("sequences", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table; each is written and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
