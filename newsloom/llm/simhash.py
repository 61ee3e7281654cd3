"""Near-duplicate texts by SimHash, found through an index of fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.config import ship_code
from newsloom.llm.common import read_table, stored
from newsloom.llm.components import connected_components
from newsloom.llm.simhash_math import fingerprint

BYTES = 8


def byte_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Sets of byte positions of which any two linked fingerprints share one in full.

    At most `max_distance` bytes differ between them. Each set of that many positions
    must avoid some returned set; sets are taken greedily until all are covered.
    """
    size = max(1, (BYTES - max_distance + 1) // 2 + (max_distance == 3))
    missing = set(combinations(range(BYTES), max_distance))
    kept = []
    while missing:
        best = max(combinations(range(BYTES), size),
                   key=lambda c: sum(not set(c) & set(m) for m in missing))
        kept.append(best)
        missing = {m for m in missing if set(m) & set(best)}
    return kept


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and the signed 64-bit fingerprint of each row of `docs` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([v - (1 << 64) if v >> 63 else v for v in values], pa.int64())],
                names=["doc_id", "print"])

    ship_code(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, print long")


def linked_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints within `max_distance` bits.

    The index posts each fingerprint under its bytes at a few sets of positions. For
    each pair that meets there, the equal bytes at equal positions are counted; pairs
    with at least 8 - max_distance of them are kept and then checked bit by bit.
    """
    byte = lambda c, i: F.shiftrightunsigned(c, 8 * i).bitwiseAND(F.lit(255))
    keys = [F.struct(F.lit(n).alias("slot"), sum(
        (F.shiftleft(byte(F.col("print"), p), 8 * k) for k, p in enumerate(places)),
        F.lit(0).cast("long")).alias("bytes"))
        for n, places in enumerate(byte_positions(max_distance))]
    postings = prints.select("print", F.explode(F.array(*keys)).alias("key")).select(
        "print", "key.slot", "key.bytes")
    left = postings.withColumnRenamed("print", "a")
    right = postings.withColumnRenamed("print", "b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum(((byte(differ, i) == 0).cast("int") for i in range(BYTES)), F.lit(0))
    return (left.join(right, ["slot", "bytes"]).where("a < b")
            .where(shared >= BYTES - max_distance)
            .where(F.bit_count(differ) <= max_distance)
            .select("a", "b").distinct())


def simhash_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Group the rows of `docs` (doc_id, text) whose fingerprints are linked.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id
    reachable through links of at most `max_distance` (0 to 7) differing bits. Equal
    texts share one fingerprint and are linked once. Texts without words, null among
    them, have fingerprint zero. Repeated rows are returned as often as they occur; a
    null doc_id takes part but never names a group unless it is alone.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "prints")
    roots = connected_components(linked_fingerprints(distinct.select("print"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups of the whole document table."""
    return simhash_groups(read_table(spark, data_dir, "documents"))
