"""Exact Jaccard join of word shingles: rare shingles propose, a tree of signatures prunes, texts decide."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.config import ship_code
from newsloom.llm.common import read_table, stored
from newsloom.llm.components import connected_components
from newsloom.llm.shingles import Shingler

#: Counters for the frequency of shingles; a fixed number, whatever the size of the corpus.
COUNTERS = 1 << 18
#: 64-bit words of the filter that finds the texts to compare; also a fixed number.
FILTER_WORDS = 1 << 18
#: Sets with more than this part of all rows as copies are counted once before their keys are shuffled.
FREQUENT = 0.001
#: Sets and shingles below a leaf of the tree, about; a task holds two leaves at a time.
LEAF_SETS = 1 << 11
LEAF_SHINGLES = 1 << 21
#: Cells of the tables in which a task counts common values.
CELLS = 1 << 22
#: 64-bit words of a set's bitmap.
WORDS = 16
BITS = [f"bits{i}" for i in range(WORDS)]


def shingle_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How often shingles occur over all rows of `texts` (text), by hash counter and on a logarithmic scale."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counts = Shingler(size), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for body in batch.column("text"):
                np.add.at(counts, _counter(shingles(body.as_py())), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])

    rows = texts.mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    levels = np.zeros(COUNTERS, np.uint8)
    levels[rows["counter"].to_numpy(np.int64)] = np.log2(rows["n"].to_numpy(float)).astype(np.uint8) * 4
    return levels


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(46)).astype(np.int64)


def least_common(per_cent: int) -> int:
    """How many rare shingles two linked sets must meet under: what any two different linked sets share, but at most 6."""
    return 1 if per_cent >= 100 else max(1, min(6, -(-per_cent // (100 - per_cent))))


def shingle_sets(texts: DataFrame, size: int, per_cent: int) -> DataFrame:
    """Describe the shingle set of each row of `texts` (doc_id, text).

    Returns row (a number of its own), doc_id, text, n (shingles), same (equal for equal sets),
    keys (the rarest shingles, of which any two linked sets share `least_common`), surplus (shingles
    that fell on a bit already set) and the bitmap.
    """
    levels = texts.sparkSession.sparkContext.broadcast(shingle_frequencies(texts.select("text"), size))
    names = ["row", "doc_id", "text", "n", "same", "keys", "surplus", *BITS]
    meetings = least_common(per_cent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, row = Shingler(size), TaskContext.get().partitionId() << 40
        for batch in batches:
            n, same, keys, surplus, bitmaps = [], [], [], [], []
            for body in batch.column("text"):
                found = shingles(body.as_py())
                needed = max(meetings, -(-per_cent * len(found) // 100))
                rarest = np.lexsort((found, levels.value[_counter(found)]))[:max(0, len(found) - needed) + meetings]
                bits = np.zeros(64 * WORDS, np.uint8)
                bits[(found % np.uint64(64 * WORDS)).astype(np.int64)] = 1
                n.append(len(found))
                same.append(xxhash.xxh3_128_digest(found.tobytes()))
                keys.append(found[rarest].view(np.int64))
                surplus.append(len(found) - int(bits.sum()))
                bitmaps.append(np.packbits(bits).view(np.int64))
            bitmaps = np.array(bitmaps, np.int64).reshape(-1, WORDS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + batch.num_rows), pa.int64()), batch.column("doc_id"), batch.column("text"),
                 pa.array(n, pa.int32()), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(surplus, pa.int32()), *(pa.array(np.ascontiguousarray(c)) for c in bitmaps.T)], names=names)
            row += batch.num_rows

    return texts.mapInArrow(run, "row long, doc_id long, text binary, n int, same binary, keys array<long>, surplus int, " + (
        ", ".join(f"{c} long" for c in BITS)))


def common_values(sets: list[np.ndarray], needed: np.ndarray, left: slice, right: slice) -> np.ndarray:
    """How many values each set of `left` has in common with each of `right`.

    Sets that share fewer than `needed` values with all others together count as having none.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    while len(column):
        shared = np.bincount(column)[column] > 1
        kept = shared & (np.bincount(owner[shared], minlength=len(sets)) >= needed)[owner]
        if kept.all():
            break
        owner, column = owner[kept], column[kept]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    columns = int(column[-1]) + 1 if len(column) else 0
    width = min(columns, max(1, CELLS // len(sets)))
    common = np.zeros((len(range(len(sets))[left]), len(range(len(sets))[right])), np.float32)
    for start in range(0, columns, width or 1):
        part = slice(*np.searchsorted(column, (start, start + width)))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[part], column[part] - start] = 1
        common += held[left] @ held[right].T
    return common


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, slice, slice, list[tuple]]]:
    """The columns of the rows of each pair of leaves (a, b, leaf, ...), and where those of either leaf stand."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (a, b), group in groupby(rows, key=lambda row: row[:2]):
        _, _, leaf, *columns = zip(*group)
        first = leaf.count(a)
        yield a, b, slice(0, first), slice(0 if a == b else first, len(leaf)), columns


def _reached(linked: np.ndarray) -> np.ndarray:
    """The first node that each node reaches by the links of a symmetric table."""
    root = np.full(len(linked), -1)
    for node in range(len(linked)):
        new = np.zeros(len(linked), bool)
        new[node] = root[node] < 0
        while new.any():
            root[new] = node
            new = linked[new].any(axis=0) & (root < 0)
    return root


def _below(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The `members` (leaf, ...) of both leaves of each of `pairs` (a, b), side by side."""
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("leaf"))
    return sides.join(members, "leaf").select("a", "b", *members.columns)


def _together(rows: DataFrame) -> DataFrame:
    return rows.repartition("a", "b").sortWithinPartitions("a", "b", "leaf")


def meeting_sets(rows: DataFrame, per_cent: int) -> DataFrame:
    """Those of `rows` (a, b, leaf, row, n, keys, before, surplus and the bitmap) that may be linked with a set of the other leaf.

    Two sets may be if their bitmaps share enough bits and, where both have keys, they share enough of
    these. Sets that also meet around a hub `before` this one are compared there.
    """
    meetings = least_common(per_cent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b, left, right, (row, n, keys, before, surplus, *bitmaps) in _meetings(batches):
            row, n, surplus = np.array(row), np.array(n, np.int64), np.array(surplus, np.int64)
            bits = np.unpackbits(np.array(bitmaps, np.int64).T.copy().view(np.uint8), axis=1).astype(np.float32)
            keys, before = ([np.array(v or [], np.int64) for v in column] for column in (keys, before))
            unknown = np.array([len(k) == 0 for k in keys])
            near = common_values(keys, np.full(len(row), meetings), left, right) >= meetings
            near |= unknown[left, None] | unknown[None, right]
            near &= common_values(before, np.ones(len(row)), left, right) == 0
            x, y = n[left, None], n[None, right]
            near &= (100 * x >= per_cent * y) & (100 * y >= per_cent * x) & (row[left, None] != row[None, right])
            common = (bits[left] @ bits[right].T).astype(np.int64) + np.minimum(surplus[left, None], surplus[None, right])
            near &= (100 + per_cent) * common >= per_cent * (x + y)
            leaves = [(a, row[left][near.any(axis=1)])] + [(b, row[right][near.any(axis=0)])] * (a != b)
            for leaf, found in leaves:
                if len(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), v)) for v in (a, b, leaf)] + [pa.array(found)], names=["a", "b", "leaf", "row"])

    return _together(rows).mapInArrow(run, "a long, b long, leaf long, row long")


def packed_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The compressed texts of those rows of `texts` (row, text) that `wanted` (row) names, and of few others.

    The others are dropped by a filter of fixed size before any shuffle, as most texts are never compared.
    """
    slot = F.pmod(F.xxhash64("row"), F.lit(64 * FILTER_WORDS)).alias("slot")
    used = wanted.select(slot).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits")).toPandas()
    words = np.zeros(FILTER_WORDS, np.int64)
    words[used["word"].to_numpy(np.int64)] = used["bits"].to_numpy(np.int64)
    words = texts.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            found = batch.filter(pa.array((words.value[slots >> 6] >> (slots & 63) & 1).astype(bool)))
            packed = [zlib.compress(text.as_py()) for text in found.column("text")]
            yield pa.RecordBatch.from_arrays([found.column("row"), pa.array(packed, pa.binary())], names=["row", "text"])

    return texts.select("row", "text", slot).mapInArrow(run, "row long, text binary")


def linked_sets(rows: DataFrame, size: int, per_cent: int) -> DataFrame:
    """Links (a, b) that join those of `rows` (a, b, leaf, row, compressed text) whose shingle sets are alike.

    Sets are linked if they have at least `per_cent` of their union in common. All sets of two leaves
    are compared; of the links found, as many are returned as keep the same sets connected.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(size)
        for _, _, left, right, (row, texts) in _meetings(batches):
            row, sets = np.array(row), [shingles(zlib.decompress(text)) for text in texts]
            n = np.array([len(s) for s in sets])
            common = common_values(sets, -(-per_cent * n // 100), left, right)
            linked = np.zeros((len(row), len(row)), bool)
            linked[left, right] = (100 + per_cent) * common.astype(np.int64) >= per_cent * (n[left, None] + n[None, right])
            root = _reached(linked | linked.T)
            joined = root != np.arange(len(row))
            if joined.any():
                yield pa.RecordBatch.from_arrays([pa.array(row[joined]), pa.array(row[root[joined]])], names=["a", "b"])

    return _together(rows).mapInArrow(run, "a long, b long")


def _may_link(per_cent: int) -> Column:
    """Whether a set below node `x` can be linked with one below node `y`, by sizes and by the bits they can share."""
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    bits = sum((F.bit_count(x(c).bitwiseAND(y(c))) for c in BITS), F.lit(0))
    common = F.least(bits + F.least(x("surplus"), y("surplus")), x("most"), y("most"))
    return ((100 * x("most") >= per_cent * y("fewest")) & (100 * y("most") >= per_cent * x("fewest"))
            & ((100 + per_cent) * common >= per_cent * (x("fewest") + y("fewest"))))


def _nodes(members: DataFrame, parent: str, node: str) -> DataFrame:
    """Nodes of a level of the tree: the range of sizes of the sets below each, their largest surplus and their bits together."""
    return stored(members.groupBy(F.col(parent).alias("parent"), F.col(node).alias("node")).agg(
        F.min("n").alias("fewest"), F.max("n").alias("most"), F.max("surplus").alias("surplus"),
        *(F.bit_or(c).alias(c) for c in BITS)), "nodes")


def _descend(pairs: DataFrame, nodes: DataFrame, per_cent: int) -> DataFrame:
    """Replace pairs (a, b) of nodes, or of a node and itself, by those pairs of their children that may hold linked sets."""
    left = pairs.join(nodes.select(F.col("parent").alias("a"), F.struct(*nodes.columns).alias("x")), "a")
    both = left.join(nodes.select(F.col("parent").alias("b"), F.struct(*nodes.columns).alias("y")), "b")
    once = (F.col("a") != F.col("b")) | (F.col("x.node") <= F.col("y.node"))
    return stored(both.where(once & _may_link(per_cent)).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")), "pairs")


def _can_be_smaller(per_cent: int) -> Column:
    return (100 + per_cent) * F.col("left") >= 2 * per_cent * F.col("n")


def _with_hubs(postings: DataFrame, leading: DataFrame, per_cent: int) -> DataFrame:
    """Give each key of `postings` (key, row, n, left) its hub, the smallest set that can be the smaller one of a link found there.

    Keys without a hub or of one row only are dropped, and so are sets left with fewer keys than linked
    sets share, and rows that aren't `leading`.
    """
    under, of = Window.partitionBy("key"), Window.partitionBy("row")
    shared = postings.select(
        "key", "row", "n", "left", F.count(F.lit(1)).over(under).alias("rows"),
        F.min(F.when(_can_be_smaller(per_cent), F.struct("n", "row"))).over(under).alias("hub")).where(
            "rows > 1 and hub is not null").select("key", "row", "n", "left", F.col("hub.row").alias("hub"))
    enough = shared.withColumn("keys", F.count(F.lit(1)).over(of)).where(F.col("keys") >= least_common(per_cent))
    return stored(enough.drop("keys").join(leading.select("row"), "row"), "proposals")


def _proposals(rows: DataFrame, leading: DataFrame, per_cent: int) -> DataFrame:
    """The rare shingles that several sets have: (key, row, n, left, hub), for the `leading` row of each set.

    `left` counts the shingles from this one on, the rarest first, and those under which two sets may
    have met before. The first `least_common` times that linked sets meet, both have enough left for
    the overlap that they need.
    """
    frequent = leading.where(F.col("copies") > FREQUENT * rows.count()).select("same", F.col("row").alias("first"))
    once = rows.join(F.broadcast(frequent), "same", "left").where("first is null or first = row")
    postings = once.select("row", "n", F.posexplode("keys").alias("at", "key")).select(
        "key", "row", "n", (F.col("n") - F.col("at") + least_common(per_cent) - 1).alias("left"))
    # Other copies and sets dropped first leave sets alone under their keys.
    return _with_hubs(_with_hubs(postings, leading, per_cent).drop("hub"), leading, per_cent)


def _neighbours(proposals: DataFrame, per_cent: int) -> DataFrame:
    """The sets around each hub: (hub, row, before). Linked sets are around at least one hub together.

    They share `least_common` keys, so each can leave the hubs of fewer than half of these keys.
    `before` has some other hubs of the set, with smaller numbers.
    """
    votes = proposals.groupBy("row", "hub").agg(F.count(F.lit(1)).alias("votes"))
    so_far = F.sum("votes").over(Window.partitionBy("row").orderBy("votes", "hub"))
    before = F.collect_list("hub").over(Window.partitionBy("row").orderBy("hub").rowsBetween(-8, -1))
    around = stored(votes.withColumn("so_far", so_far).where(
        F.col("so_far") > (least_common(per_cent) - 1) // 2).select("hub", "row", before.alias("before")), "around")
    several = around.groupBy("hub").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("hub")
    return around.join(several, "hub")


def _links(rows: DataFrame, leading: DataFrame, size: int, per_cent: int) -> DataFrame:
    """Links that connect the `leading` ones of `rows` if their sets are linked, found by going down a tree of signatures.

    Its top nodes are the sets around a hub. Only if they are many, their branches hold sets of about
    one size, and leaves a part of these. Sets of two leaves that may hold a link are compared in one
    task, so no table has a row for each pair of sets.
    """
    proposals = _proposals(rows, leading, per_cent)
    # Bitmaps tell smaller sets apart without keys.
    keys = proposals.where(F.col("n") > 64 * WORDS).groupBy("row").agg(F.collect_list("key").alias("keys"))
    members = stored(_neighbours(proposals, per_cent).join(rows.select("row", "n", "surplus", *BITS), "row").join(
        keys, "row", "left"), "members")
    for parent, node, part in (("hub", "branch", F.floor(4 * F.log2("n"))), ("branch", "leaf", F.pmod(F.xxhash64("row"), "leaves"))):
        # Equal hashes of two nodes would only add sets to compare.
        leaves = members.groupBy(parent).agg(F.ceil(F.greatest(
            F.count(F.lit(1)) / LEAF_SETS, F.sum("n") / LEAF_SHINGLES)).alias("leaves"))
        members = stored(members.join(leaves, parent).withColumn(
            node, F.xxhash64(parent, F.when(F.col("leaves") > 1, part))).drop("leaves"), "members")
    pairs = members.select(F.col("hub").alias("a"), F.col("hub").alias("b")).distinct()
    for parent, node in (("hub", "branch"), ("branch", "leaf")):
        pairs = _descend(pairs, _nodes(members, parent, node), per_cent)
    near = stored(meeting_sets(_below(pairs, members.select(
        "leaf", "row", "n", "keys", "before", "surplus", *BITS)), per_cent), "near")
    return stored(linked_sets(near.join(packed_texts(rows, near), "row").select(
        "a", "b", "leaf", "row", "text"), size, per_cent), "links")


def similar_documents(docs: DataFrame, size: int = 4, per_cent: int = 85) -> DataFrame:
    """Group the rows of `docs` (doc_id, text) whose shingle sets are linked, directly or through others.

    A set holds the distinct runs of `size` words, A-Z lower-cased; a shorter text is one run. Two sets
    are linked if they have at least `per_cent` of their union in common. Equal sets are compared
    once. Sets that share rare shingles are gathered and compared in blocks.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the group, one row per input row.
    Texts without a word, null among them, have no shingles and are linked with nothing. Rows that repeat
    a doc_id take part each; a null doc_id names no group. Shingles are compared by 64-bit hashes.
    """
    ship_code(docs.sparkSession)
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    rows = stored(shingle_sets(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")), size, per_cent), "sets")
    leading = stored(rows.where("n > 0").groupBy("same").agg(
        F.min("row").alias("row"), F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")), "leading")
    roots = connected_components(_links(rows, leading, size, per_cent)).withColumnRenamed("node", "row")
    grouped = stored(leading.join(roots, "row", "left").select("same", "first", F.coalesce("root", "row").alias("root")), "grouped")
    least = stored(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "least")
    named = stored(grouped.join(least, "root").select("same", "component_id"), "named")
    return rows.select("doc_id", "n", "same").join(named, "same", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar texts in the whole document table."""
    return similar_documents(read_table(spark, data_dir, "documents"))
