"""Connected components by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.common import stored


def _ranked(node: str) -> Column:
    """A node behind a hash of it: orders that follow the ids, such as long rising chains, are broken up."""
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of `edges` (a, b) to the smallest node it reaches: (node, root).

    Each round merges every node into the one of its neighbours and itself with the smallest
    hash, renames the ends of the remaining links and drops those that became loops or
    repeats, so the graph shrinks until no link is left; a chain takes a number of rounds
    that grows with the logarithm of its length. Links with a null end are ignored.
    """
    links = stored(edges.select("a", "b").where("a <> b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a")).toDF("node", "other")
        merged = stored(both.groupBy("node").agg(F.min(_ranked("other")).alias("other")).select(
            "node", F.least(_ranked("node"), "other")["id"].alias("root")), "merged")
        # The node merged into may itself merge in this round; a later round then joins them.
        parent_a = merged.toDF("a", "root_a")
        parent_b = merged.toDF("b", "root_b")
        # A merged node keeps a link to its parent's own parent, so no connection is lost.
        up = merged.where("node <> root").join(merged.toDF("root", "above"), "root").select(
            F.col("root").alias("a"), F.col("above").alias("b"))
        links = stored(
            links.join(parent_a, "a").join(parent_b, "b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
            .union(up).where("a <> b").distinct(), "links")
        if roots is None:
            roots = merged
        else:
            moved = merged.toDF("root", "next")
            old = roots.join(moved, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root"))
            roots = stored(old, "roots")
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    smallest = stored(roots.groupBy("root").agg(F.min("node").alias("least")), "smallest")
    return roots.join(smallest, "root").select("node", F.col("least").alias("root"))
