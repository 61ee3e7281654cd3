"""Near-duplicate detection and story grouping over page texts.

Set similarity is computed exactly with prefix filtering: tokens are ordered
from rarest to most common, and two sets with Jaccard similarity >= t must
share a token among the first |S| - ceil(t|S|) + 1 tokens of each. A token that
many sets have is joined with one or two later ones, which linked sets share
too, so the groups that meet stay small as the number of texts grows. Sets are
compared where they meet, and only similar pairs leave the join. Identical
sets are collapsed to one representative first, so a story copied to many
sites costs one set, not a quadratic number of candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.config import checkpoint_root
from newsloom.functions import text as tx
from newsloom.functions.urls import canonical_url, url_website

#: Sets expected under one key from which on another word is added to the key.
CROWD = 30


def _ceil_frac(num: int, den: int, size):
    """ceil(num/den * size) in integer arithmetic."""
    return F.floor((F.lit(num) * size + F.lit(den - 1)) / F.lit(den))


def collapse_identical(items: DataFrame, key: str, tokens: str) -> DataFrame:
    """Group items with identical token sets: (set_id, tokens, members, rep)."""
    keyed = items.withColumn("_sorted", F.array_sort(F.col(tokens)))
    return (keyed.groupBy("_sorted").agg(F.min(key).alias("rep"), F.count("*").alias("members"))
            .select(F.xxhash64("_sorted").alias("set_hash"), F.col("_sorted").alias("tokens"), "rep", "members"))


def meeting_keys(words: Column, spare: Column, total: int, depth: int) -> Column:
    """Keys of a set, of which any two linked sets have one in common.

    ``words`` holds the set's (df, id), rarest first; up to ``spare`` of them may be missing from a linked
    set. A key is one word, or up to ``depth`` words if more than ``CROWD`` of ``total`` sets would have fewer.
    """
    def starting_with(known: list[Column], expected: Column, start: Column) -> Column:
        last = spare + len(known) + 1  # the next common word stands here at the latest

        def key(word: Column, at: Column) -> Column:
            taken, sets = [*known, word["id"]], expected * word["df"] / F.lit(float(total))
            found = F.array(F.xxhash64(*taken))
            if len(taken) == depth:
                return found
            return F.when(sets <= CROWD, found).otherwise(starting_with(taken, sets, start + at + 1))

        return F.flatten(F.transform(F.slice(words, start, F.greatest(last - start + 1, F.lit(0))), key))

    return starting_with([], F.lit(float(total)), F.lit(1))


def similar_set_pairs(sets: DataFrame, num: int, den: int, least: int = 1) -> DataFrame:
    """Pairs (rep_a < rep_b) of distinct token sets with Jaccard >= num/den, with the similarity.

    ``sets`` has rep (a unique id) and tokens (a distinct array, of at least ``least`` tokens). The sets
    travel with their keys, so this is meant for short texts such as titles and descriptions.
    """
    sized = sets.where(F.col("rep").isNotNull() & (F.size("tokens") > 0)).select(F.monotonically_increasing_id().alias("id"), "rep", "tokens").checkpoint(eager=True)
    exploded = sized.select("id", F.explode("tokens").alias("tok"))
    freq = exploded.groupBy("tok").agg(F.count("*").alias("df")).withColumn(
        "word", F.monotonically_increasing_id()).checkpoint(eager=True)
    ordered = exploded.join(freq, "tok").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("df", F.col("word").alias("id")))).alias("ranked"))
    # Different sets that are linked share at least this many tokens.
    depth = min(3, max(-(-num // (den - num)) if den > num else 1, -(-num * least // den)))
    n = F.size("ranked")
    spare = n - F.greatest(_ceil_frac(num, den, n), F.lit(depth)).cast("int")
    keyed = ordered.select("id", F.col("ranked.id").alias("words"), F.explode(F.array_distinct(
        meeting_keys(F.col("ranked"), spare, max(1, sized.count()), depth))).alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    n_a, n_b = F.size("a.words"), F.size("b.words")
    inter = F.size(F.array_intersect("a.words", "b.words"))
    similar = (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id"))
                      & (n_a * den >= n_b * num) & (n_b * den >= n_a * num)
                      & (inter * (num + den) >= (n_a + n_b) * num))
               .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"),
                       (inter / (n_a + n_b - inter)).cast("double").alias("sim")).distinct())
    names = sized.select("id", "rep")
    named = similar.join(names.toDF("a", "x"), "a").join(names.toDF("b", "y"), "b")
    return named.select(F.least("x", "y").alias("rep_a"), F.greatest("x", "y").alias("rep_b"), "sim")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    Min-label propagation over the edge table with pointer jumping; each
    round's labels are checkpointed to the shared checkpoint folder so the
    lineage stays one round deep. Labels only decrease; it stops when none changes.
    """
    checkpoint_root(nodes.sparkSession)
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.checkpoint(eager=True)
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        sent = und.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        proposed = labels.unionByName(sent).groupBy("node").agg(F.min("label").alias("label"))
        # Pointer jumping: adopt the label of the current label.
        hop = proposed.alias("p").join(proposed.alias("q"), F.col("p.label") == F.col("q.node"), "left") \
            .select(F.col("p.node").alias("node"),
                    F.least(F.col("p.label"), F.coalesce(F.col("q.label"), F.col("p.label"))).alias("label"))
        new = hop.checkpoint(eager=True)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            return labels


def story_clusters(nodes: DataFrame, min_words: int = 4, num: int = 3, den: int = 5) -> DataFrame:
    """Group pages whose title word sets have Jaccard >= num/den, transitively.

    ``nodes`` has url and title. Words are distinct lower-cased white-space
    tokens of at least two characters; only titles with ``min_words`` or more
    words link. cluster is the smallest url of the component; size its node count.
    """
    words = nodes.select("url", tx.word_set("title", 2).alias("words"))
    linkable = words.where(F.size("words") >= min_words)
    sets = collapse_identical(linkable, "url", "words").checkpoint(eager=True)
    member_of = (linkable.withColumn("set_hash", F.xxhash64(F.array_sort("words")))
                 .join(sets.select("set_hash", "tokens", "rep"), "set_hash")
                 .where(F.col("tokens") == F.array_sort("words"))
                 .select("url", "rep"))
    links = similar_set_pairs(sets, num, den, min_words).select(
        F.col("rep_a").alias("src"), F.col("rep_b").alias("dst")).checkpoint(eager=True)
    linked = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    comp = connected_components(linked, links)
    labelled = words.join(member_of, "url", "left").join(comp.withColumnRenamed("node", "rep"), "rep", "left") \
        .select("url", F.coalesce("label", "rep", "url").alias("cluster"))
    sizes = labelled.groupBy("cluster").agg(F.count("*").alias("size"))
    return labelled.join(sizes, "cluster").select("url", "cluster", "size")


def near_duplicate_pairs(items: DataFrame, n: int = 3, num: int = 4, den: int = 5) -> DataFrame:
    """Pairs (url_a < url_b) whose texts' word n-gram sets have Jaccard >= num/den.

    ``items`` has url and text. Every qualifying pair is found (the join is
    exact), and all pairs of identical texts are listed.
    """
    shingled = items.select("url", tx.word_shingles("text", n).alias("grams")).where(F.size("grams") > 0)
    keyed = shingled.withColumn("set_hash", F.xxhash64(F.array_sort("grams")))
    sets = collapse_identical(shingled, "url", "grams").checkpoint(eager=True)
    members = keyed.join(sets.select("set_hash", "tokens", "rep"), "set_hash") \
        .where(F.col("tokens") == F.array_sort("grams")).select("url", "rep").checkpoint(eager=True)
    same = (members.alias("a").join(members.alias("b"), (F.col("a.rep") == F.col("b.rep")) & (F.col("a.url") < F.col("b.url")))
            .select(F.col("a.url").alias("url_a"), F.col("b.url").alias("url_b"), F.lit(1.0).alias("sim")))
    pairs = similar_set_pairs(sets, num, den)
    ma = members.select(F.col("rep").alias("rep_a"), F.col("url").alias("ua"))
    mb = members.select(F.col("rep").alias("rep_b"), F.col("url").alias("ub"))
    across = pairs.join(ma, "rep_a").join(mb, "rep_b").select(
        F.least("ua", "ub").alias("url_a"), F.greatest("ua", "ub").alias("url_b"), "sim")
    return same.unionByName(across)


def duplicate_titles(pages: DataFrame) -> DataFrame:
    """Normalised titles carried by two or more distinct URLs, with URL and website counts.

    ``pages`` has url and title; normalisation (NFC, lower case, collapsed
    white space) runs once per distinct title.
    """
    pairs = pages.where(F.col("title") != "").select("url", "title").distinct()
    norms = pairs.select("title").distinct().withColumn("norm_title", tx.normalise_title("title"))
    joined = pairs.join(norms, "title")
    return (joined.groupBy("norm_title")
            .agg(F.count_distinct("url").alias("urls"), F.count_distinct(url_website("url")).alias("websites"))
            .where(F.col("urls") >= 2))


def url_variants(urls: DataFrame) -> DataFrame:
    """Canonical URL forms shared by two or more distinct URLs, with the sorted variants."""
    distinct = urls.select("url").distinct().withColumn("canonical", canonical_url("url"))
    return (distinct.groupBy("canonical").agg(F.array_sort(F.collect_list("url")).alias("variants"))
            .where(F.size("variants") >= 2))
