"""Centroid clustering, hard negatives and the shingle join, each against a plain version on small rows."""

import hashlib
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsloom.llm import shingles
from newsloom.llm import signature_tree
from newsloom.llm.centroids import Bounds, cluster_vectors, largest_approach
from newsloom.llm.hard_negatives import mine_hard_negatives
from newsloom.llm.shingles import Shingler
from newsloom.llm.signature_tree import similar_documents
from newsloom.llm.strassen import strassen_product

VECTORS = "vec_id long, embedding array<double>, label int, ids string, block int, v int"


def with_odd_rows(spark, vectors, labels):
    """Adds nulls, other widths and columns with names that the operators use themselves."""
    rows = [(i, v.tolist(), int(l), "x", 7, 1) for i, (v, l) in enumerate(zip(vectors, labels))]
    n = vectors.shape[1]
    odd = [(1000, None, 1), (1001, [None] * n, 1), (1002, [float("nan")] * n, 1), (1003, [float("-inf")] * n, 1), (1004, [], 1)]
    return spark.createDataFrame(rows + [(*r, None, None, None) for r in odd], VECTORS)


@pytest.mark.parametrize("rows, clusters", [(150, 5), (3, 5)])
def test_clusters_match_plain_rounds(spark, rows, clusters):
    v = np.round(np.random.default_rng(rows).normal(size=(rows, 6)), 1)
    v[rows // 2:rows // 2 + rows // 4] = v[0]  # repeated vectors and ties
    found = cluster_vectors(with_odd_rows(spark, v, np.ones(rows)), clusters, rounds=4, dims=6, block_rows=16, blocks_per_task=3).collect()
    x = np.floor(v * 1024).astype(np.int64)
    first = sorted(range(rows), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    centroids = x[first]
    for left in range(4, -1, -1):
        squares = ((x[:, None] - centroids) ** 2).sum(axis=2)
        own = squares.argmin(axis=1)
        if left:
            centroids = np.array([x[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    least = squares.min(axis=1)
    assert sorted(map(tuple, found)) == [
        (i, own[i], least[i], least[own == own[i]].sum(), least.sum(), names[own[i]]) for i in range(rows)]


def test_bounds_hold_and_are_tighter_than_the_drift():
    rng = np.random.default_rng(5)
    tighter = 0
    for _ in range(300):
        centre, old = rng.normal(size=(2, 3)) * 10
        new = old + rng.normal(size=3) * 3
        radius = rng.uniform(0, 4)
        points = rng.normal(size=(400, 3))
        points = centre + points / np.linalg.norm(points, axis=1)[:, None] * radius * rng.uniform(size=(400, 1)) ** 0.1
        gains = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        bound = largest_approach(centre, radius, old, new)
        assert gains.max() <= bound <= np.linalg.norm(new - old) * 1.001
        tighter += bound < 0.9 * np.linalg.norm(new - old)
    assert tighter > 100


def test_far_vectors_are_not_scanned_again():
    v = np.array([[0, 0], [100, 0], [49, 0]])
    bounds = Bounds.unknown(3)
    bounds.assign(v, np.array([[0, 0], [100, 0]]))
    old, new = np.array([[0, 0], [100, 0]]), np.array([[1, 0], [99, 0]])
    bounds.follow(old, new)
    open_ = bounds.upper >= bounds.lower
    assert open_.tolist() == [False, False, True]


@pytest.mark.parametrize("shape", [(1, 1, 1), (3, 0, 4), (33, 17, 40), (70, 64, 9)])
def test_strassen_products_are_exact(shape):
    rows, inner, columns = shape
    rng = np.random.default_rng(rows)
    a, b = rng.integers(-2 ** 40, 2 ** 40, (rows, inner)), rng.integers(-2 ** 20, 2 ** 20, (inner, columns))
    assert (strassen_product(a, b, leaf=4) == a @ b).all()


def test_hard_negatives_match_all_products(spark):
    rng = np.random.default_rng(2)
    v, labels = np.round(rng.normal(size=(120, 5)) + 0.7, 1), rng.integers(0, 3, 120)
    v[60:70] = v[50]  # equal scores
    table = with_odd_rows(spark, v, labels)
    found = mine_hard_negatives(table.union(table.limit(9)), F.col("vec_id") % 10 == 0, anchor_rows=5, shard_rows=17, together=2)
    x, expected = np.floor(v * 256).astype(np.int64), []
    for a in range(0, 120, 10):
        scores = x @ x[a]
        order = sorted(range(120), key=lambda i: (-scores[i], i))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            below = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            expected += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(below[:3], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 60


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def test_similar_documents_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    texts = []
    for base in range(6):  # made-up texts: each base with copies that differ in more and more words
        words = [f"w{x}" for x in rng.integers(0, 3000, int(rng.integers(20, 150)))]
        for changes in (0, 0, 1, 1, 2, 3, 4, 6):
            changed = list(words)
            for at in rng.integers(0, len(words), changes):
                changed[at] = f"new{rng.integers(0, 9)}"
            texts.append(" ".join(changed))
    texts += ["one two", "ONE\ttwo", "one two three", None, "", " \n", "É a b c", "é a b c", "long text " * 30000, "long text " * 20000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    found = similar_documents(spark.createDataFrame(
        [*rows, rows[0], (None, texts[0], None, None)], "doc_id long, text string, same string, n int")).collect()
    sets = [shingle_set((t or "").lower() if (t or "").isascii() else t) for t in texts]
    root = list(range(len(texts)))
    for _ in root:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    assert len(found) == len(texts) + 2
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        (i, len(s), root[i]) for i, s in enumerate(sets)}
    assert [r.component_id for r in found if r.doc_id is None] == [0]
    assert 1 < len(set(root[:48])) < 40


def test_texts_with_few_rare_shingles_in_common_are_not_compared(spark, monkeypatch):
    """Made-up texts, each of which has one passage in common with each other text; none are linked."""
    passages = {pair: " ".join(f"w{pair[0]}_{pair[1]}_{k}" for k in range(40)) for pair in combinations(range(9), 2)}
    docs = spark.createDataFrame([(i, " ".join(p for pair, p in passages.items() if i in pair)) for i in range(9)], "doc_id long, text string")
    opened, descend = [], signature_tree._descend
    monkeypatch.setattr(signature_tree, "_descend", lambda pairs, *rest: opened.append(pairs.count()) or descend(pairs, *rest))
    assert {r.component_id for r in similar_documents(docs).collect()} == set(range(9))
    assert opened[1] < len(passages) / 2  # the pairs of groups that share rare shingles


def test_no_table_has_a_row_for_each_pair_of_near_copies(spark, monkeypatch):
    """Made-up copies of one text, each with three words changed: too many for any two to be linked."""
    rng, texts = np.random.default_rng(6), []
    for i in range(150):
        words = [f"w{k}" for k in range(120)]
        for at in rng.integers(0, 38, 3) + (0, 40, 80):
            words[at] = f"new{i}_{at}"
        texts.append((i, " ".join(words)))
    counts, store = [], signature_tree.stored
    monkeypatch.setattr(signature_tree, "stored", lambda df, name: (table := store(df, name), counts.append(table.count()))[0])
    found = similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == set(range(150))
    assert max(counts) <= 150 * 25  # the rare shingles of each text; there are 11,175 pairs


def test_texts_are_fetched_only_for_sets_that_may_be_linked(spark, monkeypatch):
    """Made-up pairs of texts: they share many rare shingles, but no more than 80 per cent of their union."""
    texts = []
    for pair in range(40):
        words = [f"w{pair}_{k}" for k in range(40)]
        texts += [" ".join(words), " ".join(["new", *words[1:20], "new", *words[21:]])]
    fetched, link = [], signature_tree.linked_sets
    monkeypatch.setattr(signature_tree, "linked_sets", lambda rows, *rest: fetched.append(rows.count()) or link(rows, *rest))
    found = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == set(range(80))
    assert fetched[0] < 40


def test_a_filter_leaves_out_texts_that_nobody_asked_for(spark):
    texts = spark.createDataFrame([(i << 30, f"text {i}".encode()) for i in range(200)], "row long, text binary")
    wanted = texts.where("row % 40 = 0").select("row")
    found = signature_tree.packed_texts(texts, wanted.union(wanted)).collect()
    assert {(r.row, zlib.decompress(r.text)) for r in found} == {(r.row, bytes(r.text)) for r in texts.join(wanted, "row").collect()}


def test_chains_hold_across_leaves(spark, monkeypatch):
    """Made-up texts that each overlap enough with the next one only, in three chains."""
    monkeypatch.setattr(signature_tree, "LEAF_SETS", 3)
    texts = [(i, " ".join(f"{'abc'[i % 3]}{k}" for k in range(2 * i, 2 * i + 100))) for i in range(60)]
    found = similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i % 3) for i in range(60)}


def test_empty_tables(spark):
    vectors = spark.createDataFrame([], VECTORS)
    docs = spark.createDataFrame([], "doc_id long, text string")
    for found in (cluster_vectors(vectors), mine_hard_negatives(vectors, F.lit(True)), similar_documents(docs)):
        assert found.count() == 0


def test_shingle_sets_have_the_size_of_plain_ones(monkeypatch):
    texts = [None, b"", b" \t", b"one", b" A b\x0bC\x0cd\r\ne ", b"a a a a a a", b"x" * 300 + b" " * 300 + b"y z x y z x y", " é Ü ü".encode()]
    whole = [Shingler(4)(text) for text in texts]
    monkeypatch.setattr(shingles, "PIECE", 7)  # cut texts at almost every word
    for text, found in zip(texts, whole):
        words = (text or b"").lower().split()
        size = min(4, len(words))
        assert len(found) == (len({tuple(words[i:i + size]) for i in range(len(words) - size + 1)}) if size else 0)
        assert (Shingler(4)(text) == found).all()
