"""Sinks, reruns and limits, on rows built by the tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from newsloom.operators.frontier import limit_frontier, union_sources
from newsloom.plans import storage
from newsloom.schemas import ARTICLE_COLUMNS

D1, D2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def frontier_rows(spark, rows):
    return spark.createDataFrame(rows, "run_date date, source string, source_rank int, pos int, url string")


def test_frontier_rewrite_replaces_only_that_day(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="t-frontier-"), "frontier")
    first = frontier_rows(spark, [(D1, "a", 0, 0, "u1"), (D1, "b", 1, 0, "u2"), (D2, "a", 0, 0, "u3")])
    storage.save_frontier(first, root)
    storage.save_frontier(frontier_rows(spark, [(D1, "a", 0, 0, "u9")]), root, D1)
    got = {tuple(r) for r in storage.read_frontier(spark, root).select("run_date", "source", "url").collect()}
    assert got == {(D1, "a", "u9"), (D2, "a", "u3")}
    with pytest.raises(storage.FrontierNotFound, match="source=b"):
        storage.read_frontier(spark, root, D1, "b")
    with pytest.raises(storage.FrontierNotFound, match="2024-01-09"):
        storage.read_frontier(spark, root, dt.date(2024, 1, 9), "a")


def test_limit_semantics(spark):
    rows = frontier_rows(spark, [(D1, "a", 0, i, f"u{i}") for i in range(3)] + [(D1, "b", 1, i, f"v{i}") for i in range(2)])
    counts = {n: limit_frontier(rows, n).count() for n in (None, 0, 2, 99)}
    assert counts == {None: 5, 0: 5, 2: 2, 99: 5}
    with pytest.raises(ValueError):
        limit_frontier(rows, -1)
    seq = {(r.source, r.pos): r.seq for r in union_sources(rows).collect()}
    assert seq == {("a", 0): 0, ("a", 1): 1, ("a", 2): 2, ("b", 0): 3, ("b", 1): 4}


# Made-up article texts for the test, with characters CSV must carry unchanged.
TRICKY = ["বাংলা শিরোনাম", "comma, inside", 'quote " inside', "new\nline", "back\\slash", "  padded  ", ""]


def test_csv_round_trip(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="t-csv-"), "published")
    rows = [(D1, "s", f"https://www.s.example/{i}", t, t, None, t, "cat", "") for i, t in enumerate(TRICKY)]
    df = spark.createDataFrame(rows, "run_date date, website string, url string, title string, text string, "
                                     "translated_title string, translated_text string, category string, main_image string") \
        .withColumn("date", F.col("run_date"))
    storage.publish_csv(df, root, D1)
    storage.publish_csv(df.limit(0), root, D2)
    back = {r.url: r for r in storage.read_published_csv(spark, root, D1).collect()}
    assert len(back) == len(TRICKY)
    for i, t in enumerate(TRICKY):
        r = back[f"https://www.s.example/{i}"]
        assert r.title == (t or None) and r.translated_title is None and r.main_image is None
    empty = storage.read_published_csv(spark, root, D2)
    assert empty.count() == 0 and empty.columns == ARTICLE_COLUMNS
    with open(next(p for p in (os.path.join(storage.day_path(root, D2), f) for f in
                               os.listdir(storage.day_path(root, D2))) if p.endswith(".csv"))) as fh:
        assert fh.readline().strip() == ",".join(ARTICLE_COLUMNS)
    storage.publish_csv(df.limit(2), root, D1)
    assert storage.read_published_csv(spark, root, D1).count() == 2
    assert storage.read_published_csv(spark, root, D2).count() == 0
