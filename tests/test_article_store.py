"""The stored article table, joins on very frequent keys, and saved lists of sites with unusual names."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.operators.hot_keys import frequent_keys, join_spread
from newsloom.plans import storage

D1, D2, D3 = (dt.date(2026, 2, d) for d in (2, 3, 4))
A, B, C = (f"https://www.a.example/news/sport/x/{name}" for name in "abc")


def page(title):
    return f'<html><head><title>{title}</title><meta name="description" content=""></head></html>'


def write_crawl(spark, folder, lists, pages):
    """A made-up crawl of one flat site: its URLs by day, and (fetch_id, url, day, title or None) of each download."""
    at = dt.datetime(2026, 2, 1, 6)
    rows = {
        "news_sources": [(1, "a", 1, "https://www.a.example/map.xml", "flat", None, 6, None, None, None, True, at)],
        "sitemap_fetches": [(n, 1, day, "https://www.a.example/map.xml", at, 200,
                             "<urlset>" + "".join(f"<url><loc>{u}</loc></url>" for u in urls) + "</urlset>", None)
                            for n, (day, urls) in enumerate(lists.items())],
        "page_fetches": [(n, url, "www.a.example", day, dt.datetime.combine(day, dt.time(7)) + dt.timedelta(seconds=n),
                          200 if title else 404, "text/html", title and page(title), None, 5) for n, url, day, title in pages],
        "translation_memory": [(n, t, "bn", "en", f"EN {t}", "m", at) for n, t in enumerate(["One", "Two", "New"])],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, schemas.TABLES[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")


def records(df):
    return {r.url: (r.first_seen, r.last_seen, r.succeeded, r.translated_title) for r in df.collect()}


def test_frequent_and_missing_keys_are_spread(spark):
    keys = ["hot"] * 3000 + [None] * 3000 + [f"k{i}" for i in range(3000)]
    random.Random(1).shuffle(keys)
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, text string").checkpoint()
    lookup = spark.createDataFrame([("hot", "H"), ("k7", "seven")], "name string, value string").checkpoint()
    frequent = frequent_keys(rows, "text", share=0.01)
    assert len(frequent) == 1
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_spread(rows, lookup, "text", "name", ["id"], frequent, ways=32)
        assert joined.columns == ["id", "text", "value"]
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        plain = [r["count"] for r in rows.join(lookup, F.col("text") == F.col("name"), "left").groupBy(
            F.spark_partition_id()).count().collect()]
        found = {r.id: r.value for r in joined.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(sizes) < 2500 < max(plain)
    assert found == {i: {"hot": "H", "k7": "seven"}.get(k) for i, k in enumerate(keys)}


def test_lists_of_any_site_name_are_read_back(spark, tmp_path):
    names = ["a:b", "c=d e", "ü%20/x"]
    rows = [(D1, s, 1, i, f"https://x.example/{i}") for i, s in enumerate(names)]
    storage.save_frontier(spark.createDataFrame(rows, schemas.FRONTIER), str(tmp_path / "lists"), D1)
    for i, name in enumerate(names):
        assert [tuple(r) for r in storage.read_frontier(spark, str(tmp_path / "lists"), D1, name).collect()] == [rows[i]]
    with pytest.raises(storage.FrontierNotFound, match="source=other"):
        storage.read_frontier(spark, str(tmp_path / "lists"), D1, "other")
    with pytest.raises(storage.FrontierNotFound, match="2026-02-03"):
        storage.read_frontier(spark, str(tmp_path / "lists"), D2, "a:b")
