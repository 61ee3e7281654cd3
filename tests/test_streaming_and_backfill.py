"""Streams restart without adding rows; republished files replace; backfill resumes."""

import datetime as dt
import os
import tempfile

from newsloom.plans import daily
from newsloom.schemas import LANDED_FILES
from newsloom.streaming import landing

HEADER = "date,website,url,title,text,translated_title,translated_text,category,main_image\n"


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, LANDED_FILES).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_landing_stream_restart_and_republish(spark):
    base = tempfile.mkdtemp(prefix="t-landing-")
    inbox, warehouse, ckpt = (os.path.join(base, x) for x in ("inbox", "warehouse", "checkpoint"))
    os.makedirs(inbox)
    t = dt.datetime(2024, 1, 3, 8)
    # Made-up daily files for the test.
    day1 = HEADER + '2024-01-02,a,https://www.a.example/x/1,"T, one",d,E1,F1,x,\n2024-01-02,,https://www.a.example/x/2,,,,,,\n'
    other = HEADER + "2024-01-02,b,https://www.b.example/y/1,T,d,E,F,y,\n"
    land(spark, inbox, "batch1", [(1, "landing/n1/news_data_2024-01-02.csv", t, len(day1), day1),
                                  (2, "landing/n2/news_data_2024-01-02.csv", t, len(other), other)])
    landing.ingest_landed_files(spark, inbox, warehouse, ckpt)
    assert landing.current_landed_rows(spark, warehouse).count() == 3
    landing.ingest_landed_files(spark, inbox, warehouse, ckpt)
    assert landing.current_landed_rows(spark, warehouse).count() == 3
    smaller = "date,url,title,text,main_image,website,translated_title,translated_text,category\n" \
              "2024-01-02,https://www.a.example/x/1,T,d,,a,E,F,x\n"
    land(spark, inbox, "batch2", [(3, "landing/n1/news_data_2024-01-02.csv", t + dt.timedelta(hours=3), len(smaller), smaller),
                                  (4, "landing/n2/news_data_2024-01-02.csv", t + dt.timedelta(hours=3), 0, "")])
    landing.ingest_landed_files(spark, inbox, warehouse, ckpt)
    rows = landing.current_landed_rows(spark, warehouse).collect()
    assert [(r.file_path, r.line, r.website, r.title) for r in rows] == [
        ("landing/n1/news_data_2024-01-02.csv", 1, "a", "T")]


def test_backfill_resumes_without_redoing_days(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="t-backfill-")
    stopped = daily.RunPaths(os.path.join(root, "stopped"))
    daily.backfill_news_runs(spark, data_dir, stopped, days_per_batch=5, max_batches=2)
    done_before = daily.finished_days(spark, stopped)
    assert len(done_before) == 10
    resumed = daily.backfill_news_runs(spark, data_dir, stopped, days_per_batch=5)
    straight = daily.backfill_news_runs(spark, data_dir, daily.RunPaths(os.path.join(root, "straight")),
                                        days_per_batch=28)
    cols = ["run_date", "source", "pos", "url", "title", "translated_text"]
    a = sorted(tuple(r) for r in resumed.select(*cols).collect())
    b = sorted(tuple(r) for r in straight.select(*cols).collect())
    assert a == b and len(a) > 0
    assert len({(r[0], r[1], r[2]) for r in a}) == len(a)
