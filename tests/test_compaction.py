"""The compacted warehouse: same rows as plain loading, whenever merges run, stop or repeat."""

import datetime as dt
import os

from newsloom import schemas
from newsloom.plans import stream_jobs
from newsloom.streaming.compaction import CompactedWarehouse
from tests.helpers import spark_rows

HEADER = "date,url,title\n"


def files(spark, *rows):
    arrivals = [(n, path, dt.datetime(2026, 2, day, hour), len(text), text) for n, path, day, hour, text in rows]
    return spark.createDataFrame(arrivals, schemas.LANDED_FILES)


def titles(table):
    return {(r.file_path, r.line, r.title, r.loaded_on.day) for r in table.collect()}


def test_snapshots_keep_the_latest_version_of_each_file(spark, tmp_path):
    warehouse = CompactedWarehouse(spark, str(tmp_path))
    first = files(spark, (1, "a", 2, 5, HEADER + ",u1,one\n,u2,two\n,u2,two\n"), (2, "b", 2, 6, HEADER + ",u3,three\n"),
                  (3, "a", 3, 5, HEADER + ",u1,new one\n"))
    assert [d.day for d in warehouse.load(first, 0)] == [2, 3]
    assert warehouse.merge((0, dt.date(2026, 2, 2)))
    assert titles(warehouse.last_snapshot()) == {("a", 1, "one", 2), ("a", 2, "two", 2), ("a", 3, "two", 2), ("b", 1, "three", 2)}
    after_both = {("a", 1, "new one", 3), ("b", 1, "three", 2)}
    assert titles(warehouse.current()) == after_both
    # Another object, as after a stop: a snapshot that was begun but never listed is written again.
    os.makedirs(tmp_path / "snapshots" / "2" / "rows")
    restarted = CompactedWarehouse(spark, str(tmp_path))
    assert restarted.merge() and not restarted.merge()
    assert titles(restarted.last_snapshot()) == titles(restarted.current()) == after_both
    # A batch loaded again after its merge adds nothing; an empty version removes its path; a late older one changes nothing.
    restarted.load(first, 0)
    restarted.load(files(spark, (4, "b", 4, 1, ""), (5, "a", 1, 1, HEADER + ",u1,late\n")), 1)
    assert titles(restarted.current()) == {("a", 1, "new one", 3)}
    assert restarted.merge() and titles(restarted.last_snapshot()) == {("a", 1, "new one", 3)}
    assert not os.path.exists(tmp_path / "rows" / "batch_id=0" / "loaded_on=2026-02-02")


def test_merging_while_loading_changes_no_row(spark, sf001):
    plain = stream_jobs.ingest_landed_files(spark, sf001)
    merged = stream_jobs.compact_warehouse(spark, sf001)
    assert merged.columns == [*plain.columns, "loaded_on"] and merged.where("loaded_on IS NULL").isEmpty()
    assert spark_rows(merged, plain.columns) == spark_rows(plain, plain.columns)
