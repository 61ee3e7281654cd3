"""A warehouse of landed files that merges its many small loads into one snapshot while loading goes on.

Under its root folder it has

* ``rows`` and ``versions``: what each load brought, by load and arrival day (UTC);
* ``snapshots/<n>``: everything up to some load and day, in the same two tables;
* ``merged``: which load and day each snapshot reaches. A snapshot counts once it is listed here, in one small
  file, so readers see the one before or the new one, never parts of both.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.operators.pages import utc_date
from newsloom.plans.storage import read_if_saved
from newsloom.schemas import ARTICLE_COLUMNS, LANDED_FILES
from newsloom.streaming.landing import ROW_SCHEMA, VERSION_SCHEMA, latest_versions, parsed_rows
from newsloom.streaming.runner import batch_path, file_stream, run_batches

DAY = T.StructField("loaded_on", T.DateType())
PLACE = [T.StructField("batch_id", T.LongType()), DAY]
MERGED = T.StructType([T.StructField("snapshot", T.IntegerType()), *PLACE])
TABLES = {"versions": VERSION_SCHEMA, "rows": ROW_SCHEMA}

#: The load and day that a snapshot reaches.
Reach = tuple[int, dt.date]


class CompactedWarehouse:
    """The warehouse under ``root``. One stream may load and one merge may run at a time, also at the same time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.loads: set[Reach] = set()  # made by this object, which removes no others
        self.snapshots: list[int] = []

    # --- loading ---

    def load(self, batch: DataFrame, batch_id: int) -> list[dt.date]:
        """Store a batch of landed files; returns its arrival days. A repeated batch replaces itself.

        ``versions`` is written last: an arrival counts from then on.
        """
        files = batch.withColumn("loaded_on", utc_date("arrived_at"))
        keys = F.struct("file_path", "file_id", "loaded_on")
        rows = parsed_rows(files, keys).where("valid").drop("valid")
        for name, table in {"rows": rows, "versions": files.select("file_path", "file_id", "arrived_at", "loaded_on")}.items():
            table.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("loaded_on").parquet(
                batch_path(f"{self.root}/{name}", batch_id))
        days = sorted(r.loaded_on for r in files.select("loaded_on").distinct().collect())
        self.loads.update((batch_id, day) for day in days)
        return days

    def run(self, landing: str, checkpoint: str, max_files: int | None = None) -> None:
        """Load all that has landed. After each arrival day everything up to it is merged, while later batches load."""
        with ThreadPoolExecutor(1) as merger:
            merges = []

            def handle(batch: DataFrame, batch_id: int) -> None:
                merges.extend(merger.submit(self.merge, (batch_id, day)) for day in self.load(batch, batch_id))

            run_batches(file_stream(self.spark, landing, LANDED_FILES, max_files), handle, checkpoint)
            for merge in merges:
                merge.result()
        self.merge()  # what a run that was stopped had loaded but not merged

    # --- merging ---

    def _merged(self) -> dict[int, Reach]:
        return {r.snapshot: (r.batch_id, r.loaded_on) for r in read_if_saved(self.spark, f"{self.root}/merged", MERGED).collect()}

    def _after(self, name: str, reach: Reach | None) -> DataFrame:
        """What loads brought after ``reach``."""
        loads = read_if_saved(self.spark, f"{self.root}/{name}", T.StructType(TABLES[name].fields + PLACE))
        return loads if reach is None else loads.where(~_within(reach))

    def _snapshot(self, number: int, name: str) -> DataFrame:
        return self.spark.read.schema(T.StructType(TABLES[name].fields + [DAY])).parquet(f"{self.root}/snapshots/{number}/{name}")

    def merge(self, reach: Reach | None = None) -> bool:
        """Merge all loads up to ``reach``, or all there are, into a new snapshot; False if the last one has them.

        A merge that was stopped is done again from the start, as its snapshot was never listed.
        """
        merged = self._merged()
        last = max(merged, default=0)
        if reach is None:
            newest = self._after("versions", merged.get(last)).agg(F.max(F.struct("batch_id", "loaded_on")).alias("m")).first().m
            reach = newest and (newest.batch_id, newest.loaded_on)
        if reach is None or last and reach <= merged[last]:
            return False
        tables = {}
        for name in TABLES:
            tables[name] = self._after(name, merged.get(last)).where(_within(reach)).drop("batch_id")
            if last:
                tables[name] = self._snapshot(last, name).unionByName(tables[name])
        latest = latest_versions(tables["versions"])
        for name, table in tables.items():
            table.join(latest, ["file_path", "file_id"], "left_semi").write.mode("overwrite").parquet(
                f"{self.root}/snapshots/{last + 1}/{name}")
        self.snapshots.append(last + 1)
        self.spark.createDataFrame([(last + 1, *reach)], MERGED).coalesce(1).write.mode("append").parquet(f"{self.root}/merged")
        if last:
            self.remove_replaced(last, merged[last])
        return True

    def remove_replaced(self, snapshot: int, reach: Reach) -> None:
        """Remove the loads and earlier snapshots that ``snapshot`` holds, as far as this object made them.

        A merge does this for the snapshot before its own, so that those who still read that one can finish.
        """
        loads = {load for load in self.loads.copy() if load <= reach}
        old = [number for number in self.snapshots if number < snapshot]
        folders = [f"{batch_path(f'{self.root}/{name}', batch)}/loaded_on={day}" for batch, day in loads for name in TABLES]
        for folder in folders + [f"{self.root}/snapshots/{number}" for number in old]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self.loads.difference_update(loads)  # the stream may add to it meanwhile
        self.snapshots = [number for number in self.snapshots if number not in old]

    # --- reading ---

    def current(self) -> DataFrame:
        """All rows loaded so far of each file path's latest arrival: the last snapshot and the loads after it."""
        merged = self._merged()
        last = max(merged, default=0)
        versions, rows = (self._after(name, merged.get(last)).drop("batch_id") for name in TABLES)
        if last:
            versions, rows = (new.unionByName(self._snapshot(last, name)) for name, new in zip(TABLES, (versions, rows)))
        return rows.join(latest_versions(versions), ["file_path", "file_id"], "left_semi").select(
            "file_path", "line", *ARTICLE_COLUMNS, "loaded_on")

    def last_snapshot(self) -> DataFrame:
        """The rows of the last snapshot; without one, nothing has landed yet or it is not merged."""
        last = max(self._merged(), default=0)
        rows = self._snapshot(last, "rows") if last else self.spark.createDataFrame([], T.StructType(ROW_SCHEMA.fields + [DAY]))
        return rows.select("file_path", "line", *ARTICLE_COLUMNS, "loaded_on")


def _within(reach: Reach) -> F.Column:
    batch, day = reach
    return (F.col("batch_id") < batch) | (F.col("batch_id") == batch) & (F.col("loaded_on") <= F.lit(day))
