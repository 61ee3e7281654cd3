"""Where the engine keeps its tables, and how days are replaced.

Every table is partitioned by ``run_date``. URL lists saved by save_frontier are
also partitioned by ``source``; the daily run and the backfill keep all lists of a
day in one folder, as a folder for each site and day takes more time than its
few URLs. read_frontier reads both. Rewriting one day overwrites that day's folder
and nothing else; rewriting many days at once uses dynamic partition overwrite.
Paths may be on any Hadoop file system (file:, hdfs:, s3a:, gs:).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.schemas import ARTICLE_COLUMNS, ARTICLE_RECORD

FRONTIER_FILE_SCHEMA = T.StructType([
    T.StructField("source_rank", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

# Options that make Spark's CSV writer and reader a faithful round trip:
# no trimming, doubled quotes, '' and NULL both written as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n", "encoding": "UTF-8", "dateFormat": "yyyy-MM-dd",
}
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false", "dateFormat": "yyyy-MM-dd", "mode": "FAILFAST",
}


class FrontierNotFound(LookupError):
    """A URL list that was never saved."""


def day_path(root: str, run_date) -> str:
    return f"{root.rstrip('/')}/run_date={_day(run_date)}"


def _day(run_date) -> str:
    return run_date.isoformat() if isinstance(run_date, dt.date) else str(run_date)


def _folders(root: str, run_date) -> list[str]:
    """What to read for one day, for a list of days, or for all days if ``run_date`` is None."""
    if run_date is None:
        return [root]
    return [day_path(root, day) for day in (run_date if isinstance(run_date, list) else [run_date])]


def save_frontier(frontier: DataFrame, root: str, run_date=None) -> None:
    """Save URL lists partitioned by run_date and source.

    With ``run_date`` the day's folder is replaced whole, so a site that found
    nothing on the rerun keeps no old list; otherwise every (run_date, source)
    present in ``frontier`` is replaced and other partitions stay.
    """
    if run_date is not None:
        day = frontier.where(F.col("run_date") == F.lit(_day(run_date)).cast("date"))
        (day.select("source", "source_rank", "pos", "url").write.mode("overwrite")
         .option("partitionOverwriteMode", "static")
         .partitionBy("source").parquet(day_path(root, run_date)))
    else:
        (frontier.select("run_date", "source", "source_rank", "pos", "url").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_date", "source").parquet(root))


def read_frontier(spark: SparkSession, root: str, run_date=None, source: str | None = None) -> DataFrame:
    """Saved URL lists with a declared schema; one (day, site) list when both are given.

    ``run_date`` may also be a list of days.
    Asking for a list that was never saved raises FrontierNotFound naming it.
    """
    schema = T.StructType([T.StructField("run_date", T.DateType()),
                           T.StructField("source", T.StringType())] + FRONTIER_FILE_SCHEMA.fields)
    try:
        rows = spark.read.schema(schema).option("basePath", root).parquet(*_folders(root, run_date))
        rows.schema
    except AnalysisException as err:
        raise FrontierNotFound(f"no saved URL lists for run_date={_day(run_date)} source={source}") from err
    if source is not None:
        # Folder names escape some characters, so Spark picks the folder by its partition value.
        rows = rows.where(F.col("source") == source)
        if run_date is not None and rows.isEmpty():
            raise FrontierNotFound(f"no saved URL list for run_date={_day(run_date)} source={source}")
    return rows.select("run_date", "source", "source_rank", "pos", "url")


def save_days(df: DataFrame, root: str, run_date=None, fmt: str = "parquet",
              options: dict | None = None) -> None:
    """Write a table partitioned by run_date, replacing only the days written.

    With ``run_date`` that day's folder is replaced even when ``df`` has no
    rows for it; otherwise each day present in ``df`` is replaced.
    """
    writer_opts = options or {}
    if run_date is not None:
        day = df.where(F.col("run_date") == F.lit(_day(run_date)).cast("date")).drop("run_date")
        day.write.mode("overwrite").options(**writer_opts).format(fmt).save(day_path(root, run_date))
    else:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**writer_opts)
         .partitionBy("run_date").format(fmt).save(root))


def read_days(spark: SparkSession, root: str, schema: T.StructType, run_date=None) -> DataFrame:
    """Read a run_date-partitioned Parquet table with a declared schema: one day, a list of days or all."""
    full = T.StructType([T.StructField("run_date", T.DateType())]
                        + [f for f in schema.fields if f.name != "run_date"])
    return spark.read.schema(full).option("basePath", root).parquet(*_folders(root, run_date))


def read_if_saved(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table with a declared schema, without rows if it was never written; other faults are raised."""
    try:
        rows = spark.read.schema(schema).parquet(path)
        rows.schema  # resolves the path
        return rows
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_days_if_saved(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """As read_if_saved, for a table partitioned by run_date."""
    return read_if_saved(spark, root, T.StructType([T.StructField("run_date", T.DateType())] + [
        f for f in schema.fields if f.name != "run_date"]))


def replace_days(df: DataFrame, root: str, days: list, save=save_days) -> None:
    """Write ``df`` so that each of ``days`` holds its rows and nothing older, also days without rows.

    ``df`` is read more than once, so it should be stored or checkpointed.
    """
    save(df, root)
    present = {r.run_date for r in df.select("run_date").distinct().collect()}
    for day in days:
        if day not in present:
            save(df, root, day)


def publish_csv(articles: DataFrame, root: str, run_date=None) -> None:
    """Publish article tables as CSV with a header and the nine columns in fixed order.

    One folder per run day (``run_date=YYYY-MM-DD``); a rerun replaces only its
    own day. A day whose rows all failed, or that has none, still gets the header.
    """
    table = articles.select("run_date", *ARTICLE_COLUMNS)
    save_days(table, root, run_date, fmt="csv", options=CSV_WRITE_OPTIONS)


def read_published_csv(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Read published days back, binding columns by header name (a reordered header fails)."""
    path = day_path(root, run_date) if run_date is not None else root
    reader = spark.read.schema(ARTICLE_RECORD).options(**CSV_READ_OPTIONS)
    if run_date is None:
        schema = T.StructType(ARTICLE_RECORD.fields + [T.StructField("run_date", T.DateType())])
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return reader.csv(path)
