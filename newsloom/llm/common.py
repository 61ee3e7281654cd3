"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.config import job_dir, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder of the shared checkpoint root and read it back.

    Later steps then start from the files, also after executors are lost.
    """
    path = job_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_fraction(*cols: Column) -> Column:
    """A number in [0, 1) that depends on the values of `cols` only."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def labelled_sample(df: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About `per_label` rows of each label (all, if fewer), chosen by a hash of `key`."""
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("_label")).agg(
        F.count(F.lit(1)).alias("_rows"))
    chosen = df.join(F.broadcast(counts), df[label] == counts["_label"])  # one row per label
    return chosen.where(hash_fraction(F.col(key), F.lit("sample")) * F.col("_rows") < per_label).drop(
        "_label", "_rows")
