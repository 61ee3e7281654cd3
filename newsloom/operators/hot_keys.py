"""Left joins in which very frequent keys don't meet in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks over which the rows of one frequent key, or those without a key, are spread.
WAYS = 64


def frequent_keys(rows: DataFrame, column: str, share: float = 0.001) -> list[int]:
    """Hashes of the values that more than `share` of the rows have in `column`.

    At most 1 / `share` values can, so the list stays short however large the table is.
    Two values with the same hash would only mean that one more value is spread.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.xxhash64(column).alias("hash")).agg(
        F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [r.hash for r in counts.where(F.col("n") > share * total).select("hash").collect()]


def join_spread(rows: DataFrame, lookup: DataFrame, column: str, key: str, spread_by: list[str],
                frequent: list[int], ways: int = WAYS) -> DataFrame:
    """`rows` left-joined with `lookup` where `column` equals `key`, which is unique in `lookup` and is dropped.

    Rows of a `frequent` value are dealt to `ways` parts by the columns `spread_by`, and the
    lookup's row for it is copied to each part. Rows with a null, which match nothing, are dealt
    likewise instead of meeting in one task.
    """
    part = F.pmod(F.xxhash64(*spread_by), F.lit(ways)).cast("int")
    is_frequent = F.xxhash64(column).isin(frequent) if frequent else F.lit(False)
    left = rows.withColumn("_part", F.when(F.col(column).isNull() | is_frequent, part).otherwise(0))
    copies = F.xxhash64(key).isin(frequent) if frequent else F.lit(False)
    right = lookup.withColumn("_copy", F.explode(F.when(copies, F.sequence(F.lit(0), F.lit(ways - 1))).otherwise(
        F.array(F.lit(0))))).withColumnRenamed(key, "_key")
    return left.join(right, (F.col(column) == F.col("_key")) & (F.col("_part") == F.col("_copy")), "left").drop(
        "_part", "_copy", "_key")
