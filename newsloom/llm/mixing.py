"""Mix the sources of a corpus to target weights by repeating documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.config import ship_code
from newsloom.llm.common import hash_fraction, read_table, stored


def poisson_steps(mean: float) -> list[float]:
    """P(X <= k) for k = 0, 1, ... until the rest is below what a double can tell."""
    total, steps, k = 0.0, [], 0
    while k <= mean or total < 1 - 2 ** -52 and k < mean + 40 * math.sqrt(mean + 1) + 40:
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean > 0 else float(k == 0)
        steps.append(min(total, 1.0))
        k += 1
    return steps


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7,
                seed: int = 0) -> DataFrame:
    """Repeat documents so that each source gets its target share of the characters.

    `weights` names the share of each source; sources not in it get none. Without it,
    shares follow size ** exponent, which lifts small sources. A document's copies are
    Poisson distributed around target / actual share, read off the distribution by a hash
    of its doc_id, so a rerun gives the same copies. They are then shuffled globally.

    Returns the columns of `docs` and `copy` (from 1; a column of that name is replaced).
    Rows with a null source form a source of their own, '' in `weights`. Repeated rows
    get equally many copies each. Sources without any character keep one mean copy.
    """
    ship_code(docs.sparkSession)
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    sizes = docs.groupBy(source.alias("_source")).agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double")).alias("_size"))
    if weights is None:
        sizes = sizes.withColumn("_weight", F.when(F.col("_size") > 0, F.pow("_size", F.lit(exponent))).otherwise(0.0))
    else:
        share = F.create_map(*(F.lit(x) for kv in weights.items() for x in (kv[0], float(kv[1]))))
        sizes = sizes.withColumn("_weight", F.coalesce(share[F.col("_source")], F.lit(0.0)))
    totals = sizes.agg(F.sum("_size").alias("_all"), F.sum("_weight").alias("_weights"))
    total, weight = totals.first()
    rate = F.when(F.col("_size") > 0, F.col("_weight") / F.lit(weight or 1.0) * F.lit(total or 0.0) / F.col("_size"))

    def steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"_source": frame["_source"], "_steps": [poisson_steps(m) for m in frame["_mean"]]})

    # Stored, so that Spark knows how small they are and doesn't shuffle the documents for this join.
    rates = stored(sizes.select("_source", F.coalesce(rate, F.lit(1.0)).alias("_mean")).mapInPandas(
        steps, "_source string, _steps array<double>"), "rates")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "copy"]
    # The input's own columns stay together in one, apart from those needed here.
    copies = (docs.select(F.struct(*kept).alias("row"), source.alias("_source"), hash_fraction(F.col("doc_id"), F.lit(seed)).alias("point"))
              .join(rates, "_source").select("row", F.size(F.filter("_steps", lambda c: c <= F.col("point"))).alias("copies"))
              .where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")))
    order = F.xxhash64("row.doc_id", "copy", F.lit(seed + 1))
    return copies.withColumn("order", order).repartition("order").sortWithinPartitions("order").select("row.*", "copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole document table, mixed so that small sources weigh more."""
    return mix_sources(read_table(spark, data_dir, "documents"))
