"""Exact nearest vectors by tiled matrix products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.config import ship_code
from newsloom.llm.common import read_table, stored

SCORES = "query_id long, vec_id long, score long"


def _matrix(blob: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(blob, np.float64).reshape(rows, -1)


def _tiles(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Gather `vectors` (id, v) into tiles of about `rows` rows: (tile, ids, matrix)."""
    tiles = max(1, -(-vectors.count() // rows))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"tile": [int(frame["tile"].iloc[0])], "width": [len(frame["v"].iloc[0])],
                             "ids": [frame["id"].to_numpy(np.int64).tobytes()],
                             "matrix": [np.stack(frame["v"].to_numpy()).astype(np.float64).tobytes()]})

    placed = vectors.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int"))
    return stored(placed.groupBy("tile", F.size("v").alias("dims")).applyInPandas(
        run, "tile int, width int, ids binary, matrix binary"), name)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def top_k_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
                         query_rows: int = 4096, shard_rows: int = 16384, fan_in: int = 16) -> DataFrame:
    """The `k` vectors with the highest inner product for each query vector.

    `vectors` has vec_id and embedding. Components become floor(scale * x); products are
    integers and exact while they stay below 2**53. Queries, chosen by `is_query`, and all
    rows are gathered into tiles; each pair of tiles is one matrix product that keeps k rows
    per query, and `fan_in` such lists at a time are merged until one is left.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller vec_id. A query is
    not its own match. Null vectors, and those with null or non-finite components, take no
    part, nor do rows without an id; vectors are compared with those of their own width only.
    Rows repeated in full count once.
    """
    ship_code(vectors.sparkSession)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = usable.select(F.col("vec_id").cast("long").alias("id"), scaled.alias("v"), is_query.alias("asks")).distinct()
    shards = _tiles(rows.select("id", "v"), shard_rows, "shards")
    queries = _tiles(rows.where("asks").select("id", "v"), query_rows, "queries")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for tile in frame.itertuples():
                asked, ids = np.frombuffer(tile.q_ids, np.int64), np.frombuffer(tile.ids, np.int64)
                left, right = _matrix(tile.q_matrix, len(asked)), _matrix(tile.matrix, len(ids)).T
                for start in range(0, len(asked), 256):
                    products = left[start:start + 256] @ right
                    products[asked[start:start + 256, None] == ids] = -np.inf
                    found = [(query, tile.tile, ids[i], scores[i])
                             for query, scores in zip(asked[start:start + 256], products)
                             for i in _best(ids, scores, k) if scores[i] > -np.inf]
                    yield pd.DataFrame(found, columns=["query_id", "tile", "vec_id", "score"]).astype(np.int64)

    asking = queries.select(F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix"), "width",
                            F.col("tile").alias("q_tile"))
    # Every tile of queries meets every shard of its width, a few rows on either side.
    pairs = shards.join(asking, "width").repartition("tile", "q_tile")
    lists = pairs.select("tile", "ids", "matrix", "q_ids", "q_matrix").mapInPandas(
        run, "query_id long, tile long, vec_id long, score long")
    tiles = shards.count()
    order = [F.desc("score"), F.asc("vec_id")]
    while tiles > 1:
        lists = lists.withColumn("tile", F.floor(F.col("tile") / fan_in))
        window = Window.partitionBy("query_id", "tile").orderBy(*order)
        lists = lists.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k).drop("rank")
        tiles = -(-tiles // fan_in)
    return lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector, among all."""
    return top_k_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
