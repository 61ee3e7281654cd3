"""Centroid clustering that skips vectors whose nearest centroid can't have changed."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.config import job_dir, ship_code
from newsloom.llm.common import read_table, stored

#: Room for rounding, relative to a distance; a wider one only means that more vectors are scanned.
SLACK = 1e-7


def largest_approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """How much nearer a centroid can get to any point of a sphere by moving from `old` to `new`.

    In the plane of the three centres, the points that gain at least g lie inside a branch of a
    hyperbola with the foci `old` and `new`, so within an angle of acos(g / drift) around the
    direction of the move, seen from its middle. A sphere outside that angle gains less than g.
    """
    move = new - old
    drift = float(np.linalg.norm(move))
    if drift == 0:
        return 0.0
    away = centre - (old + new) / 2
    distance = float(np.linalg.norm(away))
    radius = radius * (1 + SLACK)
    if distance <= radius:
        return drift
    angle = np.arccos(np.clip(away @ move / (distance * drift), -1, 1)) - np.arcsin(radius / distance)
    return drift * min(1.0, max(0.0, float(np.cos(max(0.0, angle)))) + SLACK)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to each centroid."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class Bounds:
    """Clusters of a block of vectors, with an upper bound on the distance to the own centroid and a lower one to all others."""

    def __init__(self, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        self.cluster, self.upper, self.lower = cluster, upper, lower

    @classmethod
    def unknown(cls, rows: int) -> Bounds:
        return cls(np.full(rows, -1, np.int32), np.full(rows, np.inf), np.zeros(rows))

    def follow(self, old: np.ndarray, new: np.ndarray) -> None:
        """Loosen the bounds for centroids that moved, by what the block's part of each cluster can lose at most."""
        drift = np.linalg.norm(new - old, axis=1)
        for c in np.unique(self.cluster[self.cluster >= 0]):
            own = self.cluster == c
            radius = float(self.upper[own].max())
            others = [largest_approach(old[c], radius, old[j], new[j]) for j in range(len(new)) if j != c]
            self.lower[own] -= max(others, default=0.0)
            self.upper[own] += drift[c]

    def assign(self, vectors: np.ndarray, centroids: np.ndarray) -> None:
        """Move each vector to its nearest centroid, the smaller number on ties; only ambiguous ones are compared with all."""
        open_ = np.flatnonzero(self.upper * (1 + SLACK) >= self.lower * (1 - SLACK))
        known = open_[self.cluster[open_] >= 0]
        own = centroids[self.cluster[known]]
        self.upper[known] = np.sqrt(((vectors[known] - own) ** 2).sum(axis=1))
        open_ = open_[self.upper[open_] * (1 + SLACK) >= self.lower[open_] * (1 - SLACK)]
        squares = squared_distances(vectors[open_], centroids)
        nearest = squares.argmin(axis=1)
        rows = np.arange(len(open_))
        self.cluster[open_] = nearest
        self.upper[open_] = np.sqrt(squares[rows, nearest])
        squares[rows, nearest] = np.iinfo(np.int64).max
        self.lower[open_] = np.sqrt(squares.min(axis=1))

    def sums(self, vectors: np.ndarray, before: np.ndarray, clusters: int) -> np.ndarray:
        """Change of each cluster's count and sum of vectors since `before`; only vectors that changed sides count."""
        change = np.zeros((clusters, vectors.shape[1] + 1), np.int64)
        moved = np.flatnonzero(self.cluster != before)
        for side, sign in ((self.cluster[moved], 1), (before[moved], -1)):
            for c in np.unique(side[side >= 0]):
                rows = vectors[moved[side == c]]
                change[c] += sign * np.append(len(rows), rows.sum(axis=0))
        return change


class _Buckets:
    """Tables with the same number of buckets by block, so that joining them moves no vectors."""

    def __init__(self, spark: SparkSession, count: int) -> None:
        self.spark, self.count, self.names = spark, count, []

    def save(self, df: DataFrame) -> DataFrame:
        path = job_dir(self.spark, "clusters")
        name = "newsloom_" + path.rsplit("-", 1)[1]
        df.write.bucketBy(self.count, "block").sortBy("block").option("path", path).saveAsTable(name)
        self.names.append(name)
        return self.spark.table(name)

    def forget(self) -> None:
        """Take the tables out of the catalogue; their files stay in the job's folder."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Gather (id, v) into blocks of at most `rows` vectors: block, ids and the matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                matrix = part.column("v").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([block]), _as_row(part.column("id")), pa.array([matrix.tobytes()])],
                                                 names=["block", "ids", "matrix"])
                block += 1

    return vectors.mapInArrow(run, "block long, ids array<long>, matrix binary")


def _as_row(values: pa.Array) -> pa.Array:
    """All values as the one list of a single row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return np.array([r.v for r in vectors.select("v", order.alias("order")).orderBy("order", "v").limit(clusters).collect()], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, dims: int = 64,
                    seed: int = 3, block_rows: int = 2048, blocks_per_task: int = 64) -> DataFrame:
    """Cluster `vectors` (vec_id, embedding) around `clusters` centroids.

    Components become floor(scale * x). The first centroids are the vectors with the smallest
    SHA-256 of '<seed>:<vec_id>'. In each of `rounds` rounds, vectors go to the nearest centroid
    (ties: the smaller number) and centroids to the floor of their vectors' mean; then vectors are
    assigned once more. Vectors keep bounds on their distances, and only those for which these
    leave a choice are compared with all centroids. Results are exact while the integers stay
    below 2**28.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256.
    Vectors that don't have `dims` components, all of them finite numbers, are left out. Repeated
    rows count as often as they occur, and a null vec_id is hashed like an empty text. With fewer vectors than
    clusters there are as many centroids as vectors.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where((F.size("embedding") == dims) & finite).select(
        F.col("vec_id").cast("long").alias("id"), scaled.alias("v"))
    centroids = _first_centroids(rows, clusters, seed)
    k = len(centroids)
    if not k:
        return _result(rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [], [])
    blocks = stored(_blocks(rows, block_rows), "blocks")
    buckets = _Buckets(spark, max(1, -(-blocks.count() // blocks_per_task)))
    state_type = "block long, cluster binary, upper binary, lower binary, sums array<long>"

    def matrix(row) -> np.ndarray:
        return np.frombuffer(row.matrix, np.int64).reshape(-1, dims)

    def next_round(old: np.ndarray, new: np.ndarray):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for row in frame.itertuples():
                    v = matrix(row)
                    if row.cluster is None:
                        bounds = Bounds.unknown(len(v))
                    else:
                        bounds = Bounds(np.frombuffer(row.cluster, np.int32).copy(), np.frombuffer(row.upper).copy(),
                                        np.frombuffer(row.lower).copy())
                        bounds.follow(old, new)
                    before = bounds.cluster.copy()
                    bounds.assign(v, new)
                    yield pd.DataFrame({"block": [row.block], "cluster": [bounds.cluster.tobytes()],
                                        "upper": [bounds.upper.tobytes()], "lower": [bounds.lower.tobytes()],
                                        "sums": [bounds.sums(v, before, k).ravel()]})
        return run

    try:
        held = buckets.save(blocks.repartition(buckets.count, "block"))
        given = held.select("block", *(F.lit(None).cast("binary").alias(c) for c in ("cluster", "upper", "lower")), "matrix")
        totals, old = np.zeros((k, dims + 1), dtype=object), centroids
        for _ in range(rounds + 1):
            state = buckets.save(given.mapInPandas(next_round(old, centroids), state_type))
            # One number for each cluster and component.
            change = state.select(F.posexplode("sums").alias("place", "n")).groupBy("place").agg(F.sum("n").alias("n"))
            for place, n in change.collect():
                totals[place // (dims + 1), place % (dims + 1)] += n
            final, old = centroids, centroids
            centroids = np.array([[s // row[0] for s in row[1:]] if row[0] else c for row, c in zip(totals, old)], np.int64)
            given = held.join(state, "block").select("block", "cluster", "upper", "lower", "matrix")

        def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, ids in zip(batch.select(["cluster", "matrix"]).to_pandas().itertuples(), batch.column("ids")):
                    cluster = np.frombuffer(row.cluster, np.int32)
                    squares = ((matrix(row) - final[cluster]) ** 2).sum(axis=1)
                    yield pa.RecordBatch.from_arrays([ids.values, pa.array(cluster), pa.array(squares)],
                                                     names=["id", "cluster", "distance"])

        placed = stored(held.join(state, "block").select("ids", "cluster", "matrix").mapInArrow(
            distances, "id long, cluster int, distance long"), "placed")
    finally:
        buckets.forget()
    inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in final.tolist()]
    return _result(placed, [inertia.get(c, 0) for c in range(k)], names)


def _result(placed: DataFrame, inertia: list[int], names: list[str]) -> DataFrame:
    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return placed.select(F.col("id").alias("vec_id"), "cluster", "distance", of_cluster(inertia, "long").alias("cluster_inertia"),
                         F.lit(sum(inertia)).cast("long").alias("inertia"), of_cluster(names, "string").alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
