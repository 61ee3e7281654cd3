"""Hard negatives for contrastive training: rows of another label that score just below a positive."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.config import ship_code
from newsloom.llm.common import stored
from newsloom.llm.strassen import strassen_product

NONE = np.iinfo(np.int64).min
FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


class Heaps:
    """The best few (score, id) of each row, higher scores first and then smaller ids; mergeable."""

    def __init__(self, rows: int, size: int) -> None:
        self.scores, self.ids = np.full((rows, size), NONE), np.zeros((rows, size), np.int64)

    def merge(self, scores: np.ndarray, ids: np.ndarray) -> None:
        size = self.scores.shape[1]
        scores, ids = np.hstack([self.scores, scores]), np.hstack([self.ids, ids])
        order = np.lexsort((ids, ~scores), axis=1)[:, :size]  # ~x falls as x rises, without overflow
        self.scores, self.ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Add a column of `scores` for each of the ascending `ids`; overwrites `scores`. NONE is no score."""
        rows, picked = np.arange(len(scores)), []
        for _ in range(min(self.scores.shape[1], len(ids))):
            best = scores.argmax(axis=1)  # the first of equal ones has the smallest id
            picked.append((scores[rows, best], ids[best]))
            scores[rows, best] = NONE
        self.merge(*(np.stack(x, axis=1) for x in zip(*picked)))


def _tiled(rows: DataFrame, tile_rows: int, name: str, extra: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """Gather (id, label, v) into tiles of about `tile_rows` rows, by ascending id; and the number of tiles.

    Columns in `extra` hold arrays of integers, all of one length, and are gathered alike.
    """
    tiles = max(1, -(-rows.count() // tile_rows))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id")
        blobs = {c: [np.stack(frame[c].to_numpy()).astype(np.int64).tobytes()] for c in ("v", *extra)}
        return pd.DataFrame({"tile": [int(frame["tile"].iloc[0])], "width": [len(frame["v"].iloc[0])],
                             "ids": [frame["id"].to_numpy(np.int64).tobytes()],
                             "labels": [frame["label"].to_numpy(np.int64).tobytes()], **blobs})

    placed = rows.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int"))
    schema = ", ".join(["tile int", "width int", "ids binary", "labels binary", *(f"{c} binary" for c in ("v", *extra))])
    return stored(placed.groupBy("tile", F.size("v").alias("dims")).applyInPandas(run, schema), name), tiles


def _numbers(blob: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(blob, np.int64).reshape(rows, -1)


def _scan(anchors: tuple[DataFrame, int], shards: tuple[DataFrame, int], start: Callable, add: Callable, end: Callable,
          together: int) -> DataFrame:
    """Meet every tile of anchors with every shard of its width; one task merges the heaps of `together` shards.

    `start` makes the heaps of a tile of anchors, `add` adds the scores of a shard and `end` gives their rows.
    """
    (asking, tiles), (shards, count) = anchors, shards
    asks = asking.select("width", F.col("tile").alias("asks"), F.struct("ids", "labels", "v", *(
        c for c in asking.columns if c.startswith("positive"))).alias("anchors"), F.explode(F.sequence(
            F.lit(0), F.lit((count - 1) // together))).alias("part"))
    pairs = shards.withColumn("part", F.floor(F.col("tile") / together).cast("int")).withColumn(
        "asks", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).join(asks, ["width", "asks", "part"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, tile, heaps = None, None, None
        for frame in frames:
            for row in frame.itertuples():
                if at != (row.width, row.asks):
                    if at is not None:
                        yield end(tile, heaps)
                    at, tile = (row.width, row.asks), dict(row.anchors)
                    rows = len(tile["ids"]) // 8
                    tile = {c: _numbers(x, rows) for c, x in tile.items()}
                    heaps = start(rows)
                ids, labels = np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64)
                scores = strassen_product(tile["v"], _numbers(row.v, len(ids)).T)
                add(tile, heaps, scores, ids, labels)
        if at is not None:
            yield end(tile, heaps)

    return pairs.select("width", "asks", "anchors", "ids", "labels", "v").mapInPandas(run, FOUND)


def _first(found: DataFrame, keys: list[str], size: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                        most: int = 95, scale: int = 256, anchor_rows: int = 512, shard_rows: int = 8192,
                        together: int = 4) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a window below the positive's score.

    `vectors` has vec_id, embedding and label; components become floor(scale * x) and a score is
    the inner product with the anchor. An anchor's positives are its `positives` best other rows
    of its label. Negatives score from `least` to `most` per cent of the positive; the `negatives`
    best are returned. Ties go to the smaller vec_id. All products are exact while they fit into
    64 bits; one pass over them finds the positives, a second one the negatives of each window.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Rows with a null vec_id, label or vector, or with null or non-finite components, take no part.
    Vectors are compared with those of their own width. Rows repeated in full count once; rows that
    share only their vec_id never match each other.
    """
    ship_code(vectors.sparkSession)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = usable.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long"), scaled.alias("v"),
                         is_anchor.alias("asks")).distinct()
    anchors = rows.where("asks").select("id", "label", "v")
    shards = _tiled(rows.select("id", "label", "v"), shard_rows, "shards")

    def add_positives(tile, heaps, scores, ids, labels):
        scores[(tile["labels"] != labels) | (tile["ids"] == ids)] = NONE
        heaps.add(scores, ids)

    def give_positives(tile, heaps):
        rows, places = np.nonzero(heaps.scores > NONE)
        return pd.DataFrame({"anchor_id": tile["ids"][rows, 0], "positive_id": 0, "positive_score": 0,
                             "other_id": heaps.ids[rows, places], "score": heaps.scores[rows, places]})

    near = _scan(_tiled(anchors, anchor_rows, "anchors"), shards, lambda n: Heaps(n, positives), add_positives, give_positives,
                 together)
    near = _first(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "other_id", "score"))).alias("near"))  # at most `positives` each

    def filled(field: str) -> Column:
        """One value for each possible positive; missing ones have the score NONE."""
        return F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(
            F.get("near", i)[field], F.lit(int(NONE)).cast("long")))

    windows = stored(anchors.join(near, "id").select("id", "label", "v", filled("other_id").alias("positive_ids"),
                                                     filled("score").alias("positive_scores")), "windows")

    def add_negatives(tile, heaps, scores, ids, labels):
        scores[tile["labels"] == labels] = NONE
        for heap, positive in zip(heaps, tile["positive_scores"].T):
            # Scores below the window come last in a heap, so they can be dropped at the end.
            highest = positive // 100 * most + positive % 100 * most // 100  # floor, without overflow
            heap.add(np.where(scores <= highest[:, None], scores, NONE), ids)

    def give_negatives(tile, heaps):
        found = []
        for k, heap in enumerate(heaps):
            positive = tile["positive_scores"][:, k, None]
            lowest = positive // 100 * least - -(positive % 100 * least) // 100
            rows, places = np.nonzero((heap.scores > NONE) & (positive > NONE) & (heap.scores >= lowest))
            found.append(pd.DataFrame({"anchor_id": tile["ids"][rows, 0], "positive_id": tile["positive_ids"][rows, k],
                                       "positive_score": positive[rows, 0], "other_id": heap.ids[rows, places],
                                       "score": heap.scores[rows, places]}))
        return pd.concat(found)

    below = _scan(_tiled(windows, anchor_rows, "windowed", ("positive_ids", "positive_scores")), shards,
                  lambda n: [Heaps(n, negatives) for _ in range(positives)], add_negatives, give_negatives, together)
    return _first(below, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
