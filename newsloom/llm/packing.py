"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.config import ship_code
from newsloom.llm.common import read_table, stored
from newsloom.llm.tokens import Encoder, default_ranks, definition_beside

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class SumOfSquares:
    """Open sequences by the room they have left.

    An item goes where the sum, over all amounts of room, of the squared number of open
    sequences becomes smallest. The state is bounded by what is open at a time.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.count = np.zeros(capacity + 1)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.used = 0

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for an item of `size` and the item's offset in it."""
        count, capacity = self.count, self.capacity
        after = 2 * count[:capacity + 1 - size] + 1
        after[0] = 0  # a full sequence is no longer open
        change = after - 2 * count[size:] + 1
        change[count[size:] == 0] = np.inf
        change[-1] = after[-1]  # a new sequence
        room = size + int(np.argmin(change))
        if room == capacity:
            sequence = self.used
            self.used += 1
        else:
            sequence = self.open[room].pop()
            count[room] -= 1
        if room > size:
            self.open[room - size].append(sequence)
            count[room - size] += 1
        return sequence, capacity - room


def document_pieces(docs: DataFrame, ranks: str, capacity: int, separator: int) -> DataFrame:
    """Cut the token ids of each document, `separator` included, into pieces."""
    ship_code(docs.sparkSession)
    with open(ranks) as lines:
        vocabulary = docs.sparkSession.sparkContext.broadcast((lines.read(), definition_beside(ranks)))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(*vocabulary.value)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.append(encoder.encode(text), np.uint32(separator)).astype("<u4")
                first = len(ids) % capacity or capacity
                ends = range(first, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = 0 if piece == 0 else end - capacity
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias(
        "text")).mapInPandas(run, PIECES)


def pack_documents(docs: DataFrame, ranks: str | None = None, capacity: int = 2048, separator: int = 0,
                   per_task: int = 100_000) -> DataFrame:
    """Place the documents of `docs` (doc_id, text) into sequences of at most `capacity` tokens.

    A document's ids end with `separator`. Only longer documents are cut, into full pieces
    after a first one that takes the rest. Tasks pack about `per_task` pieces each, longest
    first, so what is lost to half-full sequences does not grow with the corpus.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    Null and empty texts are a lone separator. Repeated rows are packed as often as they occur.
    """
    pieces = stored(document_pieces(docs, ranks or default_ranks(), capacity, separator), "pieces")
    tasks = max(1, round(pieces.count() / per_task))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, base = SumOfSquares(capacity), TaskContext.get().partitionId() << 40
        for frame in frames:
            places = [bins.place(size) for size in frame["length"].tolist()]
            yield frame.assign(sequence_id=[base + p[0] for p in places], offset=[p[1] for p in places],
                               doc_id=frame["doc_id"].astype("Int64"))

    dealt = pieces.repartition(tasks, F.xxhash64("doc_id", "piece")).sortWithinPartitions(
        F.desc("length"), "doc_id", "piece")
    return dealt.mapInPandas(run, PIECES + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole document table in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
